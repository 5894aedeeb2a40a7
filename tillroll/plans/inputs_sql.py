"""DuckDB SQL for the inputs shared by the plans. Each input table is expected as a view of the same name."""

KEY = "event_time, order_id, product_id, user_id"
IS_COMPLETE = "(user_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))"
RAW_COLUMNS = "event_time, order_id, product_id, category_id, category_code, brand, price, user_id"
CLEAN_COLUMNS = (
    "user_id, order_id, product_id, event_time, date, year_month, brand, category, category_level1, "
    "price, quantity, total_amount"
)


def parse_time_sql(column: str) -> str:
    """Build an expression that parses the leading timestamp of a string column, yielding null on failure."""
    normalized = f"regexp_replace(trim({column}, ' '), ' +', ' ', 'g')"
    timestamp_prefix = rf"regexp_extract({normalized}, '^(\d\d\d\d-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(\D|$)', 1)"
    return f"CASE WHEN {normalized} NOT LIKE '0000%' THEN try_strptime({timestamp_prefix}, '%Y-%m-%d %H:%M:%S') END"


def label(column: str) -> str:
    """Build an expression that trims and lowercases a brand or category, replacing null with ``unknown``."""
    return f"lower(trim(coalesce({column}, 'unknown'), ' '))"


def percent_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build a percentage expression with half-even rounding."""
    return f"round_even({numerator} / nullif({denominator}, 0) * 100 * {10**decimals}, 0) / {10**decimals}"


def fill_defaults_sql(relation: str) -> str:
    """Build a subquery that fills nulls in the optional raw columns with default values."""
    return f"""(
        SELECT * REPLACE (
            coalesce(category_id, '0') AS category_id,
            coalesce(category_code, 'unknown') AS category_code,
            coalesce(brand, 'unknown') AS brand)
        FROM {relation})"""


def deduplicate_sql(relation: str, key: str = KEY) -> str:
    """Build a subquery that drops incomplete raw rows and deduplicates on ``key``, keeping the highest price."""
    return f"""(
        SELECT * FROM {fill_defaults_sql(relation)} WHERE {IS_COMPLETE}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY price DESC, brand, category_code, category_id) = 1)"""


def clean(relation: str, key: str = KEY) -> str:
    """Build a subquery that cleans raw rows, retaining the original strings and any extra columns."""
    return f"""(
        SELECT *, event_time::DATE AS date, strftime(event_time, '%Y-%m') AS year_month,
            split_part(category, '.', 1) AS category_level1, 1 AS quantity, price AS total_amount
        FROM (
            SELECT * REPLACE ({parse_time_sql("event_time")} AS event_time, {label("brand")} AS brand),
                event_time AS raw_time, brand AS raw_brand, {label("category_code")} AS category
            FROM {deduplicate_sql(relation, key)} WHERE price > 0))"""


HISTORY = clean("order_lines")
DELIVERED = clean("order_deliveries", f"delivery_date, {KEY}")
