"""DuckDB SQL equivalents of the ``cleaning`` plans."""

from tillroll.plans.inputs_sql import (
    CLEAN_COLUMNS,
    HISTORY,
    IS_COMPLETE,
    RAW_COLUMNS,
    fill_defaults_sql,
    parse_time_sql,
    deduplicate_sql,
)

_ID_COLUMNS = "user_id, order_id, product_id"

CLEAN_ORDER_LINES = f"SELECT {CLEAN_COLUMNS} FROM {HISTORY}"

TYPED_ROWS = f"SELECT {RAW_COLUMNS} FROM order_lines"

COMPLETE_ROWS = f"SELECT * FROM order_lines WHERE {IS_COMPLETE}"

FILLED_ROWS = f"SELECT * FROM {fill_defaults_sql('order_lines')}"

DEDUP_BY_KEY = f"SELECT * FROM {deduplicate_sql('order_lines')}"

POSITIVELY_PRICED_ROWS = f"{DEDUP_BY_KEY} WHERE price > 0"

TIMES_WITHOUT_ZONE = """
    SELECT event_time AS raw_time, count(*) AS n_rows, regexp_replace(event_time, ' UTC$', '') AS clock_text
    FROM order_lines GROUP BY event_time"""

PARSED_TIMES = f"""
    SELECT *, event_time::DATE AS date, strftime(event_time, '%Y-%m') AS year_month
    FROM (
        SELECT *, {parse_time_sql("raw_time")} AS event_time
        FROM (SELECT event_time AS raw_time, count(*) AS n_rows FROM order_lines GROUP BY 1))"""

LINE_DATES = f"SELECT {_ID_COLUMNS}, event_time, date FROM {HISTORY}"

LINE_MONTHS = f"SELECT {_ID_COLUMNS}, event_time, year_month FROM {HISTORY}"

LINE_QUANTITIES = f"SELECT {_ID_COLUMNS}, quantity FROM {HISTORY}"

LINE_AMOUNTS = f"SELECT {_ID_COLUMNS}, price, quantity, total_amount FROM {HISTORY}"

LINE_BRANDS = f"SELECT {_ID_COLUMNS}, raw_brand, brand FROM {HISTORY}"

LINE_CATEGORIES = f"SELECT {_ID_COLUMNS}, category_code, category FROM {HISTORY}"

LINE_FIRST_LEVELS = f"SELECT {_ID_COLUMNS}, category, category_level1 FROM {HISTORY}"
