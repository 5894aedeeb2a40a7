"""DuckDB SQL equivalents of the ``storage`` plans."""

from tillroll.plans.features_sql import ENCODE_ORDER_FEATURES
from tillroll.plans.inputs_sql import CLEAN_COLUMNS, DELIVERED, HISTORY

_LINE_KEY = "raw_time, order_id, product_id, user_id"
_STORED = f"{_LINE_KEY}, event_time, year_month, brand, category, price"
_VERSIONS = f"""(
    SELECT {_STORED}, NULL::DATE AS delivery_date FROM {HISTORY}
    UNION ALL SELECT {_STORED}, delivery_date FROM {DELIVERED})"""

PARTITIONED_WRITE = f"SELECT {CLEAN_COLUMNS} FROM {HISTORY}"

PREPARED_HISTORY = ENCODE_ORDER_FEATURES

PARQUET_READ_BACK = f"""
    SELECT year_month, count(*) AS n_rows, sum(total_amount) AS total_amount,
        min(event_time) AS first_time, max(event_time) AS last_time
    FROM {HISTORY} GROUP BY 1"""

READ_MONTH_RANGE = f"""
    SELECT year_month, category_level1, count(*) AS n_rows, sum(total_amount) AS total_amount
    FROM {HISTORY} WHERE year_month NOTNULL GROUP BY 1, 2
    QUALIFY dense_rank() OVER (ORDER BY year_month DESC) <= 3"""

# Expected monthly totals after compaction. File counts cannot be derived in SQL.
APPENDED_MONTH_TOTALS = f"SELECT year_month, count(*) AS n_rows, sum(price) AS total_amount FROM {_VERSIONS} GROUP BY 1"

APPEND_NEW_LINES = f"""
    SELECT * FROM {_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY {_LINE_KEY} ORDER BY delivery_date NULLS FIRST) = 1"""

UPSERT_DELIVERIES = f"""
    SELECT * FROM {_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY {_LINE_KEY} ORDER BY delivery_date DESC NULLS LAST) = 1"""

RESTATE_MONTHLY_REVENUE = f"""
    WITH versions AS {_VERSIONS},
    touched AS (SELECT DISTINCT delivery_date AS as_of, year_month FROM versions WHERE delivery_date NOTNULL),
    lines AS (
        SELECT as_of, year_month, bool_or(delivery_date = as_of) AS delivered,
            last(price ORDER BY delivery_date NULLS FIRST) FILTER (delivery_date IS DISTINCT FROM as_of) AS old_price,
            last(price ORDER BY delivery_date NULLS FIRST) AS new_price
        FROM versions JOIN touched USING (year_month)
        WHERE delivery_date IS NULL OR delivery_date <= as_of
        GROUP BY as_of, year_month, {_LINE_KEY})
    SELECT as_of AS delivery_date, year_month,
        count(*) FILTER (delivered AND old_price IS NULL) AS n_inserted,
        count(*) FILTER (delivered AND old_price NOTNULL) AS n_replaced,
        coalesce(sum(old_price), 0) AS amount_before, sum(new_price) AS amount_after
    FROM lines GROUP BY 1, 2"""
