"""DuckDB SQL equivalents of the final ``live`` results, computed over the whole feed as a single batch."""

from tillroll.plans.customers_sql import build_rfm_sql
from tillroll.plans.exploration_sql import PRICE_QUANTILE
from tillroll.plans.features_sql import HISTORY_MODEL, encoded
from tillroll.plans.inputs_sql import (
    CLEAN_COLUMNS,
    KEY,
    RAW_COLUMNS,
    clean,
    label,
    parse_time_sql,
)
from tillroll.plans.sales_sql import CATEGORY_CAPS

_MESSAGES = f"""(
    SELECT *, {parse_time_sql("event_time")} AS purchased_at,
        CASE
            WHEN body IS NULL THEN 'malformed'
            WHEN price IS NULL THEN 'missing_price'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN price <= 0 THEN 'price_not_positive'
            ELSE 'accepted'
        END AS status
    FROM (
        SELECT *, body ->> 'event_time' AS event_time, body ->> 'order_id' AS order_id,
            body ->> 'product_id' AS product_id, body ->> 'category_id' AS category_id,
            body ->> 'category_code' AS category_code, body ->> 'brand' AS brand, body ->> 'user_id' AS user_id,
            CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (body ->> 'price')::DOUBLE END AS price
        FROM (
            SELECT message_id, received_at, count(*) AS n_receipts,
                CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
            FROM order_messages GROUP BY message_id, received_at, payload)))"""

_ACCEPTED = f"(SELECT * FROM {_MESSAGES} WHERE status = 'accepted')"
_ACCEPTED_ROWS = f"SELECT {RAW_COLUMNS} FROM {_ACCEPTED}"
_LINES = clean(f"({_ACCEPTED_ROWS})")
_LABELLED = f"""(
    SELECT message_id, user_id, product_id, {label("brand")} AS brand, {label("category_code")} AS category,
        price, price AS total_amount, 1 AS quantity
    FROM {_ACCEPTED})"""

# Accepted messages with a parseable event time.
TIMED_MESSAGES = f"(SELECT * FROM {_ACCEPTED} WHERE purchased_at NOTNULL)"

ACCEPT_MESSAGES = f"SELECT message_id, status, {RAW_COLUMNS} FROM {_MESSAGES}"

QUALITY_MONITOR = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, sum(n_receipts)::BIGINT AS n_received, count(*) AS n_messages,
        count(*) FILTER (status = 'malformed') AS n_malformed,
        count(*) FILTER (status LIKE 'missing%') AS n_missing,
        count(*) FILTER (status = 'price_not_positive') AS n_not_positive,
        count(*) FILTER (status = 'accepted') AS n_accepted,
        count(*) FILTER (status = 'accepted' AND purchased_at IS NULL) AS n_no_time
    FROM {_MESSAGES} GROUP BY 1"""

LATE_ARRIVALS = f"""
    SELECT date_trunc('hour', purchased_at) AS hour_start, count(*) FILTER (NOT is_late) AS n_on_time,
        count(*) FILTER (is_late) AS n_late, coalesce(sum(price) FILTER (is_late), 0) AS late_amount
    FROM (SELECT *, received_at > purchased_at + INTERVAL 2 HOURS AS is_late FROM {TIMED_MESSAGES}) GROUP BY 1"""

ENCODE_FEATURES = f"""{HISTORY_MODEL}
    SELECT message_id, brand, category, price, brand_idx, category_idx, features_scaled FROM {encoded(_LABELLED)}"""

PRICE_ALERTS = f"""
    SELECT * FROM (
        SELECT message_id, user_id, product_id, category, price, coalesce(cap, ({PRICE_QUANTILE})) AS cap
        FROM {_LABELLED} LEFT JOIN {CATEGORY_CAPS} USING (category))
    WHERE price > cap"""

CLEAN_ORDERS = f"SELECT {CLEAN_COLUMNS} FROM {_LINES}"

HOURLY_REVENUE = f"""
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n_rows, sum(total_amount) AS total_amount
    FROM {_LINES} WHERE event_time NOTNULL GROUP BY 1"""

TRENDING_BRANDS = f"""
    SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, brand)::INT AS position,
        brand, count(*) AS n_rows
    FROM (
        SELECT brand, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start
        FROM {_LINES} WHERE event_time NOTNULL)
    GROUP BY window_start, brand QUALIFY position <= 10"""

USER_RFM = build_rfm_sql(
    clean(f"(SELECT {RAW_COLUMNS} FROM order_lines UNION ALL {_ACCEPTED_ROWS})")
)

_ARRIVED_ROWS = f"""(
    SELECT {RAW_COLUMNS}, DATE '-infinity' AS arrival_date FROM order_lines
    UNION ALL SELECT {RAW_COLUMNS}, received_at::DATE FROM {_ACCEPTED})"""

USER_RFM_CHANGES = f"""
    WITH versions AS (
        SELECT *, max(price) OVER (
            PARTITION BY raw_time, order_id, product_id, user_id ORDER BY arrival_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
        FROM {clean(_ARRIVED_ROWS, f"arrival_date, {KEY}")} WHERE date NOTNULL),
    changes AS (
        SELECT arrival_date, user_id,
            count(*) FILTER (held IS NULL) AS n_new, count(*) FILTER (price > held) AS n_repriced
        FROM versions WHERE isfinite(arrival_date) GROUP BY 1, 2 HAVING n_new + n_repriced > 0),
    lines AS (
        SELECT changes.*, raw_time, order_id, product_id, date, max(price) AS price
        FROM changes JOIN versions
            ON versions.user_id = changes.user_id AND versions.arrival_date <= changes.arrival_date
        GROUP BY ALL)
    SELECT arrival_date, user_id, n_new, n_repriced, min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT order_id) AS frequency, round(sum(price), 2) AS monetary
    FROM lines GROUP BY ALL"""

USER_SESSIONS = f"""
    SELECT user_id, min(purchased_at) AS session_start, max(purchased_at) AS session_end,
        count(DISTINCT order_id) AS n_orders, count(DISTINCT product_id) AS n_products
    FROM (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY purchased_at) AS session_no
        FROM (
            SELECT *, epoch(purchased_at - lag(purchased_at) OVER (PARTITION BY user_id ORDER BY purchased_at)) AS pause
            FROM {TIMED_MESSAGES}))
    GROUP BY user_id, session_no"""
