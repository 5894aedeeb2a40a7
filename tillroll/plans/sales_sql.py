"""DuckDB SQL equivalents of the ``sales`` plans."""

from tillroll.plans.inputs_sql import HISTORY

_LINE_ID_COLUMNS = "user_id, order_id, product_id, event_time"
_BASKET_ITEMS = f"(SELECT DISTINCT order_id, product_id FROM {HISTORY} WHERE order_id NOTNULL AND product_id NOTNULL)"

CATEGORY_CAPS = f"(SELECT category, quantile_cont(price, 0.99::DOUBLE) AS cap FROM {HISTORY} GROUP BY 1)"

MONTHLY_REVENUE = f"""
    SELECT year_month, sum(total_amount) AS total_amount FROM {HISTORY} WHERE date NOTNULL GROUP BY 1 ORDER BY 1"""

DAILY_REVENUE_TREND = f"""
    SELECT *,
        sum(total_amount) OVER (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) AS amount_7d,
        sum(total_amount) OVER (PARTITION BY date_trunc('month', date) ORDER BY date) AS month_to_date
    FROM (
        SELECT date, count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users,
            sum(total_amount) AS total_amount
        FROM {HISTORY} WHERE date NOTNULL GROUP BY 1)"""

ORDER_TOTALS = f"""
    SELECT order_id, user_id, min(event_time) AS order_time, count(*) AS n_rows,
        count(DISTINCT product_id) AS n_products, sum(total_amount) AS total_amount
    FROM {HISTORY} WHERE order_id NOTNULL GROUP BY 1, 2"""

CATEGORY_TREE_REVENUE = f"""
    SELECT list_aggregate(levels[1:depth], 'string_agg', '.') AS node, depth::INT AS depth, count(*) AS n_rows,
        count(DISTINCT user_id) AS n_users, sum(total_amount) AS total_amount
    FROM (
        SELECT *, unnest(generate_series(1, len(levels))) AS depth
        FROM (SELECT user_id, total_amount, string_split(category, '.') AS levels FROM {HISTORY}))
    GROUP BY 1, 2"""

MONTHLY_CATEGORY_LEADERS = f"""
    SELECT year_month, category_level1,
        row_number() OVER (PARTITION BY year_month, category_level1 ORDER BY count(*) DESC, brand)::INT AS position,
        brand, count(*) AS n_rows, sum(total_amount) AS total_amount,
        count(*) / sum(count(*)) OVER (PARTITION BY year_month, category_level1) AS share
    FROM {HISTORY} WHERE date NOTNULL
    GROUP BY year_month, category_level1, brand QUALIFY position <= 10"""

PRODUCT_PRICE_CHANGES = f"""
    WITH days AS (
        SELECT product_id, date, max(price) AS price, count(*) AS n
        FROM {HISTORY} WHERE product_id NOTNULL AND date NOTNULL GROUP BY 1, 2),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY date) AS run
        FROM days)
    SELECT product_id, min(date) AS valid_from,
        lead(min(date)) OVER (PARTITION BY product_id ORDER BY min(date)) AS valid_to, price, sum(n)::BIGINT AS n_rows
    FROM runs GROUP BY product_id, price, run"""

CATEGORY_PRICE_OUTLIERS = f"""
    SELECT {_LINE_ID_COLUMNS}, category, price, cap FROM {HISTORY} JOIN {CATEGORY_CAPS} USING (category) WHERE price > cap"""


def _most_frequent_label_sql(column: str) -> str:
    return f"""(
        SELECT product_id, {column} AS usual_{column} FROM lines WHERE {column} NOT IN ('unknown', '') GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, {column}) = 1)"""


RECOVER_UNKNOWN_LABELS = f"""
    WITH lines AS {HISTORY}
    SELECT {_LINE_ID_COLUMNS}, price,
        coalesce(nullif(brand, 'unknown'), usual_brand, 'unknown') AS brand,
        coalesce(nullif(category, 'unknown'), usual_category, 'unknown') AS category
    FROM lines LEFT JOIN {_most_frequent_label_sql("brand")} USING (product_id) LEFT JOIN {_most_frequent_label_sql("category")} USING (product_id)
    WHERE 'unknown' IN (lines.brand, lines.category)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM {_BASKET_ITEMS})
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
        count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE items AS {_BASKET_ITEMS},
    needed AS (SELECT greatest(3, count(DISTINCT order_id) / 2000) AS n FROM items),
    occurrences AS (
        SELECT order_id, [product_id] AS products FROM items
        QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT n FROM needed)
        UNION ALL
        SELECT order_id, list_append(products, product_id)
        FROM occurrences JOIN items USING (order_id) WHERE product_id > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT n FROM needed))
    SELECT products, len(products)::INT AS n_products, count(*) AS n_orders
    FROM occurrences WHERE len(products) > 1 GROUP BY products"""
