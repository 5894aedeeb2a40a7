"""DuckDB SQL equivalents of ``exploration``. Samples and approximations have no unique result and are omitted."""

from tillroll.plans.inputs_sql import HISTORY, percent_sql

_STATISTICS = {
    "count": "count",
    "mean": "avg",
    "stddev": "stddev_samp",
    "min": "min",
    "max": "max",
}

DESCRIBE_NUMERIC = f"WITH lines AS {HISTORY} " + " UNION ALL ".join(
    f"""SELECT '{statistic}' AS summary, {agg_func}(price)::DOUBLE AS price,
        {agg_func}(total_amount)::DOUBLE AS total_amount, {agg_func}(quantity)::DOUBLE AS quantity FROM lines"""
    for statistic, agg_func in _STATISTICS.items()
)

PRICE_QUANTILE = f"SELECT quantile_cont(price, 0.99::DOUBLE) AS value FROM {HISTORY}"

CLIPPED_PRICES = f"""
    SELECT user_id, order_id, product_id, event_time, price, least(price, ({PRICE_QUANTILE})) AS price_clipped
    FROM {HISTORY}"""

PRICE_HISTOGRAM = f"""
    WITH capped AS (SELECT price_clipped AS x FROM ({CLIPPED_PRICES})),
    bounds AS (
        SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b
        FROM capped HAVING isfinite(max(x))),
    counts AS (SELECT least(60, 1 + floor(60 * (x - a) / (b - a))) AS bin, count(*) AS n FROM capped, bounds GROUP BY 1)
    SELECT bin::INT AS bin, a + (bin - 1) * (b - a) / 60 AS lo, a + bin * (b - a) / 60 AS hi, coalesce(n, 0) AS n_rows
    FROM (SELECT *, unnest(range(1, 61)) AS bin FROM bounds) LEFT JOIN counts USING (bin)
    ORDER BY bin"""

TOP_BRANDS = f"SELECT brand, count(*) AS n_rows FROM {HISTORY} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"

TOP_CATEGORIES = f"SELECT category_level1, count(*) AS n_rows FROM {HISTORY} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"

CATEGORY_SHARE = f"SELECT *, {percent_sql('n_rows', 'sum(n_rows) OVER ()', 1)} AS share_pct FROM ({TOP_CATEGORIES})"
