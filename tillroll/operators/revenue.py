"""Revenue aggregations over clean order lines by month, day, order and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from tillroll.functions.text import path_depth, path_prefix
from tillroll.operators.cleaning import dated, drop_missing
from tillroll.operators.ranking import top_per_group
from tillroll.workspace import materialize

_WEEK_DAYS = 7


def line_totals(
    lines: DataFrame, *group: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and ``total_amount`` per group, followed by the named aggregates in ``extra_aggs``."""
    return lines.groupBy(*group).agg(
        count("*").alias("n_rows"),
        F.sum("total_amount").alias("total_amount"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Return total revenue per month, sorted by month. Lines without a timestamp are excluded."""
    return (
        line_totals(dated(lines, "year_month"), "year_month")
        .drop("n_rows")
        .orderBy("year_month")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Return one row per order and customer, with the order time, line and product counts, and total amount."""
    return line_totals(
        drop_missing(lines, ["order_id"]),
        "order_id",
        "user_id",
        order_time=F.min("event_time"),
        n_products=count_distinct("product_id"),
    ).select(
        "order_id", "user_id", "order_time", "n_rows", "n_products", "total_amount"
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    """Return orders, customers and revenue per sales day, with rolling seven-day and month-to-date revenue."""
    daily_df = line_totals(
        dated(lines),
        "date",
        n_orders=count_distinct("order_id"),
        n_users=count_distinct("user_id"),
    )
    # Windows are partitioned by month, so replicate each month's last days into the next for the seven-day lookback.
    month_start = trunc("date", "month")
    window_months = array_distinct(
        array(month_start, trunc(date_add("date", _WEEK_DAYS - 1), "month"))
    )
    is_in_month = col("month") == month_start
    month_window = Window.partitionBy("month").orderBy(unix_date("date"))
    totals = {
        "amount_7d": F.sum("total_amount").over(
            month_window.rangeBetween(1 - _WEEK_DAYS, 0)
        ),
        "month_to_date": F.sum(when(is_in_month, col("total_amount"))).over(
            month_window
        ),
    }
    return (
        daily_df.withColumn("month", explode(window_months))
        .withColumns(totals)
        .filter(is_in_month)
        .select("date", "n_orders", "n_users", "total_amount", *totals)
    )


def rollup_categories(lines: DataFrame) -> DataFrame:
    """Roll up line counts, distinct customers and revenue to every node of the category hierarchy."""
    path = col("category")
    nodes = lines.withColumn("depth", explode(sequence(lit(1), path_depth(path))))
    node = path_prefix(path, col("depth")).alias("node")
    totals = line_totals(nodes, node, "depth", n_users=count_distinct("user_id"))
    return totals.select("node", "depth", "n_rows", "n_users", "total_amount")


def top_brands_by_month_and_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by line count per month and top-level category, with their share of its lines."""
    group = ["year_month", "category_level1"]
    brand_totals = materialize(line_totals(dated(lines), *group, "brand"))
    group_counts = brand_totals.groupBy(*group).agg(F.sum("n_rows").alias("n_group"))
    share = col("n_rows") / col("n_group")
    return (
        top_per_group(brand_totals, group, [desc("n_rows"), "brand"], k)
        .join(group_counts, group)
        .select(
            *group, "position", "brand", "n_rows", "total_amount", share.alias("share")
        )
    )
