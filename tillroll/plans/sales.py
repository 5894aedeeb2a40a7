"""Revenue, product and basket reports on the clean order history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, products, revenue
from tillroll.operators.quantiles import filter_above_group_quantile
from tillroll.plans.inputs import read_clean_history
from tillroll.schema import LINE_ID_COLUMNS


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per month."""
    return revenue.monthly_revenue(read_clean_history(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts, buyer counts and revenue, with rolling seven-day and month-to-date revenue."""
    return revenue.daily_trend(read_clean_history(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, line count, product count and total amount of each order."""
    return revenue.order_totals(read_clean_history(spark, data_dir))


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line counts, buyer counts and revenue to every level of the category hierarchy."""
    return revenue.rollup_categories(read_clean_history(spark, data_dir))


def monthly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by line count for each month and first-level category."""
    return revenue.top_brands_by_month_and_category(read_clean_history(spark, data_dir))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as periods of constant price."""
    return products.price_periods(read_clean_history(spark, data_dir))


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced above their category's 99th percentile, which may indicate pricing errors."""
    lines = read_clean_history(spark, data_dir).select(
        *LINE_ID_COLUMNS, "category", "price"
    )
    return filter_above_group_quantile(lines, "price", ["category"])


def recover_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with an unknown brand or category, imputed from other sales of the product where possible."""
    lines = read_clean_history(spark, data_dir).select(
        *LINE_ID_COLUMNS, "price", "brand", "category"
    )
    return products.impute_unknown_labels(lines)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.product_pairs(read_clean_history(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products found in at least three orders and 0.05% of all orders."""
    return baskets.frequent_sets(read_clean_history(spark, data_dir))
