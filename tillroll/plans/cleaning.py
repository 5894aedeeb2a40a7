"""Plans for the full cleaning pipeline and for inspecting the effect of each step on an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.times import strip_zone_suffix
from tillroll.operators import cleaning
from tillroll.operators.ranking import count_rows
from tillroll.plans.inputs import read_clean_history, read_raw_history

_IDS = ("user_id", "order_id", "product_id")


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated order lines with a positive price, the base table for all reports and models."""
    return read_clean_history(spark, data_dir)


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with columns cast to their declared types."""
    return cleaning.cast_columns(read_raw_history(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a user ID and a price."""
    return cleaning.drop_missing(read_raw_history(spark, data_dir))


def filled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with default values for missing brands and categories."""
    return cleaning.fill_defaults(read_raw_history(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill defaults and deduplicate complete rows by key, keeping the raw schema and zero or negative prices."""
    return cleaning.deduplicate(cleaning.fill_defaults(complete_rows(spark, data_dir)))


def positively_priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows with a positive price, i.e. the clean lines in the raw schema."""
    return cleaning.keep_positive(dedup_by_key(spark, data_dir))


def times_without_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct timestamp string with its row count and its value without the `` UTC`` suffix."""
    timestamp_counts = count_rows(
        read_raw_history(spark, data_dir), col("event_time").alias("raw_time")
    )
    return timestamp_counts.withColumn("clock_text", strip_zone_suffix(col("raw_time")))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct timestamp string with its row count and parsed timestamp, date and month."""
    return cleaning.add_time_columns(
        count_rows(read_raw_history(spark, data_dir), "event_time")
    )


def line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each clean line."""
    return read_clean_history(spark, data_dir).select(*_IDS, "event_time", "date")


def line_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month partition of each clean line."""
    return read_clean_history(spark, data_dir).select(*_IDS, "event_time", "year_month")


def line_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assumed quantity of each clean line."""
    return read_clean_history(spark, data_dir).select(*_IDS, "quantity")


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, quantity and total amount of each clean line."""
    return read_clean_history(spark, data_dir).select(
        *_IDS, "price", "quantity", "total_amount"
    )


def line_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand of each clean line before and after normalisation."""
    return read_clean_history(spark, data_dir, keep=["raw_brand"]).select(
        *_IDS, "raw_brand", "brand"
    )


def line_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category path of each clean line before and after normalisation."""
    return read_clean_history(spark, data_dir, keep=["category_code"]).select(
        *_IDS, "category_code", "category"
    )


def line_first_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category path and top-level category of each clean line."""
    return read_clean_history(spark, data_dir).select(
        *_IDS, "category", "category_level1"
    )
