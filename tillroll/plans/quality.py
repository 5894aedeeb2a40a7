"""Data-quality reports on the order history and the CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.operators.cleaning import drop_missing
from tillroll.plans.inputs import read_raw_history
from tillroll.sources.csv_exports import find_malformed_lines
from tillroll.sources.tables import parquet_row_id, read_table, replace_table
from tillroll.workspace import generate_temp_path


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows."""
    return quality.row_count(read_raw_history(spark, data_dir), "raw")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each raw column, highest percentage first."""
    return quality.null_profile(read_raw_history(spark, data_dir))


def null_rows(
    spark: SparkSession, data_dir: str, *, column: str = "user_id"
) -> DataFrame:
    """Return the raw rows where ``column`` is missing; the default selects guest purchases."""
    return quality.null_rows(read_raw_history(spark, data_dir), column)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw rows are dropped for a missing user ID or price, and how many remain."""
    return quality.missing_report(read_raw_history(spark, data_dir))


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the complete rows are duplicates."""
    return quality.dedup_report(drop_missing(read_raw_history(spark, data_dir)))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    return quality.stage_funnel(
        quality.summarize_by_key(read_raw_history(spark, data_dir))
    )


def monthly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per cleaning stage and unknown labels by month, to identify bad export periods."""
    return quality.monthly_quality(
        quality.summarize_by_key(read_raw_history(spark, data_dir))
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines with conflicting values, where it matters which row deduplication keeps."""
    return quality.find_conflicting_duplicates(read_raw_history(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized brands and categories that have multiple raw spellings, with the most frequent variant."""
    return quality.find_label_variants(read_raw_history(spark, data_dir))


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each raw row rejected by cleaning, with all columns and the reason; return its key, price and reason."""
    rejected = quality.get_rejected_rows(
        read_raw_history(spark, data_dir), parquet_row_id()
    )
    quarantined = replace_table(
        rejected, output or generate_temp_path(spark, "quarantine")
    )
    return quarantined.select(
        "event_time", "order_id", "product_id", "user_id", "price", "reason"
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CSV export lines that permissive parsing silently pads or truncates, or whose price it sets to null."""
    return find_malformed_lines(read_table(spark, data_dir, "order_csv_lines"))
