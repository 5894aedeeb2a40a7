"""Customer RFM and cohort reports built from the clean order history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.plans.inputs import read_clean_history
from tillroll.sources.tables import replace_table
from tillroll.workspace import generate_temp_path


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value (RFM)."""
    return customers.rfm_metrics(read_clean_history(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's quintile score for each RFM metric, from 1 (worst) to 5."""
    return customers.rfm_scores(rfm_metrics(spark, data_dir)).select(
        "user_id", *customers.SCORE_COLUMNS
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each customer's RFM metrics and scores, and return the size and value of each segment (score combination)."""
    scored_df = customers.rfm_scores(rfm_metrics(spark, data_dir))
    return customers.rfm_segments(
        replace_table(scored_df, output or generate_temp_path(spark, "rfm-segments"))
    )


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's RFM metrics."""
    return customers.rfm_monthly_snapshots(read_clean_history(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments across consecutive month-end snapshots."""
    return customers.segment_migration(rfm_monthly_snapshots(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first-purchase month."""
    return customers.cohort_retention(read_clean_history(spark, data_dir))
