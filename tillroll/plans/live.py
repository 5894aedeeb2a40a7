"""Streaming jobs, each run until all available input is processed.

When rerun with the same ``output``, a plan resumes and processes only new data. To run a job continuously,
call its ``start(stream, every=...)`` method.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.revenue import line_totals
from tillroll.plans.inputs import read_clean_history, read_raw_history
from tillroll.sources.csv_exports import stream_exports
from tillroll.sources.feed import accepted_messages, stream_feed
from tillroll.sources.files import check_no_path_overlap
from tillroll.sources.producer import to_messages, write_feed
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.buyers import RfmChanges, UserRfm, UserSessions
from tillroll.streaming.messages import (
    AcceptMessages,
    EncodeMessages,
    LateArrivals,
    PriceAlerts,
    QualityMonitor,
)
from tillroll.streaming.orders import CleanOrders, HourlyRevenue, TrendingBrands
from tillroll.streaming.recent import RecentDedup
from tillroll.workspace import generate_temp_path

_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def _batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return source options that split a backlog into micro-batches sized to the cluster's parallelism."""
    return {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(
        spark, table_path(data_dir, "order_messages"), **_batch_limit_options(spark)
    )


def replay_order_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite ``output`` with the clean history as time-ordered JSON messages, for use as a streaming source."""
    return write_feed(
        to_messages(read_clean_history(spark, data_dir)),
        output or generate_temp_path(spark, "order-feed"),
    )


def accept_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest valid messages and quarantine the rest; return each distinct message with its status."""
    return AcceptMessages(
        spark, output or generate_temp_path(spark, "accept-messages")
    ).catch_up(_read_feed_stream(spark, data_dir))


def quality_monitor(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report feed quality per arrival hour: redeliveries, rejected messages and unparseable timestamps."""
    return QualityMonitor(
        spark, output or generate_temp_path(spark, "quality-monitor")
    ).catch_up(_read_feed_stream(spark, data_dir))


def late_arrivals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count on-time (within two hours) and late messages per purchase hour, and sum the late amounts."""
    return LateArrivals(
        spark, output or generate_temp_path(spark, "late-arrivals")
    ).catch_up(_read_feed_stream(spark, data_dir))


def encode_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add a feature vector to each accepted message, using the saved model fitted on the history."""
    job = EncodeMessages(spark, output or generate_temp_path(spark, "encode-messages"))
    job.start_from(read_raw_history(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def price_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the accepted messages priced above the historical 99th percentile of their category."""
    job = PriceAlerts(spark, output or generate_temp_path(spark, "price-alerts"))
    job.start_from(read_raw_history(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def dedup_recent(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay the feed one arrival date at a time and deduplicate lines, retaining two hours of event-time state."""
    job = RecentDedup(spark, output or generate_temp_path(spark, "recent-dedup"))
    return job.replay(read_table(spark, data_dir, "order_messages"))


def clean_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the feed's clean order lines, matching the result of batch cleaning its accepted messages."""
    job = CleanOrders(spark, output or generate_temp_path(spark, "clean-orders"))
    return job.catch_up(accepted_messages(_read_feed_stream(spark, data_dir)))


def hourly_revenue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the feed's line count and revenue per purchase hour, including late arrivals."""
    job = HourlyRevenue(spark, output or generate_temp_path(spark, "hourly-revenue"))
    return job.catch_up(accepted_messages(_read_feed_stream(spark, data_dir)))


def trending_brands(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the feed's ten best-selling brands per six-hour window, sliding every hour."""
    job = TrendingBrands(spark, output or generate_temp_path(spark, "trending-brands"))
    return job.catch_up(accepted_messages(_read_feed_stream(spark, data_dir)))


def user_rfm(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value over the combined history and feed."""
    job = UserRfm(spark, output or generate_temp_path(spark, "user-rfm"))
    job.start_from(read_raw_history(spark, data_dir))
    return job.catch_up(accepted_messages(_read_feed_stream(spark, data_dir)))


def user_rfm_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the buyers updated on each arrival date, with their new purchase dates, frequency and monetary value."""
    job = RfmChanges(spark, output or generate_temp_path(spark, "rfm-changes"))
    job.start_from(read_raw_history(spark, data_dir))
    return job.replay(read_table(spark, data_dir, "order_messages"))


def user_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize each buyer's purchases in the feed; an inactivity gap of over 30 minutes ends a session."""
    job = UserSessions(spark, output or generate_temp_path(spark, "user-sessions"))
    return job.catch_up(accepted_messages(_read_feed_stream(spark, data_dir)))


def load_csv_folder(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally merge new CSV exports from ``folder`` into the clean table; return its monthly totals."""
    if output:
        check_no_path_overlap(spark, folder, output)
    job = CleanOrders(spark, output or generate_temp_path(spark, "csv-orders"))
    return line_totals(
        job.catch_up(stream_exports(spark, folder, **_batch_limit_options(spark))),
        "year_month",
    )
