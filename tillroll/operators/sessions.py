"""Sessionization: group each customer's purchases into sessions using an inactivity gap.

Window functions run on pre-aggregated intervals (``session_start`` to ``session_end``) rather than individual
purchases, so the rows per customer are bounded by the time range, regardless of purchase volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from tillroll.functions.times import period_index, utc_date
from tillroll.operators.joins import lookup

SESSION_GAP_SECONDS = 30 * 60

SPAN_COLUMNS = ("user_id", "session_start", "session_end")


def purchase_spans(
    purchases: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one span per customer and time bucket. Buckets are ``gap_seconds`` wide, so none contains a session break."""
    buckets = purchases.groupBy("user_id", period_index(col("event_time"), gap_seconds))
    return buckets.agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
    ).select(*SPAN_COLUMNS)


def merge_sessions(
    sessions: DataFrame, new_spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge ``new_spans`` with each other and with existing ``sessions``, returning only sessions with a new span."""
    existing = sessions.join(
        new_spans.select("user_id").distinct(), "user_id", "left_semi"
    )
    all_spans = existing.select(*SPAN_COLUMNS, lit(False).alias("is_new")).union(
        new_spans.select(*SPAN_COLUMNS, lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    idle_seconds = unix_seconds("session_start") - unix_seconds(
        _max_previous_session_end(user_window)
    )
    return (
        all_spans.withColumn("opens", coalesce(idle_seconds > gap_seconds, lit(True)))
        .withColumn("chain", count_if("opens").over(user_window))
        .groupBy("user_id", "chain")
        .agg(F.min("session_start"), F.max("session_end"), bool_or("is_new"))
        .toDF("user_id", "chain", "session_start", "session_end", "is_new")
        .filter("is_new")
        .select(*SPAN_COLUMNS)
    )


def explode_session_dates(sessions: DataFrame, margin_seconds: int = 0) -> DataFrame:
    """Explode each session into one row per ``date`` it overlaps, padding both ends by ``margin_seconds``."""
    start_date = utc_date(
        timestamp_seconds(unix_seconds("session_start") - margin_seconds)
    )
    end_date = utc_date(timestamp_seconds(unix_seconds("session_end") + margin_seconds))
    return sessions.withColumn(
        "date", explode(sequence(unix_date(start_date), unix_date(end_date)))
    ).withColumn("date", date_from_unix_date("date"))


def aggregate_sessions(session_dates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count distinct orders and products in ``purchases`` per session, using the output of ``explode_session_dates``."""
    return (
        lookup(purchases, session_dates, ["user_id", "date"], "inner")
        .filter(col("event_time").between(col("session_start"), col("session_end")))
        .groupBy(*SPAN_COLUMNS)
        .agg(
            count_distinct("order_id").alias("n_orders"),
            count_distinct("product_id").alias("n_products"),
        )
    )


def get_latest_sessions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each aggregated session. Sessions only grow, so it contains all earlier versions."""
    descending_keys = (desc(name) for name in ("session_end", "n_orders", "n_products"))
    user_window = Window.partitionBy("user_id").orderBy(
        "session_start", *descending_keys
    )
    is_latest = coalesce(
        col("session_end") > _max_previous_session_end(user_window), lit(True)
    )
    return (
        versions.withColumn("is_latest", is_latest)
        .filter("is_latest")
        .drop("is_latest")
    )


def _max_previous_session_end(user_window: Window) -> Column:
    return F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
