"""Streaming jobs that incrementally maintain a table of clean order lines and the reports derived from it.

The input is a stream of raw rows from ``accepted_messages`` or ``stream_exports``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, sequence, timestamp_seconds

from tillroll.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    period_index,
    utc_date,
)
from tillroll.operators.cleaning import clean_lines, dedup_sort_key
from tillroll.operators.ranking import count_rows, top_per_group
from tillroll.operators.revenue import line_totals
from tillroll.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, LINE_KEY
from tillroll.streaming.hours import Hours
from tillroll.streaming.job import TableJob
from tillroll.workspace import cached

# Raw values stored with each line so that later duplicates are matched and ranked exactly as in batch cleaning.
_RAW_TEXT_COLUMNS = ("raw_time", "raw_brand", "category_code")


class CleanOrders(TableJob):
    """Maintain a table that matches the batch cleaning output for all rows received so far.

    The table is partitioned by month and then by date, so a correction rewrites one day rather than a whole month.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        raw_text_schema = ", ".join(f"{name} string" for name in _RAW_TEXT_COLUMNS)
        self.lines = self.table(
            "lines", f"{CLEAN_SCHEMA}, {raw_text_schema}", "year_month", "date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._upsert(clean_lines(batch_df, keep=_RAW_TEXT_COLUMNS))

    def merge(self, raw_df: DataFrame) -> Hours:
        """Clean the raw rows, upsert them into the table, and return the affected hours."""
        with cached(clean_lines(raw_df, keep=_RAW_TEXT_COLUMNS)) as lines_df:
            self._upsert(lines_df)
            return Hours.of(lines_df, "event_time")

    def result(self) -> DataFrame:
        return self.lines.read().select(*CLEAN_COLUMNS)

    def _upsert(self, lines_df: DataFrame) -> None:
        self.lines.upsert(
            lines_df, LINE_KEY, dedup_sort_key("raw_brand", "category_code")
        )


class HourlyRevenue(CleanOrders):
    """Maintain line counts and revenue per event-time hour, no matter how late a line or correction arrives."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.hours = self.table(
            "hours",
            "hour_start timestamp, n_rows bigint, total_amount double, date date",
            "date",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = self.merge(batch_df)
        df = affected_hours.read(self.lines, "event_time").withColumn(
            "hour_start", hour_start(col("event_time"))
        )
        affected_hours.replace(
            self.hours, "hour_start", line_totals(df, "date", "hour_start")
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("date")


class TrendingBrands(CleanOrders):
    """Maintain the top ``k`` brands by line count in sliding windows of ``window_hours`` that start on every hour."""

    def __init__(
        self, spark: SparkSession, base_dir: str, window_hours: int = 6, k: int = 10
    ) -> None:
        if not 1 <= window_hours <= 24:
            raise ValueError(f"A window lasts from 1 to 24 hours, not {window_hours}.")
        super().__init__(spark, base_dir)
        self.window_hours = window_hours
        self.k = k
        self.leaders = self.table(
            "leaders",
            "window_start timestamp, position int, brand string, n_rows bigint, date date",
            "date",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = self.merge(batch_df).widened(before=self.window_hours - 1)
        lines_df = window_starts.widened(after=self.window_hours - 1).read(
            self.lines, "event_time"
        )
        hour = col("hour")
        counts_df = (
            count_rows(
                lines_df,
                period_index(col("event_time"), SECONDS_PER_HOUR).alias("hour"),
                "brand",
            )
            .withColumn(
                "first_hour", explode(sequence(hour - self.window_hours + 1, hour))
            )
            .groupBy(
                timestamp_seconds(col("first_hour") * SECONDS_PER_HOUR).alias(
                    "window_start"
                ),
                "brand",
            )
            .agg(F.sum("n_rows").alias("n_rows"))
            .withColumn("date", utc_date(col("window_start")))
            .filter(window_starts.hold("window_start"))
        )
        top_brands_df = top_per_group(
            counts_df, ["window_start"], [desc("n_rows"), "brand"], self.k
        )
        window_starts.replace(self.leaders, "window_start", top_brands_df)

    def result(self) -> DataFrame:
        return self.leaders.read().drop("date")
