"""Watermark-based feed deduplication: low latency and bounded state, at the cost of dropping very late lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, parse_event_time
from tillroll.operators.cleaning import dated
from tillroll.schema import RAW_COLUMNS, RAW_KEY, RAW_SCHEMA
from tillroll.sources.feed import accepted_messages
from tillroll.streaming.job import StreamJob

DEDUP_WINDOW_SECONDS = 2 * SECONDS_PER_HOUR

# The watermark starts at 1970 and would silently drop earlier events, so shift its column about 2,000 years forward.
_CLOCK_OFFSET_SECONDS = 2000 * 366 * SECONDS_PER_DAY


class RecentDedup(StreamJob):
    """Append each order line once, evicting its state when event time has advanced by ``horizon_seconds``.

    A duplicate that arrives after eviction is behind the watermark and is dropped, so no line is emitted twice.
    A line whose first message is that late is also dropped; ``CleanOrders`` retains such lines. Between
    ``replay`` batches, the state holds the lines from one time slice plus the preceding ``horizon_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        horizon_seconds: int = DEDUP_WINDOW_SECONDS,
    ) -> None:
        super().__init__(spark, base_dir)
        self.horizon_seconds = horizon_seconds
        self.lines_path = f"{base_dir}/lines"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        shifted_ts = timestamp_seconds(
            unix_seconds(parse_event_time(col("event_time"))) + _CLOCK_OFFSET_SECONDS
        )
        return (
            accepted_messages(stream_df)
            .select("message_id", *RAW_COLUMNS, shifted_ts.alias("clock"))
            .transform(dated, "clock")
            .withWatermark("clock", f"{self.horizon_seconds} seconds")
            .dropDuplicates(["clock", *RAW_KEY])
            .drop("clock")
            .writeStream.format("parquet")
            .option("path", self.lines_path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(f"message_id bigint, {RAW_SCHEMA}").parquet(
            self.lines_path
        )
