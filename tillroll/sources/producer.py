"""Feed producer that serializes cleaned order lines as JSON messages in event-time order."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, struct, to_json

from tillroll.functions.times import format_event_time
from tillroll.operators.ranking import add_row_numbers
from tillroll.sources import files
from tillroll.sources.tables import replace_table

MESSAGES_PER_FILE = 1_000_000

_SORT_COLUMNS = (
    "event_time",
    "user_id",
    "order_id",
    "product_id",
    "price",
    "brand",
    "category",
)


def to_messages(lines_df: DataFrame) -> DataFrame:
    """Build a JSON ``payload`` and 1-based ``message_id`` per line, ordered by event time, then the other columns."""
    ranked_df = add_row_numbers(
        lines_df.select(*_SORT_COLUMNS),
        [asc_nulls_last(name) for name in _SORT_COLUMNS],
    )
    payload_struct = struct(
        format_event_time(col("event_time")).alias("event_time"),
        "order_id",
        "product_id",
        col("category").alias("category_code"),
        "brand",
        "price",
        "user_id",
    )
    serialized_df = ranked_df.withColumn(
        "payload", to_json(payload_struct, {"ignoreNullFields": "false"})
    )
    return serialized_df.select(
        col("position").alias("message_id"), "event_time", "user_id", "payload"
    )


def write_feed(
    messages_df: DataFrame, feed_dir: str, messages_per_file: int = MESSAGES_PER_FILE
) -> DataFrame:
    """Overwrite ``feed_dir`` with files of consecutive messages, and return the messages read back from it.

    Spark's file source processes files by modification time, so those times are set in message ID order.
    """
    spark = messages_df.sparkSession
    n_files = 1 + max(0, messages_df.count() - 1) // messages_per_file
    file_index = floor((col("message_id") - 1) / messages_per_file).cast("int")
    repartitioned_df = messages_df.repartitionById(
        n_files, file_index
    ).sortWithinPartitions("message_id")
    stored_df = replace_table(repartitioned_df, feed_dir, compression="zstd")
    base_mtime_seconds = int(time.time()) - n_files
    for index, name in enumerate(
        sorted(
            files.list_data_files(spark, feed_dir), key=lambda name: (len(name), name)
        )
    ):
        fs, hadoop_path = files.resolve(spark, f"{feed_dir}/{name}")
        fs.setTimes(hadoop_path, 1000 * (base_mtime_seconds + index), -1)
    return stored_df
