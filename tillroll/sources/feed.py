"""The live order feed: ``(message_id, received_at, payload)`` messages whose payload is one order line as JSON.

The broker may redeliver a message; redeliveries are exact duplicates.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillroll.functions.times import period_index
from tillroll.operators.ranking import count_rows
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources import files
from tillroll.sources.tables import SCHEMAS

ACCEPTED = "accepted"
_MIN_RECEIPTS_PER_FILE = 10_000

# Accept standard JSON only: double fields reject strings, including "NaN". Corrupt payloads are flagged.
_CORRUPT_RECORD_COLUMN = "_error"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def stream_feed(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream messages from a Parquet file or directory. ``options`` are passed to the file source."""
    if files.is_file(spark, path):
        # The file source treats a plain path as a directory, but accepts a glob that matches a single file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(SCHEMAS["order_messages"])
        .options(**options)
        .parquet(path)
    )


def _is_single_json_object(payload: Column) -> Column:
    """Strictly validate that a payload is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value, so the payload is wrapped in a JSON array with a
    sentinel appended, which must parse as the second element.
    """
    sentinel = xxhash64(payload)
    parsed_array = try_parse_json(
        concat(lit("["), payload, lit(","), sentinel, lit("]"))
    )
    return payload.rlike(r"^\s*\{") & (
        try_variant_get(parsed_array, "$[1]", "bigint") == sentinel
    )


def _with_parsed_payload(messages_df: DataFrame) -> DataFrame:
    """Add the struct column ``line``, which is null unless the payload is one complete JSON object."""
    payload = col("payload")
    parsed_df = messages_df.withColumn(
        "line",
        from_json(
            payload, f"{RAW_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string", _JSON_OPTIONS
        ),
    )
    # A parse error may mean invalid syntax or just a price type mismatch, and an early closing brace may end the
    # top-level object or a nested one. Only these few ambiguous payloads need strict validation.
    ends_at_first_brace = octet_length(
        substring_index(payload, "}", 1)
    ) + 1 == octet_length(payload)
    is_valid_flat_object = (
        isnull(f"line.{_CORRUPT_RECORD_COLUMN}")
        & payload.startswith("{")
        & ends_at_first_brace
    )
    line = when(is_valid_flat_object | _is_single_json_object(payload), col("line"))
    # explode() blocks predicate pushdown, which would make each downstream filter parse the payload again.
    return parsed_df.withColumn("line", explode(array(line)))


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the eight raw columns and a ``status`` column holding the first rejection reason, or ``accepted``.

    A payload that is not one complete JSON object is ``malformed`` and its raw columns are null. String columns
    accept strings or integers; the price must be a number. An unparseable timestamp does not cause rejection.
    """
    status = (
        when(isnull("line"), "malformed")
        .when(isnull("price"), "missing_price")
        .when(isnull("user_id"), "missing_user")
        .when(col("price") <= 0, "price_not_positive")
        .otherwise(ACCEPTED)
    )
    return (
        _with_parsed_payload(messages_df)
        .select("*", "line.*")
        .select(*messages_df.columns, status.alias("status"), *RAW_COLUMNS)
    )


def accepted_messages(messages_df: DataFrame) -> DataFrame:
    """Decode the messages and return the accepted ones, without deduplicating redeliveries."""
    return (
        decode_messages(messages_df)
        .filter(col("status") == ACCEPTED)
        .drop("status", "payload")
    )


def write_arrival_slices(
    archive_df: DataFrame, inbox_dir: str, slice_seconds: int
) -> tuple[str, list[str]]:
    """Stage the slices missing from ``inbox_dir``; return the new staging directory and its slice names, oldest first.

    Watermarking depends on arrival order, which stored files do not preserve. A slice is a partition of the messages
    received in a fixed time window, named by that window and its row count. A slice already in ``inbox_dir`` is
    therefore skipped unless it has grown. The archive is scanned twice: once to count rows and once to write them.
    """
    spark = archive_df.sparkSession
    slice_index = period_index(col("received_at"), slice_seconds)
    existing_slices = {
        path.rpartition("=")[2] for path in files.glob(spark, f"{inbox_dir}/slice=*")
    }
    row_counts = dict(sorted(count_rows(archive_df, slice_index).collect()))
    slice_names = {
        index: f"{index}-rows-{n_rows}" for index, n_rows in row_counts.items()
    }
    slice_names = {
        index: name
        for index, name in slice_names.items()
        if name not in existing_slices
    }
    staging_dir = f"{inbox_dir}-waiting/{uuid.uuid4().hex}"
    if slice_names:
        slice_name = map_from_arrays(
            lit(list(slice_names)).cast("array<long>"), lit(list(slice_names.values()))
        )[slice_index]
        slices_df = archive_df.filter(slice_index.isin(list(slice_names))).withColumn(
            "slice", slice_name
        )
        # Split large slices across files; a single file would be decoded by one task, leaving other cores idle.
        rows_per_core = (
            max(row_counts[index] for index in slice_names)
            // spark.sparkContext.defaultParallelism
        )
        writer = slices_df.hint("rebalance", "slice").write.partitionBy("slice")
        writer.option(
            "maxRecordsPerFile", max(rows_per_core // 2, _MIN_RECEIPTS_PER_FILE)
        ).parquet(staging_dir)
    return staging_dir, [f"slice={name}" for name in slice_names.values()]
