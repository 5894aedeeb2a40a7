"""Unpartitioned Parquet tables. In a data directory, each is a file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from tillroll.schema import RAW_SCHEMA

SCHEMAS = {
    "order_lines": RAW_SCHEMA,
    "order_deliveries": f"delivery_date date, {RAW_SCHEMA}",
    "order_csv_lines": "file_name string, line_no bigint, line_text string",
    # Arrival times are stored as naive UTC timestamps. timestamp_ltz reads them as UTC in any session time zone.
    "order_messages": "message_id bigint, received_at timestamp_ltz, payload string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def parquet_row_id() -> Column:
    """Return a row ID built from the Parquet file path and row index, which is stable across scans."""
    return struct(xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")


def replace_table(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the unpartitioned Parquet table at ``path`` with ``df``, and read it back."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
