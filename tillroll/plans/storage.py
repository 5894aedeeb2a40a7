"""Jobs that write and maintain the clean order lines dataset, partitioned by month.

The three incremental load jobs initialize their store from the history only once. Rerunning them with the same
``output`` loads the deliveries currently in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.revenue import line_totals
from tillroll.plans.inputs import (
    read_clean_history,
    read_clean_deliveries,
    read_raw_history,
)
from tillroll.plans.prepare import prepare_rows
from tillroll.schema import CLEAN_SCHEMA, LINE_KEY
from tillroll.sources.line_store import LineStore, RevenueLedger
from tillroll.sources.monthly import read_by_month, read_latest_months, write_by_month
from tillroll.sources.partitioned import PartitionedTable
from tillroll.workspace import generate_temp_path

_STORE_COLUMNS = (
    *LINE_KEY,
    "event_time",
    "year_month",
    "brand",
    "category",
    "price",
    "delivery_date",
)


def _write_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> PartitionedTable:
    table = PartitionedTable(
        spark, output or generate_temp_path(spark, "clean-lines"), CLEAN_SCHEMA
    )
    table.overwrite(read_clean_history(spark, data_dir))
    return table


def partitioned_write(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite ``output`` with the clean order lines, partitioned by month, and read them back."""
    return _write_history(spark, data_dir, output).read()


def prepared_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the batch job on the history table rather than on CSV files, and return its fifteen output columns."""
    return prepare_rows(
        read_raw_history(spark, data_dir),
        output or generate_temp_path(spark, "prepared-orders"),
    ).read()


def parquet_read_back(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the clean order lines, validate the stored row count and schema, and summarize each month."""
    path = output or generate_temp_path(spark, "clean-lines")
    write_by_month(read_clean_history(spark, data_dir), path)
    stored_df = read_by_month(spark, path)
    return line_totals(
        stored_df,
        "year_month",
        first_time=F.min("event_time"),
        last_time=F.max("event_time"),
    )


def read_month_range(
    spark: SparkSession, data_dir: str, *, output: str | None = None, months: int = 3
) -> DataFrame:
    """Write the clean order lines and report category revenue, reading only the latest ``months`` partitions."""
    latest_months_df = read_latest_months(
        _write_history(spark, data_dir, output), months
    )
    return line_totals(latest_months_df, "year_month", "category_level1")


def compact_month_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the history, append each delivery, and compact the small files in each month partition.

    Returns each month's line count and revenue, with its file counts before and after compaction.
    """
    table = _write_history(spark, data_dir, output)
    deliveries_df = read_clean_deliveries(spark, data_dir)
    deliveries_table = PartitionedTable(
        spark,
        generate_temp_path(spark, "deliveries"),
        deliveries_df.schema,
        ["delivery_date"],
    )
    deliveries_table.overwrite(deliveries_df)
    for delivery_date in sorted(deliveries_table.folders(), key=str):
        table.append(deliveries_table.read([delivery_date]))
    files_before = table.file_counts()
    table.compact()
    monthly_totals_df = line_totals(table.read(), "year_month")
    return monthly_totals_df.withColumns(
        {"files_before": files_before, "files_after": table.file_counts()}
    )


def append_new_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Initialize the store from the history, append delivered lines with new keys, and return all stored lines."""
    store = LineStore(spark, output or generate_temp_path(spark, "line-store"))
    store.start_from(read_raw_history(spark, data_dir))
    store.append_new(read_clean_deliveries(spark, data_dir))
    return store.table.read().select(*_STORE_COLUMNS)


def upsert_deliveries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Initialize the store from the history, upsert the deliveries, and return all stored lines."""
    store = LineStore(spark, output or generate_temp_path(spark, "line-store"))
    store.start_from(read_raw_history(spark, data_dir))
    store.upsert(read_clean_deliveries(spark, data_dir))
    return store.table.read().select(*_STORE_COLUMNS)


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly revenue from the deliveries and return the per-delivery restatement log."""
    ledger = RevenueLedger(spark, output or generate_temp_path(spark, "revenue-ledger"))
    ledger.start_from(read_raw_history(spark, data_dir))
    ledger.upsert(read_clean_deliveries(spark, data_dir))
    return ledger.log.read()
