"""Read and write clean or prepared order lines as Parquet partitioned by ``year_month``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.reshape import create_empty_df
from tillroll.schema import CLEAN_SCHEMA
from tillroll.sources import files, staging
from tillroll.sources.partitioned import PartitionedTable


def write_by_month(
    lines: DataFrame,
    path: str,
    expected_rows: int | None = None,
    arranged: bool = False,
) -> PartitionedTable:
    """Overwrite ``path`` with the order lines, then validate the stored row count and schema.

    Set ``arranged`` to skip the shuffle when the input is already partitioned so that each task holds few months.
    """
    table = PartitionedTable(lines.sparkSession, path, lines.schema)
    rows_written = table.overwrite(lines, arranged)
    table.verify(rows_written if expected_rows is None else expected_rows)
    return table


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset without an explicit schema, restoring its original column types and order.

    Spark infers a partition column's type and puts it last, so ``year_month`` is cast to string and moved after ``date``.
    Only a directory with no data yields an empty result. Data outside month partitions or a pending rewrite is an error.
    """
    staging.check_no_pending_swaps(spark, path)
    entries = files.glob(spark, f"{path}/[^_.]*")
    if files.is_file(spark, path) or any(
        not entry.rpartition("/")[2].startswith("year_month=") for entry in entries
    ):
        raise ValueError(f"{path} holds data outside of year_month folders.")
    if not entries and files.exists(spark, path):
        return create_empty_df(spark, CLEAN_SCHEMA)
    stored_df = spark.read.parquet(path)
    columns = stored_df.drop("year_month").columns
    columns.insert(columns.index("date") + 1, "year_month")
    return stored_df.withColumn("year_month", col("year_month").cast("string")).select(
        *columns
    )


def read_latest_months(table: PartitionedTable, n_months: int) -> DataFrame:
    """Read only the latest ``n_months`` month partitions, excluding the null partition."""
    return table.read(sorted(table.folders().keys() - {None}, reverse=True)[:n_months])
