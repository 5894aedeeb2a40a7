"""Input readers shared by the plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.deliveries import clean_deliveries
from tillroll.sources import files
from tillroll.sources.csv_exports import read_exports
from tillroll.sources.tables import read_table, table_path


def is_csv_export_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with CSV files and no ``order_lines`` table."""
    if files.is_file(spark, path):
        return True
    return not files.exists(spark, table_path(path, "order_lines")) and bool(
        files.glob(spark, f"{path}/*.csv*")
    )


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order history from the ``order_lines`` table, or from CSV exports if ``data_dir`` points to them."""
    if is_csv_export_path(spark, data_dir):
        return read_exports(spark, data_dir)
    return read_table(spark, data_dir, "order_lines")


def read_clean_history(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the order history."""
    return clean_lines(read_raw_history(spark, data_dir), keep=keep)


def read_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order lines of each delivery."""
    return clean_deliveries(read_table(spark, data_dir, "order_deliveries"))
