"""Batch jobs that transform CSV exports into the prepared, month-partitioned dataset."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillroll.models.encoded_dataset import write_encoded
from tillroll.models.encoding import FeatureModel
from tillroll.operators.exploration import describe_numeric
from tillroll.operators.quality import (
    row_count,
    stage_funnel,
    clean_lines_from_summary,
    null_profile_from_summary,
    summarize_by_key,
)
from tillroll.operators.ranking import top_values
from tillroll.operators.reshape import create_literal_df, stack_sections
from tillroll.schema import MEASURE_COLUMNS
from tillroll.session import SHUFFLE_PARTITIONS_SETTING, setting
from tillroll.sources.csv_exports import read_exports
from tillroll.sources.files import check_no_path_overlap
from tillroll.sources.partitioned import PartitionedTable
from tillroll.workspace import store

# Default number of shuffle partitions for the batch job; callers can override it to suit the input size.
DEFAULT_PARTITIONS = 200

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedOrders:
    """Result of a run: the output ``table``, fitted ``model``, row ``counts`` per stage and raw ``nulls`` profile."""

    table: PartitionedTable
    model: FeatureModel
    counts: dict[str, int]
    nulls: DataFrame

    def read(self) -> DataFrame:
        """Read the dataset with ``features_scaled`` as a plain array; ``table.read`` returns it as an ML vector."""
        return self.table.read().withColumn(
            "features_scaled", vector_to_array("features_scaled")
        )


def prepare_rows(raw_df: DataFrame, output_path: str) -> PreparedOrders:
    """Clean and encode raw rows, and overwrite everything at ``output_path`` with the result and its model.

    The input is scanned once. If no clean lines remain, ``NoCleanLinesError`` is raised before the output is modified.
    """
    key_summary = store(summarize_by_key(raw_df), "line-tally")
    counts = {
        row["stage"]: row["n_rows"] for row in stage_funnel(key_summary).collect()
    }
    logger.info("Rows left after each stage: %s", counts)
    lines = clean_lines_from_summary(key_summary)
    model = FeatureModel.fit(lines)
    table = write_encoded(lines, model, output_path, counts["clean"])
    logger.info("Stored and verified %d lines in %s", counts["clean"], output_path)
    return PreparedOrders(table, model, counts, null_profile_from_summary(key_summary))


def prepare_orders(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> PreparedOrders:
    """Build the prepared dataset from the CSV exports at ``input_path``, using ``partitions`` shuffle partitions."""
    check_no_path_overlap(spark, input_path, output_path)
    with setting(spark, SHUFFLE_PARTITIONS_SETTING, partitions):
        return prepare_rows(read_exports(spark, input_path), output_path)


def profile_and_prepare_orders(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Run ``prepare_orders`` and return a data profiling report as ``(section, item, value)``.

    The sections cover null counts per raw column, row counts per stage and on read-back, the top brands and
    categories, and summary statistics for each measure.
    """
    prepared = prepare_orders(spark, input_path, output_path, partitions)
    output_df = prepared.table.read()
    stage_counts = create_literal_df(
        spark, ("stage", "n_rows"), prepared.counts.items()
    )
    sections = {
        "nulls": prepared.nulls.drop("null_pct"),
        "rows": stage_counts.union(row_count(output_df, "read_back")),
        "top_brand": top_values(output_df, "brand"),
        "top_category": top_values(output_df, "category_level1"),
    }
    statistics = describe_numeric(output_df).unpivot(
        "summary", list(MEASURE_COLUMNS), "section", "value"
    )
    return stack_sections("section", sections).union(
        statistics.select("section", "summary", "value")
    )
