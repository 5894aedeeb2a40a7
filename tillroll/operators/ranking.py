"""Distributed ranking and running totals that avoid processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tillroll.workspace import materialize, store


def count_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and return the row counts as ``n_rows``."""
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values with their ``n_rows``, breaking ties by smallest value."""
    return count_rows(df, column).orderBy(desc("n_rows"), column).limit(k)


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def mode_per_group(
    counts: DataFrame, group: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the mode of ``column`` per group from the counts in ``n_rows``, breaking ties by smallest value.

    ``n_votes`` is the frequency of the mode. ``extra_aggs`` are additional aggregates over the group.
    """
    mode = F.min(struct(-col("n_rows"), column))[column]
    return counts.groupBy(*group).agg(
        mode.alias(column), F.max("n_rows").alias("n_votes"), *extra_aggs
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, 1-based global row number as ``position``. Ties are ordered arbitrarily.

    Rows are range-partitioned in a single shuffle, numbered within each partition, and then offset by the
    row counts of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so store the result to ensure both reads see the same partitions.
    partitioned_df = store(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "slices",
    )
    last_position = F.sum("_size").over(Window.orderBy("_slice"))
    offsets = (
        partitioned_df.groupBy("_slice")
        .agg(count("*").alias("_size"), F.max("_serial").alias("_last_serial"))
        .select("_slice", (last_position - col("_last_serial")).alias("_shift"))
    )
    position = col("_serial") + col("_shift")
    return partitioned_df.join(broadcast(offsets), "_slice").select(
        *df.columns, position.alias("position")
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over a group's preceding rows as ``before``, and over all its rows as ``total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned and summed within each
    partition, and groups that span partitions are offset by their totals in the preceding ones. Weights must be
    positive integers, and ``order_by`` must be unique within each group.
    """
    # Range boundaries are sampled, so materialize the result to ensure both reads see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order_by).withColumns(
            {
                "_group": struct(lit(0), *group),
                "_slice": spark_partition_id(),
                "_weight": weight,
            }
        )
    )
    partition_window = Window.partitionBy("_group", "_slice")
    running_total = F.sum("_weight").over(
        partition_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    before = running_total - col("_weight")
    total = F.sum("_weight").over(partition_window)
    if partitioned_df.rdd.getNumPartitions() > 1:
        partitioned_df = partitioned_df.join(
            broadcast(_get_boundary_group_offsets(partitioned_df)),
            ["_group", "_slice"],
            "left",
        )
        before = before + coalesce("_offset", lit(0))
        total = coalesce("_total", total)
    return partitioned_df.select(
        *df.columns, before.alias("before"), total.alias("total")
    )


def _get_boundary_group_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return offsets and totals for groups that span a partition boundary (at most two per partition)."""
    group_window = Window.partitionBy("_group")
    return (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum("_weight").alias("_own"))
        .withColumn(
            "_offset", F.sum("_own").over(group_window.orderBy("_slice")) - col("_own")
        )
        .withColumn("_total", F.sum("_own").over(group_window))
        .filter(col("_total") > col("_own"))
    )
