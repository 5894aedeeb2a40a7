"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive.

Each task builds its own sketches. They are merged in two stages, first per bucket of partitions, because merging
the output of a hundred thousand tasks in a single task would be slow.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.operators.reshape import inline_rows

_TASKS_PER_MERGE = 256
# These sizes give a rank error below 0.04% (99% confidence) and a distinct-count standard error of 0.5%.
_QUANTILE_SKETCH_SIZE = 8192
_LOG2_REGISTERS = 15
# A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
_COUNTERS_PER_VALUE = 25


def _group_by_partition_bucket(df: DataFrame, *group: str) -> GroupedData:
    return df.withColumn(
        "_run", floor(spark_partition_id() / _TASKS_PER_MERGE)
    ).groupBy(*group, "_run")


def approx_percentiles(
    df: DataFrame, column: str, group: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of a non-null double column per group and overall (reported with a null group).

    Each estimate is a value from the input. The KLL sketch (Karnin, Lang and Liberty, 2016) is randomised, so large
    groups can give slightly different estimates from run to run.
    """
    probabilities = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), probabilities
    )
    rows = [
        (percentile, col("n_rows"), col("values")[index])
        for index, percentile in enumerate(percentiles)
    ]
    return (
        _group_by_partition_bucket(df.select(group, column), group)
        .agg(
            count("*").alias("n_rows"),
            kll_sketch_agg_double(column, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup(group)
        .agg(F.sum("n_rows").alias("n_rows"), quantiles.alias("values"))
        .select(group, inline_rows(("percentile", "n_rows", "value"), rows))
    )


def approx_distinct_cube(
    df: DataFrame, column: str, dimensions: Sequence[str]
) -> DataFrame:
    """Count rows and estimate distinct values (``n_distinct``) for every cell and total of a cube.

    HLL sketches are built once at cell level and merged for the totals, where rolled-up dimensions are null.
    """
    # Hash the values because the sketch would otherwise skip empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return (
        _group_by_partition_bucket(df.select(*dimensions, column), *dimensions)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(hashed, _LOG2_REGISTERS).alias("sketch"),
        )
        .cube(*dimensions)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return the frequent values of each column with estimated counts. All ``columns`` must have the same type.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below half that threshold.
    """
    top_k = math.ceil(2 / min_support)
    n_counters = lit(_COUNTERS_PER_VALUE * top_k)
    sketches = [
        call_function("approx_top_k_accumulate", name, n_counters).alias(name)
        for name in columns
    ]
    merged = {
        name: call_function("approx_top_k_combine", name, n_counters)
        for name in columns
    }
    estimates = [
        call_function("approx_top_k_estimate", merged[name], lit(top_k)).alias(name)
        for name in columns
    ]
    return (
        _group_by_partition_bucket(df.select(*columns))
        .agg(count("*").alias("n_all"), *sketches)
        # Without a grouping key, tasks with no input would emit an empty sketch, which Spark fails to serialise.
        .groupBy(lit("all"))
        .agg(F.sum("n_all").alias("n_all"), *estimates)
        .select(
            "n_all",
            inline_rows(
                ("column_name", "top"), [(name, col(name)) for name in columns]
            ),
        )
        .select("n_all", "column_name", inline("top").alias("value", "n_rows"))
        .filter(
            col("value").isNotNull()
            & (col("n_rows") >= 0.75 * min_support * col("n_all"))
        )
        .drop("n_all")
    )
