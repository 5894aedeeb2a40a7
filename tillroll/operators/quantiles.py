"""Exact quantiles and quantile-based clipping, histograms and outlier detection.

Spark's ``percentile`` keeps every distinct value of a group in one task. These operators compute value counts
first and then locate the target ranks with a distributed running total.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnan, least, lit, try_divide, when

from tillroll.operators.cleaning import drop_missing
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import count_rows, add_running_totals
from tillroll.operators.reshape import create_empty_df
from tillroll.workspace import materialize

# Prices are capped at the 99th percentile and charted in 60 bins.
CAP_QUANTILE = 0.99
HISTOGRAM_BINS = 60


def value_counts(df: DataFrame, column: str, group: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and value, excluding nulls and NaN."""
    return count_rows(drop_missing(df, [column]), *group, column)


def quantile_from_counts(
    counts: DataFrame, column: str, q: float, group: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact quantile as ``value``, using the output of ``value_counts``."""
    if not 0 <= q <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {q}.")
    target_rank = (col("total") - 1) * float(q)
    first_rank = col("before")
    last_rank = col("before") + col("n_rows") - 1
    low = F.min(column).cast("double")
    high = F.max(column).cast("double")
    interpolated = low + (high - low) * F.max(target_rank - floor(target_rank))
    return (
        add_running_totals(counts, [column], col("n_rows"), group)
        .filter((first_rank <= ceil(target_rank)) & (last_rank >= floor(target_rank)))
        .groupBy(*group)
        .agg(when(low == high, low).otherwise(interpolated).alias("value"))
    )


def exact_quantile(
    df: DataFrame, column: str, q: float = CAP_QUANTILE, group: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact quantile as ``value``, using linear interpolation.

    Without ``group``, the result has exactly one row, whose ``value`` is null if the input has no values.
    """
    return quantile_from_counts(value_counts(df, column, group), column, q, group)


def clip_at_quantile(df: DataFrame, column: str, q: float = CAP_QUANTILE) -> DataFrame:
    """Add ``<column>_clipped``, the value capped at its exact quantile. Nulls and NaN are preserved."""
    rows = materialize(df)
    cap = lit(exact_quantile(rows, column, q).first()["value"]).cast("double")
    value = col(column)
    return rows.withColumn(
        f"{column}_clipped", when((value > cap) & ~isnan(value), cap).otherwise(value)
    )


def clipped_histogram(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS, q: float = CAP_QUANTILE
) -> DataFrame:
    """Build a histogram of values clipped at quantile ``q``, with equal-width bins numbered from 1.

    Empty bins are included and the last bin contains the cap. A zero-width range is padded by 0.5 on each side.
    The result is empty if there are no values or their range is not finite.
    """
    counts = materialize(value_counts(df, column))
    cap = quantile_from_counts(counts, column, q).first()["value"]
    low = counts.agg(F.min(column)).first()[0]
    high = cap
    if cap is None or not math.isfinite(high - low):
        return create_empty_df(
            df.sparkSession, "bin int, lo double, hi double, n_rows bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    value_range = high - low
    bin_index = (
        floor(try_divide(bins * (least(column, lit(cap)) - low), lit(value_range))) + 1
    )
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).select("id", lit(0))
    return (
        counts.select(least(bin_index, lit(bins)).alias("bin"), "n_rows")
        .union(all_bins)
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            "bin",
            (low + (col("bin") - 1) * value_range / bins).alias("lo"),
            (low + col("bin") * value_range / bins).alias("hi"),
            "n_rows",
        )
        .orderBy("bin")
    )


def filter_above_group_quantile(
    df: DataFrame, column: str, group: Sequence[str], q: float = CAP_QUANTILE
) -> DataFrame:
    """Return the rows strictly above their group's exact quantile, which is added as ``cap``."""
    rows = materialize(df)
    caps = materialize(
        exact_quantile(rows, column, q, group).withColumnRenamed("value", "cap")
    )
    return lookup(drop_missing(rows, [column]), caps, group, "inner").filter(
        col(column) > col("cap")
    )
