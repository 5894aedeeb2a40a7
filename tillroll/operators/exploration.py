"""Exploratory analysis of the clean lines: samples, summary statistics and chart data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    shiftrightunsigned,
    stddev_samp,
    struct,
    xxhash64,
)

from tillroll.functions.numbers import percent
from tillroll.operators.quantiles import clipped_histogram
from tillroll.operators.ranking import top_values
from tillroll.operators.reshape import inline_rows, stack_sections
from tillroll.operators.revenue import monthly_revenue
from tillroll.schema import MEASURE_COLUMNS
from tillroll.workspace import materialize

# Exploration works on a 5% sample drawn with seed 42.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42

_STATISTICS = {
    "count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}
_SAMPLE_HASH_BITS = 53


def seeded_sample(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample each key with probability ``fraction``.

    Sampling uses a hash of the seed and the key. Unlike ``DataFrame.sample`` it does not depend on partitioning
    or retries, and Spark can push it below an aggregation on that key, so only the sample is shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A sampling fraction lies between 0 and 1, not at {fraction}."
        )
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *key), 64 - _SAMPLE_HASH_BITS)
    return df.filter(key_hash < int(fraction * 2**_SAMPLE_HASH_BITS))


def preview(
    df: DataFrame,
    columns: Sequence[str] = ("*",),
    n: int = 5,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n`` rows of the given columns: the first by ``order_by`` if set, otherwise arbitrary rows."""
    return (df.orderBy(*order_by) if order_by else df).select(*columns).limit(n)


def describe_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return count, mean, sample standard deviation, min and max as doubles, whereas ``describe`` returns strings."""
    statistics = [
        struct(*(agg_func(name).cast("double").alias(name) for name in columns)).alias(
            stat_name
        )
        for stat_name, agg_func in _STATISTICS.items()
    ]
    rows = [
        (stat_name, *(col(stat_name)[name] for name in columns))
        for stat_name in _STATISTICS
    ]
    return df.agg(*statistics).select(inline_rows(("summary", *columns), rows))


def top_shares(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values, each with its percentage of the top-``k`` total, as in a pie chart."""
    return (
        top_values(df, column, k)
        .agg(
            collect_list(struct(column, "n_rows")).alias("top"),
            F.sum("n_rows").alias("n_top"),
        )
        .select(inline("top"), "n_top")
        .select(
            column, "n_rows", percent(col("n_rows"), col("n_top"), 1).alias("share_pct")
        )
        .orderBy(desc("n_rows"), column)
    )


def build_chart_data(lines: DataFrame, with_price_range: bool = False) -> DataFrame:
    """Return the data for four charts as ``(panel, item, value)``: prices, brands, months and categories.

    ``with_price_range`` adds the lower and upper bounds of the price histogram.
    """
    lines = materialize(
        lines.select("price", "total_amount", "brand", "year_month", "category_level1")
    )
    bins = clipped_histogram(lines, "price")
    panels = {
        "price": bins.select("bin", "n_rows"),
        "brand": top_values(lines, "brand"),
        "month": monthly_revenue(lines),
        "category": top_shares(lines, "category_level1").drop("n_rows"),
    }
    if with_price_range:
        bounds = bins.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        panels["price_range"] = bounds.dropna().unpivot([], None, "item", "value")
    return stack_sections("panel", panels)
