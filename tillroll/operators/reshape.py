"""Helpers for building and reshaping small report DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def inline_rows(names: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Return a generator expression that emits ``rows`` with columns ``names``. Values may be columns or literals."""
    structs = [
        struct(
            *(lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, names: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding the Python tasks that ``createDataFrame`` starts."""
    return spark.range(1, numPartitions=1).select(inline_rows(names, rows))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def stack_sections(section_column: str, sections: dict[str, DataFrame]) -> DataFrame:
    """Union two-column DataFrames into ``(<section_column>, item, value)`` rows, labelled by section name."""
    section_dfs = [
        df.toDF("item", "value").select(
            lit(name).alias(section_column),
            col("item").cast("string"),
            col("value").cast("double"),
        )
        for name, df in sections.items()
    ]
    return reduce(DataFrame.union, section_dfs)
