"""Broadcast and salted joins for handling skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillroll.operators.sketches import approx_frequent_values
from tillroll.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.tillroll.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
_SALTS_PER_PARTITION = 4
_MIN_HOT_KEY_SHARE = 0.001


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on columns of the same name. The key columns come from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has few rows per key. The join is null-safe.

    Uses a broadcast join if the table passes ``fits_broadcast``, and ``salted_join`` otherwise.
    """
    if fits_broadcast(table, n_bytes):
        return join_on_key(df, broadcast(table), key, how)
    return salted_join(df, table, key, how)


def lookup_by_id(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like ``lookup``, but on a single column, and null keys never match.

    With an integer key, the broadcast then uses only the memory its rows need. In a null-safe join, even a tiny table
    takes a whole memory page, of up to 64 MB, on every executor, and holds it long after the join.
    """
    if fits_broadcast(table):
        alias = f"_right_{key}"
        return df.join(
            broadcast(table.withColumnRenamed(key, alias)), col(key) == col(alias), how
        ).drop(alias)
    return salted_join(df, table.filter(col(key).isNotNull()), [key], how)


def salted_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join with the hot keys of ``df`` salted across many partitions. Detecting them scans ``df``."""
    n_salts = salts_per_key(df, key)
    # Use a deterministic salt, hashed from the row's values, so a retried task sends the row to the same partition.
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), n_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join_on_key(salted, replicated.hint("merge"), (*key, "_salt"), how).drop(
        "_salt"
    )


def fits_broadcast(table: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether the size of ``table`` is within ``spark.tillroll.broadcastBytes``.

    Unless ``n_bytes`` supplies its ``total_bytes``, the table is scanned, so it should be materialized or cached.
    """
    if n_bytes is None:
        n_bytes = table.agg(total_bytes(table)).first()[0]
    return n_bytes <= int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of ``table``."""
    row_bytes = lit(_BYTES_PER_FIELD * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def salts_per_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's key: proportional to its row count if hot, otherwise 1.

    A key is hot if it alone would fill about a quarter of a shuffle partition. A fixed-size sketch detects hot keys
    down to 0.1% of the rows; milder skew is left to Spark's adaptive query execution.
    """
    n_buckets = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*key)
    frequent = approx_frequent_values(
        df.select(key_hash.alias("hash")),
        ["hash"],
        max(1 / n_buckets, _MIN_HOT_KEY_SHARE),
    )
    hot_key_counts = dict(frequent.select("value", "n_rows").collect())
    if not hot_key_counts:
        return lit(1).cast("long")
    n_hot_rows = sum(hot_key_counts.values())
    salt_counts = [
        math.ceil(n_buckets * n_rows / n_hot_rows) for n_rows in hot_key_counts.values()
    ]
    salts_by_hash = map_from_arrays(
        lit(list(hot_key_counts)).cast("array<bigint>"), lit(salt_counts)
    )
    return (
        when(key_hash.isin(list(hot_key_counts)), salts_by_hash[key_hash])
        .otherwise(1)
        .cast("long")
    )
