"""Small DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

_SAMPLING_BUCKETS = 2**53


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite component. Never returns null."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the greatest row per ``id`` in struct order, where nulls sort lowest. Rows with a null id are dropped."""
    payload = struct(*(name for name in df.columns if name != "id"))
    return (
        df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(payload).alias("row"))
        .select("id", "row.*")
    )


def is_sampled(key: Column | str, sample_size: int, n_rows: int) -> Column:
    """Sample about ``sample_size`` of ``n_rows`` rows by hashing ``key``, so task retries select the same rows."""
    return pmod(xxhash64(key), lit(_SAMPLING_BUCKETS)) < _SAMPLING_BUCKETS * min(
        sample_size, n_rows
    ) // max(n_rows, 1)


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate a row for each bucket id from 0 to ``n_buckets - 1``."""
    return explode(sequence(lit(0).cast("long"), lit(n_buckets) - 1))


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Assign a row to one of ``n_buckets`` buckets by hashing ``keys``."""
    return pmod(xxhash64(*keys), lit(n_buckets))
