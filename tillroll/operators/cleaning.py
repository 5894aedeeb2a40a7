"""Clean raw rows into order lines: handle missing values, deduplicate, cast types and derive columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnan,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.functions.text import path_root, normalize_label
from tillroll.functions.times import parse_event_time, utc_date, year_month
from tillroll.schema import (
    CLEAN_COLUMNS,
    DEFAULTS,
    RAW_KEY,
    RAW_TYPES,
    REQUIRED_COLUMNS,
)

# Ties between duplicates with the same price are broken by these columns, in this order, ascending.
TIEBREAK_COLUMNS = ("brand", "category_code", "category_id")


def cast_columns(df: DataFrame, types: Mapping[str, str] = RAW_TYPES) -> DataFrame:
    """Cast columns to their declared types; values that cannot be cast become null."""
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def is_complete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that is true when no required column of ``df`` is null or NaN."""
    types = dict(df.dtypes)
    checks = [col(name).isNotNull() for name in required]
    checks += [~isnan(name) for name in required if types[name] in ("float", "double")]
    return reduce(and_, checks, lit(True))


def drop_missing(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows missing a required value. Unlike ``dropna``, the null checks are pushed down to the Parquet scan."""
    return df.filter(is_complete(df, required))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = DEFAULTS) -> DataFrame:
    """Replace nulls with each column's default. Empty strings are left unchanged."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def keep_positive(df: DataFrame, column: str = "price") -> DataFrame:
    """Keep rows where ``column`` is positive. Spark treats NaN as greater than zero, so drop missing values first."""
    return df.filter(col(column) > 0)


def valid_rows(raw: DataFrame) -> DataFrame:
    """Keep complete rows with a positive price, including duplicates.

    Deduplication keeps the highest price, so these rows have exactly the same keys as the clean lines.
    """
    return raw.transform(cast_columns).transform(drop_missing).transform(keep_positive)


def dedup_sort_key(*tiebreakers: Column | str, price: str = "price") -> Column:
    """Build the sort key whose minimum is the duplicate to keep: price descending, then tiebreakers ascending."""
    return struct((-col(price)).alias("negated_price"), *tiebreakers)


def deduplicate(df: DataFrame, key: Sequence[str] = RAW_KEY) -> DataFrame:
    """Keep one whole row per key, chosen by ``dedup_sort_key``; nulls in the key compare equal.

    Partial aggregation reduces a heavily duplicated key to one row per task before the shuffle.
    The price is aggregated separately, so a query that needs no label columns neither reads nor sorts them.
    """
    cols = [name for name in df.columns if name not in (*key, "price")]
    cols = [name for name in TIEBREAK_COLUMNS if name in cols] + [
        name for name in cols if name not in TIEBREAK_COLUMNS
    ]
    deduped = df.groupBy(*key).agg(
        F.max("price").alias("price"), F.min(dedup_sort_key(*cols)).alias("best")
    )
    return deduped.select(
        *(f"best.{name}" if name in cols else name for name in df.columns)
    )


def add_time_columns(df: DataFrame) -> DataFrame:
    """Parse ``event_time``, keep the original string as ``raw_time``, and add ``date`` and ``year_month``."""
    return (
        df.withColumnRenamed("event_time", "raw_time")
        .withColumn("event_time", parse_event_time(col("raw_time")))
        .withColumn("date", utc_date(col("event_time")))
        .withColumn("year_month", year_month(col("date")))
    )


def add_label_columns(df: DataFrame) -> DataFrame:
    """Normalise ``brand``, keep the original as ``raw_brand``, and add ``category`` and ``category_level1``."""
    labels = {
        "raw_brand": col("brand"),
        "brand": normalize_label(col("brand")),
        "category": normalize_label(col("category_code")),
    }
    return df.withColumns(labels).withColumn(
        "category_level1", path_root(col("category"))
    )


def add_amount_columns(df: DataFrame, quantity: int = 1) -> DataFrame:
    """Add ``quantity``, which exports lack because each line is one unit, and ``total_amount``."""
    return df.withColumns(
        {"quantity": lit(quantity), "total_amount": col("price") * quantity}
    )


def derive_columns(df: DataFrame) -> DataFrame:
    """Add the derived time, label and amount columns to raw rows whose defaults are already filled."""
    return (
        df.transform(add_time_columns)
        .transform(add_label_columns)
        .transform(add_amount_columns)
    )


def clean_lines(
    raw: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Turn raw rows into clean order lines with one scan and one shuffle.

    ``within`` lists columns, such as a delivery date, whose groups are deduplicated separately. ``keep`` lists raw
    columns to retain: ``raw_time``, ``raw_brand`` or ``category_code``. Deduplication compares raw strings, so
    the same timestamp in two formats gives two lines. Lines with an unparseable timestamp are kept.
    """
    return (
        raw.transform(valid_rows)
        .transform(fill_defaults)
        .select(*within, *RAW_KEY, "price", "brand", "category_code")
        .transform(deduplicate, (*within, *RAW_KEY))
        .transform(derive_columns)
        .select(*within, *keep, *CLEAN_COLUMNS)
    )


def dated(lines: DataFrame, column: str = "date") -> DataFrame:
    """Keep lines with a parseable timestamp, i.e. where the ``column`` derived from it is not null.

    Exploding a null drops the row. A plain filter would be pushed below the parsing and parse each timestamp twice.
    """
    return lines.withColumn(column, explode(when(isnotnull(column), array(column))))
