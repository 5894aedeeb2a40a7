"""Data-quality reports on raw rows: what cleaning removes, and why."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillroll.functions.numbers import percent
from tillroll.functions.text import normalize_label
from tillroll.operators.cleaning import (
    TIEBREAK_COLUMNS,
    dedup_sort_key,
    derive_columns,
    drop_missing,
    fill_defaults,
    is_complete,
    keep_positive,
)
from tillroll.operators.joins import salts_per_key
from tillroll.operators.ranking import count_rows, mode_per_group
from tillroll.operators.reshape import inline_rows
from tillroll.schema import (
    CLEAN_COLUMNS,
    DEFAULTS,
    LABEL_COLUMNS,
    RAW_COLUMNS,
    RAW_KEY,
    REQUIRED_COLUMNS,
    UNKNOWN,
)
from tillroll.workspace import materialize

STAGES = ("raw", "after_missing", "after_dedup", "clean")
NULL_COUNT_COLUMNS = {
    name: f"n_null_{name}" for name in RAW_COLUMNS if name not in RAW_KEY
}


def row_count(df: DataFrame, label: str) -> DataFrame:
    """Return a single row with ``label`` and the row count."""
    return df.agg(lit(label).alias("label"), F.count("*").alias("n_rows"))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls per column in one scan, highest null rate first. NaN and empty strings do not count as null."""
    return _null_report(
        df, F.count("*"), {name: count_if(isnull(name)) for name in df.columns}
    )


def _null_report(
    df: DataFrame, n_rows: Column, null_counts: dict[str, Column]
) -> DataFrame:
    counts = df.agg(n_rows.alias("n_rows"), array(*null_counts.values()).alias("nulls"))
    report_rows = [
        (name, coalesce(col("nulls")[index], lit(0)))
        for index, name in enumerate(null_counts)
    ]
    return (
        counts.select("n_rows", inline_rows(("column_name", "null_count"), report_rows))
        .select(
            "column_name",
            "null_count",
            percent(col("null_count"), col("n_rows"), 2).alias("null_pct"),
        )
        .orderBy(desc("null_pct"), "column_name")
    )


def missing_report(
    raw_df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count the rows that the missing-value rule removes and those that remain."""
    complete = is_complete(raw_df, required)
    return raw_df.agg(
        count_if(~complete).alias("removed"), count_if(complete).alias("remaining")
    )


def dedup_report(df: DataFrame, key: Sequence[str] = RAW_KEY) -> DataFrame:
    """Report row counts before and after deduplicating by ``key``, and the percentage removed."""
    return _dedup_report(count_rows(df, *key), "n_rows")


def _dedup_report(key_counts: DataFrame, count_column: str) -> DataFrame:
    removed = col("n_before") - col("n_after")
    counts = key_counts.agg(
        coalesce(F.sum(count_column), lit(0)).alias("n_before"),
        F.count("*").alias("n_after"),
    )
    return counts.withColumns(
        {"removed": removed, "removed_pct": percent(removed, col("n_before"), 2)}
    )


def summarize_by_key(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw key with its total, complete and null counts and its deduplicated values.

    The quality reports and clean lines can be derived from this summary, so a job that needs several of them
    scans and shuffles its input only once. ``price`` is null for keys with no complete row.
    """
    complete = is_complete(raw_df)
    labels = [
        coalesce(name, lit(DEFAULTS[name])).alias(name)
        for name in ("brand", "category_code")
    ]
    return (
        raw_df.groupBy(*RAW_KEY)
        .agg(
            F.count("*").alias("n_copies"),
            count_if(complete).alias("n_complete"),
            F.max(when(complete, col("price"))).alias("price"),
            F.min(when(complete, dedup_sort_key(*labels))).alias("best"),
            *(
                count_if(isnull(name)).alias(count_column)
                for name, count_column in NULL_COUNT_COLUMNS.items()
            ),
        )
        .select(
            *RAW_KEY,
            "n_copies",
            "n_complete",
            "price",
            "best.brand",
            "best.category_code",
            *NULL_COUNT_COLUMNS.values(),
        )
    )


def null_profile_from_summary(summary: DataFrame) -> DataFrame:
    """Return the ``null_profile`` of the raw rows from the output of ``summarize_by_key``."""
    null_counts = {
        name: F.sum(NULL_COUNT_COLUMNS.get(name, when(isnull(name), col("n_copies"))))
        for name in RAW_COLUMNS
    }
    return _null_report(summary, F.sum("n_copies"), null_counts)


def dedup_report_from_summary(summary: DataFrame) -> DataFrame:
    """Return the ``dedup_report`` of the complete raw rows from the output of ``summarize_by_key``."""
    return _dedup_report(summary.filter(col("n_complete") > 0), "n_complete")


def clean_lines_from_summary(summary: DataFrame) -> DataFrame:
    """Derive the clean order lines from the output of ``summarize_by_key``."""
    return derive_columns(keep_positive(summary)).select(*CLEAN_COLUMNS)


def _stage_counts() -> list[Column]:
    counts = (
        F.sum("n_copies"),
        F.sum("n_complete"),
        count_if(col("n_complete") > 0),
        count_if(col("price") > 0),
    )
    return [
        coalesce(count, lit(0)).alias(f"n_{stage}")
        for stage, count in zip(STAGES, counts, strict=True)
    ]


def stage_funnel(summary: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning stage, using the output of ``summarize_by_key``."""
    stages = [
        (step, stage, col(f"n_{stage}")) for step, stage in enumerate(STAGES, start=1)
    ]
    return summary.agg(*_stage_counts()).select(
        inline_rows(("step", "stage", "n_rows"), stages)
    )


def monthly_quality(summary: DataFrame) -> DataFrame:
    """Return monthly stage counts and unknown-label counts from the output of ``summarize_by_key``."""
    unknown_counts = [
        count_if((col("price") > 0) & (col(label) == UNKNOWN)).alias(
            f"n_unknown_{label}"
        )
        for label in LABEL_COLUMNS
    ]
    return (
        derive_columns(summary)
        .groupBy("year_month")
        .agg(*_stage_counts(), *unknown_counts)
    )


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return the keys whose complete duplicate rows differ in price, brand or category."""
    versions = count_rows(fill_defaults(drop_missing(raw_df)), *RAW_COLUMNS)
    return (
        versions.groupBy(*RAW_KEY)
        .agg(
            F.sum("n_rows").alias("n_copies"),
            F.count("*").alias("n_versions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(col("n_versions") > 1)
    )


def find_label_variants(raw_df: DataFrame) -> DataFrame:
    """Return the normalised brands and categories that have more than one raw spelling."""
    raw_labels = [("brand", col("brand")), ("category", col("category_code"))]
    spellings = drop_missing(
        raw_df.select(inline_rows(("feature", "top_spelling"), raw_labels)),
        ["top_spelling"],
    )
    counts = count_rows(spellings, "feature", "top_spelling")
    return (
        mode_per_group(
            counts.withColumn("label", normalize_label(col("top_spelling"))),
            ("feature", "label"),
            "top_spelling",
            F.count("*").alias("n_spellings"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter(col("n_spellings") > 1)
        .select("feature", "label", "n_spellings", "n_rows", "top_spelling")
    )


def get_rejected_rows(raw_df: DataFrame, row_id: Column | None = None) -> DataFrame:
    """Return every raw row that cleaning removes, unchanged, with the first ``reason`` that applies.

    Duplicates are ranked with a window function. Skewed keys are salted across all tasks instead, and a separate
    aggregation selects the row to retain. To distinguish identical rows, ``row_id`` must be an expression that is
    unique per row and stable across scans. If it is omitted, IDs are generated and the rows are materialized first.
    """
    if row_id is None:
        rows = materialize(
            raw_df.select(*RAW_COLUMNS, monotonically_increasing_id().alias("row_id"))
        )
    else:
        rows = raw_df.select(*RAW_COLUMNS, row_id.alias("row_id"))
    complete = is_complete(rows)
    n_salts = salts_per_key(rows, RAW_KEY)
    sort_key = dedup_sort_key(
        *(coalesce(name, lit(DEFAULTS[name])) for name in TIEBREAK_COLUMNS), "row_id"
    )
    retained_skewed_ids = (
        rows.filter(complete & (n_salts > 1))
        .groupBy(*RAW_KEY)
        .agg(F.min(sort_key)["row_id"].alias("survivor"))
        .agg(collect_list("survivor"))
    )
    salted_df = rows.withColumn("salt", pmod(xxhash64("row_id"), n_salts)).repartition(
        *RAW_KEY, "salt"
    )
    dedup_window = Window.partitionBy(*RAW_KEY, "salt", complete).orderBy(sort_key)
    is_retained = when(
        n_salts > 1, array_contains(retained_skewed_ids.scalar(), col("row_id"))
    ).otherwise(col("position") == 1)
    reason = (
        when(~is_complete(rows, ["price"]), "missing_price")
        .when(col("user_id").isNull(), "missing_user")
        .when(~is_retained, "duplicate")
        .when(col("price") <= 0, "price_not_positive")
    )
    flagged_df = salted_df.withColumn(
        "position", row_number().over(dedup_window)
    ).select(*RAW_COLUMNS, reason.alias("reason"))
    return drop_missing(flagged_df, ["reason"])
