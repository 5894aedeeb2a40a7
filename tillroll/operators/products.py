"""Product price history and label imputation from clean order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    lag,
    lead,
    struct,
    when,
)

from tillroll.operators.cleaning import dated, drop_missing
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import count_rows
from tillroll.schema import LABEL_COLUMNS, UNKNOWN
from tillroll.workspace import materialize


def price_periods(lines: DataFrame) -> DataFrame:
    """Return each product's price history as validity periods, using the maximum price per sales day.

    ``valid_to`` is the start of the next period. Lines are aggregated by day first, so each window partition
    has at most one row per calendar day, even for the best-selling product.
    """
    daily_window = Window.partitionBy("product_id").orderBy("date")
    period_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        dated(drop_missing(lines, ["product_id"]))
        .groupBy("product_id", "date")
        .agg(F.max("price").alias("price"), count("*").alias("n_rows"))
        .withColumn(
            "changed", ~col("price").eqNullSafe(lag("price").over(daily_window))
        )
        .withColumn(
            "valid_from", F.max(when(col("changed"), col("date"))).over(daily_window)
        )
        .groupBy("product_id", "valid_from")
        .agg(F.max("price").alias("price"), F.sum("n_rows").alias("n_rows"))
        .select(
            "product_id",
            "valid_from",
            lead("valid_from").over(period_window).alias("valid_to"),
            "price",
            "n_rows",
        )
    )


def get_most_frequent_labels(
    lines: DataFrame, label_columns: tuple[str, ...] = LABEL_COLUMNS
) -> DataFrame:
    """Return the mode of each label column per product as ``usual_<label>``, breaking ties by smallest value.

    Unknown and empty labels are ignored. Products with no other labels are omitted.
    """
    known_labels = (
        drop_missing(lines, ["product_id"])
        .unpivot("product_id", list(label_columns), "feature", "label")
        .filter(~col("label").isin(UNKNOWN, ""))
    )
    sort_key = struct(-col("n_rows"), "label")
    modes = [
        F.min(when(col("feature") == name, sort_key))["label"].alias(f"usual_{name}")
        for name in label_columns
    ]
    return (
        count_rows(known_labels, "product_id", "feature", "label")
        .groupBy("product_id")
        .agg(*modes)
    )


def impute_unknown_labels(lines: DataFrame) -> DataFrame:
    """Return only the lines with an unknown brand or category, imputed with the product's mode where available."""
    lines = materialize(lines)
    unknown_lines = lines.filter(array_contains(array(*LABEL_COLUMNS), UNKNOWN))
    imputed = {
        name: coalesce(when(col(name) == UNKNOWN, col(f"usual_{name}")), name)
        for name in LABEL_COLUMNS
    }
    label_modes = materialize(get_most_frequent_labels(lines))
    return (
        lookup(unknown_lines, label_modes, ["product_id"])
        .withColumns(imputed)
        .select(*lines.columns)
    )
