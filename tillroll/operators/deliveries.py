"""Deliveries: incremental loads of new, late-arriving and corrected lines, identified by ``delivery_date``.

Any number of deliveries is processed in one pass, with the same result as applying them sequentially in date order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    collect_set,
    count,
    desc,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from tillroll.operators.cleaning import clean_lines, dated
from tillroll.operators.ranking import top_per_group
from tillroll.schema import LINE_KEY


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Clean each delivery independently, keeping ``delivery_date`` and ``raw_time``."""
    return clean_lines(raw, within=["delivery_date"], keep=["raw_time"])


def get_earliest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the earliest version of each line by ``delivery_date``."""
    return top_per_group(deliveries, LINE_KEY, [asc("delivery_date")], 1).drop(
        "position"
    )


def get_latest_versions(
    deliveries: DataFrame, arrange_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each line by ``delivery_date``.

    ``arrange_by`` lists columns determined by the line key, such as its month. The deduplication shuffle then also
    range-partitions the lines evenly in that order, so they can be written without another shuffle.
    """
    key = (*arrange_by, *LINE_KEY)
    if arrange_by:
        deliveries = deliveries.repartitionByRange(*key)
    return top_per_group(deliveries, key, [desc("delivery_date")], 1).drop("position")


def compute_restatements(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute how each delivery changes the revenue of each month in which it has lines.

    ``existing`` holds those months as they were before the first delivery. Each version of a line is valid from its
    own delivery until the next one containing that line. Amounts are sums over the valid versions, never
    deltas, so a huge or infinite price has no effect once it is corrected. A version that is no newer than
    the existing one is a redelivery and is ignored.
    """
    columns = (*LINE_KEY, "year_month", "total_amount")
    null_date = lit(None).cast("date")
    versions = existing.select(
        *columns, null_date.alias("since"), col("delivery_date").alias("stored_since")
    ).union(deliveries.select(*columns, "delivery_date", null_date))
    line_window = Window.partitionBy(*LINE_KEY).orderBy(asc_nulls_first("since"))
    intervals = (
        dated(versions, "year_month")
        .withColumn(
            "is_resent", col("since") <= F.max("stored_since").over(line_window)
        )
        .filter(~col("is_resent").eqNullSafe(True))
        .withColumns(
            {
                "until": lead("since").over(line_window),
                "is_new": row_number().over(line_window) == 1,
            }
        )
        .groupBy("year_month", "since", "until", "is_new")
        .agg(count("*").alias("n_rows"), F.sum("total_amount").alias("amount"))
    )
    as_of = col("delivery_date")
    valid_from = col("since")
    valid_to = col("until")

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    valid_before = (valid_from.isNull() | (valid_from < as_of)) & (
        valid_to.isNull() | (valid_to >= as_of)
    )
    valid_after = (valid_from.isNull() | (valid_from <= as_of)) & (
        valid_to.isNull() | (valid_to > as_of)
    )
    return (
        intervals.withColumn(
            "deliveries", collect_set("since").over(Window.partitionBy("year_month"))
        )
        .withColumn("delivery_date", explode("deliveries"))
        .groupBy("delivery_date", "year_month")
        .agg(
            sum_where("n_rows", (valid_from == as_of) & col("is_new")).alias(
                "n_inserted"
            ),
            sum_where("n_rows", (valid_from == as_of) & ~col("is_new")).alias(
                "n_replaced"
            ),
            sum_where("amount", valid_before).alias("amount_before"),
            sum_where("amount", valid_after).alias("amount_after"),
        )
    )
