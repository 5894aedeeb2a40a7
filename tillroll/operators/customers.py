"""Customer analytics: recency, frequency and monetary value (RFM), scores, segments and cohorts.

Lines are always pre-aggregated before any per-buyer step to limit skew: a shared account that holds a large
part of the table is distributed by order, or reduced to one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_position,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from tillroll.functions.times import month_index, year_month
from tillroll.operators.cleaning import dated
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import count_rows, add_running_totals
from tillroll.workspace import materialize

SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def _round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def buyer_totals(lines: DataFrame, per_order: bool = False) -> DataFrame:
    """Aggregate dated lines into each buyer's first and last date, distinct order count and unrounded ``amount``.

    With ``per_order``, return one row per buyer and ``order_id``, including null; ``merge_totals`` combines them.
    """
    key = ["user_id", "order_id"] if per_order else ["user_id"]
    n_orders = (
        isnotnull("order_id").cast("long") if per_order else count_distinct("order_id")
    )
    return (
        dated(lines)
        .groupBy(*key)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            n_orders.alias("frequency"),
            F.sum("total_amount").alias("amount"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine ``buyer_totals`` of disjoint orders and amounts into one row per buyer."""
    return totals.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("amount").alias("amount"),
    )


def rfm_from_totals(totals: DataFrame) -> DataFrame:
    """Compute RFM metrics from materialized ``buyer_totals``, as of the day after the latest purchase overall."""
    as_of = totals.agg(date_add(F.max("last_date"), 1)).scalar()
    return totals.select(
        "user_id",
        "first_date",
        "last_date",
        datediff(as_of, "last_date").alias("recency_days"),
        "frequency",
        _round_to_cents("amount").alias("monetary"),
    )


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute each buyer's days since last purchase, order count and total spend rounded to cents."""
    return rfm_from_totals(materialize(buyer_totals(lines)))


def rfm_scores(metrics: DataFrame, n_grades: int = 5) -> DataFrame:
    """Add three RFM scores from 1 to ``n_grades``, based on the exact share of buyers who rank strictly lower.

    Equal values get equal scores. Only the score thresholds are collected to the driver, at most
    ``n_grades`` per metric, so buyers are scored by comparisons, without a join.
    """
    ranking_exprs = _rfm_ranking_exprs()
    scores = dict.fromkeys(SCORE_COLUMNS, lit(1))
    for name, grade, threshold in sorted(
        _compute_score_thresholds(metrics, n_grades).collect()
    ):
        scores[name] = when(ranking_exprs[name] >= threshold, grade).otherwise(
            scores[name]
        )
    return metrics.withColumns(scores)


def segment_migration(snapshots: DataFrame, n_grades: int = 5) -> DataFrame:
    """Count buyers per segment transition between consecutive ``rfm_monthly_snapshots``.

    A segment concatenates the three scores, computed among that month's buyers. A buyer's first transition is from
    ``new``. The snapshots are read twice.
    """
    ranking_exprs = _rfm_ranking_exprs()
    aggs = [
        collect_list(when(col("score") == name, struct("least", "grade"))).alias(name)
        for name in SCORE_COLUMNS
    ]
    thresholds = materialize(
        _compute_score_thresholds(snapshots, n_grades, "year_month")
        .groupBy("year_month")
        .agg(*aggs)
    )

    def grade_expr(name: str) -> Column:
        return array_max(
            F.filter(name, lambda x: x["least"] <= ranking_exprs[name])["grade"]
        ).cast("string")

    previous_segment = lag("to_segment", default="new").over(
        Window.partitionBy("user_id").orderBy("year_month")
    )
    return (
        lookup(snapshots, thresholds, ["year_month"], "inner")
        .select(
            "user_id",
            "year_month",
            concat(*map(grade_expr, SCORE_COLUMNS)).alias("to_segment"),
        )
        .withColumn("from_segment", previous_segment)
        .groupBy("year_month", "from_segment", "to_segment")
        .agg(count("*").alias("n_users"))
        .withColumn(
            "share",
            col("n_users")
            / F.sum("n_users").over(Window.partitionBy("year_month", "from_segment")),
        )
    )


def _rfm_ranking_exprs() -> dict[str, Column]:
    return dict(
        zip(
            SCORE_COLUMNS,
            (-col("recency_days"), col("frequency"), col("monetary")),
            strict=True,
        )
    )


def _compute_score_thresholds(
    metrics: DataFrame, n_grades: int, *group: str
) -> DataFrame:
    """Return the minimum ranking value (``least``) for each ``grade`` of each ``score``, within each group."""
    values = metrics.withColumns(_rfm_ranking_exprs()).unpivot(
        list(group), list(SCORE_COLUMNS), "score", "merit"
    )
    grade = call_function("div", col("before") * n_grades, col("total")) + 1
    return (
        add_running_totals(
            count_rows(values, *group, "score", "merit"),
            ["merit"],
            col("n_rows"),
            [*group, "score"],
        )
        .groupBy(*group, "score", grade.alias("grade"))
        .agg(F.min("merit").alias("least"))
    )


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Summarise buyer count, mean recency and frequency, and revenue for each combination of RFM scores."""
    total_revenue = scored.agg(F.sum("monetary")).scalar()
    return (
        scored.groupBy(*SCORE_COLUMNS)
        .agg(
            count("*").alias("n_users"),
            avg("recency_days").alias("mean_recency_days"),
            avg("frequency").alias("mean_frequency"),
            F.sum("monetary").alias("monetary"),
        )
        .withColumn("revenue_share", try_divide("monetary", total_revenue))
    )


def rfm_monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Compute each buyer's RFM metrics at the end of every month with sales, starting from their first month."""
    first_month = F.min("month").over(Window.partitionBy("user_id", "order_id"))
    monthly_activity = materialize(
        dated(lines)
        .groupBy("user_id", "order_id", trunc("date", "month").alias("month"))
        .agg(F.max("date").alias("last_date"), F.sum("total_amount").alias("amount"))
        .withColumn(
            "is_new", col("order_id").isNotNull() & (col("month") == first_month)
        )
        .groupBy("user_id", "month")
        .agg(
            F.max("last_date").alias("last_date"),
            count_if("is_new").alias("n_new"),
            F.sum("amount").alias("amount"),
        )
    )
    calendar = monthly_activity.agg(sort_array(collect_set("month"))).scalar()
    user_window = Window.partitionBy("user_id").orderBy("month")
    cumulative = monthly_activity.withColumns(
        {
            "frequency": F.sum("n_new").over(user_window),
            "monetary": _round_to_cents(F.sum("amount").over(user_window)),
            "next_month": lead("month").over(user_window),
        }
    )
    # Forward-fill the cumulative totals until the buyer's next month with purchases.
    start = array_position(calendar, col("month"))
    stop = coalesce(array_position(calendar, col("next_month")), size(calendar) + 1)
    return (
        cumulative.withColumn(
            "months", F.slice(calendar, start.cast("int"), (stop - start).cast("int"))
        )
        .withColumn("snapshot", explode("months"))
        .select(
            "user_id",
            year_month(col("snapshot")).alias("year_month"),
            datediff(add_months("snapshot", 1), "last_date").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and spend for each cohort, defined by first purchase month."""
    cohort_size = first("n_users").over(Window.partitionBy("cohort").orderBy("month"))
    return (
        dated(lines)
        .groupBy("user_id", trunc("date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("total_amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_users"), F.sum("total_amount").alias("total_amount"))
        .select(
            year_month(col("cohort")).alias("cohort_month"),
            (month_index(col("month")) - month_index(col("cohort"))).alias(
                "months_since"
            ),
            "n_users",
            (col("n_users") / cohort_size).alias("retention"),
            "total_amount",
        )
    )
