"""Product recommendations: best sellers, weighted by each buyer's department preferences.

A department is a first-level category. A product's score for a buyer is

    its buyers * (the buyer's products in its department / the department's purchases + prior / all purchases)

which models the next purchase as choosing a department, from the buyer's history smoothed with a global prior,
and then a product by popularity. Within a department the score depends only on popularity, so the top ``k``
new products are among the first ``k`` unpurchased ones on a department's best-seller list or on the global
list. Scanning the lists to that depth gives the exact top ``k`` at a cost proportional to the purchase count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.models.holdout import HOLDOUT_DAYS, holdout_cutoff
from tillroll.operators.cleaning import dated, drop_missing
from tillroll.operators.joins import lookup, salts_per_key
from tillroll.operators.products import get_most_frequent_labels
from tillroll.operators.ranking import count_rows, add_running_totals, top_per_group
from tillroll.session import shuffle_partitions
from tillroll.workspace import materialize, store

# Weight of the global prior, as an equivalent number of a buyer's own purchases.
_PRIOR_PURCHASES = 4.0
# Add this share of all purchases to each department's size, so a tiny (e.g. misspelt) one is not overweighted.
_DEPARTMENT_PADDING = 0.01
# Best-seller lists are stored in pages, so that a buyer joins a page or two rather than every rank.
_PAGE_SIZE = 16
_PAGES_PER_RUN = 1024
# Candidates compress so well that a task which Spark sizes by shuffled bytes would hold gigabytes of them.
_CANDIDATES_PER_TASK = 750_000


def recommend(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unpurchased products per buyer in materialized ``lines``. ``position`` starts at 1."""
    purchases = materialize(
        drop_missing(lines, ["product_id"]).select("user_id", "product_id").distinct()
    )
    departments = get_most_frequent_labels(lines, ("category_level1",)).toDF(
        "product_id", "department"
    )
    catalogue = materialize(
        count_rows(purchases, "product_id")
        .toDF("product_id", "n_buyers")
        .join(departments, "product_id", "left")
    )
    preferences = store(_compute_user_preferences(purchases, catalogue), "tastes")
    n_tasks = _estimate_candidate_tasks(preferences, purchases, catalogue, k)
    scored = _score_candidates(
        preferences, _paginate_best_sellers(catalogue), k, n_tasks
    )
    # A typical buyer's candidates go to one task, which emits only the top k. Hot keys (shared accounts) are salted.
    salt = pmod(xxhash64("product_id"), salts_per_key(purchases, ["user_id"]))
    candidates = (
        scored.unionByName(purchases, allowMissingColumns=True)
        .withColumn("part", salt)
        .repartition(n_tasks, "user_id", "part")
        .groupBy("user_id", "part", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_bought"))
        .filter(~col("is_bought"))
    )
    top_k = top_per_group(candidates, ["user_id"], [desc("score"), "product_id"], k)
    return top_k.select("user_id", "position", "product_id")


def backtest_recommendations(
    lines: DataFrame, k: int = 10, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Generate recommendations from the clean lines, holding out the last ``holdout_days`` for evaluation."""
    sales = dated(drop_missing(lines, ["product_id"]))
    sales = materialize(
        sales.select("user_id", "product_id", "date", "category_level1")
    )
    return recommend(
        sales.filter(col("date") <= holdout_cutoff(sales, holdout_days)), k
    )


def _explode_product_lists(products: DataFrame) -> DataFrame:
    """Explode each row into one per best-seller list: the global list (null department) and its department's."""
    list_keys = array_distinct(array(lit(None), "department"))
    return products.withColumn("department", explode(list_keys))


def _paginate_best_sellers(catalogue: DataFrame) -> DataFrame:
    ranked = add_running_totals(
        _explode_product_lists(catalogue),
        [desc("n_buyers"), "product_id"],
        lit(1),
        ["department"],
    )
    entry = struct(col("before").alias("rank"), "product_id", "n_buyers")
    page = floor(col("before") / _PAGE_SIZE).alias("page")
    return materialize(
        ranked.groupBy("department", page).agg(collect_list(entry).alias("entries"))
    )


def _compute_user_preferences(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return, per buyer and list, the number of products bought and the ``weight`` applied to product popularity."""
    n_purchases = max(purchases.count(), 1)
    sizes = (
        catalogue.filter(isnotnull("department"))
        .groupBy("department")
        .agg(F.sum("n_buyers").alias("size"))
    )
    user_counts = count_rows(
        _explode_product_lists(lookup(purchases, catalogue, ["product_id"])),
        "user_id",
        "department",
    )
    affinity = coalesce(
        col("n_rows") / (col("size") + _DEPARTMENT_PADDING * n_purchases), lit(0.0)
    )
    weighted = lookup(user_counts, sizes, ["department"]).withColumn(
        "weight", affinity + _PRIOR_PURCHASES / n_purchases
    )
    return weighted.select(
        "user_id", "department", col("n_rows").alias("n_bought"), "weight"
    )


def _estimate_candidate_tasks(
    preferences: DataFrame, purchases: DataFrame, catalogue: DataFrame, k: int
) -> int:
    """Estimate the number of tasks needed to bound the candidate and purchase rows per task."""
    n_candidates = (
        preferences.agg(
            F.sum(least(col("n_bought") + k, lit(catalogue.count())))
        ).first()[0]
        or 0
    )
    min_tasks = math.ceil((n_candidates + purchases.count()) / _CANDIDATES_PER_TASK)
    return max(min_tasks, shuffle_partitions(preferences.sparkSession))


def _score_candidates(
    preferences: DataFrame, pages: DataFrame, k: int, n_tasks: int
) -> DataFrame:
    """Score the top ``n_bought + k`` products of each list, so ``k`` remain after excluding the buyer's purchases."""
    depth = col("n_bought") + k
    last_page = ceil(depth / _PAGE_SIZE) - 1
    # A shared account may need most of a list, so generate its page numbers in batches across many tasks.
    page_batch = sequence(
        "first_page", least(col("first_page") + _PAGES_PER_RUN - 1, last_page)
    )
    required_pages = (
        preferences.withColumn(
            "first_page", explode(sequence(lit(0), last_page, lit(_PAGES_PER_RUN)))
        )
        .repartition(n_tasks, "user_id", "first_page")
        .withColumn("page", explode(page_batch))
    )
    return (
        lookup(required_pages, pages, ["department", "page"], "inner")
        .select("user_id", "n_bought", "weight", inline("entries"))
        .filter(col("rank") < depth)
        .select(
            "user_id", "product_id", (col("n_buyers") * col("weight")).alias("score")
        )
    )
