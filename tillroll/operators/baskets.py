"""Market basket analysis: product pairs and frequent itemsets. A basket is the set of distinct products in an order.

Both results are exact for baskets of any size.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillroll.operators.cleaning import drop_missing
from tillroll.operators.joins import lookup, total_bytes
from tillroll.operators.ranking import count_rows, top_per_group
from tillroll.workspace import materialize

MIN_ORDERS = 3
MIN_SHARE = Fraction(1, 2000)

_ITEM_KEY = ("order_id", "product_id")
_PAIR_KEY = ("product_a", "product_b")


def product_pairs(
    lines: DataFrame, min_orders: int = MIN_ORDERS, bulk_size: int = 128
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` baskets, with their lift.

    Enumerating all pairs in a huge basket is quadratic, so candidates come from prefix filtering (Chaudhuri, Ganti
    and Kaushik, 2006). Infrequent products are pruned, and each remaining product defers its ``min_orders - 1``
    largest baskets of over ``bulk_size`` products. A qualifying pair is still generated from the smallest basket
    that contains it, and the deferred baskets are then probed only for the candidate pairs.
    """
    items = _basket_items(lines)
    sizes = materialize(count_rows(items, "order_id"))
    bulk_items = materialize(
        lookup(items, sizes.filter(col("n_rows") > bulk_size), ["order_id"], "inner")
    )
    products = materialize(_get_frequent_products(items, bulk_items, min_orders))
    eligible = lookup(items, products, ["product_id"], "inner").filter(
        ~array_contains("aside", col("order_id"))
    )
    candidates = (
        _generate_cooccurrences(
            materialize(eligible.select(*_ITEM_KEY, size("aside").alias("n_aside"))),
            bulk_size,
        )
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("n_rows"), F.max("n_aside").alias("n_aside"))
        .filter(col("n_rows") + col("n_aside") >= min_orders)
    )
    pairs = _add_deferred_basket_counts(
        materialize(candidates), products, bulk_items
    ).filter(col("n_orders") >= min_orders)
    return pairs.select(
        *_PAIR_KEY,
        "n_orders",
        (col("n_orders") * float(sizes.count()) / col("chance")).alias("lift")
    )


def frequent_sets(
    lines: DataFrame, min_orders: int = MIN_ORDERS, min_share: Fraction = MIN_SHARE
) -> DataFrame:
    """Return every itemset of two or more products found in at least ``min_orders`` and ``min_share`` of the baskets.

    Itemsets grow by one product per pass (pattern growth; Han, Pei and Yin, 2000). A row represents the baskets
    that contain the frequent itemset ``prefix`` and share the same suffix ``rest``. Rows hold only frequent
    products, of which there are at most (mean basket size / ``min_share``) however large a basket is.
    Unlike ``FPGrowth``, no task has to hold all the baskets of a popular product.
    """
    items = _basket_items(lines)
    min_support = max(
        min_orders, math.ceil(items.select("order_id").distinct().count() * min_share)
    )
    frequent_products = materialize(
        count_rows(items, "product_id").filter(col("n_rows") >= min_support)
    )
    baskets = (
        lookup(items, frequent_products, ["product_id"], "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list("product_id")).alias("rest"))
        .select(
            array().cast("array<string>").alias("prefix"),
            "rest",
            lit(1).alias("n_orders"),
        )
    )
    levels = []
    while True:
        baskets = materialize(_extend_prefixes(baskets))
        itemsets = materialize(
            baskets.select("prefix", explode("rest").alias("product_id"), "n_orders")
            .groupBy("prefix", "product_id")
            .agg(F.sum("n_orders").alias("n_orders"))
            .filter(col("n_orders") >= min_support)
        )
        levels.append(itemsets)
        extensions = (
            itemsets.groupBy("prefix")
            .agg(collect_list("product_id").alias("useful"))
            .filter(size("useful") > 1)
        )
        if extensions.isEmpty():
            break
        baskets = lookup(baskets, extensions, ["prefix"], "inner").withColumn(
            "rest", array_intersect("rest", "useful")
        )
    products = array_append("prefix", col("product_id"))
    return reduce(DataFrame.union, levels).select(
        products.alias("products"), size(products).alias("n_products"), "n_orders"
    )


def _basket_items(lines: DataFrame) -> DataFrame:
    return materialize(drop_missing(lines, _ITEM_KEY).select(*_ITEM_KEY).distinct())


def _slice_after(array_col: str, index_col: str) -> Column:
    """Return the array elements after a zero-based index."""
    return F.slice(array_col, col(index_col) + 2, size(array_col))


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each product of ``rest`` except the last, and aggregate identical rows."""
    return (
        baskets.filter(size("rest") > 1)
        .select(
            "*",
            posexplode(F.slice("rest", 1, size("rest") - 1)).alias(
                "index", "product_id"
            ),
        )
        .groupBy(
            array_append("prefix", col("product_id")).alias("prefix"),
            _slice_after("rest", "index").alias("rest"),
        )
        .agg(F.sum("n_orders").alias("n_orders"))
    )


def _get_frequent_products(
    items: DataFrame, bulk_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return products in at least ``min_orders`` baskets, with their basket count and deferred orders (``aside``)."""
    deferred_orders = (
        top_per_group(
            bulk_items, ["product_id"], [desc("n_rows"), "order_id"], min_orders - 1
        )
        .groupBy("product_id")
        .agg(collect_list("order_id").alias("aside"))
    )
    return (
        count_rows(items, "product_id")
        .filter(col("n_rows") >= min_orders)
        .join(deferred_orders, "product_id", "left")
        .select(
            "product_id",
            col("n_rows").alias("n_baskets"),
            coalesce("aside", array()).alias("aside"),
        )
    )


def _generate_cooccurrences(items: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per product pair per basket: the two ids in ascending order and their combined ``n_aside``.

    Baskets that are still large are hashed into tiles, and each pair of tiles is its own group, so that no
    group holds much more than twice ``tile_size`` products.
    """
    large_baskets = materialize(
        count_rows(items, "order_id").filter(col("n_rows") > tile_size)
    )
    n_tiles = coalesce(ceil(col("n_rows") / tile_size), lit(1))
    member = struct("product_id", "n_aside", "tile")
    return (
        lookup(items, large_baskets, ["order_id"])
        .withColumn("tile", pmod(xxhash64("product_id"), n_tiles))
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .groupBy(
            "order_id",
            least("tile", "other").alias("low"),
            greatest("tile", "other").alias("high"),
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .select("low", "high", "members", posexplode("members").alias("index", "first"))
        .select(
            "low",
            "high",
            "first",
            explode(_slice_after("members", "index")).alias("second"),
        )
        .filter((col("low") == col("high")) | (col("first.tile") != col("second.tile")))
        .select(
            "first.product_id",
            "second.product_id",
            col("first.n_aside") + col("second.n_aside"),
        )
        .toDF(*_PAIR_KEY, "n_aside")
    )


def _add_deferred_basket_counts(
    candidates: DataFrame, products: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Complete each pair's count by probing each product's deferred baskets for the other product.

    ``chance`` is their two basket counts multiplied together.
    """

    def build_probes(order_ids: Column, product_col: str) -> Column:
        return transform(
            order_ids,
            lambda x: struct(x.alias("order_id"), col(product_col).alias("product_id")),
        )

    n_bytes = products.agg(total_bytes(products)).first()[0]
    for name, side in zip(_PAIR_KEY, "ab", strict=True):
        details = products.select(
            col("product_id").alias(name), struct("n_baskets", "aside").alias(side)
        )
        candidates = lookup(candidates, details, [name], "inner", n_bytes)
    b_only_orders = array_except("b.aside", "a.aside")
    probes = concat(
        build_probes(col("a.aside"), "product_b"),
        build_probes(b_only_orders, "product_a"),
    )
    matches = lookup(
        candidates.select(*_PAIR_KEY, inline(probes)),
        bulk_items,
        _ITEM_KEY,
        "left_semi",
    )
    lift_denominator = col("a.n_baskets").cast("double") * col("b.n_baskets")
    return (
        candidates.select(*_PAIR_KEY, "n_rows", lift_denominator.alias("chance"))
        .union(matches.select(*_PAIR_KEY, lit(1), lit(None)))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("n_rows").alias("n_orders"), F.max("chance").alias("chance"))
    )
