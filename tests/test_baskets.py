import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tillroll.operators.baskets import frequent_sets, product_pairs


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(11)
    products = [f"p{i}" for i in range(28)] + ["ｚ", "😀"]
    random_baskets = [
        rng.sample(products, rng.choice([1, 2, 3, 3, 5, 8, 11])) for _ in range(70)
    ]
    return [sorted(basket) for basket in random_baskets + [products[-6:]] * 4]


def make_order_lines(spark, baskets):
    items = [
        (f"o{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    order_ids, product_ids = zip(
        *items,
        *items[::3],
        (None, "p1"),
        (None, "p2"),
        ("no-product", None),
        strict=True,
    )
    return shop.columns(spark, order_id=order_ids, product_id=product_ids)


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("min_orders, bulk_size", [(3, 128), (3, 2), (5, 4), (1, 3)])
def test_product_pairs_match_brute_force_for_any_bulk_size(
    spark, baskets, min_orders, bulk_size
):
    item_counts = count_itemsets(baskets, 1)
    expected = [
        (a, b, n, n * len(baskets) / (item_counts[a,] * item_counts[b,]))
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= min_orders
    ]
    assert_same_rows(
        collect_rows(
            product_pairs(make_order_lines(spark, baskets), min_orders, bulk_size)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "min_share, needed", [(Fraction(1, 2000), 3), (Fraction(5, 74), 5)]
)
def test_frequent_sets_match_brute_force(spark, baskets, min_share, needed):
    expected = [
        (list(s), size, n)
        for size in range(2, 12)
        for s, n in count_itemsets(baskets, size).items()
        if n >= needed
    ]
    assert_same_rows(
        collect_rows(
            frequent_sets(make_order_lines(spark, baskets), min_share=min_share)
        ),
        expected,
    )


def test_bulk_orders_are_counted_without_pair_explosion(spark):
    # Every product is in three baskets, so expanding the two bulk orders would produce ten billion pairs.
    product_id = col("id").cast("string")
    order_id = explode(array(lit("huge-1"), lit("huge-2"), product_id))
    lines_df = spark.range(100_000).select(
        order_id.alias("order_id"), product_id.alias("product_id")
    )
    lines_df = lines_df.union(shop.columns(spark, order_id=["7"], product_id=["8"]))
    assert_same_rows(
        collect_rows(product_pairs(lines_df)), [("7", "8", 3, 3 * 100_002 / 12)]
    )
    assert collect_rows(frequent_sets(lines_df)) == []
