import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests import shop
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tillroll.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup,
    lookup_by_id,
    total_bytes,
)
from tillroll.operators.ranking import add_running_totals, top_values
from tillroll.session import setting


def test_running_totals_handle_multiple_partitions_and_null_groups(strained):
    rng = random.Random(3)
    groups = rng.choices(["big", "small", None, "tiny"], [60, 10, 30, 1], k=300)
    weights = [rng.randint(1, 9) for _ in groups]
    df = shop.columns(strained, group=groups, step=list(range(300)), weight=weights)
    group_totals, prefix_sums = Counter(), []
    for group, weight in zip(groups, weights, strict=True):
        prefix_sums.append(group_totals[group])
        group_totals[group] += weight
    totals_df = add_running_totals(df, ["step"], col("weight"), ["group"]).select(
        "step", "before", "total"
    )
    assert_same_rows(
        collect_rows(totals_df),
        [
            (step, prefix_sums[step], group_totals[group])
            for step, group in enumerate(groups)
        ],
    )


def test_top_values_break_ties_by_code_point(spark):
    df = shop.columns(spark, brand=["😀", "ｚ", "b", "b", "a", "B"])
    assert collect_rows(top_values(df, "brand", 4)) == [
        ("b", 2),
        ("B", 1),
        ("a", 1),
        ("ｚ", 1),
    ]


def skewed_lookup(session, hot_key, how):
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(
        col("id").cast("string")
    )
    lookup_df = shop.columns(session, key=[hot_key, "1", "unused"], value=[10, 20, 30])
    return lookup(
        session.range(3000).withColumn("key", join_key), lookup_df, ["key"], how
    )


@pytest.mark.parametrize("how, unmatched", [("left", {None: 1499}), ("inner", {})])
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_broadcast_and_salted_lookups_agree(spark, strained, hot_key, how, unmatched):
    for session, join_strategy in (
        (spark, "BroadcastHashJoin"),
        (strained, "SortMergeJoin"),
    ):
        joined_df = skewed_lookup(session, hot_key, how)
        assert join_strategy in get_physical_plan(joined_df)
        assert Counter(value for _, _, value in collect_rows(joined_df)) == {
            10: 1500,
            20: 1,
            **unmatched,
        }


@pytest.mark.parametrize(
    "how, unmatched", [("left", [(4, 5, None), (5, None, None)]), ("inner", [])]
)
def test_lookup_by_id_matches_all_ids_except_null(spark, strained, how, unmatched):
    min_long, max_long = -(2**63), 2**63 - 1
    for session, join_strategy in (
        (spark, "BroadcastHashJoin"),
        (strained, "SortMergeJoin"),
    ):
        df = session.createDataFrame(
            enumerate([min_long, 0, 0, max_long, 5, None]), "position long, id long"
        )
        lookup_df = session.createDataFrame(
            [(min_long, 1), (0, 2), (max_long, 3), (None, 4)], "id long, value long"
        )
        joined_df = lookup_by_id(df, lookup_df, "id", how)
        assert join_strategy in get_physical_plan(joined_df)
        assert sorted(collect_rows(joined_df)) == [
            (0, min_long, 1),
            (1, 0, 2),
            (2, 0, 2),
            (3, max_long, 3),
            *unmatched,
        ]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = collect_rows(
        skewed_lookup(session, hot_key, "left").select("value", spark_partition_id())
    )
    assert (
        max(
            Counter(
                partition_id for value, partition_id in rows if value == 10
            ).values()
        )
        < 1500 / 2
    )


def test_broadcast_size_estimate_includes_string_lengths(spark):
    with setting(spark, BROADCAST_LIMIT_SETTING, 1000):
        small_df, large_df = (
            shop.columns(spark, id=[1], label=["x" * length]) for length in (900, 1100)
        )
        assert "Broadcast" in get_physical_plan(
            lookup(spark.range(9), small_df, ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup(spark.range(9), large_df, ["id"])
        )


def test_broadcast_size_estimate_includes_binary_values(spark):
    df = spark.range(3).select(lit(bytes(1000)).alias("payload"))
    assert df.agg(total_bytes(df)).first()[0] >= 3000
