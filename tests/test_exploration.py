import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests import shop
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tillroll.operators import exploration, quantiles, sketches
from tillroll.plans import exploration as plans
from tillroll.plans.cleaning_sql import CLEAN_ORDER_LINES
from tillroll.schema import CLEAN_COLUMNS


@pytest.fixture(scope="module")
def history(medium_tables):
    return [
        dict(zip(CLEAN_COLUMNS, row, strict=True))
        for row in fetch_sql_rows(CLEAN_ORDER_LINES, medium_tables)
    ]


@pytest.fixture(scope="module")
def sample(spark, medium_tables):
    return collect_rows(plans.seeded_sample(spark, medium_tables))


@pytest.mark.parametrize("q", [0, 0.37, 0.99, 1])
def test_exact_quantiles_match_numpy(strained, q):
    rng = random.Random(5)
    groups = {
        str(size): [rng.randrange(40) / 7 for _ in range(size)]
        for size in (1, 2, 101, 500)
    }
    names, values = zip(
        *(
            (name, value)
            for name in groups
            for value in [*groups[name], None, math.nan]
        ),
        strict=True,
    )
    result_df = quantiles.exact_quantile(
        shop.columns(strained, name=names, x=values), "x", q, ["name"]
    )
    assert_same_rows(
        collect_rows(result_df),
        [(name, float(np.quantile(groups[name], q))) for name in groups],
    )


def test_exact_quantiles_handle_infinite_values(spark):
    groups = {
        "on_finite": [1.0, 2.0, math.inf],
        "between": [1.0, math.inf],
        "among_infinite": [math.inf] * 2,
    }
    names, values = zip(
        *((name, value) for name in groups for value in groups[name]), strict=True
    )
    medians_df = quantiles.exact_quantile(
        shop.columns(spark, name=names, x=values), "x", 0.5, ["name"]
    )
    assert dict(collect_rows(medians_df)) == {
        "on_finite": 2.0,
        "between": math.inf,
        "among_infinite": math.inf,
    }


def test_rejects_out_of_range_quantile_and_sample_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.exact_quantile(spark.range(3), "id", 99)
    with pytest.raises(ValueError, match="between 0 and 1"):
        exploration.seeded_sample(spark.range(3), ["id"], 5)


def test_clipping_keeps_all_rows_and_preserves_null_and_nan(spark):
    clipped_df = quantiles.clip_at_quantile(
        shop.columns(spark, x=[1.0, 2.0, 9.0, None, math.nan]), "x", 0.5
    )
    assert_same_rows(
        collect_rows(clipped_df),
        [(1.0, 1.0), (2.0, 2.0), (9.0, 2.0), (None, None), (math.nan, math.nan)],
    )


@pytest.mark.parametrize(
    "values", [[4.0] * 3, np.random.default_rng(2).lognormal(3, 1, 400).tolist()]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(np.minimum(values, np.quantile(values, 0.99)), 60)
    expected = list(
        zip(
            range(1, 61),
            edges[:-1].tolist(),
            edges[1:].tolist(),
            counts.tolist(),
            strict=True,
        )
    )
    assert_same_rows(
        collect_rows(quantiles.clipped_histogram(shop.columns(spark, x=values), "x")),
        expected,
    )


def test_histogram_is_empty_when_cap_is_infinite(spark):
    assert quantiles.clipped_histogram(
        shop.columns(spark, x=[1.0, math.inf]), "x"
    ).isEmpty()


def test_describe_numeric_handles_single_and_infinite_values(spark):
    stats_df = exploration.describe_numeric(
        shop.columns(spark, a=[3.0, None], b=[1.0, math.inf]), ["a", "b"]
    )
    expected = [
        ("count", 1.0, 2.0),
        ("mean", 3.0, math.inf),
        ("stddev", None, math.nan),
    ]
    assert_same_rows(
        collect_rows(stats_df), [*expected, ("min", 3.0, 1.0), ("max", 3.0, math.inf)]
    )


def test_shares_are_relative_to_top_k_total(spark):
    shares_df = exploration.top_shares(
        shop.columns(spark, kind=list("aaaabbcd")), "kind", k=2
    )
    assert collect_rows(shares_df) == [("a", 4, 66.7), ("b", 2, 33.3)]


def test_preview_returns_subset_of_input_rows(spark, medium_tables, history):
    preview_df = plans.preview(spark, medium_tables)
    row_counts = Counter(collect_rows(preview_df))
    assert row_counts.total() == 5
    assert row_counts <= Counter(
        tuple(line[name] for name in preview_df.columns) for line in history
    )
    assert collect_rows(
        exploration.preview(spark.range(9, 0, -1), n=2, order_by=["id"])
    ) == [(1,), (2,)]


def test_sample_is_unbiased_five_percent_of_rows(sample, history):
    assert Counter(sample) <= Counter(tuple(line.values()) for line in history)
    for column in ("quantity", "year_month", "brand", "user_id"):
        sample_counts = Counter(row[CLEAN_COLUMNS.index(column)] for row in sample)
        for value, n in Counter(line[column] for line in history).items():
            assert abs(sample_counts[value] - 0.05 * n) <= 5 * math.sqrt(0.05 * n) + 5


def test_sample_depends_on_seed_but_not_on_partitioning(
    spark, strained, medium_tables, sample
):
    assert Counter(
        collect_rows(plans.seeded_sample(strained, medium_tables))
    ) == Counter(sample)
    first, second = (
        collect_rows(exploration.seeded_sample(spark.range(500), ["id"], seed=seed))
        for seed in (1, 2)
    )
    assert first != second


def test_chart_data_matches_seeded_sample(spark, medium_tables, sample):
    sample_pdf = pd.DataFrame(sample, columns=CLEAN_COLUMNS)

    def get_top_values(column):
        return sorted(
            Counter(sample_pdf[column]).items(), key=lambda pair: (-pair[1], pair[0])
        )[:10]

    counts, _ = np.histogram(
        np.minimum(sample_pdf.price, np.quantile(sample_pdf.price, 0.99)), 60
    )
    categories = dict(get_top_values("category_level1"))
    expected = [
        ("price", str(bin_number), float(n))
        for bin_number, n in enumerate(counts, start=1)
    ]
    expected += [("brand", brand, float(n)) for brand, n in get_top_values("brand")]
    expected += [
        ("month", *total)
        for total in sample_pdf.groupby("year_month").total_amount.sum().items()
    ]
    expected += [
        ("category", name, round(n / sum(categories.values()) * 100, 1))
        for name, n in categories.items()
    ]
    assert_same_rows(collect_rows(plans.explore_sample(spark, medium_tables)), expected)
    assert collect_rows(
        plans.sampled_top_brands(spark, medium_tables)
    ) == get_top_values("brand")


def test_approx_percentiles_are_within_rank_error(strained, medium_tables, history):
    prices = defaultdict(list)
    for line in history:
        for group in (None, line["category_level1"]):
            prices[group].append(line["price"])
    estimates = collect_rows(plans.approx_price_quantiles(strained, medium_tables))
    assert {row[:2] for row in estimates} == {
        (group, percentile) for group in prices for percentile in (50, 90, 99)
    }
    for group, percentile, n_rows, value in estimates:
        rank = n_rows * percentile / 100
        tolerance = 0.001 * n_rows + 1
        assert n_rows == len(prices[group])
        assert (
            value
            in sorted(prices[group])[
                max(0, math.ceil(rank - tolerance) - 1) : math.floor(rank + tolerance)
            ]
        )


def test_approx_distinct_buyers_is_within_tolerance_for_all_cube_groups(
    strained, medium_tables, history
):
    buyers = defaultdict(list)
    for line in filter(lambda line: line["date"], history):
        for month in (None, line["year_month"]):
            for category in (None, line["category_level1"]):
                buyers[month, category].append(line["user_id"])
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(plans.approx_distinct_buyers(strained, medium_tables))
    }
    assert estimates.keys() == buyers.keys()
    for group, user_ids in buyers.items():
        assert estimates[group] == (
            len(user_ids),
            pytest.approx(len(set(user_ids)), rel=0.05, abs=3),
        )


def test_approx_frequent_values_are_within_error_bounds(spark, medium_tables, history):
    exact_counts = Counter(
        (name, line[name])
        for line in history
        for name in ("product_id", "brand", "user_id")
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(plans.approx_frequent_values(spark, medium_tables))
    }
    assert estimates.keys() >= {
        key
        for key, n in exact_counts.items()
        if key[1] is not None and n >= 0.005 * len(history)
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.0025 * len(history)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(history) + 1


def test_sketches_stay_accurate_with_high_cardinality_and_multi_stage_merge(
    strained, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 4)
    row_id = col("id")
    value = (
        when(row_id % 200 == 0, -1)
        .when(row_id % 500 == 1, -2)
        .when(row_id % 4 != 2, row_id)
    )
    df = strained.range(400_000, numPartitions=8).select(
        value.alias("value"), lit("all").alias("cell")
    )
    assert collect_rows(sketches.approx_frequent_values(df, ["value"])) == [
        ("value", -1, pytest.approx(2000, abs=401))
    ]
    cube = collect_rows(sketches.approx_distinct_cube(df, "value", ["cell"]))
    assert [row[1:] for row in cube] == [
        (400_000, pytest.approx(297_202, rel=0.05))
    ] * 2
    sequence_df = strained.range(400_000, numPartitions=8).select(
        row_id.cast("double"), lit("all").alias("cell")
    )
    medians = collect_rows(sketches.approx_percentiles(sequence_df, "id", "cell", [50]))
    assert [row[1:] for row in medians] == [
        (50, 400_000, pytest.approx(200_000, abs=401))
    ] * 2
