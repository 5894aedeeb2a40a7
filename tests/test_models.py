"""Evaluate the ML models against simple baselines on held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)
from tests.shop import line
from tillroll.models import clustering
from tillroll.models.category import CategoryModel
from tillroll.models.recommend import recommend
from tillroll.models.repeat_purchase import (
    backtest_repeat_purchase,
    get_purchase_days,
    predict_repeat_purchase,
)
from tillroll.operators.customers import rfm_metrics
from tillroll.plans import learning
from tillroll.plans.customers_sql import RFM_METRICS
from tillroll.plans.features_sql import SCALED_FEATURES
from tillroll.plans.inputs import read_clean_history
from tillroll.plans.inputs_sql import DELIVERED, HISTORY


def squared_distances(points, labels):
    centroids = [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def reference_kmeans_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    distances = ((points - rng.choice(points)) ** 2).sum(axis=1, keepdims=True)
    while distances.shape[1] < k:
        centroid = rng.choice(
            points, p=distances.min(axis=1) / distances.min(axis=1).sum()
        )
        distances = np.column_stack([distances, ((points - centroid) ** 2).sum(axis=1)])
    labels = None
    while not np.array_equal(labels, labels := distances.argmin(axis=1)):
        distances = squared_distances(points, labels)
    return distances.min(axis=1).sum()


def assert_well_clustered(points, labels, k, slack):
    distances = squared_distances(points, labels)
    cost = distances[np.arange(len(points)), labels].sum()
    assert set(labels) == set(range(k))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert cost <= slack * min(
        reference_kmeans_cost(points, k, seed) for seed in range(10)
    )


def test_rfm_clusters_are_compact_and_deterministic(spark, medium_tables):
    clustered_df = learning.rfm_clusters(spark, medium_tables)
    metrics_sql = (
        f"SELECT user_id, recency_days, frequency, monetary FROM ({RFM_METRICS})"
    )
    assert_matches_sql(clustered_df.drop("cluster"), metrics_sql, medium_tables)
    rows = collect_rows(clustered_df)
    log_metrics = np.log1p([row[1:4] for row in rows])
    points = (log_metrics - log_metrics.mean(axis=0)) / log_metrics.std(axis=0, ddof=1)
    assert_well_clustered(points, np.array([row[4] for row in rows]), k=5, slack=1.25)
    assert_same_rows(collect_rows(learning.rfm_clusters(spark, medium_tables)), rows)


def test_line_clusters_are_compact(spark, small_tables):
    clustered_df = learning.line_feature_clusters(spark, small_tables)
    features_sql = f"SELECT * EXCLUDE features_raw FROM ({SCALED_FEATURES})"
    assert_matches_sql(clustered_df.drop("cluster"), features_sql, small_tables)
    points, labels = map(
        np.array,
        zip(
            *collect_rows(clustered_df.select("features_scaled", "cluster")),
            strict=True,
        ),
    )
    assert_well_clustered(points, labels, k=8, slack=1.75)


def test_clustering_handles_small_inputs_with_duplicate_and_non_finite_points(spark):
    lines_df = shop.make_clean_df(
        spark,
        [line(user_id="a"), line(user_id="b"), line(user_id="rich", price=math.inf)],
    )
    clustered_df = clustering.rfm_clusters(rfm_metrics(lines_df))
    assert dict(collect_rows(clustered_df.select("user_id", "cluster"))) == {
        "a": 0,
        "b": 0,
    }
    features_df = shop.columns(
        spark, features_scaled=[[math.nan, 1.0], [0.0, 1.0], [math.nan, 5.0]]
    )
    assert [row[1] for row in collect_rows(clustering.line_clusters(features_df))] == [
        0,
        0,
        1,
    ]


def roc_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_repeat_purchase_model_is_calibrated_and_comparable_to_recency_baseline(
    spark, medium_tables
):
    purchase_days = fetch_sql_rows(
        f"SELECT user_id, date - (max(date) OVER () - 90) FROM {HISTORY} WHERE date NOTNULL",
        medium_tables,
    )
    purchase_days = pd.DataFrame(purchase_days, columns=["user_id", "day"])
    last_purchase_day = (
        purchase_days[purchase_days.day <= 0].groupby("user_id").day.max()
    )
    predictions_pdf = (
        learning.repeat_purchase_model(spark, medium_tables)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert list(predictions_pdf.index) == list(last_purchase_day.index)
    assert list(predictions_pdf.bought_again) == list(
        last_purchase_day.index.isin(purchase_days[purchase_days.day > 0].user_id)
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.bought_again.mean(), abs=0.1
    )
    baseline_auc = roc_auc(last_purchase_day, predictions_pdf.bought_again)
    assert (
        roc_auc(predictions_pdf.probability, predictions_pdf.bought_again)
        >= baseline_auc - 0.03
    )


def test_purchases_after_cutoff_do_not_leak_into_model(spark, small_tables):
    purchase_days_df = get_purchase_days(read_clean_history(spark, small_tables))
    cutoff = lit(date(2024, 3, 1))
    with_future, without_future = (
        dict(
            collect_rows(
                predict_repeat_purchase(input_df, cutoff).select(
                    "user_id", "probability"
                )
            )
        )
        for input_df in (
            purchase_days_df,
            purchase_days_df.where(col("date") <= cutoff),
        )
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


def test_probability_defaults_to_half_with_insufficient_history(spark):
    event_times = [
        f"{date(2024, 1, 1) + timedelta(days)} 10:00:00" for days in (0, 100)
    ]
    lines_df = shop.make_clean_df(
        spark, [line(event_time=time) for time in event_times]
    )
    assert collect_rows(backtest_repeat_purchase(lines_df)) == [("u1", True, 0.5)]


def test_category_model_matches_or_beats_brand_baseline_on_deliveries(
    spark, medium_tables
):
    label_counts = defaultdict(Counter)
    training_sql = f"SELECT brand, category_level1 FROM {HISTORY} WHERE category_level1 <> 'unknown'"
    for brand, label in fetch_sql_rows(training_sql, medium_tables):
        label_counts[brand][label] += 1
        label_counts[None][label] += 1
    mode_by_brand = {
        brand: max(sorted(counts), key=counts.get)
        for brand, counts in label_counts.items()
    }
    predictions_df = learning.predict_category(spark, medium_tables)
    deliveries_df = predictions_df.drop("predicted")
    assert_matches_sql(
        deliveries_df,
        f"SELECT {', '.join(deliveries_df.columns)} FROM {DELIVERED}",
        medium_tables,
    )
    labeled_rows = [
        row
        for row in collect_rows(
            predictions_df.select("brand", "category_level1", "predicted")
        )
        if row[1] != "unknown"
    ]
    assert {prediction for _, _, prediction in labeled_rows} <= label_counts[
        None
    ].keys()
    n_baseline_correct = sum(
        label == mode_by_brand.get(brand, mode_by_brand[None])
        for brand, label, _ in labeled_rows
    )
    assert (
        sum(label == prediction for _, label, prediction in labeled_rows)
        >= n_baseline_correct
    )


def test_category_model_falls_back_for_unseen_brand_or_price(strained):
    training_rows = (
        [("acme", 10.0, "toys")] * 3
        + [("acme", 900.0, "tv")] * 2
        + [("acme", 50.0, "unknown")] * 9
    )
    brands, prices, labels = zip(*training_rows, strict=True)
    model = CategoryModel.fit(
        shop.columns(strained, brand=brands, price=prices, category_level1=labels)
    )
    expected = {
        ("acme", 910.0): "tv",
        ("acme", 50.0): "toys",
        ("new", 900.0): "tv",
        ("new", math.inf): "toys",
    }
    brands, prices = zip(*expected, strict=True)
    predictions = collect_rows(
        model.predict(shop.columns(strained, brand=brands, price=prices))
    )
    assert {row[:2]: row[2] for row in predictions} == expected


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_tables):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    sales_sql = (
        f"SELECT user_id, product_id, date > max(date) OVER () - 90 FROM {HISTORY}"
    )
    for user, product, is_after_cutoff in fetch_sql_rows(
        f"{sales_sql} WHERE date NOTNULL AND product_id NOTNULL", medium_tables
    ):
        (test_purchases if is_after_cutoff else train_purchases)[user].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for user, position, product in collect_rows(
        learning.recommend_products(spark, medium_tables)
    ):
        recommendations[user][product] = position
    assert recommendations.keys() == train_purchases.keys()
    for user, positions in recommendations.items():
        assert sorted(positions.values()) == list(range(1, 11))
        assert all(
            product in buyer_counts and product not in train_purchases[user]
            for product in positions
        )

    def count_hits(products_by_user):
        return sum(
            not test_purchases[user].isdisjoint(products_by_user[user])
            for user in train_purchases
        )

    baseline = {
        user: set(
            islice((p for p in best_sellers if p not in train_purchases[user]), 10)
        )
        for user in train_purchases
    }
    assert count_hits(recommendations) > 1.1 * count_hits(baseline)


def test_recommendations_match_brute_force_scoring(strained, monkeypatch):
    monkeypatch.setattr("tillroll.models.recommend._PAGES_PER_RUN", 2)
    rng = random.Random(4)
    category_by_product = {
        f"p{i}": rng.choice(["toys", "toys", "tv", "pets", "unknown"])
        for i in range(70)
    }
    basket_sizes = [70, 66, 40, *[1, 3, 9] * 8]
    purchases = {
        f"u{i}": set(rng.sample(list(category_by_product), n))
        for i, n in enumerate(basket_sizes)
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )

    def score(user, product):
        n_same_category = sum(
            category_by_product[other] == category_by_product[product] != "unknown"
            for other in purchases[user]
        )
        return buyer_counts[product] * (
            n_same_category
            / (
                category_counts[category_by_product[product]]
                + 0.01 * buyer_counts.total()
            )
            + 4.0 / buyer_counts.total()
        )

    expected = []
    for user in purchases:
        ranked = sorted(
            (-score(user, product), product)
            for product in category_by_product.keys() - purchases[user]
        )
        expected += [
            (user, position, product)
            for position, (_, product) in enumerate(ranked[:10], start=1)
        ]
    users, products = zip(
        *((user, product) for user in purchases for product in purchases[user]),
        strict=True,
    )
    lines_df = shop.columns(
        strained,
        user_id=users,
        product_id=products,
        category_level1=[*map(category_by_product.get, products)],
    )
    assert_same_rows(collect_rows(recommend(lines_df)), expected)


def test_partition_count_scales_with_candidates_without_changing_recommendations(
    spark, monkeypatch
):
    users = [f"u{i}" for i in range(100)]
    products = [f"p{i % 20}" for i in range(100)]
    lines_df = shop.columns(
        spark, user_id=users, product_id=products, category_level1=["toys"] * 100
    )
    expected = collect_rows(recommend(lines_df))
    monkeypatch.setattr(
        "tillroll.models.recommend._CANDIDATES_PER_TASK", 100, raising=False
    )
    repartitioned_df = recommend(lines_df)
    # Each buyer has one purchase and 11 candidates from each of two lists.
    assert re.search(
        r"hashpartitioning\(user_id#\w+, part#\w+, 23\), REPARTITION_BY_NUM",
        get_physical_plan(repartitioned_df),
    )
    assert_same_rows(collect_rows(repartitioned_df), expected)


@pytest.mark.parametrize(
    "plan",
    [
        learning.rfm_clusters,
        learning.repeat_purchase_model,
        learning.predict_category,
        learning.recommend_products,
    ],
)
def test_empty_input_yields_no_predictions(spark, empty_tables, plan):
    assert collect_rows(plan(spark, empty_tables)) == []
