"""Tests for sales and customer reports, using small inputs and hand-computed expected results."""

from datetime import date

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tests.shop import line
from tillroll.operators import customers, products, revenue
from tillroll.plans.customers import rfm_segments
from tillroll.plans.quality import quarantine_rejected_lines
from tillroll.schema import RAW_COLUMNS


def make_sale(month_day, price=10.0, **overrides):
    return line(event_time=f"2024-{month_day} 12:00:00 UTC", price=price, **overrides)


def make_date(month_day):
    return date.fromisoformat(f"2024-{month_day}")


def test_monthly_revenue_is_sorted_and_excludes_undated_lines(spark):
    lines_df = shop.make_clean_df(
        spark,
        [
            make_sale("11-01", 1.0),
            make_sale("02-01", 2.0),
            make_sale("02-29", 4.0),
            line(event_time="soon"),
        ],
    )
    assert collect_rows(revenue.monthly_revenue(lines_df)) == [
        ("2024-02", 6.0),
        ("2024-11", 1.0),
    ]


def test_rolling_7d_window_spans_months_while_month_to_date_resets(spark):
    lines_df = shop.make_clean_df(
        spark,
        [
            make_sale("01-25", 1.0),
            make_sale("01-26", 2.0),
            make_sale("02-01", 4.0),
            make_sale("02-08", 8.0),
        ],
    )
    expected = [
        (make_date("01-25"), 1.0, 1.0),
        (make_date("01-26"), 3.0, 3.0),
        (make_date("02-01"), 6.0, 4.0),
        (make_date("02-08"), 8.0, 12.0),
    ]
    assert_same_rows(
        collect_rows(
            revenue.daily_trend(lines_df).select("date", "amount_7d", "month_to_date")
        ),
        expected,
    )


def test_category_rollup_counts_distinct_buyers_per_node(spark):
    lines_df = shop.make_clean_df(
        spark,
        [
            make_sale("01-01", 1.0, category_code="a..b"),
            make_sale("01-02", 2.0, category_code="a.c"),
        ],
    )
    expected = [
        ("a", 1, 2, 1, 3.0),
        ("a.", 2, 1, 1, 1.0),
        ("a..b", 3, 1, 1, 1.0),
        ("a.c", 2, 1, 1, 2.0),
    ]
    assert_same_rows(collect_rows(revenue.rollup_categories(lines_df)), expected)


def test_reverting_to_earlier_price_starts_new_period(spark):
    rows = [
        make_sale("01-01", 5.0),
        make_sale("01-01", 4.0, order_id="o2"),
        make_sale("02-09", 5.0),
        make_sale("02-10", 6.0),
    ]
    expected = [
        ("p1", make_date("01-01"), make_date("02-10"), 5.0, 3),
        ("p1", make_date("02-10"), make_date("02-11"), 6.0, 1),
        ("p1", make_date("02-11"), None, 5.0, 1),
    ]
    assert_same_rows(
        collect_rows(
            products.price_periods(
                shop.make_clean_df(spark, [*rows, make_sale("02-11", 5.0)])
            )
        ),
        expected,
    )


def test_unknown_brands_are_imputed_from_known_brands_of_same_product(spark):
    product_brands = [
        ("p1", None),
        ("p1", "b"),
        ("p1", "a"),
        ("p1", " "),
        ("p1", " "),
        ("p2", None),
        (None, None),
        (None, "c"),
    ]
    rows = [
        line(order_id=str(i), product_id=product, brand=brand)
        for i, (product, brand) in enumerate(product_brands)
    ]
    imputed_df = products.impute_unknown_labels(shop.make_clean_df(spark, rows)).select(
        "product_id", "brand"
    )
    assert_same_rows(
        collect_rows(imputed_df), [("p1", "a"), ("p2", "unknown"), (None, "unknown")]
    )


def test_tied_rfm_metrics_get_equal_scores(strained):
    metrics_df = shop.columns(
        strained,
        recency_days=[9, 7, 5, 3, 1],
        frequency=[1, 1, 1, 2, 2],
        monetary=[4.0, 4.0, 4.0, 4.0, 4.0],
    )
    scores_df = customers.rfm_scores(metrics_df).select(*customers.SCORE_COLUMNS)
    assert collect_rows(scores_df) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 4, 1),
        (5, 4, 1),
    ]


def test_snapshots_and_cohorts_track_buyers_across_inactive_months(spark):
    lines_df = shop.make_clean_df(
        spark,
        [
            make_sale("01-31", 1.0),
            make_sale("04-30", 2.0),
            make_sale("02-29", user_id="u2", order_id=None),
        ],
    )
    expected_snapshots = [
        ("u1", "2024-01", 1, 1, 1.0),
        ("u1", "2024-02", 30, 1, 1.0),
        ("u1", "2024-04", 1, 1, 3.0),
    ]
    expected_snapshots += [
        ("u2", "2024-02", 1, 0, 10.0),
        ("u2", "2024-04", 62, 0, 10.0),
    ]
    assert_same_rows(
        collect_rows(customers.rfm_monthly_snapshots(lines_df)), expected_snapshots
    )
    expected_cohorts = [
        ("2024-01", 0, 1, 1.0, 1.0),
        ("2024-01", 3, 1, 1.0, 2.0),
        ("2024-02", 0, 1, 1.0, 10.0),
    ]
    assert_same_rows(
        collect_rows(customers.cohort_retention(lines_df)), expected_cohorts
    )


def test_rfm_segments_overwrite_previous_output(spark, tmp_path):
    for user in ("before", "after"):
        tables = shop.write_tables(
            tmp_path / user, order_lines=[make_sale("03-01", user_id=user)]
        )
        rfm_segments(spark, tables, output=f"{tmp_path}/segments")
    segments_df = spark.read.parquet(f"{tmp_path}/segments")
    assert collect_rows(segments_df) == [
        ("after", make_date("03-01"), make_date("03-01"), 1, 1, 10.0, 1, 1, 1)
    ]


def test_quarantine_preserves_all_raw_columns(spark, tmp_path):
    duplicate_row = line(brand=None)
    tables = shop.write_tables(tmp_path / "tables", order_lines=[duplicate_row, line()])
    quarantine_rejected_lines(spark, tables, output=f"{tmp_path}/quarantine")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (quarantine_df.columns, collect_rows(quarantine_df)) == (
        [*RAW_COLUMNS, "reason"],
        [(*duplicate_row.values(), "duplicate")],
    )
