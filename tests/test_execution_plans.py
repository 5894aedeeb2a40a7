"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.compare import get_physical_plan
from tillroll.plans import cleaning, exploration, quality, sales
from tillroll.sources.feed import accepted_messages
from tillroll.sources.tables import read_table


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "plan, shuffles",
    [
        (cleaning.clean_order_lines, 1),
        (quality.null_profile, 1),
        (quality.stage_funnel, 2),
        (quality.monthly_quality_report, 2),
        (exploration.describe_numeric, 2),
        (exploration.category_share, 2),
        (sales.product_price_changes, 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, small_tables, plan, shuffles
):
    operators = get_plan_operators(plan(spark, small_tables))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [name for name in operators if "Python" in name]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_tables):
    operators = get_plan_operators(cleaning.clean_order_lines(spark, small_tables))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_revenue_prunes_columns_pushes_down_filters_and_parses_timestamps_once(
    spark, small_tables
):
    plan = get_physical_plan(sales.monthly_revenue(spark, small_tables))
    assert "brand" not in plan and "category" not in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*GreaterThan\(price,0.0\)", plan
    )
    assert plan.count("regexp_extract") == 1


def test_sampling_filter_runs_before_shuffle(spark, small_tables):
    operators = get_plan_operators(exploration.seeded_sample(spark, small_tables))
    assert "Filter" not in operators[operators.index("Exchange") :]


def test_payload_is_parsed_once(spark, small_tables):
    assert (
        get_physical_plan(
            accepted_messages(read_table(spark, small_tables, "order_messages"))
        ).count("from_json")
        == 1
    )
