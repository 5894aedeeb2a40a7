"""Check that each plan with a reference SQL query returns the same columns and rows as that query."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql, run_subtests
from tillroll.cli import available_plans
from tillroll.models.encoding import NoCleanLinesError

MODULES = [
    "cleaning",
    "quality",
    "exploration",
    "sales",
    "customers",
    "features",
    "storage",
    "live",
]
PLANS_REQUIRING_FIT = {
    "encode_order_features",
    "scaled_features",
    "scaler_statistics",
    "encode_deliveries",
    "feature_drift",
    "refit_and_reencode",
    "encode_features",
    "prepared_history",
}


def plans_with_sql(module):
    statements = vars(import_module(f"tillroll.plans.{module}_sql"))
    plans = [
        plan
        for name, plan in available_plans().items()
        if name.startswith(f"{module}.")
    ]
    plan_sql_pairs = {
        plan.__name__: (plan, statements.get(plan.__name__.upper())) for plan in plans
    }
    return {name: pair for name, pair in plan_sql_pairs.items() if pair[1]}


@pytest.mark.parametrize("module", MODULES)
def test_matches_sql_on_sample_tables(spark, small_tables, module, subtests):
    def check(plan, sql):
        assert_matches_sql(plan(spark, small_tables), sql, small_tables)

    run_subtests(subtests, check, plans_with_sql(module))


@pytest.mark.parametrize("module", MODULES)
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_timezone(
    strained, awkward_tables, module, subtests
):
    def check(plan, sql):
        assert_matches_sql(plan(strained, awkward_tables), sql, awkward_tables)

    run_subtests(subtests, check, plans_with_sql(module))


@pytest.mark.parametrize("module", MODULES)
def test_matches_sql_or_fails_to_fit_on_empty_tables(
    spark, empty_tables, module, subtests
):
    def check(plan, sql):
        if plan.__name__ in PLANS_REQUIRING_FIT:
            with pytest.raises(NoCleanLinesError):
                plan(spark, empty_tables)
        else:
            assert_matches_sql(plan(spark, empty_tables), sql, empty_tables)

    run_subtests(subtests, check, plans_with_sql(module))
