import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests import shop
from tests.compare import assert_same_rows, collect_rows, utc
from tests.shop import line
from tillroll.operators import cleaning, quality
from tillroll.schema import CLEAN_TYPES, RAW_TYPES


@pytest.fixture(scope="module")
def dirty_rows():
    return shop.generate_edge_case_rows()["order_lines"]


def test_clean_lines_have_all_derived_columns(spark):
    clean_df = shop.make_clean_df(
        spark, [line(brand=" ACME ", category_code=" Toys.Blocks", price=2.5)]
    )
    time_fields = (utc("2024-03-01 12:00"), date(2024, 3, 1), "2024-03")
    assert clean_df.dtypes == list(CLEAN_TYPES.items())
    assert collect_rows(clean_df) == [
        ("u1", "o1", "p1", *time_fields, "acme", "toys.blocks", "toys", 2.5, 1, 2.5)
    ]


def test_drops_only_rows_with_missing_user_or_invalid_price(spark):
    rows = [
        line(order_id=str(price), price=price)
        for price in (None, math.nan, 0.0, -1.0, 0.01, math.inf)
    ]
    rows += [line(order_id="guest", user_id=None), line(order_id="blank", user_id="")]
    rows += [
        line(
            order_id="bare",
            event_time=None,
            product_id=None,
            brand=None,
            category_code=None,
        )
    ]
    actual = {row["order_id"]: row for row in shop.make_clean_df(spark, rows).collect()}
    assert actual.keys() == {"0.01", "inf", "blank", "bare"}
    assert (
        actual["bare"]["date"],
        actual["bare"]["brand"],
        actual["bare"]["category"],
    ) == (None, "unknown", "unknown")


def test_deduplicate_keeps_one_row_without_mixing_fields(spark):
    expected_row = line(price=9.0, brand="B", category_code="y", category_id="7")
    rows = [
        line(price=8.0, brand="A", category_code="a", category_id="1"),
        line(price=9.0, brand="a", category_code="a", category_id="1"),
        line(price=9.0, brand="B", category_code="z", category_id="1"),
        line(price=9.0, brand="B", category_code="y", category_id="8"),
        expected_row,
    ]
    assert [
        row.asDict()
        for row in cleaning.deduplicate(shop.make_df(spark, rows)).collect()
    ] == [expected_row]


def test_dedup_keys_use_null_safe_equality_on_raw_strings(spark):
    key_variants = [
        line(),
        line(event_time="2024-03-01 12:00:00"),
        line(user_id="U1"),
        line(order_id=" o1"),
    ]
    assert (
        shop.make_clean_df(spark, key_variants + [line(order_id=None)] * 2).count() == 5
    )


def test_cleaning_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, dirty_rows
):
    shuffled_rows = random.Random(1).sample(dirty_rows * 2, len(dirty_rows) * 2)
    result_df = cleaning.clean_lines(shop.make_df(spark, shuffled_rows).repartition(5))
    assert_same_rows(
        collect_rows(result_df), collect_rows(shop.make_clean_df(spark, dirty_rows))
    )


def test_deduplicate_is_idempotent(spark, dirty_rows):
    deduped_df = cleaning.deduplicate(
        cleaning.fill_defaults(cleaning.drop_missing(shop.make_df(spark, dirty_rows)))
    )
    assert_same_rows(
        collect_rows(cleaning.deduplicate(deduped_df)), collect_rows(deduped_df)
    )


def test_casts_columns_to_raw_schema(spark):
    input_df = shop.make_df(spark, [line(brand="7.5"), line(brand="free")]).withColumns(
        {"price": col("brand"), "user_id": lit(4860000000100214989)}
    )
    typed_df = cleaning.cast_columns(input_df)
    assert typed_df.dtypes == list(RAW_TYPES.items())
    assert collect_rows(typed_df.select("price", "user_id")) == [
        (7.5, "4860000000100214989"),
        (None, "4860000000100214989"),
    ]


def test_clean_lines_from_summary_matches_direct_cleaning(spark, dirty_rows):
    result_df = quality.clean_lines_from_summary(
        quality.summarize_by_key(shop.make_df(spark, dirty_rows))
    )
    assert_same_rows(
        collect_rows(result_df), collect_rows(shop.make_clean_df(spark, dirty_rows))
    )


def test_rejected_and_valid_rows_reconcile_with_input(spark, dirty_rows):
    raw_df = shop.make_df(spark, dirty_rows)
    valid_df = cleaning.keep_positive(
        cleaning.deduplicate(cleaning.fill_defaults(cleaning.drop_missing(raw_df)))
    )
    rejected_df = cleaning.fill_defaults(
        quality.get_rejected_rows(raw_df).drop("reason")
    )
    assert_same_rows(
        collect_rows(rejected_df.union(valid_df)),
        collect_rows(cleaning.fill_defaults(raw_df)),
    )


def test_rejected_rows_report_first_matching_reason(spark):
    rows = [
        line(price=None, user_id=None),
        line(price=math.nan),
        line(price=-1.0, user_id=None),
    ]
    rows += [line(price=0.0)] * 3
    reasons = Counter(
        row["reason"]
        for row in quality.get_rejected_rows(shop.make_df(spark, rows)).collect()
    )
    assert reasons == {
        "missing_price": 2,
        "missing_user": 1,
        "duplicate": 2,
        "price_not_positive": 1,
    }


def test_null_profile_is_sorted_and_does_not_count_nan(spark):
    rows = [
        line(user_id=None, brand=None),
        line(user_id=None, price=math.nan),
        line(order_id=None, brand=""),
    ]
    assert collect_rows(quality.null_profile(shop.make_df(spark, rows)))[:4] == [
        ("user_id", 2, 66.67),
        ("brand", 1, 33.33),
        ("order_id", 1, 33.33),
        ("category_code", 0, 0.0),
    ]
