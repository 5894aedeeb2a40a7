"""Edge case tests for quality reports, order reports and feed jobs, with hand-computed expected results."""

import math

from tests import shop
from tests.compare import assert_same_rows, collect_rows, utc
from tests.shop import HEADER, line, message
from tillroll.plans import live, quality, sales


def run(plan, spark, data_dir, *columns, **tables):
    return collect_rows(
        plan(spark, shop.write_tables(data_dir, **tables)).select(*columns or "*")
    )


def test_null_rows_keeps_duplicates_and_ignores_blank_strings(spark, tmp_path):
    rows = [line(user_id=None, price=math.nan)] * 2 + [
        line(user_id=""),
        line(user_id=" "),
        line(brand=None),
    ]
    actual = run(
        quality.null_rows, spark, tmp_path, "user_id", "price", order_lines=rows
    )
    assert_same_rows(actual, [(None, math.nan)] * 2)


def test_missing_report_counts_rows_once_and_treats_non_positive_prices_as_present(
    spark, tmp_path
):
    removed = [line(user_id=None, price=None), line(price=math.nan)]
    remaining = [line(price=0.0), line(price=-1.0), line(user_id="")]
    assert run(
        quality.missing_report, spark, tmp_path, order_lines=removed + remaining
    ) == [(2, 3)]


def test_duplicate_percentage_rounds_half_to_even(spark, tmp_path):
    # 1/32 is 3.125%. Null IDs compare equal, a different timestamp format is a distinct key, and NaN is excluded.
    duplicates = [
        line(order_id=None),
        line(order_id=None, price=-1.0),
        line(order_id=None, price=math.nan),
    ]
    rows = [
        *duplicates,
        line(order_id=None, event_time="2024-03-01 12:00:00"),
        *(line(order_id=str(n)) for n in range(29)),
    ]
    assert run(quality.dedup_report, spark, tmp_path, order_lines=rows) == [
        (32, 31, 1, 3.12)
    ]


def test_quality_report_keeps_fully_rejected_months_and_counts_default_and_literal_unknowns(
    spark, tmp_path
):
    rows = [
        *[
            line(brand=None),
            line(brand=None),
            line(order_id="o2", brand=" Unknown", category_code=None),
        ],
        *[
            line(order_id="o3", brand=None, price=0.0),
            line(event_time="2024-04-01 00:00:00", user_id=None),
        ],
        line(event_time="soon"),
    ]
    expected = [
        ("2024-03", 4, 4, 3, 2, 2, 1),
        ("2024-04", 1, 0, 0, 0, 0, 0),
        (None, 1, 1, 1, 1, 0, 0),
    ]
    assert_same_rows(
        run(quality.monthly_quality_report, spark, tmp_path, order_lines=rows), expected
    )


def test_duplicates_conflict_on_case_and_price_but_not_on_filled_defaults(
    spark, tmp_path
):
    equivalent_rows = [
        line(order_id="2", brand=None, category_id=None),
        line(order_id="2", brand="unknown", category_id="0"),
    ]
    rows = [
        line(),
        line(),
        line(brand="ACME"),
        line(price=-2.0),
        line(price=math.nan),
        *equivalent_rows,
    ]
    columns = ("order_id", "n_copies", "n_versions", "min_price", "max_price")
    assert run(
        quality.duplicate_conflicts, spark, tmp_path, *columns, order_lines=rows
    ) == [("o1", 4, 3, -2.0, 10.0)]


def test_label_variants_break_ties_by_code_point_and_do_not_trim_tabs(spark, tmp_path):
    brands = [
        "acme",
        "acme",
        "Acme",
        "Acme",
        " ACME",
        "\tacme",
        " ",
        "  ",
        None,
        "unknown",
    ]
    rows = [line(brand=brand, price=None) for brand in brands]
    expected = [("brand", "acme", 3, 5, "Acme"), ("brand", "", 2, 2, " ")]
    assert_same_rows(
        run(quality.label_spellings, spark, tmp_path, order_lines=rows), expected
    )


def test_repeated_header_is_bad_price_and_field_count_is_checked_first(spark, tmp_path):
    # The input includes deliberately malformed CSV lines.
    valid_lines = ['t,o,p,c,"a,b",b,NaN,u', ",,,,,,,", "t,o,p,c,k,b,\t12f,u"]
    csv_lines = [
        " ",
        "short,header",
        *valid_lines,
        HEADER,
        "t,o,p,c,k,b,free",
        "t,o,p,c,k,b,free,u,",
        't,o,p,c,k,b,"24,90",u',
    ]
    rows = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    actual = run(
        quality.csv_malformed_lines,
        spark,
        tmp_path,
        "line_no",
        "n_fields",
        "problem",
        order_csv_lines=rows,
    )
    expected = [
        (6, 8, "bad_price"),
        (7, 7, "too_few_fields"),
        (8, 9, "too_many_fields"),
        (9, 8, "bad_price"),
    ]
    assert sorted(actual) == expected


def test_order_totals_are_grouped_by_order_and_user(spark, tmp_path):
    rows = [
        line(),
        line(event_time="2024-03-01 11:00:00", price=1.0),
        line(product_id=None, price=2.0),
    ]
    rows += [line(user_id="u2", event_time=None), line(order_id=None)]
    expected = [
        ("o1", "u1", utc("2024-03-01 11:00"), 3, 1, 13.0),
        ("o1", "u2", None, 1, 1, 10.0),
    ]
    assert_same_rows(
        run(sales.order_totals, spark, tmp_path, order_lines=rows), expected
    )


def test_top_ten_breaks_ties_by_brand_and_computes_shares_over_all_brands(
    spark, tmp_path
):
    rows = [
        line(order_id=str(i), brand=brand) for i, brand in enumerate("zzjihgfedcba")
    ]
    actual = run(
        sales.monthly_category_leaders,
        spark,
        tmp_path,
        "position",
        "brand",
        "share",
        order_lines=rows,
    )
    assert_same_rows(
        actual,
        [
            (1, "z", 2 / 12),
            *((rank, brand, 1 / 12) for rank, brand in enumerate("abcdefghi", 2)),
        ],
    )


def test_quality_monitor_counts_redeliveries_only_as_received_and_excludes_window_end(
    spark, tmp_path
):
    messages = [
        message(1),
        message(1),
        message(2, event_time="soon"),
        message(3) | {"payload": "{"},
    ]
    messages += [
        message(4, user_id=None, event_time=None),
        message(5, "2024-03-01 12:59:59.999", price=0.0),
    ]
    messages += [message(6, "2024-03-01 13:00:00", price=None)]
    expected = [
        (utc("2024-03-01 12:00"), 6, 5, 1, 1, 1, 2, 1),
        (utc("2024-03-01 13:00"), 1, 1, 0, 1, 0, 0, 0),
    ]
    assert_same_rows(
        run(live.quality_monitor, spark, tmp_path, order_messages=messages), expected
    )


def test_price_at_cap_does_not_alert_and_unseen_category_uses_global_cap(
    spark, tmp_path
):
    # The global cap is interpolated 98% of the way from the second price to the third: 10 + 0.98 * 100.
    history = [
        line(),
        line(order_id="o2"),
        line(order_id="o3", category_code="home", price=110.0),
    ]
    messages = [
        message(1, price=10.0),
        *[message(2, price=10.01, category_code=" TOYS.blocks")] * 2,
    ]
    messages += [
        message(3, category_code="new", price=107.0),
        message(4, category_code=None, price=109.0),
    ]
    columns = ("message_id", "category", "cap")
    actual = run(
        live.price_alerts,
        spark,
        tmp_path,
        *columns,
        order_lines=history,
        order_messages=messages
    )
    assert_same_rows(actual, [(2, "toys.blocks", 10.0), (4, "unknown", 108.0)])


def test_unseen_feed_label_gets_next_index_and_constant_feature_scales_to_zero(
    spark, tmp_path
):
    # Prices 10, 20 and 30 have mean 20 and stddev 10; indexes 0, 1 and 2 have mean 1 and stddev 1.
    history = [
        line(order_id=brand, brand=brand, price=10.0 * i)
        for i, brand in enumerate("abc", 1)
    ]
    messages = [
        message(1, brand=" A"),
        message(1, brand=" A"),
        message(2, brand=None, category_code="new", price=45.0),
    ]
    columns = ("message_id", "brand_idx", "category_idx", "features_scaled")
    actual = run(
        live.encode_features,
        spark,
        tmp_path,
        *columns,
        order_lines=history,
        order_messages=messages
    )
    assert_same_rows(
        actual,
        [
            (1, 0.0, 0.0, [-1.0, -1.0, 0.0, -1.0, 0.0]),
            (2, 3.0, 1.0, [2.5, 2.5, 0.0, 2.0, 0.0]),
        ],
    )


def test_hourly_revenue_uses_event_time_and_deduplicates_late_data_by_max_price(
    spark, tmp_path
):
    messages = [
        message(1),
        message(2, "2024-03-09 00:00:00", price=15.0),
        message(3, event_time="soon"),
    ]
    messages += [
        message(4, event_time="2024-03-01 12:59:59", price=1.0),
        message(5, event_time="2024-03-01 13:00:00"),
    ]
    expected = [(utc("2024-03-01 12:00"), 2, 16.0), (utc("2024-03-01 13:00"), 1, 10.0)]
    assert_same_rows(
        run(live.hourly_revenue, spark, tmp_path, order_messages=messages), expected
    )


def test_sliding_window_is_end_exclusive_and_spans_midnight(spark, tmp_path):
    event_times = {
        "b": "2024-03-01 23:00:00",
        "a": "2024-03-02 04:59:59",
        "c": "2024-03-02 05:00:00",
    }
    messages = [
        message(i, brand=brand, event_time=ts)
        for i, (brand, ts) in enumerate(event_times.items())
    ]
    actual = run(live.trending_brands, spark, tmp_path, order_messages=messages)
    assert len(actual) == 3 * 6
    assert sorted(row[1:] for row in actual if row[0] == utc(event_times["b"])) == [
        (1, "a", 1),
        (2, "b", 1),
    ]
    assert min(actual) == (utc("2024-03-01 18:00"), 1, "b", 1)
