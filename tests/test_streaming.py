"""Streaming jobs over many batches and restarts. A single catch-up of each is in test_plans_match_sql."""

from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_subtests,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
    utc,
)
from tests.faults import list_data_files, failing_writes
from tests.shop import EDGE_CASE_CSV, HEADER, line, message
from tillroll.plans import live, live_sql
from tillroll.plans.inputs_sql import KEY, RAW_COLUMNS
from tillroll.schema import RAW_KEY
from tillroll.sources.feed import accepted_messages, stream_feed
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.buyers import UserRfm, UserSessions
from tillroll.streaming.messages import AcceptMessages, LateArrivals
from tillroll.streaming.orders import CleanOrders, HourlyRevenue
from tillroll.streaming.recent import RecentDedup

# For each plan, the table write that fails in its second and in its third batch.
FAILING_WRITES = {
    live.accept_messages: (1, 2),
    live.quality_monitor: (1, 2),
    live.late_arrivals: (2, 3),
    live.encode_features: (1, 1),
    live.price_alerts: (1, 1),
    live.clean_orders: (1, 1),
    live.hourly_revenue: (1, 2),
    live.trending_brands: (1, 2),
    live.user_rfm: (1, 2),
    live.user_sessions: (1, 2),
}


def test_arrival_order_batch_borders_and_crashes_change_nothing(
    spark, tmp_path, subtests
):
    rows = shop.generate_edge_case_rows()

    def check(plan, writes):
        data = tmp_path / plan.__name__ / "data"
        output = str(tmp_path / plan.__name__ / "output")
        shop.write_rows(
            data / "order_lines.parquet", "order_lines", rows["order_lines"][:300]
        )
        for part, write in enumerate([None, *writes]):
            receipts = rows["order_messages"][part::3]
            shop.write_rows(
                data / "order_messages.parquet" / f"{part}.parquet",
                "order_messages",
                receipts,
            )
            if write:
                countdowns[output] = write
                with pytest.raises(StreamingQueryException, match="Crash"):
                    plan(spark, str(data), output=output)
            result = plan(spark, str(data), output=output)
        assert_matches_sql(result, getattr(live_sql, plan.__name__.upper()), str(data))

    with failing_writes() as countdowns:
        run_subtests(
            subtests,
            check,
            {plan.__name__: (plan, writes) for plan, writes in FAILING_WRITES.items()},
        )


def test_a_long_running_job_merges_its_small_files(spark, awkward_tables, tmp_path):
    job = CleanOrders(spark, str(tmp_path))
    job.compact_every = 2
    feed = stream_feed(
        spark, table_path(awkward_tables, "order_messages"), maxFilesPerTrigger=1
    )
    assert_matches_sql(
        job.catch_up(accepted_messages(feed)), live_sql.CLEAN_ORDERS, awkward_tables
    )
    assert set(map(len, job.lines.file_sizes().values())) == {1}


def make_feed_stream(spark, folder, *receipts):
    shop.write_rows(
        folder / f"{receipts[0]['message_id']}.parquet",
        "order_messages",
        list(receipts),
    )
    return stream_feed(spark, str(folder))


def test_a_running_job_quarantines_rejected_messages_with_their_payload(
    spark, tmp_path
):
    job = AcceptMessages(spark, str(tmp_path / "job"))
    query = job.start(
        make_feed_stream(
            spark, tmp_path / "feed", message(1), message(2) | {"payload": "ping"}
        ),
        every="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.landing.read().select("message_id")) == [(1,)]
    assert collect_rows(
        job.quarantine.read().select("message_id", "status", "payload")
    ) == [(2, "malformed", "ping")]


def test_a_message_is_late_only_after_two_full_hours(spark, tmp_path):
    arrivals = ["2024-03-01 11:00:00", "2024-03-01 14:00:00", "2024-03-01 14:00:00.001"]
    job = LateArrivals(spark, str(tmp_path / "job"))
    hours = job.catch_up(
        make_feed_stream(spark, tmp_path / "feed", *map(message, range(3), arrivals))
    )
    assert collect_rows(hours) == [(utc("2024-03-01 12:00"), 2, 1, 10.0)]
    assert collect_rows(job.late.read().select("message_id")) == [(2,)]


def test_only_the_hours_of_a_batch_are_summed_again(spark, tmp_path):
    job = HourlyRevenue(spark, str(tmp_path))
    job.process(
        shop.make_df(spark, [line(event_time="2024-03-01 09:00:00"), line()]), 0
    )
    # This line bypasses the report, so its hour changes only if a later batch sums it again.
    job.merge(shop.make_df(spark, [line(event_time="2024-03-01 09:30:00")]))
    job.process(shop.make_df(spark, [line(price=15.0)]), 1)
    assert sorted(collect_rows(job.result())) == [
        (utc("2024-03-01 09:00"), 1, 10.0),
        (utc("2024-03-01 12:00"), 1, 15.0),
    ]


def test_a_late_purchase_joins_two_sessions_across_midnight(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path))
    times = ["2024-03-01 23:20:00", "2024-03-02 00:20:00", "2024-03-02 00:50:01"]
    job.process(
        shop.make_df(spark, [line(event_time=time, order_id=time) for time in times]), 0
    )
    assert job.result().count() == 3
    job.process(
        shop.make_df(
            spark,
            [line(event_time="2024-03-01 23:50:00", order_id=None, product_id="p2")],
        ),
        1,
    )
    first, second, third = map(utc, times)
    assert_same_rows(
        collect_rows(job.result()),
        [("u1", first, second, 2, 2), ("u1", third, third, 1, 1)],
    )


def test_a_batch_stores_only_its_own_buyers_sessions_and_reading_needs_no_purchases(
    spark, tmp_path
):
    job = UserSessions(spark, str(tmp_path))
    job.process(
        shop.make_df(spark, [line(user_id=f"u{number}") for number in range(50)]), 0
    )
    for _ in range(2):
        job.process(
            shop.make_df(
                spark, [line(event_time="2024-03-01 12:30:00", order_id="o2")]
            ),
            1,
        )
    assert job.versions.read().count() == 52
    assert not any("/purchases/" in path for path in job.result().inputFiles())
    before = collect_rows(job.result())
    assert ("u1", utc("2024-03-01 12:00"), utc("2024-03-01 12:30"), 2, 1) in before
    job.compact(1)
    assert job.versions.read().count() == 50
    assert_same_rows(collect_rows(job.result()), before)


def test_a_buyers_order_counts_once_and_each_line_at_its_highest_price(spark, tmp_path):
    job = UserRfm(spark, str(tmp_path / "job"))
    job.compact_every = 2
    job.start_from(shop.make_df(spark, [line(price=10.0), line(user_id="idle")]))
    next_month = message(2, event_time="2024-04-01 09:00:00", price=1.0)
    feed = accepted_messages(
        make_feed_stream(spark, tmp_path / "feed", message(1, price=12.0), next_month)
    )
    with failing_writes() as countdowns, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        countdowns[job.ledger.path] = 1
        job.catch_up(feed)
    make_feed_stream(spark, tmp_path / "feed", message(3))
    measures = job.catch_up(feed).select(
        "user_id", "recency_days", "frequency", "monetary"
    )
    assert_same_rows(
        collect_rows(measures), [("u1", 1, 1, 13.0), ("idle", 32, 1, 10.0)]
    )
    assert job.users.read().count() == 2


def test_the_history_is_never_cached_and_its_orders_reach_the_state_sorted_and_uncounted(
    spark, tmp_path, monkeypatch
):
    job = UserRfm(spark, str(tmp_path / "job"))
    history = shop.make_df(
        spark,
        [line(user_id=f"u{number % 7}", order_id=f"o{number}") for number in range(70)],
    )
    with monkeypatch.context() as patched:
        patched.setattr(
            type(history), "persist", lambda *_: pytest.fail("The history was cached.")
        )
        job.start_from(history)
    runs = [
        collect_rows(spark.read.parquet(str(path)))
        for path in list_data_files(job.history_orders)
    ]
    assert sum(map(len, runs)) == 70 and all(run == sorted(run) for run in runs)
    query = job.start(
        accepted_messages(
            make_feed_stream(
                spark, tmp_path / "feed", message(1), message(2, order_id="new")
            )
        )
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 0
    kinds = job.result().groupBy("frequency", "monetary").count()
    assert_same_rows(collect_rows(kinds), [(10, 100.0, 6), (11, 110.0, 1)])


def test_buyers_are_totalled_without_shuffling_the_orders_of_the_history_again(
    spark, tmp_path, monkeypatch
):
    job = UserRfm(spark, str(tmp_path / "job"))
    bought = [
        ("u1", "o1", 1),
        ("u1", "o1", 3),
        ("u1", "o2", 2),
        ("u1", None, 4),
        ("u2", None, 2),
        ("u3", "o1", 2),
    ]
    history = [
        line(user_id=user, order_id=order, event_time=f"2024-03-0{day} 12:00:00")
        for user, order, day in bought
    ]
    written = []
    monkeypatch.setattr(job.users, "overwrite", written.append)
    job.start_from(shop.make_df(spark, history))
    (totals,) = written
    assert "order_id" not in get_physical_plan(totals)
    assert sorted(collect_rows(totals.drop("batch_id"))) == [
        ("u1", date(2024, 3, 1), date(2024, 3, 4), 2, 40.0),
        ("u2", date(2024, 3, 2), date(2024, 3, 2), 0, 10.0),
        ("u3", date(2024, 3, 2), date(2024, 3, 2), 1, 10.0),
    ]


def test_a_batch_writes_only_its_own_buyers_and_opens_only_its_own_days(
    spark, tmp_path
):
    job = UserRfm(spark, str(tmp_path / "job"))
    history = [
        line(user_id=f"u{n}", event_time=f"2024-01-0{1 + n % 5} 12:00:00")
        for n in range(1000)
    ]
    job.start_from(shop.make_df(spark, history))
    job.catch_up(
        accepted_messages(
            make_feed_stream(spark, tmp_path / "feed", message(1000, user_id="other"))
        )
    )
    stored = {
        path: path.read_bytes()
        for path in list_data_files(tmp_path / "job")
        if "date=2024-03-01" not in path.parts
    }
    for path in stored:
        # Damaged on purpose, so that a batch which read any of them would fail.
        path.write_bytes(b"unreadable")
    hundred = (message(n, user_id=f"u{n}", order_id=f"o{n % 2}") for n in range(100))
    job.start(
        accepted_messages(make_feed_stream(spark, tmp_path / "feed", *hundred))
    ).awaitTermination()
    for path, content in stored.items():
        path.write_bytes(content)
    assert job.users.read(["1"]).count() == 100
    kinds = job.result().groupBy("frequency", "monetary").count()
    assert_same_rows(
        collect_rows(kinds), [(1, 10.0, 901), (1, 20.0, 50), (2, 20.0, 50)]
    )


def test_the_change_log_counts_a_line_once_a_day_through_a_crash_and_a_growing_archive(
    spark, tmp_path
):
    shop.write_rows(tmp_path / "order_lines.parquet", "order_lines", [line(price=10.0)])
    feed = tmp_path / "order_messages.parquet"
    output = str(tmp_path / "job")
    make_feed_stream(
        spark,
        feed,
        message(1, price=11.0),
        message(2, order_id="o2", price=1.0),
        message(3, price=9.0),
    )
    with failing_writes() as countdowns, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        countdowns[f"{output}/changes"] = 1
        live.user_rfm_changes(spark, str(tmp_path), output=output)
    same_day = [message(4, price=12.0), message(5, order_id="o2", price=2.0)]
    later = [
        message(6, "2024-03-02 00:00:00", price=12.0, brand="bolt"),
        message(7, "2024-03-03 00:00:00", price=13.0),
    ]
    make_feed_stream(spark, feed, *same_day, *later)
    log = live.user_rfm_changes(spark, str(tmp_path), output=output).drop(
        "user_id", "first_date", "last_date"
    )
    assert sorted(collect_rows(log)) == [
        (date(2024, 3, 1), 1, 1, 2, 14.0),
        (date(2024, 3, 3), 0, 1, 2, 15.0),
    ]


def test_a_small_day_of_changes_pays_nothing_for_the_sessions_many_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    job = tmp_path / "job"
    session.conf.set("spark.sql.shuffle.partitions", 4 * n_cores)
    shop.write_rows(tmp_path / "order_lines.parquet", "order_lines", [line()])
    receipts = (
        message(number, user_id=f"u{number}", order_id="o2") for number in range(200)
    )
    make_feed_stream(session, tmp_path / "order_messages.parquet", *receipts)
    log = live.user_rfm_changes(session, str(tmp_path), output=str(job))
    assert_same_rows(
        collect_rows(log.groupBy("frequency", "monetary").count()),
        [(1, 10.0, 199), (2, 20.0, 1)],
    )
    assert [
        len(list_data_files(job / table)) for table in ("changes", "users", "ledger")
    ] == [1, 2, 2]
    assert len(list(job.glob("checkpoint/state/0/[0-9]*"))) == n_cores
    assert session.conf.get("spark.sql.shuffle.partitions") == str(4 * n_cores)


def test_each_export_in_a_watched_folder_is_loaded_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    lines = EDGE_CASE_CSV.splitlines()
    (inbox / "first.csv").write_text("\n".join(lines[:-2]))
    live.load_csv_folder(spark, str(inbox), output=output)

    (inbox / "first.csv").write_text(EDGE_CASE_CSV.replace("100.0", "999.0"))
    (inbox / "second.csv").write_text(
        "\n".join([HEADER, *lines[-2:], lines[13].replace("40.0", "45.0")])
    )
    (inbox / "empty.csv").write_text(HEADER)
    expected = [
        ("2020-04", 3, 250.0),
        ("2020-05", 2, 65.0),
        ("2020-06", 2, 40.0),
        (None, 1, 10.0),
    ]
    assert_same_rows(
        collect_rows(live.load_csv_folder(spark, str(inbox), output=output)), expected
    )


def assert_on_time_lines_emitted_once(passed, tables):
    columns = f"received_at, purchased_at, ({KEY}), message_id, {RAW_COLUMNS}"
    used = fetch_sql_rows(
        f"SELECT {columns} FROM {live_sql.TIMED_MESSAGES} ORDER BY 1, 2 DESC", tables
    )
    newest = accumulate((row[1] for row in used), max)
    timely = {
        row[2]
        for row, time in zip(used, newest, strict=True)
        if time - row[1] < timedelta(hours=2)
    }
    keys = collect_rows(passed.select(*RAW_KEY))
    assert len(keys) == len(set(keys))
    assert set(keys) >= timely
    assert set(collect_rows(passed)) <= {row[3:] for row in used}


def test_recent_dedup_takes_a_batch_per_day_and_the_same_lines_on_any_partitions(
    spark, small_tables, tmp_path
):
    ((n_days,),), keys = (
        fetch_sql_rows(
            "SELECT count(DISTINCT received_at::DATE) FROM order_messages", small_tables
        ),
        [],
    )
    for partitions in (1, 8):
        session = spark.newSession()
        output = tmp_path / str(partitions)
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        passed = live.dedup_recent(session, small_tables, output=str(output))
        assert_on_time_lines_emitted_once(passed, small_tables)
        assert len(list(output.glob("checkpoint/commits/[0-9]*"))) == n_days
        assert len(list(output.glob("checkpoint/state/0/[0-9]*"))) == partitions
        keys.append(set(collect_rows(passed.select(*RAW_KEY))))
    assert keys[0] == keys[1]


def test_recent_dedup_remembers_no_more_than_a_slice_and_the_horizon(
    strained, tmp_path
):
    hours = [
        str(datetime(2024, 3, 1) + timedelta(hours=hour)) for hour in range(4 * 24)
    ]
    receipts = [
        message(number, hour, event_time=hour) for number, hour in enumerate(hours)
    ]
    tables = shop.write_tables(tmp_path, order_messages=receipts)
    assert live.dedup_recent(strained, tables, output=f"{tmp_path}/job").count() == len(
        hours
    )
    state = strained.read.format("statestore")
    assert [
        state.load(f"{tmp_path}/job/checkpoint", batchId=day).count()
        for day in range(4)
    ] == [24, 26, 26, 26]


def test_recent_dedup_of_an_empty_feed(spark, empty_tables):
    assert collect_rows(live.dedup_recent(spark, empty_tables)) == []


def test_recent_dedup_over_many_slices(strained, awkward_tables, tmp_path):
    passed = RecentDedup(strained, str(tmp_path)).replay(
        read_table(strained, awkward_tables, "order_messages"), 7200
    )
    assert_on_time_lines_emitted_once(passed, awkward_tables)


def test_recent_dedup_forgets_old_lines_yet_never_repeats_them(spark, tmp_path):
    job = RecentDedup(spark, str(tmp_path / "job"))
    times = [
        "1970-01-01 00:00:00",
        "2024-03-01 10:00:00",
        "2024-03-01 10:00:01",
        "2024-03-01 12:00:00",
    ]
    query = job.start(
        make_feed_stream(
            spark,
            tmp_path / "feed",
            *(message(n, event_time=t) for n, t in enumerate(times)),
        )
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2

    copies = [
        message(10 + n, event_time=time, price=99.0) for n, time in enumerate(times)
    ]
    others = [
        message(20 + n, event_time=time, order_id="o2") for n, time in enumerate(times)
    ]
    passed = job.catch_up(make_feed_stream(spark, tmp_path / "feed", *copies, *others))
    assert sorted(row[0] for row in collect_rows(passed)) == [0, 1, 2, 3, 22, 23]


def test_a_repeated_replay_takes_in_what_has_arrived_since(spark, tmp_path):
    for number in (1, 2):
        make_feed_stream(
            spark,
            tmp_path / "order_messages.parquet",
            message(number, order_id=str(number)),
        )
        passed = live.dedup_recent(spark, str(tmp_path), output=str(tmp_path / "job"))
    assert sorted(row[0] for row in collect_rows(passed)) == [1, 2]
