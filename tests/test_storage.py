import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, md5

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.faults import Crash, crash_in_move, crash_in_write, list_data_files
from tests.shop import line
from tillroll.operators.deliveries import clean_deliveries
from tillroll.plans import storage, storage_sql
from tillroll.plans.inputs import read_clean_deliveries, read_raw_history
from tillroll.plans.inputs_sql import DELIVERED
from tillroll.schema import LINE_KEY
from tillroll.sources.line_store import LineStore, RevenueLedger
from tillroll.sources.monthly import read_by_month, write_by_month
from tillroll.sources.partitioned import PartitionedTable, VerificationError
from tillroll.sources.staging import UnfinishedRewriteError

STORED_ROWS = [
    ("a", "2024-01", 1),
    ("b", "2024-01", 1),
    ("c", "2024-02", 1),
    (None, None, 1),
]
STORE_COLUMNS = (
    *LINE_KEY,
    "event_time",
    "year_month",
    "brand",
    "category",
    "price",
    "delivery_date",
)


def frame(spark, rows):
    keys, months, values = zip(*rows, strict=True)
    df = shop.columns(spark, key=keys, year_month=months, value=values)
    return df.withColumns(
        {name: col(name).cast("string") for name in ("key", "year_month")}
    )


@pytest.fixture
def table(spark, tmp_path):
    return write_by_month(frame(spark, STORED_ROWS), str(tmp_path))


def test_round_trip_preserves_rows_types_and_column_order(table):
    assert table.read().dtypes == [
        ("key", "string"),
        ("year_month", "string"),
        ("value", "bigint"),
    ]
    assert_same_rows(collect_rows(table.read()), STORED_ROWS)


@pytest.mark.parametrize("time", ["2024-03-01 12:00:00", "0001-01-01 00:00:00", None])
def test_read_by_month_round_trips_without_explicit_schema(spark, tmp_path, time):
    lines_df = shop.make_clean_df(spark, [line(event_time=time)])
    write_by_month(lines_df, str(tmp_path))
    stored_df = read_by_month(spark, str(tmp_path))
    assert (stored_df.dtypes, collect_rows(stored_df)) == (
        lines_df.dtypes,
        collect_rows(lines_df),
    )


def test_read_by_month_accepts_empty_dataset_and_rejects_unpartitioned_data(
    spark, tmp_path
):
    lines_df = shop.make_clean_df(spark, [line()])
    write_by_month(lines_df.limit(0), f"{tmp_path}/empty")
    assert collect_rows(read_by_month(spark, f"{tmp_path}/empty")) == []
    lines_df.write.parquet(f"{tmp_path}/flat")
    with pytest.raises(ValueError, match="outside of year_month folders"):
        read_by_month(spark, f"{tmp_path}/flat")


def test_overwrite_drops_partitions_missing_from_new_data(spark, table):
    assert collect_rows(
        write_by_month(frame(spark, [("z", None, 9)]), table.path).read()
    ) == [("z", None, 9)]


def test_verify_detects_schema_and_row_count_mismatches(spark, table):
    with pytest.raises(VerificationError, match="has the columns"):
        PartitionedTable(
            spark, table.path, "key string, year_month string, value int"
        ).verify(4)
    min(list_data_files(table.path)).unlink()
    with pytest.raises(VerificationError, match="2 rows instead of 4"):
        table.verify(4)


def test_read_month_range_scans_only_latest_partitions(spark, small_tables):
    report_df = storage.read_month_range(spark, small_tables)
    months = {
        row[0] for row in fetch_sql_rows(storage_sql.READ_MONTH_RANGE, small_tables)
    }
    assert {path.split("/")[-2] for path in report_df.inputFiles()} == {
        f"year_month={month}" for month in months
    }


def test_append_new_preserves_existing_files(spark, table):
    files_before = list_data_files(table.path)
    for _ in range(2):
        table.append_new(
            frame(spark, [("a", "2024-01", 5), (None, None, 5), ("d", "2024-02", 5)]),
            ["key"],
        )
    assert_same_rows(collect_rows(table.read()), [*STORED_ROWS, ("d", "2024-02", 5)])
    assert [
        path.parent.name for path in list_data_files(table.path) ^ files_before
    ] == ["year_month=2024-02"]


def test_append_does_not_commit_orphaned_task_output(spark, table, tmp_path):
    new_df = frame(spark, [("d", "2024-02", 5)])
    new_df.write.partitionBy("year_month").parquet(
        f"{tmp_path}/_temporary/0/task_202401010000_0001_m_000000"
    )
    table.append_new(new_df, ["key"])
    assert_same_rows(collect_rows(table.read()), [*STORED_ROWS, ("d", "2024-02", 5)])


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, table, tmp_path):
    files_before = list_data_files(table.path)
    table.upsert(
        frame(spark, [("a", "2024-01", 0), (None, None, 5), ("d", "2024-02", 5)]),
        ["key"],
        -col("value"),
    )
    assert_same_rows(
        collect_rows(table.read()),
        [*STORED_ROWS[:3], (None, None, 5), ("d", "2024-02", 5)],
    )
    assert [
        path.parent.name for path in files_before - list_data_files(table.path)
    ] == ["year_month=__HIVE_DEFAULT_PARTITION__"]
    assert not list((tmp_path / "_staging").iterdir())


@pytest.mark.parametrize(
    "crash, step",
    [(crash_in_write, 1), *((crash_in_move, step) for step in range(1, 5))],
)
def test_interrupted_upsert_can_be_retried(spark, table, crash, step):
    changes = [("a", "2024-01", 5), ("d", "2024-02", 5), ("e", "2024-03", 5)]
    with crash(step), pytest.raises(Crash):
        table.upsert(frame(spark, changes), ["key"], -col("value"))
    table.upsert(frame(spark, changes), ["key"], -col("value"))
    assert_same_rows(collect_rows(table.read()), STORED_ROWS[1:] + changes)


def test_leftover_staged_data_is_committed_only_once(spark, table):
    with crash_in_move(1), pytest.raises(Crash):
        table.upsert(frame(spark, [("a", "2024-01", 5)]), ["key"], -col("value"))
    table.upsert(frame(spark, [("a", "2024-01", 7)]), ["key"], -col("value"))
    table.recover()
    assert_same_rows(
        collect_rows(table.read()), [("a", "2024-01", 7), *STORED_ROWS[1:]]
    )


def test_interrupted_compaction_can_be_retried(spark, table):
    table.append(frame(spark, STORED_ROWS))
    with crash_in_move(1), pytest.raises(Crash):
        table.compact()
    with pytest.raises(UnfinishedRewriteError):
        table.read()
    with pytest.raises(UnfinishedRewriteError):
        read_by_month(spark, table.path)
    table.compact()
    assert_same_rows(collect_rows(table.read()), STORED_ROWS * 2)
    assert set(map(len, table.file_sizes().values())) == {1}


def test_compaction_splits_large_partition_into_evenly_sized_files(spark, table):
    df = spark.range(30_000).select(md5(col("id").cast("string")), lit("2024-01"), "id")
    table.append(df.toDF("key", "year_month", "value"))
    target_bytes = sum(table.file_sizes()["2024-01"].values()) // 6
    table.compact(target_bytes)
    compacted_files = list_data_files(table.path)
    sizes = [
        path.stat().st_size
        for path in compacted_files
        if path.parent.name == "year_month=2024-01"
    ]
    assert sizes == pytest.approx([target_bytes] * 6, rel=0.2)
    assert table.read().count() == 30_004
    table.compact(target_bytes)
    assert list_data_files(table.path) == compacted_files


def test_compaction_merges_small_files_without_rewriting_whole_partition(spark, table):
    def add_files(n_files, rows_per_file):
        df = spark.range(n_files * rows_per_file, numPartitions=n_files).select(
            md5(col("id").cast("string")), "id"
        )
        df.toDF("key", "value").write.mode("append").parquet(
            f"{table.path}/year_month=2024-05"
        )
        return table.file_sizes()["2024-05"]

    initial_sizes = add_files(10, 2000)
    add_files(8, 1)
    target_bytes = max(initial_sizes.values())
    table.compact(target_bytes)
    compacted_sizes = table.file_sizes()["2024-05"]
    assert (
        min(compacted_sizes.values()) > target_bytes / 2
        and len(compacted_sizes.keys() & initial_sizes.keys()) == 9
    )
    assert table.read(["2024-05"]).count() == 20_008
    table.compact(target_bytes)
    assert table.file_sizes()["2024-05"] == compacted_sizes


def test_compaction_plan_preserves_rows(strained, awkward_tables):
    report_df = storage.compact_month_files(strained, awkward_tables)
    assert_matches_sql(
        report_df.drop("files_before", "files_after"),
        storage_sql.APPENDED_MONTH_TOTALS,
        awkward_tables,
    )
    assert all(
        row["files_before"] > row["files_after"] == 1 for row in report_df.collect()
    )
    load_counts_sql = (
        f"SELECT year_month, count(DISTINCT delivery_date) FROM {DELIVERED} GROUP BY 1"
    )
    load_counts = dict(fetch_sql_rows(load_counts_sql, awkward_tables))
    assert all(
        row["files_before"] >= load_counts.get(row["year_month"], 0)
        for row in report_df.collect()
    )


def test_compaction_plan_handles_empty_dataset(spark, empty_tables):
    assert collect_rows(storage.compact_month_files(spark, empty_tables)) == []


def replay_deliveries(spark, data_dir):
    """Return one DataFrame per delivery in date order, followed by a duplicate of the first."""
    deliveries_df = read_clean_deliveries(spark, data_dir)
    delivery_dates = sorted(
        fetch_sql_rows("SELECT DISTINCT delivery_date FROM order_deliveries", data_dir)
    )
    return [
        deliveries_df.filter(col("delivery_date") == day)
        for (day,) in [*delivery_dates, delivery_dates[0]]
    ]


def test_incremental_append_matches_bulk_append(spark, awkward_tables, tmp_path):
    store = LineStore(spark, str(tmp_path))
    store.start_from(read_raw_history(spark, awkward_tables))
    for delivery_df in replay_deliveries(spark, awkward_tables):
        store.append_new(delivery_df)
    assert_matches_sql(
        store.table.read().select(*STORE_COLUMNS),
        storage_sql.APPEND_NEW_LINES,
        awkward_tables,
    )


def test_incremental_upsert_with_retries_matches_bulk_upsert(
    spark, awkward_tables, tmp_path
):
    ledger = RevenueLedger(spark, str(tmp_path))
    ledger.start_from(read_raw_history(spark, awkward_tables))
    for failing_write, delivery_df in zip(
        [1, 2, 3, 1], replay_deliveries(spark, awkward_tables), strict=True
    ):
        with crash_in_write(failing_write), pytest.raises(Crash):
            ledger.upsert(delivery_df)
        ledger.upsert(delivery_df)
    upsert_sql = storage_sql.UPSERT_DELIVERIES
    revenue_sql = f"SELECT year_month, sum(price) AS total_amount FROM ({upsert_sql}) WHERE year_month NOTNULL GROUP BY 1"
    assert_matches_sql(
        ledger.store.table.read().select(*STORE_COLUMNS), upsert_sql, awkward_tables
    )
    assert_matches_sql(
        ledger.log.read(), storage_sql.RESTATE_MONTHLY_REVENUE, awkward_tables
    )
    assert_matches_sql(ledger.revenue.read(), revenue_sql, awkward_tables)


def test_correcting_infinite_price_restores_finite_revenue(spark, tmp_path):
    first_date = date(2024, 4, 1)
    second_date = date(2024, 4, 8)
    deliveries = [
        line(delivery_date=first_date, price=3.0),
        line(delivery_date=second_date, price=-1.0),
        line(delivery_date=second_date, event_time="2024-04-02 10:00:00"),
    ]
    ledger = RevenueLedger(spark, str(tmp_path))
    ledger.start_from(
        shop.make_df(spark, [line(price=math.inf), line(order_id="o2", price=4.0)])
    )
    ledger.upsert(clean_deliveries(shop.make_df(spark, deliveries, "order_deliveries")))
    expected = [
        (first_date, "2024-03", 0, 1, math.inf, 7.0),
        (second_date, "2024-04", 1, 0, 0.0, 10.0),
    ]
    assert_same_rows(collect_rows(ledger.log.read()), expected)


WEEKS = [date(2024, 4, 1), date(2024, 4, 8), date(2024, 4, 15)]
HISTORY = [
    line(),
    line(event_time="2024-03-02 09:00:00"),
    line(event_time="2024-01-05 09:00:00"),
]


@pytest.mark.parametrize(
    "plan",
    [
        storage.append_new_lines,
        storage.upsert_deliveries,
        storage.restate_monthly_revenue,
    ],
)
def test_incremental_weekly_loads_match_single_load(spark, tmp_path, plan):
    first_week = [
        line(delivery_date=WEEKS[0], order_id="o2"),
        line(delivery_date=WEEKS[0], price=3.0),
    ]
    second_week = [
        line(delivery_date=WEEKS[1], order_id="o3"),
        line(delivery_date=WEEKS[1], price=4.0),
    ]
    output = str(tmp_path / "store")
    january_files = []
    for name, deliveries in [("first", first_week), ("second", second_week)]:
        data_dir = shop.write_tables(
            tmp_path / name, order_lines=HISTORY, order_deliveries=deliveries
        )
        result_df = plan(spark, data_dir, output=output)
        january_files.append(
            {
                path
                for path in list_data_files(output)
                if "year_month=2024-01" in path.parts
            }
        )
    combined_dir = shop.write_tables(
        tmp_path / "both",
        order_lines=HISTORY,
        order_deliveries=first_week + second_week,
    )
    assert_matches_sql(
        result_df, getattr(storage_sql, plan.__name__.upper()), combined_dir
    )
    assert january_files[0] == january_files[1] != set()


def test_duplicate_delivery_in_new_batch_does_not_corrupt_log(spark, tmp_path):
    resent_line = line(delivery_date=WEEKS[0], price=20.0)
    for new_line in [
        line(delivery_date=WEEKS[1], price=30.0),
        line(delivery_date=WEEKS[2], order_id="o2", price=1.0),
    ]:
        folder = tmp_path / str(new_line["delivery_date"])
        data_dir = shop.write_tables(
            folder, order_lines=[line()], order_deliveries=[resent_line, new_line]
        )
        log_df = storage.restate_monthly_revenue(
            spark, data_dir, output=str(tmp_path / "ledger")
        )
    amounts = collect_rows(
        log_df.orderBy("delivery_date").select("amount_before", "amount_after")
    )
    assert amounts == [(10.0, 20.0), (20.0, 30.0), (30.0, 31.0)]


def test_correction_rewrites_one_date_partition_in_single_write(spark, tmp_path):
    store = LineStore(spark, str(tmp_path))
    store.start_from(shop.make_df(spark, HISTORY))
    files_before = list_data_files(tmp_path)
    with crash_in_write(2):
        store.upsert(
            clean_deliveries(
                shop.make_df(
                    spark, [line(delivery_date=WEEKS[0], price=3.0)], "order_deliveries"
                )
            )
        )
    assert [path.parent.name for path in files_before ^ list_data_files(tmp_path)] == [
        "date=2024-03-01"
    ] * 2
    assert sorted(collect_rows(store.table.read().select("price"))) == [
        (3.0,),
        (10.0,),
        (10.0,),
    ]
