import math

from tests import shop
from tests.compare import collect_rows
from tillroll.sources import files
from tillroll.sources.feed import decode_messages, write_arrival_slices
from tillroll.sources.tables import read_table

VALID_PAYLOAD = '{"user_id": "u", "price": 2.5}'
# Synthetic payloads, some deliberately invalid, mapped to the expected (status, user_id, price).
PAYLOADS = {
    VALID_PAYLOAD: ("accepted", "u", 2.5),
    f" \n{VALID_PAYLOAD}\t": ("accepted", "u", 2.5),
    '{"user_id": 48600000001002149891234, "price": 3}': (
        "accepted",
        "48600000001002149891234",
        3.0,
    ),
    '{"user_id": "", "price": 1e2, "extra": {"price": [0]}, "_error": 1}': (
        "accepted",
        "",
        100.0,
    ),
    '{"user_id": "\\u044f", "price": 1e999, "event_time": "soon"}': (
        "accepted",
        "я",
        math.inf,
    ),
    '{"user_id": "u", "price": 0}': ("price_not_positive", "u", 0.0),
    '{"user_id": null, "price": -1}': ("missing_user", None, -1.0),
    '{"User_Id": "u", "price": 1}': ("missing_user", None, 1.0),
    '{"user_id": "u", "price": "2.5"}': ("missing_price", "u", None),
    '{"user_id": "u", "price": "NaN"}': ("missing_price", "u", None),
    '{"price": true, "user_id": "u"}': ("missing_price", "u", None),
    '{"price": [1], "user_id": "u"}': ("missing_price", "u", None),
    "{}": ("missing_price", None, None),
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"x"',
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD[:-1],
    f"{VALID_PAYLOAD} x",
    VALID_PAYLOAD * 2,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD}]",
]
# Strings interrupted by an invalid escape or a newline, where a lenient parser could recover and continue.
MALFORMED_PAYLOADS += [
    '{"brand": "a\\q, "user_id": "u", "price": 1}',
    '{"price": 1, "user_id": "u\n}',
]


def test_decode_messages_returns_expected_status_and_values(spark):
    expected = PAYLOADS | dict.fromkeys(MALFORMED_PAYLOADS, ("malformed", None, None))
    decoded_df = decode_messages(shop.columns(spark, payload=list(expected)))
    assert {
        row[0]: row[1:]
        for row in collect_rows(
            decoded_df.select("payload", "status", "user_id", "price")
        )
    } == expected


def test_replay_is_ordered_complete_and_resumable(spark, awkward_tables, tmp_path):
    archive_df = read_table(spark, awkward_tables, "order_messages")
    inbox_dir = f"{tmp_path}/inbox"
    staging_dir, (first_slice, *_) = write_arrival_slices(archive_df, inbox_dir, 7200)
    files.move(spark, staging_dir, inbox_dir, [first_slice])
    staging_dir, remaining_slices = write_arrival_slices(archive_df, inbox_dir, 7200)
    slice_paths = [
        f"{inbox_dir}/{first_slice}",
        *(f"{staging_dir}/{name}" for name in remaining_slices),
    ]
    arrival_times = [
        time
        for path in slice_paths
        for time in sorted(collect_rows(spark.read.parquet(path).select("received_at")))
    ]
    assert len(slice_paths) > 2
    assert arrival_times == sorted(collect_rows(archive_df.select("received_at")))


def test_large_slice_is_read_as_multiple_partitions(spark, tmp_path):
    archive_df = spark.range(30_000).selectExpr(
        "id message_id", "timestamp_seconds(id) received_at", "'' payload"
    )
    staging_dir, (slice_name,) = write_arrival_slices(
        archive_df, f"{tmp_path}/inbox", 86_400
    )
    partition_ids_df = spark.read.parquet(f"{staging_dir}/{slice_name}").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        n_rows for _, n_rows in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 30_000
    assert len(partition_sizes) >= min(2, spark.sparkContext.defaultParallelism)
