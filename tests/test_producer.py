import json
import math
import re

from tests import shop
from tests.compare import get_physical_plan, collect_rows, fetch_sql_rows
from tests.shop import line
from tillroll.plans import live
from tillroll.plans.inputs_sql import HISTORY
from tillroll.sources.feed import accepted_messages, stream_feed
from tillroll.sources.producer import to_messages, write_feed


def test_feed_round_trips_all_clean_lines_in_order(strained, awkward_tables):
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY event_time, user_id, order_id, product_id, price, brand, category) AS number,
            strftime(event_time, '%Y-%m-%d %H:%M:%S UTC'), order_id, product_id, NULL, category, brand, price, user_id
        FROM {HISTORY} ORDER BY number"""
    messages_df = live.replay_order_feed(strained, awkward_tables).select(
        "message_id", "payload"
    )
    assert collect_rows(
        accepted_messages(messages_df).orderBy("message_id")
    ) == fetch_sql_rows(expected_sql, awkward_tables)


def test_nulls_and_infinite_price_are_serialized_explicitly(spark):
    (message,) = to_messages(
        shop.make_clean_df(
            spark, [line(event_time=None, order_id=None, price=math.inf)]
        )
    ).collect()
    expected = line(event_time=None, order_id=None, price="Infinity")
    assert json.loads(message["payload"]) | {"category_id": "1"} == expected


def test_stream_reads_files_in_order_and_write_feed_is_idempotent(spark, tmp_path):
    messages_df = to_messages(
        shop.make_clean_df(spark, [line(order_id=str(i)) for i in range(11)])
    )
    consumed_ids = []
    for _ in range(2):
        write_feed(messages_df, f"{tmp_path}/feed", messages_per_file=2)
    stream_df = stream_feed(spark, f"{tmp_path}/feed", maxFilesPerTrigger=1).select(
        "message_id"
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: consumed_ids.extend(row[0] for row in batch_df.collect())
    )
    writer.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert consumed_ids == list(range(1, 12))


def test_sorted_lines_with_ties_get_sequential_ids_without_extra_shuffle(strained):
    equivalent_times = ("2024-03-01 12:00:00", "2024-03-01 12:00:00 UTC")
    rows = [
        line(user_id=f"u{i:02}", event_time=time)
        for i in range(30)
        for time in equivalent_times
    ]
    messages_df = to_messages(shop.make_clean_df(strained, rows))
    shuffle_inputs = re.findall(
        r"\) Exchange\n(Input.*)", get_physical_plan(messages_df)
    )
    assert not any("user_id" in columns for columns in shuffle_inputs)
    expected = [(i + 1, f"u{i // 2:02}") for i in range(60)]
    assert sorted(collect_rows(messages_df.select("message_id", "user_id"))) == expected


def test_empty_history_yields_empty_feed(spark, empty_tables):
    assert collect_rows(live.replay_order_feed(spark, empty_tables)) == []
