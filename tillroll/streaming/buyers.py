"""Streaming jobs that maintain per-buyer RFM metrics and shopping sessions.

Each micro-batch writes rows only for the buyers it affects. Those rows are merged on read and during compaction.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    max_by,
)
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.times import utc_date
from tillroll.operators import sessions
from tillroll.operators.cleaning import (
    add_time_columns,
    clean_lines,
    dated,
    drop_missing,
    valid_rows,
)
from tillroll.operators.customers import buyer_totals, merge_totals, rfm_from_totals
from tillroll.operators.joins import join_on_key
from tillroll.schema import LINE_KEY
from tillroll.session import SHUFFLE_PARTITIONS_SETTING
from tillroll.sources import files
from tillroll.sources.feed import accepted_messages
from tillroll.sources.partitioned import Partition
from tillroll.sources.tables import replace_table
from tillroll.streaming.job import TableJob
from tillroll.workspace import cached

_HISTORY_BATCH_ID = -1
_ORDER_KEY = ["user_id", "order_id"]
_ORDERS_SCHEMA = "user_id string, order_id string"
_ORDERS_PER_STORE = 4_000_000
# Tracking the state row count costs an extra lookup per new key and is only used in progress reports.
_COUNT_KEYS_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_TOTALS_SCHEMA = (
    "user_id string, first_date date, last_date date, frequency bigint, amount double"
)


def _batch_id_literal(batch_id: int) -> Column:
    return lit(batch_id).cast("long")


class UserRfm(TableJob):
    """Maintain per-buyer RFM metrics, bootstrapped from historical data and updated from a stream of raw rows.

    ``users`` stores each buyer's totals plus one partition of deltas per batch. A retried batch overwrites its own
    partition. ``ledger`` stores processed lines by date, so a batch reads only the dates it contains to detect
    duplicates and price increases. An order can span any dates, so known orders are tracked in Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history_orders = f"{folder}/history_orders"
        self.ledger = self.table(
            "ledger",
            "raw_time string, order_id string, product_id string, user_id string, total_amount double, "
            "batch_id bigint, year_month string, date date",
            "year_month",
            "date",
        )
        self.users = self.table(
            "users", f"{_TOTALS_SCHEMA}, batch_id bigint", "batch_id"
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Backfill the tables from raw historical rows, unless already done. Call this before the first batch."""

        def backfill() -> None:
            lines_df = dated(clean_lines(history_df, keep=["raw_time"])).withColumn(
                "batch_id", _batch_id_literal(_HISTORY_BATCH_ID)
            )
            self.ledger.overwrite(lines_df)
            # Rereading the date-partitioned ledger avoids caching and reduces most orders to one row before the shuffle.
            orders_df = buyer_totals(self.ledger.read(), per_order=True)
            # The state store inserts sorted keys faster than unsorted ones.
            stored_df = replace_table(
                orders_df.sortWithinPartitions(*_ORDER_KEY), self.history_orders
            )
            self.users.overwrite(
                merge_totals(stored_df).withColumn(
                    "batch_id", _batch_id_literal(_HISTORY_BATCH_ID)
                )
            )

        self.prepare_once(backfill)

    def state_settings(self) -> dict[str, object]:
        """Use one state store per core unless the history needs more, since each batch commits every store."""
        settings = super().state_settings() | {_COUNT_KEYS_SETTING: "false"}
        if files.glob(self.spark, f"{self.folder}/checkpoint/offsets/[0-9]*"):
            # A restarted query restores the number of state stores from its checkpoint.
            return settings
        min_stores = math.ceil(self._orders_of_history().count() / _ORDERS_PER_STORE)
        n_stores = max(min_stores, self.spark.sparkContext.defaultParallelism)
        return settings | {SHUFFLE_PARTITIONS_SETTING: n_stores}

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that passes ``process`` the raw rows plus one ``opens_order`` marker row per new order."""
        incoming_df = drop_missing(
            dated(add_time_columns(valid_rows(stream_df))), _ORDER_KEY
        )
        # The first batch loads the historical orders into the state store.
        history_df = drop_missing(
            stream_df.sparkSession.readStream.schema(_ORDERS_SCHEMA).parquet(
                self.history_orders
            ),
            _ORDER_KEY,
        )
        orders_df = history_df.select(
            *_ORDER_KEY, lit(False).alias("opens_order")
        ).union(incoming_df.select(*_ORDER_KEY, lit(True)))
        return super().writer(
            stream_df.unionByName(
                orders_df.dropDuplicates(_ORDER_KEY), allowMissingColumns=True
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.filter(~col("opens_order").eqNullSafe(False))
        ) as incoming_df:
            # Spark commits a batch's state only if all its partitions are consumed.
            if not incoming_df.count():
                return
            lines_df = dated(clean_lines(incoming_df, keep=["raw_time"])).select(
                *LINE_KEY, "date", "year_month", "total_amount"
            )
            new_orders_df = incoming_df.filter("opens_order").select(*_ORDER_KEY)
            if batch_id == 0:
                new_orders_df = new_orders_df.join(
                    self._orders_of_history(), _ORDER_KEY, "left_anti"
                )
            with cached(lines_df), cached(
                self._gains(lines_df, batch_id)
            ) as changed_lines_df:
                deltas_df = changed_lines_df.select(
                    "user_id", "date", "date", lit(0), "gain"
                ).union(
                    new_orders_df.select(
                        "user_id", lit(None), lit(None), lit(1), lit(0.0)
                    )
                )
                totals_df = merge_totals(
                    deltas_df.toDF(
                        "user_id", "first_date", "last_date", "frequency", "amount"
                    )
                )
                self.users.refresh(
                    totals_df.withColumn("batch_id", _batch_id_literal(batch_id))
                )
                self._after_update(incoming_df, changed_lines_df, batch_id)
                # A retried batch appends duplicate lines, which is safe because ledger lookups aggregate by key.
                self.ledger.append(
                    changed_lines_df.withColumn("batch_id", _batch_id_literal(batch_id))
                )

    def compact(self, batch_id: int) -> None:
        """Merge the deltas of all previous batches into one totals row per buyer, and compact the ledger."""
        prior_partitions = [
            partition for partition in self.users.folders() if int(partition) < batch_id
        ]
        merged_df = merge_totals(self.users.read(prior_partitions))
        self.users.rewrite(
            prior_partitions,
            merged_df.withColumn("batch_id", _batch_id_literal(_HISTORY_BATCH_ID)),
        )
        self.ledger.compact()

    def result(self) -> DataFrame:
        return rfm_from_totals(merge_totals(self.users.read()))

    def _orders_of_history(self) -> DataFrame:
        return self.spark.read.schema(_ORDERS_SCHEMA).parquet(self.history_orders)

    def _after_update(
        self, incoming_df: DataFrame, changed_lines_df: DataFrame, batch_id: int
    ) -> None:
        """Subclass hook called after a batch has been written to ``users``."""

    def _gains(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new or higher-priced lines with their spend delta (``gain``) and previous batch (``counted_in``)."""
        ledger_df = self.ledger.read(self.ledger.partitions_of(lines_df)).filter(
            col("batch_id") < batch_id
        )
        previous_df = (
            join_on_key(ledger_df, lines_df.select(*LINE_KEY), LINE_KEY, "left_semi")
            .groupBy(*LINE_KEY)
            .agg(
                F.max("total_amount").alias("counted"),
                F.max("batch_id").alias("counted_in"),
            )
        )
        previous_amount = coalesce("counted", lit(0.0))
        return (
            join_on_key(lines_df, previous_df, LINE_KEY, "left")
            .filter(col("total_amount") > previous_amount)
            .withColumn("gain", col("total_amount") - previous_amount)
        )


class RfmChanges(UserRfm):
    """Log per-buyer RFM changes by arrival date. Each batch must hold messages received on one day; see ``replay``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{_TOTALS_SCHEMA}, n_new bigint, n_repriced bigint, batch_id bigint, arrival_date date"
        self.changes = self.table("changes", schema, "arrival_date", "batch_id")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(accepted_messages(stream_df))

    def result(self) -> DataFrame:
        """Return one row per arrival date and buyer, even if a growing archive split a day across batches."""
        latest_values = (
            max_by(name, "batch_id").alias(name)
            for name in ("first_date", "last_date", "frequency")
        )
        return (
            self.changes.read()
            .groupBy("arrival_date", "user_id")
            .agg(
                F.sum("n_new").alias("n_new"),
                F.sum("n_repriced").alias("n_repriced"),
                *latest_values,
                F.round(max_by("amount", "batch_id"), 2).alias("monetary"),
            )
        )

    def _after_update(
        self, incoming_df: DataFrame, changed_lines_df: DataFrame, batch_id: int
    ) -> None:
        arrival_date = incoming_df.agg(
            utc_date(F.max("received_at")).cast("string")
        ).first()[0]
        same_day_batch_ids = (
            int(partition)
            for partition, path in self.changes.folders().items()
            if f"/arrival_date={arrival_date}/" in path
        )
        counts_df = changed_lines_df.groupBy("user_id").agg(
            count_if(isnull("counted_in")).alias("n_new"),
            count_if(
                col("counted_in") < min(same_day_batch_ids, default=batch_id)
            ).alias("n_repriced"),
        )
        totals_df = merge_totals(
            self.users.read().join(counts_df, "user_id", "left_semi")
        )
        partition_columns = {
            "batch_id": _batch_id_literal(batch_id),
            "arrival_date": lit(arrival_date).cast("date"),
        }
        self.changes.refresh(
            counts_df.join(totals_df, "user_id").withColumns(partition_columns)
        )


class UserSessions(TableJob):
    """Sessionize each buyer's purchases from a stream of raw rows. A late purchase can extend a session or merge two.

    Each batch appends a new version of every affected session, aggregated over only that session's dates.
    Sessions are partitioned by start and end date, so a batch can prune the partitions it cannot affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = sessions.SESSION_GAP_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.purchases = self.table(
            "purchases",
            "user_id string, event_time timestamp, order_id string, product_id string, date date",
            "date",
        )
        self.versions = self.table(
            "sessions",
            "user_id string, session_start timestamp, session_end timestamp, n_orders bigint, n_products bigint, "
            "days string",
            "days",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = self.purchases.schema.names
        with cached(
            dated(add_time_columns(batch_df)).select(*columns).distinct()
        ) as purchases_df:
            self.purchases.append_new(purchases_df, columns)
            spans_df = sessions.purchase_spans(purchases_df, self.gap_seconds)
            candidates_df = self._stored_on(
                self.purchases.partitions_of(
                    sessions.explode_session_dates(spans_df, self.gap_seconds)
                )
            )
            with cached(
                sessions.explode_session_dates(
                    sessions.merge_sessions(candidates_df, spans_df, self.gap_seconds)
                )
            ) as session_dates_df:
                sessions_df = sessions.aggregate_sessions(
                    session_dates_df,
                    self.purchases.read(self.purchases.partitions_of(session_dates_df)),
                )
                date_bounds = (
                    utc_date(col(name)).cast("string")
                    for name in ("session_start", "session_end")
                )
                self.versions.append(
                    sessions_df.withColumn("days", concat_ws("_", *date_bounds))
                )

    def compact(self, batch_id: int) -> None:
        """Drop superseded session versions and compact the purchases table."""
        self.versions.rewrite(
            self.versions.folders(), sessions.get_latest_sessions(self.versions.read())
        )
        self.purchases.compact()

    def result(self) -> DataFrame:
        return sessions.get_latest_sessions(self.versions.read()).drop("days")

    def _stored_on(self, dates: set[Partition]) -> DataFrame:
        """Read sessions overlapping any of ``dates``. Uses NumPy because Python dates stop at the year 9999."""
        date_array = np.array(sorted(dates), "datetime64[D]")
        date_ranges = {
            name: np.array(name.split("_"), "datetime64[D]")
            for name in self.versions.folders()
        }
        overlapping = [
            name
            for name, (start, end) in date_ranges.items()
            if ((start <= date_array) & (date_array <= end)).any()
        ]
        return self.versions.read(overlapping)
