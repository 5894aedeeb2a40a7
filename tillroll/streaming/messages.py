"""Message-level streaming jobs: ingestion, data quality, late arrivals, feature encoding and price alerts.

A redelivered message has the same arrival time and payload as the original, so both land in the same partition.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillroll.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    parse_event_time,
    utc_date,
)
from tillroll.models.encoding import FeatureModel
from tillroll.models.price_caps import PriceCaps
from tillroll.operators.cleaning import (
    add_time_columns,
    clean_lines,
    dated,
    derive_columns,
    fill_defaults,
)
from tillroll.operators.ranking import count_rows
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources.feed import ACCEPTED, accepted_messages, decode_messages
from tillroll.streaming.hours import Hours
from tillroll.streaming.job import TableJob
from tillroll.workspace import cached

LATE_AFTER_SECONDS = 2 * SECONDS_PER_HOUR

_MESSAGE_KEY = ("message_id",)


def _with_received_date(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("received_date", utc_date(col("received_at")))


def _enrich_accepted_messages(messages_df: DataFrame) -> DataFrame:
    """Return accepted messages with ``received_date`` and the derived columns of a cleaned order line."""
    return derive_columns(
        fill_defaults(_with_received_date(accepted_messages(messages_df)))
    )


class AcceptMessages(TableJob):
    """Deduplicate accepted messages into the landing table, and quarantine rejects with their payload and status."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"message_id bigint, status string, {RAW_SCHEMA}, received_at timestamp, received_date date"
        self.landing = self.table("landing", schema, "received_date")
        self.quarantine = self.table(
            "quarantine", f"{schema}, payload string", "received_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == ACCEPTED
        # Only rejected payloads are stored, so null out the rest to reduce shuffle size.
        decoded_df = decode_messages(batch_df).withColumn(
            "payload", when(~is_accepted, col("payload"))
        )
        with cached(_with_received_date(decoded_df.distinct())) as messages_df:
            self.landing.append_new(messages_df.filter(is_accepted), _MESSAGE_KEY)
            self.quarantine.append_new(messages_df.filter(~is_accepted), _MESSAGE_KEY)

    def result(self) -> DataFrame:
        columns = ("message_id", "status", *RAW_COLUMNS)
        return (
            self.landing.read()
            .select(*columns)
            .union(self.quarantine.read().select(*columns))
        )


class QualityMonitor(TableJob):
    """Count deliveries, distinct messages, rejects and unparseable event times per arrival hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.receipts = self.table(
            "receipts",
            "message_id bigint, batch_id bigint, hour_start timestamp, status string, has_time boolean, "
            "n_rows bigint, received_date date",
            "received_date",
        )
        self.hours = self.table(
            "hours",
            "hour_start timestamp, n_received bigint, n_messages bigint, n_malformed bigint, n_missing bigint, "
            "n_not_positive bigint, n_accepted bigint, n_no_time bigint, received_date date",
            "received_date",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        group_columns = (
            "received_date",
            "hour_start",
            "message_id",
            "status",
            "has_time",
        )
        decoded_df = (
            _with_received_date(decode_messages(batch_df))
            .withColumn("hour_start", hour_start(col("received_at")))
            .withColumn("has_time", isnotnull(parse_event_time(col("event_time"))))
        )
        # Include the batch ID in the deduplication key, so redeliveries are counted but batch retries are not.
        with cached(
            count_rows(decoded_df, *group_columns).withColumn(
                "batch_id", lit(batch_id).cast("long")
            )
        ) as receipts_df:
            self.receipts.append_new(receipts_df, (*_MESSAGE_KEY, "batch_id"))
            affected_hours = Hours.of(receipts_df, "hour_start")
        status = col("status")
        counts_df = (
            affected_hours.read(self.receipts, "hour_start")
            .groupBy(*group_columns)
            .agg(F.sum("n_rows").alias("n_rows"))
            .groupBy("received_date", "hour_start")
            .agg(
                F.sum("n_rows").alias("n_received"),
                count("*").alias("n_messages"),
                count_if(status == "malformed").alias("n_malformed"),
                count_if(status.isin("missing_price", "missing_user")).alias(
                    "n_missing"
                ),
                count_if(status == "price_not_positive").alias("n_not_positive"),
                count_if(status == ACCEPTED).alias("n_accepted"),
                count_if((status == ACCEPTED) & ~col("has_time")).alias("n_no_time"),
            )
        )
        affected_hours.replace(self.hours, "hour_start", counts_df)

    def result(self) -> DataFrame:
        return self.hours.read().drop("received_date")


class LateArrivals(TableJob):
    """Store late messages separately, and report on-time counts, late counts and late amounts per event-time hour."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_seconds: int = LATE_AFTER_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self.late_after_seconds = late_after_seconds
        base_schema = "message_id bigint, event_time timestamp, date date"
        detail_schema = "received_at timestamp, order_id string, product_id string, user_id string, price double"
        self.on_time = self.table("on_time", base_schema, "date")
        self.late = self.table("late", f"{base_schema}, {detail_schema}", "date")
        self.hours = self.table(
            "hours",
            "hour_start timestamp, n_on_time bigint, n_late bigint, late_amount double, date date",
            "date",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deadline = timestamp_seconds(
            unix_seconds("event_time") + self.late_after_seconds
        )
        is_late = col("received_at") > deadline
        timestamped_df = dated(add_time_columns(accepted_messages(batch_df))).select(
            *self.late.schema.names
        )
        with cached(timestamped_df.distinct()) as messages_df:
            self.on_time.append_new(messages_df.filter(~is_late), _MESSAGE_KEY)
            self.late.append_new(messages_df.filter(is_late), _MESSAGE_KEY)
            affected_hours = Hours.of(messages_df, "event_time")
        on_time_df = affected_hours.read(self.on_time, "event_time").withColumn(
            "is_late", lit(False)
        )
        counts_df = (
            affected_hours.read(self.late, "event_time")
            .withColumn("is_late", lit(True))
            .unionByName(on_time_df, allowMissingColumns=True)
            .groupBy("date", hour_start(col("event_time")).alias("hour_start"))
            .agg(
                count_if(~col("is_late")).alias("n_on_time"),
                count_if("is_late").alias("n_late"),
                F.sum(when(col("is_late"), col("price")).otherwise(0.0)).alias(
                    "late_amount"
                ),
            )
        )
        affected_hours.replace(self.hours, "hour_start", counts_df)

    def result(self) -> DataFrame:
        return self.hours.read().drop("date")


class EncodeMessages(TableJob):
    """Encode each accepted message as a feature vector, using a static model fitted on historical data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.model_folder = f"{folder}/model"
        self.encoded = self.table(
            "encoded",
            "message_id bigint, brand string, category string, price double, brand_idx double, "
            "category_idx double, features_scaled array<double>, received_date date",
            "received_date",
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Fit the model on raw historical rows and save it, unless the job already has one."""
        self.prepare_once(
            lambda: FeatureModel.fit(clean_lines(history_df)).save(self.model_folder)
        )

    @cached_property
    def model(self) -> FeatureModel:
        """The saved model, loaded once for all batches."""
        return FeatureModel.load(self.spark, self.model_folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        input_columns = (
            "message_id",
            "received_date",
            "brand",
            "category",
            "price",
            "quantity",
            "total_amount",
        )
        self.encoded.append_new(
            self.model.transform(
                _enrich_accepted_messages(batch_df).select(*input_columns).distinct()
            ),
            _MESSAGE_KEY,
        )

    def result(self) -> DataFrame:
        return self.encoded.read().drop("received_date")


class PriceAlerts(TableJob):
    """Emit one alert for each accepted message priced above its category's historical price cap."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.caps_path = f"{folder}/caps"
        self.alerts = self.table(
            "alerts",
            "message_id bigint, user_id string, product_id string, category string, price double, cap double, "
            "received_date date",
            "received_date",
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Fit the price caps on raw historical rows and save them, unless the job already has them."""
        self.prepare_once(
            lambda: PriceCaps.fit(clean_lines(history_df)).save(self.caps_path)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = PriceCaps.load(self.spark, self.caps_path).exceeded_by(
            _enrich_accepted_messages(batch_df)
        )
        self.alerts.append_new(
            alerts_df.select(*self.alerts.schema.names).distinct(), _MESSAGE_KEY
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("received_date")
