"""Persisted order history, updated incrementally from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, struct, unix_date

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.deliveries import (
    get_earliest_versions,
    get_latest_versions,
    compute_restatements,
)
from tillroll.operators.revenue import monthly_revenue
from tillroll.schema import CLEAN_SCHEMA, LINE_KEY
from tillroll.sources import files
from tillroll.sources.partitioned import Partition, PartitionedTable
from tillroll.workspace import materialize

_LINES_SCHEMA = f"raw_time string, {CLEAN_SCHEMA}, delivery_date date"
_REVENUE_SCHEMA = "year_month string, total_amount double"
_RESTATEMENTS_SCHEMA = (
    "delivery_date date, year_month string, n_inserted bigint, n_replaced bigint, "
    "amount_before double, amount_after double"
)


class LineStore:
    """Clean order lines partitioned by month and day, one per raw key, with their delivery date (null for history).

    The load methods accept ``clean_deliveries`` output for one delivery or a whole backlog. A backlog rewrites only
    the date partitions with corrections, once each. Loads are idempotent and safe to resume after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, path, _LINES_SCHEMA, ["year_month", "date"]
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Clean the raw ``history_df`` rows and load them into the store, unless it is already initialized."""
        lines = clean_lines(history_df, keep=["raw_time"]).withColumn(
            "delivery_date", lit(None).cast("date")
        )
        files.run_once(
            self.table.spark,
            f"{self.table.path}/_PREPARED",
            lambda: self.table.overwrite(lines),
        )

    def read_months(self, months: set[Partition]) -> DataFrame:
        """Read the order lines for the given months, excluding those with a null date."""
        return self.table.read(
            day
            for day in self.table.folders()
            if day and day[: len("yyyy-MM")] in months
        )

    def append_new(self, deliveries_df: DataFrame) -> None:
        """Append the delivered lines with new keys. Existing lines are never updated."""
        self.table.append_new(get_earliest_versions(deliveries_df), LINE_KEY)

    def upsert(self, deliveries_df: DataFrame) -> None:
        """Insert new lines and fully replace existing ones with later versions, even if the price is lower."""
        latest_first = struct(isnull("delivery_date"), -unix_date("delivery_date"))
        self.table.upsert(get_latest_versions(deliveries_df), LINE_KEY, latest_first)


class RevenueLedger:
    """A line store with a monthly revenue table and a per-delivery restatement log."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.store = LineStore(spark, f"{base_dir}/lines")
        self.revenue = PartitionedTable(
            spark, f"{base_dir}/monthly_revenue", _REVENUE_SCHEMA
        )
        self.log = PartitionedTable(
            spark, f"{base_dir}/restatements", _RESTATEMENTS_SCHEMA, ["delivery_date"]
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Load the line store and revenue table from raw ``history_df`` rows, unless they are already initialized."""
        self.store.start_from(history_df)

        def write_monthly_revenue() -> None:
            self.revenue.overwrite(monthly_revenue(self.store.table.read()))

        files.run_once(
            self.revenue.spark, f"{self.revenue.path}/_PREPARED", write_monthly_revenue
        )

    def upsert(self, deliveries_df: DataFrame) -> None:
        """Upsert ``clean_deliveries`` output, log the restatements and refresh revenue for the affected months."""
        self.store.table.recover()
        deliveries_df = materialize(deliveries_df)
        affected_months = self.revenue.partitions_of(deliveries_df)
        # Write the log first, while the store still holds its pre-upsert state. Reruns preserve existing log entries.
        self.log.append_new(
            compute_restatements(
                self.store.read_months(affected_months), deliveries_df
            ),
            ("delivery_date", "year_month"),
        )
        self.store.upsert(deliveries_df)
        self.revenue.refresh(monthly_revenue(self.store.read_months(affected_months)))
