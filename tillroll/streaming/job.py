"""Base classes that manage a streaming job's tables, checkpoint and run modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.times import SECONDS_PER_DAY
from tillroll.session import SHUFFLE_PARTITIONS_SETTING, setting, shuffle_partitions
from tillroll.sources import files
from tillroll.sources.feed import write_arrival_slices, stream_feed
from tillroll.sources.partitioned import PartitionedTable

# RocksDB keeps streaming state on executor disks instead of the JVM heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A query copies the session config at startup, so jobs sharing a session must start one at a time.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job with its output and checkpoint in ``folder``. Restarting it resumes from that checkpoint."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that sends the input stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def state_settings(self) -> dict[str, object]:
        """Return the state store settings, which apply only to this job's query."""
        return {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``, or ``availableNow`` if omitted."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _START_LOCK, ExitStack() as stack:
            for key, value in self.state_settings().items():
                stack.enter_context(setting(stream_df.sparkSession, key, value))
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def replay(
        self, archive_df: DataFrame, slice_seconds: int = SECONDS_PER_DAY
    ) -> DataFrame:
        """Replay archived messages in arrival order, one time slice per batch, and return the result.

        Intended for jobs that consume raw feed messages. Slices processed by a previous replay are skipped.
        """
        inbox_dir = f"{self.folder}/inbox"
        pending_dir, slice_names = write_arrival_slices(
            archive_df, inbox_dir, slice_seconds
        )
        # No-data micro-batches would advance the watermark nondeterministically.
        with setting(
            self.spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
        ):
            query = self.start(
                stream_feed(self.spark, f"{inbox_dir}/*"), every="0 seconds"
            )
        try:
            query.processAllAvailable()
            for slice_name in slice_names:
                files.move(self.spark, pending_dir, inbox_dir, [slice_name])
                # Wait twice: the first call may return after a file listing that started before the slice was moved.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def prepare_once(self, setup_fn: Callable[[], None]) -> None:
        """Run a setup step, such as fitting on historical data, unless a previous run in this folder completed it."""
        files.run_once(self.spark, f"{self.folder}/_PREPARED", setup_fn)


class TableJob(StreamJob):
    """A streaming job that persists state in its own partitioned tables rather than in Spark's state store.

    Duplicates and late data can arrive with unbounded delay, so no watermark could safely evict this state. Tables
    keep it out of memory, and each batch reads only the partitions its rows belong to.
    """

    # Number of batches between compactions of the small files that each batch adds.
    compact_every = 100

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._tables: list[PartitionedTable] = []

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark retries the batch after a crash."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._run_batch)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        for table in self._tables:
            table.recover()
        return super().start(stream_df, every)

    def table(self, name: str, schema: str, *partition_by: str) -> PartitionedTable:
        """Register and return a table managed by this job."""
        self._tables.append(
            PartitionedTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
        )
        return self._tables[-1]

    def compact(self, batch_id: int) -> None:
        """Compact the job's tables after a batch. That batch may still be retried."""
        for table in self._tables:
            table.compact()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries pin the shuffle partition count and disable AQE. Table updates need neither restriction, and
        # each shuffle partition would otherwise cost a task in every stage and a file in every output directory.
        with (
            setting(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"),
            setting(
                batch_df.sparkSession,
                SHUFFLE_PARTITIONS_SETTING,
                shuffle_partitions(self.spark),
            ),
        ):
            self.process(batch_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
