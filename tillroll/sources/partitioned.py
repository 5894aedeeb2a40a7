"""Parquet datasets partitioned by month, day or batch, with append, upsert, overwrite and compaction support."""

import secrets
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
)
from pyspark.sql.types import StructType

from tillroll.operators.joins import fits_broadcast, join_on_key
from tillroll.operators.reshape import create_empty_df
from tillroll.session import setting
from tillroll.sources import files, staging
from tillroll.workspace import cached

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Compacted files are often smaller than their combined inputs, so a single pass may not reach the target size.
_COMPACTION_PASSES = 3
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A partition is identified by its value as a string; None identifies the null partition.
Partition = str | None
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writer options that override the session's partition overwrite mode.
_STATIC_OVERWRITE = {"partitionOverwriteMode": "static"}
_DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}


class VerificationError(RuntimeError):
    """Raised when a stored dataset does not have the expected schema or row count."""


class PartitionedTable:
    """A single-writer partitioned Parquet dataset whose updates touch only the affected partitions.

    The last column of ``partition_by`` identifies a partition and must determine the preceding columns, as a date
    determines its month. Its values are months, dates or integers. Every write except ``append`` is idempotent
    and can be retried after a partial failure without losing or duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = ("year_month",),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)

    def folders(self) -> dict[Partition, str]:
        """Map each existing partition to its directory, without reading any data files."""
        pattern = "/".join(
            [self.path, *(f"{column}=*" for column in self.partition_by)]
        )
        partition_dirs = {
            path.rpartition("=")[2]: path for path in files.glob(self.spark, pattern)
        }
        return {
            None if value == _NULL_PARTITION else value: path
            for value, path in partition_dirs.items()
        }

    def file_sizes(self) -> dict[Partition, dict[str, int]]:
        """Return file sizes in bytes, keyed by partition and then by file path."""
        return {
            partition: files.file_sizes(self.spark, path)
            for partition, path in self.folders().items()
        }

    def file_counts(self) -> Column:
        """Return a column expression for the current number of files in each row's partition."""
        counts = {
            partition: len(sizes) for partition, sizes in self.file_sizes().items()
        }
        return self._by_partition(counts).cast("long")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self._partition()).distinct().collect()}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table in schema column order, listing files only in the requested partitions."""
        staging.check_no_pending_swaps(self.spark, self.path)
        dirs = self.folders()
        selected = dirs.keys() if partitions is None else dirs.keys() & set(partitions)
        if not selected:
            return create_empty_df(self.spark, self.schema)
        paths = (
            [self.path]
            if len(selected) == len(dirs)
            else sorted(dirs[partition] for partition in selected)
        )
        return self._scan(paths).select(*self.schema.names)

    def overwrite(self, df: DataFrame, prepartitioned: bool = False) -> int:
        """Overwrite the whole table, including partitions absent from ``df``, and return the number of rows written.

        Set ``prepartitioned`` to skip the shuffle when each task already holds only a few table partitions.
        """
        observation = Observation()
        df = df.select(*self.schema.names) if prepartitioned else self._balance(df)
        self._write(
            df.observe(observation, count("*").alias("n_rows")),
            "overwrite",
            _STATIC_OVERWRITE,
        )
        return observation.get["n_rows"]

    def verify(self, expected_count: int) -> None:
        """Read the dataset with schema inference, and raise if its schema or row count is not as expected."""
        actual_count = 0
        if self.folders():
            stored_df = self.spark.read.parquet(self.path)
            expected_dtypes = [
                (field.name, field.dataType.simpleString()) for field in self.schema
            ]
            data_dtypes = [
                column
                for column in expected_dtypes
                if column[0] not in self.partition_by
            ]
            partition_columns = tuple(stored_df.columns[len(data_dtypes) :])
            if (
                stored_df.dtypes[: len(data_dtypes)] != data_dtypes
                or partition_columns != self.partition_by
            ):
                raise VerificationError(
                    f"{self.path} has the columns {stored_df.dtypes} instead of {expected_dtypes}."
                )
            actual_count = stored_df.count()
        if actual_count != expected_count:
            raise VerificationError(
                f"{self.path} has {actual_count} rows instead of {expected_count}."
            )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating against existing data."""
        self.recover()
        self._append(df)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table.

        ``df`` must have one row per key, and a key must always map to the same partition. Key matching is null-safe.
        """
        self.recover()
        if not self.folders():
            self._append(df)
            return
        with cached(df) as source_df:
            partitions = self.partitions_of(source_df)
            if partitions:
                self._append(
                    join_on_key(
                        source_df,
                        self._stored_versions(source_df, keys, partitions),
                        keys,
                        "left_anti",
                    )
                )

    def upsert(self, df: DataFrame, keys: Sequence[str], rank: Column) -> None:
        """Insert new keys as in ``append_new``, and update existing rows when the incoming ``rank`` is lower.

        ``rank`` must not be null. Only partitions with updates are rewritten; insert-only partitions are appended to.
        """
        self.recover()
        if not self.folders():
            self._append(df)
            return
        with cached(df) as source_df:
            partitions = self.partitions_of(source_df)
            existing_df = self._stored_versions(source_df, keys, partitions).select(
                *keys, rank.alias("_stored_rank")
            )
            should_upsert = coalesce(rank < col("_stored_rank"), lit(True))
            with cached(
                join_on_key(source_df, existing_df, keys, "left").filter(should_upsert)
            ) as upserts_df:
                self._store_winners(upserts_df, keys)

    def refresh(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must not be derived from this table."""
        self.recover()
        self._write(self._balance(df), "overwrite", _DYNAMIC_OVERWRITE)

    def rewrite(self, partitions: Iterable[Partition], df: DataFrame) -> None:
        """Replace ``partitions`` with ``df``, which may be derived from them. Rows in other partitions are appended."""
        self.recover()
        dirs = self.folders()
        selected = dirs.keys() & set(partitions)
        old_paths = [
            path
            for partition in selected
            for path in files.glob(self.spark, f"{dirs[partition]}/*.parquet")
        ]
        self._swap(old_paths, self._balance(df))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite undersized and oversized files into files of about ``target_bytes``, leaving the rest in place."""
        self.recover()
        for _ in range(_COMPACTION_PASSES):
            candidates = {
                partition: _select_files_to_compact(sizes, target_bytes)
                for partition, sizes in self.file_sizes().items()
            }
            target_counts = {
                partition: max(1, round(sum(sizes.values()) / target_bytes))
                for partition, sizes in candidates.items()
                if sizes
            }
            if not target_counts:
                return
            paths = [path for sizes in candidates.values() for path in sizes]
            self._swap(paths, self._deal_into_files(self._scan(paths), target_counts))

    def recover(self) -> None:
        """Complete any interrupted rewrite. Called before each incremental write to the table."""
        staging.finish_pending_swaps(self.spark, self.path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories or files, using one listing task per core instead of one per path."""
        with setting(
            self.spark,
            _LISTING_TASKS_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _partition(self) -> Column:
        return col(self.partition_by[-1]).cast("string")

    def _folder_name(self) -> Column:
        return coalesce(self._partition(), lit(_NULL_PARTITION))

    def _by_partition(self, mapping: dict[Partition, int]) -> Column:
        map_keys = lit([partition or _NULL_PARTITION for partition in mapping]).cast(
            "array<string>"
        )
        return map_from_arrays(map_keys, lit(list(mapping.values())))[
            self._folder_name()
        ]

    def _stored_versions(
        self, source_df: DataFrame, keys: Sequence[str], partitions: set[Partition]
    ) -> DataFrame:
        """Return existing rows matching a source key. Spark can avoid shuffling the table if the source is small."""
        return join_on_key(
            self.read(partitions), source_df.select(*keys), keys, "left_semi"
        )

    def _store_winners(self, upserts_df: DataFrame, keys: Sequence[str]) -> None:
        """Write inserts and updates. A non-null ``_stored_rank`` marks a row as an update."""
        update_counts = dict(
            upserts_df.groupBy(self._partition()).agg(count("_stored_rank")).collect()
        )
        updated_partitions = {
            partition for partition, n_updates in update_counts.items() if n_updates
        }
        if not updated_partitions:
            if update_counts:
                self._append(upserts_df)
            return
        updated_keys_df = upserts_df.filter(isnotnull("_stored_rank")).select(*keys)
        if fits_broadcast(updated_keys_df):
            updated_keys_df = broadcast(updated_keys_df)
        unchanged_df = join_on_key(
            self.read(updated_partitions), updated_keys_df, keys, "left_anti"
        )
        self.rewrite(
            updated_partitions,
            unchanged_df.union(upserts_df.select(*self.schema.names)),
        )

    def _balance(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files; Spark splits skewed partitions across tasks."""
        return df.select(*self.schema.names).hint("rebalance", *self.partition_by)

    def _deal_into_files(
        self, df: DataFrame, target_counts: dict[Partition, int]
    ) -> DataFrame:
        """Repartition to one task per output file, distributing each table partition's rows evenly over its files."""
        *offsets, n_tasks = accumulate(target_counts.values(), initial=0)
        task_offset = self._by_partition(dict(zip(target_counts, offsets, strict=True)))
        file_index = pmod(
            F.hash("_metadata.file_path", "_metadata.row_index"),
            self._by_partition(target_counts),
        )
        return df.repartitionById(n_tasks, task_offset + file_index).select(
            *self.schema.names
        )

    def _write(self, df: DataFrame, mode: str, options: dict[str, object]) -> None:
        df.write.format("parquet").partitionBy(*self.partition_by).mode(mode).options(
            **options
        ).save(self.path)

    def _append(self, df: DataFrame) -> None:
        # Use a random attempt ID: Hadoop commits all task output under that ID, including output left by a killed job.
        self._write(
            self._balance(df),
            "append",
            {"mapreduce.job.application.attempt.id": secrets.randbits(31)},
        )

    def _swap(self, paths: Iterable[str], repartitioned_df: DataFrame) -> None:
        """Replace the files at ``paths`` with already repartitioned data in a single staged write."""
        relative_paths = [
            "/".join(path.split("/")[-len(self.partition_by) - 1 :]) for path in paths
        ]
        writer = repartitioned_df.write.format("parquet").partitionBy(
            *self.partition_by
        )
        staging.swap_files(self.spark, self.path, relative_paths, writer.save)


def _select_files_to_compact(
    sizes: dict[str, int], target_bytes: int
) -> dict[str, int]:
    """Select a partition's files for compaction: those under half or over twice the target size.

    If the selected files total less than half the target, also include the smallest remaining file.
    """
    selected = {
        path: size
        for path, size in sizes.items()
        if not target_bytes / 2 <= size <= target_bytes * 2
    }
    if (
        selected
        and sum(selected.values()) < target_bytes / 2
        and (remaining := sizes.keys() - selected.keys())
    ):
        smallest_file = min(sorted(remaining), key=sizes.get)
        selected[smallest_file] = sizes[smallest_file]
    return (
        selected if len(selected) > 1 or sum(selected.values()) > target_bytes else {}
    )
