"""Crash-recoverable file replacement for Parquet datasets.

New files are written once, in their final layout, to a directory under ``_staging``. A marker file then lists the files
they replace. From that point the commit only renames files, so the next writer can retry it after a crash. Replaced
files are not deleted but moved to ``_replaced``, which readers ignore and the dataset owner may clean up.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from tillroll.sources import files

_READY, _DONE = "_READY", "_DONE"


class UnfinishedRewriteError(RuntimeError):
    """Raised when a dataset may be missing files because a rewrite is in progress or was interrupted."""


def swap_files(
    spark: SparkSession,
    table_dir: str,
    old_paths: Iterable[str],
    write_fn: Callable[[str], None],
) -> None:
    """Replace ``old_paths``, relative to ``table_dir``, with the files ``write_fn`` writes to a staging directory.

    A path starting with an underscore is a metadata directory, which ``write_fn`` must recreate under the same name.
    """
    staging_dir = f"{table_dir}/_staging/{uuid.uuid4().hex}"
    write_fn(staging_dir)
    files.write_text(spark, f"{staging_dir}/{_READY}", "\n".join(old_paths))
    _publish(spark, table_dir, staging_dir)
    # Delete the marker first, so a partially deleted staging directory is never mistaken for a pending swap.
    for path in (f"{staging_dir}/{_READY}", staging_dir):
        fs, hadoop_path = files.resolve(spark, path)
        fs.delete(hadoop_path, True)


def check_no_pending_swaps(spark: SparkSession, table_dir: str) -> None:
    """Raise ``UnfinishedRewriteError`` if the dataset has an incomplete file swap."""
    if _list_pending_swaps(spark, table_dir):
        raise UnfinishedRewriteError(
            f"{table_dir} is being rewritten. If its writer has stopped, run that job again."
        )


def finish_pending_swaps(spark: SparkSession, table_dir: str) -> None:
    """Complete swaps left by an interrupted run. Their staging directories are marked as done and left in place."""
    for staging_dir in _list_pending_swaps(spark, table_dir):
        _publish(spark, table_dir, staging_dir)


def _list_pending_swaps(spark: SparkSession, table_dir: str) -> list[str]:
    ready_dirs = [
        marker.removesuffix(f"/{_READY}")
        for marker in files.glob(spark, f"{table_dir}/_staging/*/{_READY}")
    ]
    return [
        staging_dir
        for staging_dir in ready_dirs
        if not files.exists(spark, f"{staging_dir}/{_DONE}")
    ]


def _publish(spark: SparkSession, table_dir: str, staging_dir: str) -> None:
    archive_dir = f"{table_dir}/_replaced/{staging_dir.rpartition('/')[2]}"
    old_paths = files.read_text(spark, f"{staging_dir}/{_READY}").splitlines()
    files.move(spark, table_dir, archive_dir, old_paths)
    files.move(
        spark,
        staging_dir,
        table_dir,
        files.list_data_files(spark, staging_dir)
        + [path for path in old_paths if path[0] == "_"],
    )
    files.touch(spark, f"{staging_dir}/{_DONE}")
