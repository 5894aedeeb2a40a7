"""Fault injection helpers that simulate a node failure during a write."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tillroll.sources import files


class Crash(Exception):
    pass


def list_data_files(directory) -> set[Path]:
    return {
        path
        for path in Path(directory).rglob("*.parquet")
        if {"_staging", "_replaced"}.isdisjoint(path.parts)
    }


@contextmanager
def failing_writes():
    """Yield a dict of write countdowns keyed by directory; the table write that decrements one to zero fails.

    The failure leaves a partial write: the overwritten files are already deleted and one new file is missing.
    """
    original_save = DataFrameWriter.save
    countdowns = {}

    def failing_save(writer, path):
        existing_files = list_data_files(path)
        original_save(writer, path)
        for directory in filter(Path(path).is_relative_to, list(countdowns)):
            countdowns[directory] -= 1
            if countdowns[directory] == 0:
                for new_file in sorted(list_data_files(path) - existing_files)[:1]:
                    new_file.unlink()
                raise Crash

    with patch.object(DataFrameWriter, "save", failing_save):
        yield countdowns


@contextmanager
def crash_in_write(number: int):
    """Raise ``Crash`` during the nth table write (``number`` is 1-based)."""
    with failing_writes() as countdowns:
        countdowns["/"] = number
        yield


@contextmanager
def crash_in_move(number: int):
    """Raise ``Crash`` immediately after the nth file rename (``number`` is 1-based)."""
    original_move, move_counter = files.move, count(1)

    def failing_move(spark, source, target, names):
        for name in names:
            original_move(spark, source, target, [name])
            if next(move_counter) == number:
                raise Crash

    with patch.object(files, "move", failing_move):
        yield
