"""Helpers for converting between Arrow batches and flat NumPy arrays within a task, in bounded-size chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024 * 1024


def iter_chunk_slices(row_sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows. A chunk may exceed ``target_size`` by less than the size of its last row."""
    chunk_ids = lengths_to_offsets(row_sizes)[:-1] // target_size
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(row_sizes),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def iter_text_chunks(
    batches: Iterable[pa.Array], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split non-null string or binary batches into chunks of about ``target_bytes``. Values are never split."""
    for texts in batches:
        for row_slice in iter_chunk_slices(
            pc.binary_length(texts).to_numpy(), target_bytes
        ):
            yield texts[row_slice]


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch-processing task to release unused memory to the OS before it starts and after it finishes.

    Spark reuses Python workers across tasks. The Arrow and libc allocators each retain freed memory that the other
    cannot reuse, so the peak memory usage of different steps would otherwise accumulate.
    """

    def release_unused_memory() -> None:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        release_unused_memory()
        yield from task(batches)
        release_unused_memory()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concatenate_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes, producing one list per group."""
    offsets = lengths_to_offsets(np.asarray(lists.value_lengths()))[
        lengths_to_offsets(group_sizes)
    ]
    return to_list_array(lists.flatten(), np.diff(offsets))


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Stack numeric lists as matrix rows, padding shorter lists with zeros."""
    values, lengths = flatten(lists)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad a matrix to ``width`` columns."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values and the byte length of each value."""
    concatenated = pc.binary_join(
        to_list_array(values.cast(pa.binary()), [len(values)]), b""
    )[0]
    return (
        np.frombuffer(concatenated.as_py(), np.uint8),
        pc.binary_length(values).to_numpy(),
    )
