"""Pack tokenised documents into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, document chunks, and attention cost (the sum of squared chunk lengths). Chunks
are placed longest first, each in the feasible sequence that minimises the weighted norm of the remaining capacity.
Only documents longer than a sequence are split.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    octet_length,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import lengths_to_offsets, releasing_memory, iter_text_chunks
from tillroll.llm.frames import hash_bucket, sanitize_text
from tillroll.llm.text_encoders import (
    ID_BYTES,
    TextEncoder,
    WordEncoder,
    pack_token_ids,
)

_SEQUENCES_PER_POOL = 2**32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, chunks (``pieces``) and attention cost.

    ``attention`` defaults to ``tokens`` squared, the cost of one full-length chunk. ``weights`` apply to the unused
    fraction of each capacity when ranking candidate sequences.
    """

    tokens: int = 2048
    pieces: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError("Capacities must be positive, and weights not negative.")

    @property
    def limits(self) -> np.ndarray:
        """The three capacities as a vector."""
        return np.array(
            [
                self.tokens,
                self.pieces,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_chunk_tokens: int = 2048,
    eos_token_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split into chunks of at most ``max_chunk_tokens`` tokens.

    Returns the id column, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (token ids packed as
    little-endian 32-bit integers). Null or empty text yields one chunk containing ``eos_token_id``. Duplicate rows
    yield duplicate chunks, null ids are preserved, and other columns are dropped. ``by_word`` is several times faster,
    but only valid for a tokenizer that drops whitespace and splits by character class. ``tokenizer_file`` is only
    read on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    eos_bytes = pack_token_ids([eos_token_id])
    chunk_bytes = max_chunk_tokens * ID_BYTES

    @arrow_udf("array<binary>")
    @releasing_memory
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = (
            WordEncoder(tokenizer_json) if by_word else TextEncoder(tokenizer_json)
        )
        for texts in iter_text_chunks(batches):
            encoded_docs = (ids + eos_bytes for ids in encoder.encode(texts))
            chunks = [
                [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
                for ids in encoded_docs
            ]
            yield pa.array(chunks, pa.list_(pa.binary()))

    return docs.select(
        id_column,
        posexplode_outer(tokenise(sanitize_text(text_column))).alias("piece", "ids"),
    ).select(
        id_column,
        "piece",
        (col("piece").cast("long") * max_chunk_tokens).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    n_documents: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_documents: int = 16_384,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``, preserving other columns.

    Chunks are partitioned into pools, one per ``pool_documents`` of the ``n_documents`` source documents. Pools are
    packed independently, which wastes about half a sequence each. A task retains only the remaining capacities of a
    pool's sequences, never its token ids. Duplicate chunks are each placed, and ties on length are broken by hash.
    Both output columns overwrite existing ones of the same name, and are null for a chunk whose length is null,
    below 1 or above ``capacity.longest_piece``. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    n_pools = max(1, math.ceil(n_documents / pool_documents))
    length = col("length").cast("long")
    pooled = chunks.select(
        struct("*").alias("row"),
        when(length.between(1, capacity.longest_piece), length)
        .otherwise(0)
        .alias("length"),
        xxhash64(*(name for name, dtype in chunks.dtypes if "map<" not in dtype)).alias(
            "hash"
        ),
    )
    # Salt with the partition id to avoid skew from heavily duplicated rows; it is stable across task retries.
    pooled = pooled.withColumn(
        "pool", hash_bucket(n_pools, "hash", spark_partition_id())
    )
    ordered = pooled.repartitionById(
        n_pools, col("pool").cast("int")
    ).sortWithinPartitions(desc("length"), "hash")
    schema = (
        pooled.select("row")
        .withColumns(dict.fromkeys(["sequence_id", "offset"], lit(None).cast("long")))
        .schema
    )
    return ordered.mapInArrow(partial(_pack_pool, capacity=capacity), schema).select(
        "row.*", "sequence_id", "offset"
    )


class OpenSequences:
    """Track the remaining capacity of each sequence in a pool that can still accept a chunk."""

    def __init__(self, capacity: SequenceCapacity):
        self._limits = capacity.limits[:, None]
        self._scales = np.array(capacity.weights) / np.square(
            capacity.limits.astype(np.float64)
        )
        self._free = np.empty((3, 0), np.int64)
        self._numbers = np.empty(0, np.int64)
        self._n_opened = 0

    def place(self, length: int, n_chunks: int) -> tuple[np.ndarray, np.ndarray]:
        """Place chunks of equal length and return the sequence id and offset of each.

        Adding a chunk only lowers a sequence's norm, so that sequence remains the best fit until it is full. Sequences
        therefore only need to be ranked once per chunk length.
        """
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero((self._free >= demand).all(0))
        norms = self._scales @ np.square(
            (self._free[:, candidates] - demand).astype(np.float64)
        )
        ranked = candidates[np.argsort(norms, kind="stable")[:n_chunks]]
        n_overflow = n_chunks - (self._free[:, ranked] // demand).min(0).sum()
        ranked = np.append(
            ranked,
            self._open(max(0, math.ceil(n_overflow / (self._limits // demand).min()))),
        )

        boundaries = np.minimum(
            lengths_to_offsets((self._free[:, ranked] // demand).min(0)), n_chunks
        )
        chunk_counts = np.diff(boundaries)
        assignments = np.repeat(ranked, chunk_counts)
        n_preceding = np.arange(n_chunks) - np.repeat(boundaries[:-1], chunk_counts)
        placements = (
            self._numbers[assignments],
            self._limits[0] - self._free[0, assignments] + n_preceding * length,
        )
        self._free[:, ranked] -= demand * chunk_counts
        still_open = (self._free > 0).all(0)
        self._free, self._numbers = (
            self._free.compress(still_open, axis=1),
            self._numbers[still_open],
        )
        return placements

    def _open(self, n_sequences: int) -> np.ndarray:
        self._free = np.hstack(
            [self._free, np.repeat(self._limits, n_sequences, axis=1)]
        )
        self._numbers = np.append(
            self._numbers, self._n_opened + np.arange(n_sequences)
        )
        self._n_opened += n_sequences
        return np.arange(len(self._numbers) - n_sequences, len(self._numbers))


def _pack_pool(
    batches: Iterator[pa.RecordBatch], capacity: SequenceCapacity
) -> Iterator[pa.RecordBatch]:
    sequences = OpenSequences(capacity)
    for batch in batches:
        lengths = batch["length"].to_numpy()
        sequence_ids, offsets = np.zeros((2, len(batch)), np.int64)
        for run in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(lengths)) + 1
        ):
            if lengths[run[0]]:
                sequence_ids[run], offsets[run] = sequences.place(
                    lengths[run[0]], len(run)
                )
        sequence_ids += batch["pool"].to_numpy() * _SEQUENCES_PER_POOL
        placements = [
            pa.array(column, mask=lengths == 0) for column in (sequence_ids, offsets)
        ]
        yield pa.record_batch(
            [batch["row"], *placements], names=["row", "sequence_id", "offset"]
        )
