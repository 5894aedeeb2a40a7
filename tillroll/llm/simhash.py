"""Near-duplicate detection with SimHash and exact pigeonhole blocking (Charikar, 2002; Manku et al., 2007).

Fingerprints are split into more blocks than the maximum Hamming distance, so near duplicates always share whole blocks.
Fingerprints are joined on those blocks, and the candidate pairs are verified by Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    to_json,
    xxhash64,
)

from tillroll.llm.batches import iter_chunk_slices, iter_text_chunks
from tillroll.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
    union_roots,
)
from tillroll.llm.frames import explode_buckets, hash_bucket
from tillroll.operators.joins import fits_broadcast, lookup, salted_join
from tillroll.workspace import materialize

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 60_000
_FINGERPRINTS_PER_BATCH = 32_768
# Comparing a fingerprint with this many others costs about as much as shuffling it once more.
_MAX_EXPECTED_COLLISIONS = 128


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. Text with fewer than ``shingle_words`` words is a single shingle.
    Null text or text with no words returns 0.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [_simhash(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )

    return simhash(coalesce(text, lit("")).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits; the search has no false negatives. Null
    and empty texts have fingerprint 0 and are matched like any other. Duplicate rows produce duplicate results, and
    other columns are ignored. An id that is the minimum for two different fingerprints merges their components. A row
    with a null id gets the component of a row with the same fingerprint and a non-null id, or null if there is none.
    Empty input returns no rows. Buckets with more than ``tile_rows`` rows are split across tasks.
    """
    fingerprints = materialize(
        docs.select(
            col(id_column).cast("long").alias("id"),
            fingerprint(text_column, shingle_words).alias("bits"),
        )
    )
    nodes = materialize(
        fingerprints.filter(col("id").isNotNull())
        .groupBy("bits")
        .agg(F.min("id").alias("node"))
    )
    components = connected_components(
        _find_near_duplicate_edges(nodes, max_distance, tile_rows)
    )
    groups = nodes.join(components, "node", "left").select(
        "bits", coalesce("component", "node").alias("group")
    )
    return salted_join(fingerprints, groups, ["bits"], "left").select(
        col("id").alias(id_column),
        col("bits").alias("fingerprint"),
        col("group").alias("component_id"),
    )


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep one row per group in ``groups``: the one whose id is the ``component_id``. Rows with a null id are kept.

    Only dropped or duplicated ids are joined to the documents, which avoids shuffling the text as long as those ids
    are small enough to broadcast.
    """
    is_canonical = bool_or(col(id_column) == col("component_id"))
    affected_ids = materialize(
        groups.groupBy(col(id_column).alias("id"))
        .agg(is_canonical.alias("stays"), count("*").alias("n_rows"))
        .filter(col("id").isNotNull() & (~col("stays") | (col("n_rows") > 1)))
        .drop("n_rows")
    )

    def with_join_hint(ids: DataFrame) -> DataFrame:
        return ids.hint("broadcast" if fits_broadcast(ids) else "merge")

    rows = docs.select(
        col(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    duplicates = rows.join(
        with_join_hint(affected_ids.filter("stays")), "id", "left_semi"
    )
    deduplicated = duplicates.groupBy("id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return (
        rows.join(with_join_hint(affected_ids), "id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    With ``max_distance + m`` blocks, such a pair shares at least ``m``, so each combination of ``m`` blocks is a mask.
    ``m`` is the smallest value that keeps random collisions low: at distance 4, 5 masks are enough for a million
    fingerprints and 35 for twenty billion.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}.")
    for n_blocks in range(max_distance + 1, min(2 * max_distance + 1, _BITS) + 1):
        n_shared = n_blocks - max_distance
        if n_fingerprints <= _MAX_EXPECTED_COLLISIONS * 2 ** (
            _BITS * n_shared / n_blocks
        ):
            break
    blocks = [
        (1 << _BITS * (block + 1) // n_blocks) - (1 << _BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n_shared)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    word_boundaries = np.flatnonzero(
        np.frombuffer(b" " + text + b" ", np.uint8) == ord(" ")
    )
    shingle_size = min(shingle_words, len(word_boundaries) - 1)
    starts = word_boundaries[:-shingle_size]
    ends = word_boundaries[shingle_size:] - 1
    bit_counts = np.zeros(_BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        hashes = [
            digest(text[start:end], _SEED)
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        bit_counts += (
            np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), "little", signed=True
    )


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Bucket distinct fingerprints by their blocks and return edges that connect near duplicates.

    Each bucket is collected into a single row, so candidate pairs are never materialized as rows. Oversized buckets are
    split into sub-buckets, and each pair of sub-buckets is compared in its own tile.
    """
    masks = block_masks(nodes.count(), max_distance)
    buckets = array(
        *(xxhash64(lit(mask), col("bits").bitwiseAND(mask)) for mask in masks)
    )
    bucketed = nodes.withColumn("bucket", explode(buckets))
    n_parts = ceil(count("*") / tile_rows).alias("n_parts")
    oversized_buckets = materialize(
        bucketed.groupBy("bucket").agg(n_parts).filter(col("n_parts") > 1)
    )
    tiles = (
        lookup(bucketed, oversized_buckets, ["bucket"])
        .fillna({"n_parts": 1})
        .select(
            "*",
            hash_bucket(col("n_parts"), "bits").alias("own"),
            explode_buckets(col("n_parts")).alias("other"),
        )
        .groupBy("bucket", least("own", "other"), greatest("own", "other"))
        .agg(collect_list(struct("bits", "node")).alias("members"))
        .filter(size("members") > 1)
    )
    return tiles.select("members").mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of all pairs within each tile and yield a spanning forest of the matches.

    Comparisons are vectorized across tiles: each member is compared with the one at offset 1, then 2, and so on.
    """
    for batch in batches:
        tile_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in iter_chunk_slices(tile_sizes, _FINGERPRINTS_PER_BATCH):
            members = batch["members"][chunk].flatten()
            sizes = tile_sizes[chunk]
            bits = members.field("bits").to_numpy().view(np.uint64)
            nodes = members.field("node").to_numpy()
            roots = np.arange(len(bits))
            left = np.arange(len(bits))
            remaining_in_tile = np.repeat(np.cumsum(sizes), sizes) - left
            for offset in range(1, sizes.max()):
                left = left[remaining_in_tile[left] > offset]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
                ]
                roots = union_roots(roots, matches, matches + offset)
            yield from build_spanning_forest(nodes, nodes[roots]).to_batches()
