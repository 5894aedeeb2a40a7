"""Group exact and near duplicates with MinHash (Broder, 1997), and weight rows so that each group counts once.

Changing a few words in a short text alters its SimHash substantially, but leaves most of its MinHash values intact.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    substring,
    xxhash64,
)

from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.components import connected_components
from tillroll.llm.terms import TokenizedTexts
from tillroll.operators.joins import lookup_by_id
from tillroll.workspace import materialize

_SHINGLE_WORDS = 3
_HASHES = 64
_HASHES_PER_BAND = 4
_MIN_MATCHING_HASHES = _HASHES // 2
_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(_HASHES)], np.uint32
)


def sketches(texts: pa.Array) -> pa.Array:
    """Return the MinHash signature of each full text, with one byte per hash function. Texts must not be null."""
    tokenized = TokenizedTexts(texts)
    vocabulary = tokenized.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[tokenized.word]
    shingles = word_hashes.copy()
    for offset in range(1, _SHINGLE_WORDS):
        shingles *= _HASH_MIX_CONSTANT
        shingles[:-offset] += word_hashes[offset:] * (
            tokenized.text[offset:] == tokenized.text[:-offset]
        )
    shingles = (shingles >> 32).astype(np.uint32)
    has_words = tokenized.n_words > 0
    starts = lengths_to_offsets(tokenized.n_words)[:-1][has_words]
    signatures = np.zeros((len(texts), _HASHES), np.uint8)
    for i, multiplier in enumerate(_MULTIPLIERS):
        signatures[has_words, i] = (
            np.minimum.reduceat(shingles * multiplier, starts) * _HASH_MIX_CONSTANT
            >> 56
        )
    return pa.array([signature.tobytes() for signature in signatures], pa.binary())


def copy_groups(df: DataFrame) -> DataFrame:
    """Replace ``sketch`` with a ``group`` id shared by exact and near duplicates. The input should be materialized.

    Each signature is compared only with the smallest node in each of its LSH buckets, so the cost is linear in group
    size. A pair matches if at least half of its hashes agree, as expected for texts that share half their shingles.
    """
    df = df.withColumn("node", xxhash64("sketch"))
    nodes_df = materialize(df.select("node", "sketch").distinct())
    band_starts = range(1, _HASHES, _HASHES_PER_BAND)
    band_hashes = [
        xxhash64(lit(start), substring("sketch", start, _HASHES_PER_BAND))
        for start in band_starts
    ]
    bands_df = nodes_df.select("node", explode(array(*band_hashes)).alias("band"))
    buckets_df = bands_df.groupBy("band").agg(
        F.min("node").alias("parent"), count("*").alias("n_nodes")
    )
    buckets_df = materialize(buckets_df.filter(col("n_nodes") > 1).drop("n_nodes"))
    candidates_df = materialize(
        lookup_by_id(bands_df, buckets_df, "band", "inner")
        .select("node", "parent")
        .distinct()
    )
    parents_df = materialize(
        nodes_df.toDF("parent", "other").join(
            candidates_df.select("parent").distinct(), "parent"
        )
    )
    positions = sequence(lit(1), lit(_HASHES))
    n_matching = size(
        F.filter(
            positions,
            lambda pos: substring("sketch", pos, 1) == substring("other", pos, 1),
        )
    )
    edges_df = lookup_by_id(
        candidates_df.join(nodes_df, "node"), parents_df, "parent", "inner"
    ).filter(n_matching >= _MIN_MATCHING_HASHES)
    labelled_df = lookup_by_id(
        df.drop("sketch"), materialize(connected_components(edges_df)), "node"
    )
    return labelled_df.withColumn("group", coalesce("component", "node")).drop(
        "component", "node"
    )


def with_group_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to one within each ``group``. The input is read more than once."""
    weights_df = df.groupBy("group").agg((1 / count("*")).alias("weight"))
    return lookup_by_id(
        df, materialize(weights_df.filter(col("weight") < 1)), "group"
    ).fillna({"weight": 1.0})
