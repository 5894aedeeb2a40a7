"""Exact top-k inner product search, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Each dimension is a term, and a component rounded to four significant bits is its impact. Postings with the same term
and impact form a segment. A search accumulates segments in descending order of absolute impact. The unread residual of
a vector gives lower and upper bounds on its score, so vectors that cannot be in the top k are safely pruned. Once few
candidates remain, the search terminates early and rescores them exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, lit, size, transform, when

from tillroll.llm.batches import (
    to_list_array,
    to_padded_matrix,
    flatten,
    pad_or_truncate,
)
from tillroll.llm.frames import (
    explode_buckets,
    is_finite_vector,
    deduplicate_by_id,
    hash_bucket,
)
from tillroll.operators.ranking import top_per_group
from tillroll.workspace import materialize

INDEX_SCHEMA = (
    "shard long, ids array<long>, components array<long>,"
    " terms array<int>, impacts array<double>, segment_ends array<int>, postings array<int>"
)
_IMPACT_BITS = 4
_QUERIES_PER_BATCH = 256
# A query terminates early once at most this many candidates per requested result remain to be rescored.
_RESCORED_PER_RESULT = 8
# Minimum vector length assumed when sizing shards, which bounds the number of accumulators per shard.
_MIN_COST = 32
_MAX_SCORE = 2**63 - 1
# (shard, block) pairs are hash-partitioned across tasks, so it takes several per core to keep all cores busy.
_TILES_PER_CORE = 4


def quantise_vector(vector: Column | str, scale: int = 64) -> Column:
    """Quantise each component to ``floor(scale * x)``. A vector with a null or non-finite component becomes null."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_postings: int = 2**19,
) -> DataFrame:
    """Build a persistable index of integer vectors, with one row per shard of about ``shard_postings`` components.

    Rows with a null id, vector or component are dropped. The rest are deduplicated by id, keeping the greatest
    vector. Other columns are ignored.
    """
    valid_df, n_shards = _prepare_vectors(df, id_column, vector_column, shard_postings)
    return (
        valid_df.withColumn("shard", hash_bucket(n_shards, "id"))
        .groupBy("shard")
        .applyInArrow(_build_shard, INDEX_SCHEMA)
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_components: int = 2**21,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The vector with the query's own id is excluded, and ties go to the smaller id. Queries are filtered and
    deduplicated as in ``build_index``. Shorter vectors are zero-padded, and scores that overflow a long saturate.
    An empty index or query set gives no rows. A task holds one shard and one block of about ``block_components``
    query components. The index is shuffled once per block and read twice, so it should be materialized.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries_df, n_blocks = _prepare_vectors(
        queries_df, id_column, vector_column, block_components
    )
    n_shards = 1 + (index_df.agg(F.max("shard")).first()[0] or 0)
    n_blocks = max(
        n_blocks,
        _TILES_PER_CORE
        * index_df.sparkSession.sparkContext.defaultParallelism
        // n_shards,
    )
    shards_df = index_df.withColumn("block", explode_buckets(n_blocks))
    blocks_df = queries_df.select(
        "*",
        explode_buckets(n_shards).alias("shard"),
        hash_bucket(n_blocks, "id").alias("block"),
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = list(Shard(shard).search(block, k)) if len(shard) else []
        return pa.table(
            list(np.hstack([np.empty((3, 0), np.int64), *hits])),
            names=["query_id", "vec_id", "score"],
        )

    hits = shards_df.groupBy("shard", "block").cogroup(
        blocks_df.groupBy("shard", "block")
    )
    hits = hits.applyInArrow(search_shard, "query_id long, vec_id long, score long")
    top_k_df = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("position").alias("rank"), "vec_id", "score")


class Shard:
    """A searchable in-memory shard, loaded from one index row. ``n_postings_read`` is a total across all queries."""

    def __init__(self, row: pa.Table):
        self.ids, components, self.terms, self.impacts, segment_ends, postings = (
            flatten(row[name])[0]
            for name in (
                "ids",
                "components",
                "terms",
                "impacts",
                "segment_ends",
                "postings",
            )
        )
        self.vectors = components.reshape(len(self.ids), -1)
        self.segments = np.split(postings.astype(np.intp), segment_ends[:-1])
        self.largest = np.abs(self.vectors.astype(np.float64)).max(initial=0)
        self.tiers = list(self._tiers())
        self.n_postings_read = 0

    def search(self, queries: pa.Table, k: int) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` in this shard as an array of three rows: query id, vector ids and scores."""
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries.slice(start, _QUERIES_PER_BATCH)
            query_ids = batch["id"].to_numpy()
            vectors = pad_or_truncate(
                to_padded_matrix(batch["vector"], np.int64), self.vectors.shape[1]
            )
            # Search for k + 1 results, since the query's own row may be in the top k.
            for query_idx, rows in self._possible_members(
                vectors, min(k + 1, len(self.ids))
            ):
                rows = rows[self.ids[rows] != query_ids[query_idx]]
                scores = self._exact_scores(rows, vectors[query_idx])
                top_k = np.argsort(-scores, kind="stable")[:k]
                yield np.stack(
                    [
                        np.full(len(top_k), query_ids[query_idx]),
                        self.ids[rows[top_k]],
                        scores[top_k],
                    ]
                )

    def _tiers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield segments in tiers by descending impact exponent, with each vector's residual norm after that tier.

        For a unit-norm query, the residual norm bounds the accumulator's error (Cauchy-Schwarz). It includes the
        impacts' rounding error and a margin for summing in single precision.
        """
        residuals = self.vectors.astype(np.float64)
        margin = (
            np.linalg.norm(residuals, axis=1)
            * (residuals.shape[1] + 8)
            * np.finfo(np.float32).eps
        )
        exponents = np.frexp(self.impacts)[1]
        for exponent in np.unique(exponents)[::-1]:
            segments = np.flatnonzero(exponents == exponent)
            for segment in segments:
                residuals[self.segments[segment], self.terms[segment]] -= self.impacts[
                    segment
                ]
            yield segments, (np.linalg.norm(residuals, axis=1) + margin).astype(
                np.float32
            )

    def _possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with the candidate rows that could not be pruned from its top ``k``."""
        norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        weights = np.ascontiguousarray(queries.T / np.maximum(norms, 1), np.float32)
        active_queries = np.arange(len(queries))
        accumulators = np.zeros((len(self.ids), len(queries)), np.float32)
        candidates = np.ones(accumulators.T.shape, bool)
        for segments, error_bounds in self.tiers:
            for segment in segments:
                accumulators[self.segments[segment]] += (
                    float(self.impacts[segment]) * weights[self.terms[segment]]
                )
                self.n_postings_read += len(self.segments[segment]) * len(
                    active_queries
                )
            scores = np.ascontiguousarray(accumulators.T)
            thresholds = np.partition(scores - error_bounds, -k, axis=1)[:, -k]
            candidates = scores + error_bounds >= thresholds[:, None]
            done = np.count_nonzero(candidates, axis=1) <= _RESCORED_PER_RESULT * k
            if done.any():
                yield from zip(
                    active_queries[done], map(np.flatnonzero, candidates[done])
                )
                active_queries = active_queries[~done]
                candidates = candidates[~done]
                weights = weights.compress(~done, axis=1)
                accumulators = accumulators.compress(~done, axis=1)
            if not len(active_queries):
                return
        yield from zip(active_queries, map(np.flatnonzero, candidates))

    def _exact_scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.largest * np.abs(query.astype(np.float64)).sum() < _MAX_SCORE / 2:
            return self.vectors[rows] @ query
        bigint_scores = self.vectors[rows].astype(object) @ query.astype(object)
        return np.clip(bigint_scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated ``id`` and ``vector`` rows, and the number of partitions needed to hold them.

    ``partition_size`` is measured in vector components.
    """
    vectors_df = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    vectors_df = materialize(
        deduplicate_by_id(vectors_df.filter(is_finite_vector("vector")))
    )
    n_components = vectors_df.agg(
        F.sum(greatest(size("vector"), lit(_MIN_COST)))
    ).first()[0]
    return vectors_df, math.ceil((n_components or 1) / partition_size)


def _build_shard(rows: pa.Table) -> pa.Table:
    """Build a shard with vectors sorted by id and posting segments sorted by descending absolute impact."""
    rows = rows.sort_by("id")
    vectors = to_padded_matrix(rows["vector"], np.int64)
    postings, terms = np.nonzero(vectors)
    mantissas, exponents = np.frexp(vectors[postings, terms].astype(np.float64))
    impacts = np.ldexp(
        np.rint(np.ldexp(mantissas, _IMPACT_BITS)), exponents - _IMPACT_BITS
    )
    order = np.lexsort((impacts, terms, -np.abs(impacts)))
    postings = postings[order]
    terms = terms[order]
    impacts = impacts[order]
    last_in_segment = np.flatnonzero(
        (np.diff(terms, append=-1) != 0) | (np.diff(impacts, append=0) != 0)
    )
    columns = {
        "ids": rows["id"].to_numpy(),
        "components": vectors.ravel(),
        "terms": terms[last_in_segment].astype(np.int32),
        "impacts": impacts[last_in_segment],
        "segment_ends": (last_in_segment + 1).astype(np.int32),
        "postings": postings.astype(np.int32),
    }
    list_columns = {
        name: to_list_array(values, [len(values)]) for name, values in columns.items()
    }
    return pa.table({"shard": rows["shard"][:1], **list_columns})
