"""Near-duplicate detection for embeddings, using an inverted file index with product quantisation (IVF-PQ).

Each distinct vector is a member of one inverted list and probes a few more as a query. Within a list, table-lookup
distances to the members' PQ codes select candidates, which are verified by exact cosine similarity. Each member's
threshold is widened by its quantisation error, so the codes cause no false negatives; a pair is missed only if neither
vector probes the other's list.

A list's core is the set of vectors within half the match radius of its centroid. By the triangle inequality they all
match each other, so matches within a large core (many near duplicates) are counted without pairwise comparison.

Neighbouring lists are grouped into buckets sized to fit a task. A vector is shuffled to a bucket once, however many of
that bucket's lists it probes. In column names, ``bundle`` refers to a bucket and ``visitor`` to a query.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    to_list_array,
    to_padded_matrix,
    flatten,
    pad_or_truncate,
)
from tillroll.llm.components import connected_components, union_roots
from tillroll.llm.frames import (
    explode_buckets,
    is_sampled,
    is_finite_vector,
    deduplicate_by_id,
    hash_bucket,
)
from tillroll.llm.quantiser import Quantiser
from tillroll.operators.joins import lookup, salted_join
from tillroll.workspace import materialize

_MATCH_SCHEMA = "node long, parent long, n_links long"
_ROWS_PER_BATCH = 1024
_TILE_COMPONENTS = 2**21
# Distances computed from PQ codes are single precision.
_ROUNDING_TOLERANCE = 0.005


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    recall: float = 0.995,
    sample_rows: int = 32_768,
    subspace_dims: int = 8,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each id with ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` (true for that id).

    Two vectors match if their double-precision cosine similarity is at least ``min_cosine``, they have the same
    dimension, and their ``within`` values are equal and not null. Null, empty and zero vectors, and those with a null
    or non-finite component, never match. Rows are deduplicated by id, keeping the greatest vector, and rows with a
    null id are dropped. Other columns are ignored, and empty input gives empty output.

    The quantiser is fitted on at most ``sample_rows`` vectors, with at most one list per eight sampled vectors. It
    probes enough lists to reach the target ``recall`` for pairs at the threshold when searching from either vector
    alone. Identical vectors are searched once. A bucket with more than ``tile_rows`` members or queries is split
    across tasks; the default corresponds to about two million vector components.
    """
    label = col(within) if within else lit(0)
    input_df = df.select(col(id_column).cast("long"), vector_column, label).toDF(
        "id", "vector", "label"
    )
    is_valid = (
        is_finite_vector("vector")
        & exists("vector", lambda x: x != 0)
        & col("label").isNotNull()
    )
    content_hash = when(is_valid, unhex(sha2(to_json(struct("label", "vector")), 256)))
    hashed_df = materialize(
        deduplicate_by_id(input_df).withColumn("content", content_hash)
    )
    distinct_df = materialize(
        hashed_df.filter(col("content").isNotNull())
        .groupBy(
            "content",
            struct("label", size("vector").alias("size")).alias("scope"),
            "vector",
        )
        .agg(F.min("id").alias("node"), count("*").alias("n_copies"))
    )
    edges_df = _find_similarity_edges(
        distinct_df.drop("content"),
        min_cosine,
        recall,
        sample_rows,
        subspace_dims,
        tile_rows,
    )
    results_df = (
        distinct_df.join(
            edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(connected_components(edges_df), "node", "left")
        .select(
            "content",
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    component = coalesce("component", "id")
    return salted_join(
        hashed_df.select("id", "content"), results_df, ["content"], "left"
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def _find_similarity_edges(
    distinct_df: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    subspace_dims: int,
    tile_rows: int | None,
) -> DataFrame:
    """Return one row per tile and matched ``node``, with its ``n_links`` in that tile and a connected ``parent``."""
    spark = distinct_df.sparkSession
    scope_counts_df = distinct_df.groupBy("scope").count()
    n_vectors, max_scope_rows, n_dims = scope_counts_df.agg(
        F.sum("count"), F.max("count"), F.max("scope.size")
    ).first()
    if not n_vectors:
        return spark.createDataFrame([], _MATCH_SCHEMA)
    sample_df = (
        distinct_df.filter(is_sampled("node", sample_rows, n_vectors))
        .orderBy(xxhash64("node"))
        .limit(sample_rows)
    )
    sample = (
        sample_df.select("vector").toArrow()
        or distinct_df.select("vector").limit(1).toArrow()
    )
    n_lists = math.ceil(math.sqrt(max_scope_rows) / 2)
    radius = _cosine_to_distance(min_cosine)
    quantiser = Quantiser.fit(
        _normalize_vectors(sample), n_lists, subspace_dims, radius, recall
    )
    quantiser_bc = spark.sparkContext.broadcast(vars(quantiser))

    index_columns = {
        "probes": "array<int>",
        "codes": "array<tinyint>",
        "error": "float",
        "in_core": "boolean",
    }
    schema = distinct_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in index_columns.items()}
    ).schema
    index_df = materialize(
        distinct_df.mapInArrow(
            partial(_quantise_batches, fitted=quantiser_bc, radius=radius), schema
        )
    )
    tile_rows = tile_rows or max(_ROWS_PER_BATCH, _TILE_COMPONENTS // n_dims)
    # List sizes are skewed, so size the average bucket to only two thirds of a tile.
    lists_per_bucket = max(
        1, 2 * tile_rows * len(quantiser.centroids) // (3 * max_scope_rows)
    )
    members_df, queries_df, core_edges_df = _build_buckets(
        index_df, lists_per_bucket, min(tile_rows, _ROWS_PER_BATCH)
    )
    members_df, queries_df = _split_into_tiles(members_df, queries_df, tile_rows)
    tile_keys = ["scope", "bundle", "member_part", "visitor_part"]

    def match_cogroup(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _match_tile(
            members.combine_chunks(),
            queries.combine_chunks(),
            Quantiser(**quantiser_bc.value),
            min_cosine,
        )

    tile_edges_df = (
        members_df.groupBy(*tile_keys)
        .cogroup(queries_df.groupBy(*tile_keys))
        .applyInArrow(match_cogroup, _MATCH_SCHEMA)
    )
    return materialize(tile_edges_df.union(core_edges_df))


def _build_buckets(
    index_df: DataFrame, lists_per_bucket: int, core_threshold: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each bucket's members, its queries with the ``lists`` they probe there, and the edges of large cores.

    A core with more than ``core_threshold`` rows gets its own bucket with a negative id, which its members do not query.
    """
    assigned_df = index_df.withColumn("home", col("probes")[0])
    cores_df = materialize(
        assigned_df.filter("in_core")
        .groupBy("scope", "home")
        .agg(
            F.min("node").alias("core_node"),
            F.sum("n_copies").alias("core_copies"),
            count("*").alias("n_rows"),
        )
        .filter(col("n_rows") > core_threshold)
    )
    core_members_df = lookup(
        assigned_df.filter("in_core").drop("vector"),
        cores_df,
        ["scope", "home"],
        "inner",
    )
    vectors_df = lookup(
        assigned_df,
        cores_df.groupBy("scope").agg(sort_array(collect_list("home")).alias("cored")),
        ["scope"],
    )
    core_lists = coalesce("cored", array())
    assigned_list = col("home")
    bucket = col("bundle")
    in_large_core = col("in_core") & array_contains(core_lists, assigned_list)

    def get_bucket(list_id: Column) -> Column:
        return floor(list_id / lists_per_bucket).cast("int")

    def get_core_bucket(list_id: Column) -> Column:
        return -1 - list_id

    other_cores = array_except(
        array_intersect("probes", core_lists), array(when(in_large_core, assigned_list))
    )
    query_buckets = array_union(
        transform("probes", get_bucket), transform(other_cores, get_core_bucket)
    )
    probed_lists = F.filter(
        "probes",
        lambda list_id: (get_bucket(list_id) == bucket)
        | (get_core_bucket(list_id) == bucket),
    )
    member_bucket = when(in_large_core, get_core_bucket(assigned_list)).otherwise(
        get_bucket(assigned_list)
    )
    common_cols = ["scope", "bundle", "home", "node", "n_copies", "vector"]
    return (
        vectors_df.withColumn("bundle", member_bucket).select(
            *common_cols, "probes", "codes", "error"
        ),
        vectors_df.withColumn("bundle", explode(query_buckets)).select(
            *common_cols, probed_lists.alias("lists")
        ),
        core_members_df.select(
            "node", "core_node", col("core_copies") - col("n_copies")
        ),
    )


def _split_into_tiles(
    members_df: DataFrame, queries_df: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each bucket's members and queries, replicating rows to cover every pair of partitions."""
    bucket_keys = ["scope", "bundle"]
    is_member = col("is_member")

    def count_partitions(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / tile_rows), lit(1))

    oversized_df = materialize(
        members_df.select(*bucket_keys, lit(True).alias("is_member"))
        .union(queries_df.select(*bucket_keys, lit(False)))
        .groupBy(*bucket_keys)
        .agg(
            count_partitions(is_member).alias("member_parts"),
            count_partitions(~is_member).alias("visitor_parts"),
        )
        .filter(col("member_parts") * col("visitor_parts") > 1)
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        partition = hash_bucket(col(f"{side}_parts"), "node")
        other_partitions = explode_buckets(col(f"{other_side}_parts"))
        # Re-alias the columns so that Spark can disambiguate the two sides.
        aliased_cols = [col(name).alias(name) for name in df.columns]
        sized_df = lookup(df, oversized_df, bucket_keys).fillna(
            {"member_parts": 1, "visitor_parts": 1}
        )
        return sized_df.select(
            *aliased_cols,
            partition.alias(f"{side}_part"),
            other_partitions.alias(f"{other_side}_part"),
        )

    return assign_tiles(members_df, "member", "visitor"), assign_tiles(
        queries_df, "visitor", "member"
    )


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _rescale_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return float64 vectors, each scaled by a power of two to prevent overflow without changing cosine similarity."""
    vectors = to_padded_matrix(batch["vector"], np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _normalize_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _rescale_vectors(batch)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantise_batches(
    batches: Iterator[pa.RecordBatch], fitted: Broadcast, radius: float
) -> Iterator[pa.RecordBatch]:
    quantiser = Quantiser(**fitted.value)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            vectors = _normalize_vectors(chunk)
            probes, codes, errors = quantiser.encode(vectors)
            centroids = pad_or_truncate(
                quantiser.centroids[probes[:, 0]], vectors.shape[1]
            )
            in_core = (
                np.linalg.norm(vectors - centroids, axis=1)
                < (radius - _ROUNDING_TOLERANCE) / 2
            )
            for name, matrix in (
                ("probes", probes.astype(np.int32)),
                ("codes", codes.view(np.int8)),
            ):
                chunk = chunk.append_column(
                    name,
                    to_list_array(matrix.ravel(), np.full(len(chunk), matrix.shape[1])),
                )
            chunk = chunk.append_column("error", pa.array(errors, pa.float32()))
            yield chunk.append_column("in_core", pa.array(in_core))


def _match_tile(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser, min_cosine: float
) -> pa.Table:
    """Find the matches in one tile, and return each matched vector's match count and smallest reachable id."""
    combined = pa.concat_tables(
        side.select(["node", "n_copies"]) for side in (members, queries)
    )
    nodes, first_idx, inverse = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    n_copies = combined["n_copies"].to_numpy()[first_idx]
    n_links = np.zeros_like(nodes)
    roots = np.arange(len(nodes))
    for member_rows, query_rows in _iter_comparison_blocks(members, queries):
        member_idx, query_idx = _find_similar_pairs(
            members.take(member_rows), queries.take(query_rows), quantiser, min_cosine
        )
        left = inverse[member_rows][member_idx]
        right = inverse[len(members) + query_rows][query_idx]
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = union_roots(roots, left, right)
    return pa.table({"node": nodes, "parent": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _iter_comparison_blocks(
    members: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of member and query row indices that cover every member-query pair in each inverted list."""
    assigned_lists, (probed_lists, n_probes) = members["home"].to_numpy(), flatten(
        queries["lists"]
    )
    query_rows = np.repeat(np.arange(len(queries)), n_probes)
    for list_id in np.intersect1d(assigned_lists, probed_lists):
        sides = (
            np.flatnonzero(assigned_lists == list_id),
            query_rows[probed_lists == list_id],
        )
        yield from product(
            *(
                np.array_split(side, math.ceil(len(side) / _ROWS_PER_BATCH))
                for side in sides
            )
        )


def _find_similar_pairs(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member and query indices of candidate pairs whose exact cosine similarity meets the threshold."""
    candidates = _candidate_mask(
        members, queries, quantiser, _cosine_to_distance(min_cosine)
    )
    rows = np.flatnonzero(candidates.any(1))
    columns = np.flatnonzero(candidates.any(0))
    if not len(rows):
        return rows, columns
    left = _rescale_vectors(members.take(rows))
    right = _rescale_vectors(queries.take(columns))
    cosines = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    row_idx, column_idx = np.nonzero(
        candidates[rows][:, columns] & (cosines >= min_cosine)
    )
    return rows[row_idx], columns[column_idx]


def _candidate_mask(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser, radius: float
) -> np.ndarray:
    """Return a members-by-queries mask of the pairs assigned to this list that PQ distances cannot rule out.

    Two vectors that probe each other's lists are paired twice; only the pair whose query has the smaller id is kept.
    """
    codes = to_padded_matrix(members["codes"], np.int8).view(np.uint8)
    distances = quantiser.squared_distances(
        members["home"][0].as_py(), codes, _normalize_vectors(queries)
    )
    in_range = (
        distances
        <= np.square(radius + _ROUNDING_TOLERANCE + members["error"].to_numpy())[
            :, None
        ]
    )
    probed = np.zeros((len(members), len(quantiser.centroids)), bool)
    np.put_along_axis(
        probed, to_padded_matrix(members["probes"], np.int64), True, axis=1
    )
    is_mutual = probed[:, queries["home"].to_numpy()]
    return in_range & (
        ~is_mutual | (queries["node"].to_numpy() < members["node"].to_numpy()[:, None])
    )
