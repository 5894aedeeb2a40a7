import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tillroll.llm import queries, queries_sql
from tillroll.llm.impact_search import Shard, build_index, search, quantise_vector
from tillroll.workspace import store

VECTOR_SCHEMA = "vec_id long, vector array<long>"
MAX_SCORE = 2**63 - 1


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        ranked = sorted(
            (-max(-MAX_SCORE, min(MAX_SCORE, score)), vec_id)
            for vec_id, score in scores.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_query_matches_sql(spark, medium_tables):
    result_df = queries.nearest_vectors(spark, medium_tables)
    assert_matches_sql(result_df, queries_sql.NEAREST_VECTORS, medium_tables)


@pytest.mark.parametrize("spread", [1, 8, 10**7])
def test_matches_brute_force_across_shards_and_blocks_with_ties_and_skew(
    strained, spread
):
    matrix = np.floor(
        np.random.default_rng(spread).normal(0, spread, (900, 24))
    ).astype(int)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = strained.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    index = store(build_index(df, shard_postings=10_000), "index")
    result_df = search(index, df.filter("vec_id % 10 = 0"), k=3, block_components=1000)
    assert index.count() > 1
    assert sorted(collect_rows(result_df)) == list(
        brute_force_top_k(vectors, range(0, 900, 10), 3)
    )


def test_handles_edge_case_rows(spark):
    vectors = {
        1: [0, 0],
        2: [],
        3: [5],
        4: [1, -2, 7],
        5: [-MAX_SCORE - 1, MAX_SCORE],
        6: [MAX_SCORE, 3],
        7: [-1, -1],
    }
    ignored_rows = [(None, [9, 9]), (8, None), (9, [1, None]), (3, [5]), (3, [4])]
    df = with_conflicting_columns(
        spark.createDataFrame([*vectors.items(), *ignored_rows], VECTOR_SCHEMA)
    )
    assert sorted(collect_rows(search(build_index(df), df, k=20))) == list(
        brute_force_top_k(vectors, vectors, 20)
    )


@pytest.mark.parametrize(
    "indexed, asked",
    [([], []), ([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])],
)
def test_returns_no_rows_without_candidates_or_queries(spark, indexed, asked):
    index = build_index(spark.createDataFrame(indexed, VECTOR_SCHEMA))
    assert (
        collect_rows(search(index, spark.createDataFrame(asked, VECTOR_SCHEMA))) == []
    )


def test_components_are_rounded_down_and_non_finite_vectors_become_null(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [float("nan")],
        [float("-inf")],
        [None],
        None,
        [3e38],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [row[0] for row in df.select(quantise_vector("v")).collect()] == [
        [32, -1, 0],
        None,
        None,
        None,
        None,
        [MAX_SCORE],
    ]


def test_segments_are_impact_ordered_and_early_termination_skips_most_postings_on_skewed_vectors(
    spark,
):
    matrix = np.floor(np.random.default_rng(0).lognormal(1, 2, (3000, 32))).astype(int)
    shard = Shard(
        build_index(
            spark.createDataFrame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
        ).toArrow()
    )
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    for query_ids, _, scores in shard.search(
        pa.table({"id": range(20), "vector": matrix[:20].tolist()}), 5
    ):
        candidates = np.delete(matrix, query_ids[0], axis=0)
        assert (
            scores.tolist()
            == sorted(candidates @ matrix[query_ids[0]], reverse=True)[:5]
        )
    assert shard.n_postings_read < 0.1 * 20 * np.count_nonzero(matrix)
