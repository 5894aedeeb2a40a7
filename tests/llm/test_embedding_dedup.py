import numpy as np
import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import reference_components, with_conflicting_columns
from tillroll.llm import queries, queries_sql
from tillroll.llm.embedding_dedup import find_near_duplicate_vectors
from tillroll.llm.quantiser import Quantiser

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_duplicates(vectors):
    unit_vectors = normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(
        len(vectors), dtype=bool
    )
    return adjacency.sum(1), reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


def brute_force_counts(vectors):
    unit_vectors = normalize(vectors.astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.93).sum(1) - 1


def test_query_matches_sql_on_clusters_chains_and_duplicates(spark, tmp_path):
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(120, 64)))
    chain = [base[:1]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(chain[-1], np.array([0.95]), rng))
    cluster = make_vectors_at_cosine(base[[1] * 40], rng.uniform(0.95, 1, 40), rng)
    vectors = np.vstack([base, *chain, cluster, base[[2] * 30], 3 * base[3:6]])
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 9 == 8))
        for vec_id, vector in enumerate(vectors)
    ]
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.EMBEDDING_DUPLICATES, str(tmp_path))


def test_high_recall_at_threshold_and_no_false_positives_on_skewed_data(strained):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(1000, 64)))
    neighbours = make_vectors_at_cosine(base, rng.uniform(0.925, 0.94, 1000), rng)
    cluster = make_vectors_at_cosine(base[[0] * 1000], rng.uniform(0.96, 1, 1000), rng)
    vectors = np.vstack([base, neighbours, cluster]).astype(np.float32)
    df = strained.createDataFrame(
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    _, degrees, component_ids, _ = np.array(
        sorted(collect_rows(find_near_duplicate_vectors(df, tile_rows=200)))
    ).T
    expected_degrees, expected_components = brute_force_duplicates(vectors)
    assert (degrees <= expected_degrees).all()
    assert degrees[1:1000].sum() >= 0.99 * expected_degrees[1:1000].sum() > 500
    assert degrees[2000:].tolist() == expected_degrees[2000:].tolist()
    assert all(
        expected_components[vec_id] == expected_components[component_id]
        for vec_id, component_id in enumerate(component_ids)
    )


def test_counts_are_exact_for_dense_cluster_with_duplicates_and_border_points(spark):
    rng = np.random.default_rng(3)
    base = normalize(rng.normal(size=(400, 64)))
    cosines = np.concatenate([rng.uniform(0.99, 1, 600), rng.uniform(0.9, 0.99, 100)])
    cluster = make_vectors_at_cosine(base[[0] * 700], cosines, rng)
    vectors = rng.permutation(np.vstack([base, cluster, cluster[::7]])).astype(
        np.float32
    )
    df = spark.createDataFrame(
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    degrees, component_ids = brute_force_duplicates(vectors)
    expected = [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in enumerate(degrees)
    ]
    assert (
        sorted(collect_rows(find_near_duplicate_vectors(df, tile_rows=100))) == expected
    )


def test_result_is_independent_of_tile_size(spark):
    rng = np.random.default_rng(4)
    base = normalize(rng.normal(size=(1500, 32)))
    neighbours = make_vectors_at_cosine(base, rng.uniform(0.92, 0.96, 1500), rng)
    loose_cluster = make_vectors_at_cosine(
        base[[0] * 1300], rng.uniform(0.95, 0.98, 1300), rng
    )
    dense_clusters = make_vectors_at_cosine(
        base[[1] * 1100 + [2] * 400], rng.uniform(0.995, 1, 1500), rng
    )
    vectors = rng.permutation(
        np.vstack([base, neighbours, loose_cluster, dense_clusters])
    )
    df = spark.createDataFrame(
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    baseline, *tiled = (
        sorted(collect_rows(find_near_duplicate_vectors(df, tile_rows=size)))
        for size in (None, 2000, 300)
    )
    assert tiled == [baseline, baseline]
    degrees = np.array(baseline)[:, 1]
    expected_degrees = brute_force_counts(vectors.astype(np.float32))
    assert (degrees <= expected_degrees).all() and (
        degrees == expected_degrees
    ).mean() > 0.99


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (1, [1.0, 0.0], 1),
            (1, [1.0, 0.0], 1),
            (1, None, 1),
            (2, [3e38, 1e30], 1),
            (3, [1e-44, 0.0], 1),
        ],
        *[
            (4, [1.0, 0.0], 2),
            (5, [1.0, 0.0], None),
            (6, [1.0, 0.0], None),
            (None, [1.0, 0.0], 1),
        ],
        # These two have a cosine similarity of exactly 93/100, and more dimensions than the others.
        *[(7, [1.0, 0.0, 0.0, 0.0, 0.0], 1), (8, [93.0, 35.0, 11.0, 2.0, 1.0], 1)],
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA)),
        within="label",
    )
    assert sorted(collect_rows(result_df)) == [
        *[
            (1, 2, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
            (4, 0, 4, True),
            (5, 0, 5, True),
            (6, 0, 6, True),
        ],
        *[(7, 1, 7, True), (8, 1, 7, False)],
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_and_single_row_inputs_have_no_duplicates(spark, rows):
    assert collect_rows(
        find_near_duplicate_vectors(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    ) == [(1, 0, 1, True)] * len(rows)


def test_quantised_distances_prune_most_pairs_and_stay_within_error_bound():
    rng = np.random.default_rng(2)
    sample = normalize(rng.normal(size=(4000, 64)))
    vectors = normalize(rng.normal(size=(2000, 64)))
    quantiser = Quantiser.fit(
        sample, n_lists=64, subspace_dims=8, radius=0.374, recall=0.995
    )
    assert quantiser.n_probes < len(quantiser.centroids) / 3
    probes, codes, errors = quantiser.encode(vectors)
    member_mask = probes[:, 0] == 0
    approx_distances = np.sqrt(
        quantiser.squared_distances(0, codes[member_mask], vectors)
    )
    exact_distances = np.linalg.norm(vectors[member_mask][:, None] - vectors, axis=2)
    assert (
        np.abs(approx_distances - exact_distances)
        <= errors[member_mask][:, None] + 1e-4
    ).all()
    assert (approx_distances <= 0.374 + errors[member_mask][:, None]).mean() < 0.01


def test_probes_span_fewer_inverted_list_ranges_than_with_random_numbering():
    rng = np.random.default_rng(5)
    sample = normalize(rng.normal(size=(4000, 16)))
    quantiser = Quantiser.fit(
        sample, n_lists=256, subspace_dims=8, radius=0.374, recall=0.995
    )
    probes = quantiser.encode(sample)[0]
    permuted_probes = rng.permutation(len(quantiser.centroids))[probes]
    n_ranges, n_permuted_ranges = (
        sum(len(set(row)) for row in list_ids // 16)
        for list_ids in (probes, permuted_probes)
    )
    assert n_ranges < 0.85 * n_permuted_ranges
