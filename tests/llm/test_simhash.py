import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.compare import collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_components,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.simhash import (
    block_masks,
    deduplicate_by_group,
    find_near_duplicate_groups,
)


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def brute_force_groups(docs, shingle_size=4, max_distance=4):
    fingerprints = {
        doc_id: reference_simhash(text, shingle_size) for doc_id, text in docs
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    component_ids = reference_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in docs
    )


def collect_unsigned_groups(groups):
    return sorted(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_rows(groups)
    )


def make_near_duplicate_chain(n_texts, seed):
    """Yield texts that each differ from the previous one by one word, so the first and last are dissimilar."""
    rng = random.Random(seed)
    words = generate_text(400, seed).split()
    for i in range(n_texts):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force_groups(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    )
    actual = collect_rows(queries.simhash_duplicates(spark, small_tables))
    assert sorted(actual) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]


@pytest.mark.parametrize("width, distance", [(4, 4), (2, 7)])
def test_tiled_buckets_match_brute_force_on_chains_and_edge_case_texts(
    strained, width, distance
):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_chain(150, 1),
        *["A  b\tC", "a b c"] * 40,
        generate_text(70_000, 2),
        "x y x y x",
    ]
    docs = list(zip(random.Random(3).sample(range(-500, 500), len(texts)), texts))
    docs += docs[:12]
    df = with_conflicting_columns(strained.createDataFrame(docs, DOCUMENT_SCHEMA))
    assert collect_unsigned_groups(
        find_near_duplicate_groups(df, width, distance, tile_rows=4)
    ) == brute_force_groups(docs, width, distance)


@pytest.mark.parametrize(
    "n_fingerprints, n_masks",
    [(0, 5), (10**5, 5), (10**8, 15), (10**10, 35), (10**11, 70)],
)
def test_similar_fingerprints_share_a_mask_at_every_corpus_size(
    n_fingerprints, n_masks
):
    masks = block_masks(n_fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_deduplication_keeps_one_row_per_group_with_exact_duplicates(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, other_text),
        (None, other_text),
        (8, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    groups = find_near_duplicate_groups(docs)
    assert groups.filter("doc_id is null").first().component_id == 9
    deduplicated_df = deduplicate_by_group(docs, groups)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        7,
        9,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame([], DOCUMENT_SCHEMA)).count()
        == 0
    )
