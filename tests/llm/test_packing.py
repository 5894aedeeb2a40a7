import math
import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tillroll.llm.text_encoders import TextEncoder, WordEncoder


def tokenizer_file(name=queries.WORD_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(docs, chunk_size=2048, tokenizer_name=queries.WORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_valid_sequences(packed, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert (
            [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
            <= capacity.limits
        ).all()
    return len(sequences)


def test_query_preserves_all_tokens_and_packs_near_optimally(spark, medium_tables):
    packed = queries.packed_sequences(spark, medium_tables)
    assert get_physical_plan(packed).count(") ArrowEvalPython") == 1
    expected = reference_chunks(
        read_table_rows(medium_tables, "documents", "doc_id", "text")
    )
    expected = sorted((*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected)
    assert sorted(row[:5] for row in collect_rows(packed)) == expected
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 2048)
    assert (
        count_valid_sequences(packed, queries.SEQUENCE_CAPACITY) <= 1.01 * min_sequences
    )


@pytest.mark.parametrize(
    "name, by_word",
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_chunks_match_reference_for_edge_case_long_and_duplicate_texts(
    spark, name, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        generate_text(30_000, 1),
        "z" * 5000,
    ]
    docs = [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    df = with_conflicting_columns(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA)
    ).coalesce(2)
    chunks = tokenize_and_chunk(df, tokenizer_file(name), 16, by_word=by_word)
    assert collect_rows(chunks) == list(reference_chunks(docs, 16, name))


@pytest.fixture(scope="module")
def encoders():
    with open(tokenizer_file(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    return WordEncoder(tokenizer_json), TextEncoder(tokenizer_json)


@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x600))
        | st.text("aSs'.!<|> \n1İΣßǅé\u0301\u00a0")
    )
)
@settings(deadline=None, max_examples=500)
def test_word_encoder_matches_text_encoder(encoders, texts):
    word_encoded, text_encoded = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert word_encoded == text_encoded


def test_encoders_match_for_each_character_at_each_word_position(encoders):
    texts = pa.array(
        ["x xx. bx' xEx?!".replace("x", chr(codepoint)) for codepoint in range(0x600)]
    )
    assert encoders[0].encode(texts) == encoders[1].encode(texts)


@given(
    st.lists(st.integers(1, 16), min_size=1, max_size=80),
    st.sampled_from([(1, 0, 0), (1, 1, 1), (0.25, 4, 1)]),
)
@settings(deadline=None, max_examples=200)
def test_batch_placement_of_equal_length_chunks_matches_sequential_best_fit(
    lengths, weights
):
    capacity = SequenceCapacity(tokens=32, pieces=4, attention=256, weights=weights)
    remaining, expected = [], []
    for length in sorted(lengths, reverse=True):
        demand = np.array([length, 1, length**2])
        candidates = [
            i for i, available in enumerate(remaining) if (available >= demand).all()
        ]
        norms = {
            i: np.dot(weights, ((remaining[i] - demand) / capacity.limits) ** 2)
            for i in candidates
        }
        best = min(norms, key=norms.get, default=len(remaining))
        if not candidates:
            remaining.append(capacity.limits)
        expected.append((best, 32 - remaining[best][0]))
        remaining[best] = remaining[best] - demand
    sequences = OpenSequences(capacity)
    length_counts = sorted(Counter(lengths).items(), reverse=True)
    assert [
        placement
        for length, n in length_counts
        for placement in zip(*sequences.place(length, n))
    ] == expected


@pytest.mark.parametrize(
    "capacity, n_sequences",
    [
        (SequenceCapacity(100, 99), 4),
        (SequenceCapacity(100, 5), 8),
        (SequenceCapacity(100, 99, attention=250), 20),
    ],
)
def test_each_capacity_limit_is_enforced(spark, capacity, n_sequences):
    chunks = spark.createDataFrame([(10,)] * 40, "length long")
    assert (
        count_valid_sequences(pack_chunks(chunks, 40, capacity), capacity)
        == n_sequences
    )


def test_packs_skewed_data_across_multiple_pools_and_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    lengths = np.random.default_rng(0).integers(1, 200, 2000).tolist()
    rows = [*enumerate(lengths), *[(None, 7)] * 1000]
    capacity = SequenceCapacity(256, 8, 50_000, (1, 0.5, 0.5))
    chunks = with_conflicting_columns(
        session.createDataFrame(rows, "doc_id long, length long")
    )
    packed = pack_chunks(chunks, len(rows), capacity, pool_documents=700)
    assert packed.columns == [
        *chunks.drop("sequence_id", "offset").columns,
        "sequence_id",
        "offset",
    ]
    assert Counter(collect_rows(packed.select("doc_id", "length"))) == Counter(rows)
    assert count_valid_sequences(packed, capacity) < 1000


def test_unpackable_chunks_are_retained_with_null_placement(spark):
    packed = pack_chunks(
        spark.createDataFrame([(None,), (0,), (9,), (8,)], "length long"),
        4,
        SequenceCapacity(tokens=8),
    )
    assert set(collect_rows(packed)) == {
        (None, None, None),
        (0, None, None),
        (9, None, None),
        (8, 0, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            pack_chunks(
                tokenize_and_chunk(
                    spark.createDataFrame([], DOCUMENT_SCHEMA), tokenizer_file()
                ),
                0,
            )
        )
        == []
    )
