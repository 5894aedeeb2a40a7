import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def encode(codec, texts):
    return codec.encode_batch(pa.array(texts, pa.string())).to_pylist()


def test_query_matches_tiktoken_and_encodes_once(spark, small_tables, library_encoding):
    def build_expected_row(doc_id, text):
        ids = library_encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result_df = queries.bpe_round_trip(spark, small_tables)
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1
    assert sorted(collect_rows(result_df)) == [
        build_expected_row(*row)
        for row in read_table_rows(small_tables, "documents", "doc_id", "text")
    ]


@given(st.lists(st.text() | st.text("ab \n'st1é\u0558\U00011de0")))
@settings(deadline=None, max_examples=300)
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, library_encoding, texts):
    ids = codec.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_encoding.encode_ordinary(text) for text in texts]
    assert codec.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def test_tied_ranks_match_tiktoken_across_pretoken_lengths(codec, library_encoding):
    sizes = [*range(1, 40), 64, 65, 511, 1024, 1025, 30_000]
    patterns = [
        "a",
        "ab",
        " ",
        "=-",
        "語",
        "0",
        generate_text(9000, 1).replace(" ", ""),
    ]
    texts = [
        (pattern * (size // len(pattern) + 1))[:size]
        for pattern in patterns
        for size in sizes
    ]
    assert encode(codec, texts) == [
        library_encoding.encode_ordinary(text) for text in texts
    ]


def test_pretoken_in_vocabulary_bypasses_merges():
    ranks = {**SINGLE_BYTES, b"bc": 256, b"abcd": 257}
    reference = tiktoken.Encoding(
        "tiny", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["abcd", "abcde"]
    assert (
        encode(BytePairCodec(ranks), texts)
        == [[257], [97, 256, 100, 101]]
        == list(map(reference.encode, texts))
    )


def test_edge_case_long_and_duplicate_texts_round_trip(spark, codec, library_encoding):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(450_000, 1), "end"]
    docs = with_conflicting_columns(
        spark.createDataFrame([(None, text) for text in texts], DOCUMENT_SCHEMA)
    ).coalesce(1)
    actual = collect_rows(
        docs.withColumn("ids", codec.encode("text")).select("ids", codec.decode("ids"))
    )
    assert actual == [
        (library_encoding.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]


def test_null_and_unknown_ids_decode_to_null(spark, codec):
    id_lists = [None, [], [0, None], [-1], [10**6], [0]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    assert collect_rows(df.select(codec.decode("ids"))) == [
        (None,),
        (b"",),
        (None,),
        (None,),
        (None,),
        (b"!",),
    ]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        collect_rows(
            spark.createDataFrame([], DOCUMENT_SCHEMA).select(codec.round_trip("text"))
        )
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
