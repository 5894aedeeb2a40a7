import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.token_counts import (
    PARAGRAPH_BOUNDARY,
    ATTRIBUTION_RULES,
    SENTENCE_BOUNDARY,
    count_tokens_by_field,
    count_tokens_by_section,
    count_tokens_by_part,
)


def brute_force_token_counts(encoding, parts, rule="most"):
    """Count tokens per part by mapping each token's bytes to characters, and characters to parts."""
    characters = [
        (part_idx, char) for part_idx, part in enumerate(parts) for char in part
    ]
    byte_positions = iter(
        [
            (char_idx, part_idx)
            for char_idx, (part_idx, char) in enumerate(characters)
            for _ in char.encode()
        ]
    )
    tokens = encoding.encode_ordinary("".join(parts))
    counts = Counter()
    crossing_counts = Counter()
    for token in encoding.decode_tokens_bytes(tokens):
        char_parts = [
            part_idx for _, part_idx in sorted({next(byte_positions) for _ in token})
        ]
        assigned_part = {
            "first": char_parts[0],
            "last": char_parts[-1],
            "most": max(char_parts, key=char_parts.count),
        }[rule]
        counts[assigned_part] += 1
        crossing_counts[assigned_part] += len(set(char_parts)) > 1
    end_offsets = enumerate(accumulate(map(len, parts)))
    return [
        (end - len(parts[i]), end, counts[i], crossing_counts[i], len(tokens))
        for i, end in end_offsets
    ]


def brute_force_line_counts(encoding, docs):
    for doc_id, text in docs:
        lines = re.split(r"(?<=\n)(?=[^\r\n])", text or "")
        yield from (
            (doc_id, i, *counts)
            for i, counts in enumerate(brute_force_token_counts(encoding, lines))
        )


def test_line_token_counts_matches_brute_force_and_encodes_once(
    spark, small_tables, library_encoding
):
    result_df = queries.line_token_counts(spark, small_tables)
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1
    docs = read_table_rows(small_tables, "documents", "doc_id", "text")
    assert sorted(collect_rows(result_df)) == sorted(
        brute_force_line_counts(library_encoding, docs)
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_splits_match_brute_force(spark, codec, library_encoding, rule):
    rng = random.Random(0)
    documents = [[], [""], ["", "", "a", ""]]
    for text in [
        *EDGE_CASE_TEXTS[2:],
        "information about the international understanding",
    ] * 20:
        offsets = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=rng.randint(1, 25))),
            len(text),
        ]
        documents.append([text[start:end] for start, end in zip(offsets, offsets[1:])])
    df = spark.createDataFrame(
        [(parts,) for parts in documents], "parts array<string>"
    ).coalesce(1)
    actual = [
        list(map(tuple, row[0]))
        for row in df.select(count_tokens_by_part(col("parts"), codec, rule)).collect()
    ]
    assert actual == [
        brute_force_token_counts(library_encoding, parts, rule) for parts in documents
    ]


@pytest.mark.parametrize(
    "rule, counts",
    [("first", [1, 0, 0, 0]), ("last", [0, 0, 0, 1]), ("most", [0, 0, 1, 0])],
)
def test_token_spanning_fields_follows_attribution_rule(spark, codec, rule, counts):
    schema = "doc_id long, a string, b string, c string, d string"
    df = spark.createDataFrame([(1, " in", None, "format", "ion")], schema)
    result_df = count_tokens_by_field(
        df, codec, ["a", "b", "c", "d"], separator="", rule=rule
    )
    assert collect_rows(result_df.select("field", "n_tokens", "n_crossing")) == list(
        zip("abcd", counts, counts)
    )


def test_handles_edge_case_long_and_duplicate_documents(spark, codec, library_encoding):
    multiline_text = generate_text(100_000, 1).replace(" a", "\n")
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "\nx\r\n"),
        (99, multiline_text),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA)
    ).coalesce(1)
    assert collect_rows(count_tokens_by_section(docs_df, codec)) == list(
        brute_force_line_counts(library_encoding, docs)
    )


@pytest.mark.parametrize(
    "border, starts",
    [
        (PARAGRAPH_BOUNDARY, [0, 19]),
        (SENTENCE_BOUNDARY, [0, 5, 10]),
        ("(?m)^# ", [0, 10]),
    ],
)
def test_custom_boundaries_preserve_all_characters(spark, codec, border, starts):
    docs_df = spark.createDataFrame(
        [(1, "One. Two!\n# Three\n\nFour")], DOCUMENT_SCHEMA
    ).coalesce(1)
    assert collect_rows(
        count_tokens_by_section(docs_df, codec, border).select("start", "end")
    ) == list(zip(starts, [*starts[1:], 23]))


def test_handles_empty_table_and_rejects_unknown_rule(spark, codec):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert collect_rows(count_tokens_by_section(empty_df, codec)) == []
    with pytest.raises(ValueError, match="rule"):
        count_tokens_by_section(empty_df, codec, rule="middle")
