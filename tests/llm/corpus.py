"""Synthetic texts and helpers for computing brute-force reference results."""

import random
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row node parent bits bucket count score rank hits keys length offset piece ids pool hash sha1 payload"
    " toxic section counts vector content _salt _right_id fingerprint component_id sequence_id"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 2 o'clock;  they've   gone.\n\n\nDON'T   ",
    "Ünïcödé ΣΟΦΟΣ İstanbul e\u0301 \u0301x 日本語のテキスト。 🙂🙂👩\u200d👩\u200d👧 x\u00a0y\u2003z\u0085\x1c\x00",
    "<|endoftext|> in<|startoftext|>side",
]


def generate_text(n_words: int, seed: int, vocab_size: int = 2000) -> str:
    """Generate text from words of random letters. The output is deterministic for the given arguments."""
    vocab_rng = random.Random(0)
    text_rng = random.Random(seed)
    vocab = [
        "".join(vocab_rng.choices(string.ascii_lowercase, k=vocab_rng.randint(2, 8)))
        for _ in range(vocab_size)
    ]
    return " ".join(text_rng.choices(vocab, k=n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
