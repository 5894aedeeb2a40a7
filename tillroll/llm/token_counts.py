"""Token counts per section or field, computed from a single encoding of the full document.

Tokenizing each part separately would produce different tokens at the boundaries than the model sees. Instead, the
tokens of the full text are mapped to character spans and joined with the spans of the parts. A token that overlaps
multiple parts is assigned by an attribution rule, so the counts always sum to the document's token count:

- ``first``: to the part that contains its first character,
- ``last``: to the part that contains its last character,
- ``most``: to the part that contains most of its characters, with ties going to the earlier part.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    posexplode_outer,
    split,
)

from tillroll.llm.batches import (
    CHUNK_BYTES,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
)
from tillroll.llm.byte_bpe import BytePairCodec
from tillroll.llm.frames import sanitize_text

ATTRIBUTION_RULES = ("first", "last", "most")
# Zero-width Java regexes that match at the start of a new section.
LINE_BOUNDARY = r"(?<=\n)(?=[^\r\n])"
PARAGRAPH_BOUNDARY = r"(?<=\n\n|\n\r\n)(?=[^\r\n])"
SENTENCE_BOUNDARY = r"(?<=[.!?]\s)(?=\S)"

_COUNT_FIELDS = ("start", "end", "n_tokens", "n_crossing", "document_tokens")


def count_tokens_by_section(
    docs: DataFrame,
    codec: BytePairCodec,
    boundary: str = LINE_BOUNDARY,
    rule: str = "most",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split each text on ``boundary``; return its id, zero-based ``section`` and the ``count_tokens_by_part`` fields.

    Texts are encoded in full regardless of length. A null or empty text yields one section with no tokens. Duplicate
    rows produce duplicate results, null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    counts = count_tokens_by_part(
        split(sanitize_text(text_column), f"(?={boundary})"), codec, rule
    )
    return docs.select(
        id_column, posexplode_outer(counts).alias("section", "counts")
    ).select(id_column, "section", "counts.*")


def count_tokens_by_field(
    df: DataFrame,
    codec: BytePairCodec,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "most",
    id_column: str = "doc_id",
) -> DataFrame:
    """Concatenate ``fields`` into one text per row; return its id, ``field`` and the ``count_tokens_by_part`` fields.

    Each separator counts toward the preceding field, and null fields are treated as empty. Otherwise this behaves like
    ``count_tokens_by_section``.
    """
    texts = [sanitize_text(col(name).cast("string")) for name in fields]
    counts = count_tokens_by_part(
        array(*(concat(text, lit(separator)) for text in texts[:-1]), texts[-1]),
        codec,
        rule,
    )
    return df.select(
        id_column, posexplode_outer(counts).alias("field", "counts")
    ).select(id_column, lit(list(fields))[col("field")].alias("field"), "counts.*")


def count_tokens_by_part(
    parts: Column, codec: BytePairCodec, rule: str = "most"
) -> Column:
    """Encode the concatenation of an array of non-null strings and return a struct of counts for each part.

    ``start`` and ``end`` are the part's span in code points. ``n_tokens`` counts the tokens assigned to it,
    ``n_crossing`` counts those that also overlap another part, and ``document_tokens`` is the total for the full text.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}.")

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in _COUNT_FIELDS)}>>")
    def attribute_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            offsets = lengths_to_offsets(
                pc.binary_length(documents.flatten()).to_numpy()
            )
            for chunk in iter_chunk_slices(
                np.diff(
                    offsets[lengths_to_offsets(documents.value_lengths().to_numpy())]
                ),
                CHUNK_BYTES,
            ):
                yield _count_batch_tokens(documents[chunk], codec, rule)

    return attribute_tokens(parts)


def _count_batch_tokens(
    documents: pa.ListArray, codec: BytePairCodec, rule: str
) -> pa.ListArray:
    """Count tokens per part for a batch of documents, using offsets into their concatenated text for all spans."""
    parts = documents.flatten()
    n_parts = documents.value_lengths().to_numpy()
    texts = pc.binary_join(to_list_array(parts, n_parts), "")
    ids = codec.encode_batch(texts)
    boundaries = lengths_to_offsets(pc.utf8_length(parts).to_numpy())
    assignments, is_crossing = _assign_tokens_to_parts(
        *_character_spans(texts, codec.token_lengths[ids.flatten().to_numpy()]),
        boundaries,
        rule,
    )
    doc_offsets = np.repeat(boundaries[lengths_to_offsets(n_parts)[:-1]], n_parts)
    counts = [
        boundaries[:-1] - doc_offsets,
        boundaries[1:] - doc_offsets,
        np.bincount(assignments, minlength=len(doc_offsets)),
        np.bincount(assignments[is_crossing], minlength=len(doc_offsets)),
        np.repeat(ids.value_lengths().to_numpy().astype(np.int64), n_parts),
    ]
    return to_list_array(pa.StructArray.from_arrays(counts, _COUNT_FIELDS), n_parts)


def _character_spans(
    texts: pa.Array, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map token byte lengths to code point spans. A token covers a character if it contains any of its bytes."""
    is_first_byte = (flatten_bytes(texts)[0] & 0xC0) != 0x80
    cumulative_chars = np.cumsum(is_first_byte, dtype=np.int32)
    byte_offsets = lengths_to_offsets(token_lengths)
    if byte_offsets[-1] != len(cumulative_chars):
        raise ValueError(
            "The split pattern of the codec skips characters, so its tokens have no known offsets."
        )
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _assign_tokens_to_parts(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join token spans with part spans; return each token's part and whether it crosses a boundary."""
    first = np.searchsorted(boundaries, starts, "right") - 1
    last = np.searchsorted(boundaries, ends, "left") - 1
    is_crossing = first != last
    assignments = last if rule == "last" else first
    if rule == "most":
        n_overlaps = (last - first + 1)[is_crossing]
        offsets = lengths_to_offsets(n_overlaps)[:-1]
        token = np.repeat(np.flatnonzero(is_crossing), n_overlaps)
        part = first[token] + np.arange(len(token)) - np.repeat(offsets, n_overlaps)
        overlap = np.minimum(ends[token], boundaries[part + 1]) - np.maximum(
            starts[token], boundaries[part]
        )
        assignments[is_crossing] = part[np.lexsort((-overlap, token))[offsets]]
    return assignments, is_crossing
