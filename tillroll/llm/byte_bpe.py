"""Byte-level BPE encoding and decoding in numpy, producing the same token ids as tiktoken.

Texts are pre-tokenized into pieces with a regex. For each few megabytes of text, the pieces are deduplicated and
bucketed by length into padded matrices. Each pass merges the leftmost lowest-rank pair in every row, shifts the rest
left, looks up the two new pairs in a hash table, and removes rows that have no merges left.
"""

import base64
import heapq
import sys
from collections.abc import Iterator, Mapping
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillroll.llm.batches import (
    CHUNK_BYTES,
    flatten_bytes,
    to_list_array,
    concatenate_lists,
    iter_chunk_slices,
    iter_text_chunks,
)
from tillroll.llm.frames import sanitize_text

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
_PADDING = -1
_PIECES_PER_BATCH = 440_000
_BUCKET_WIDTHS = (6, 9, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_UNASSIGNED_CHAR = "\U0010ffff"


class MergeRankTable:
    """Open-addressing hash table mapping a pair of token ids to the merged token's rank, which is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left, right, pair_ranks = np.array(pairs, np.int32).reshape(-1, 3).T
        self._bits = (3 * len(pairs) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_RANK
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = pair_ranks[inserted]
            keys = keys[~inserted]
            pair_ranks = pair_ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or the int32 maximum if the pair does not form a token."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        ranks = self._ranks[slots]
        collided = np.flatnonzero((ranks != _NO_RANK) & (self._keys[slots] != keys))
        while len(collided):
            slots[collided] = (slots[collided] + 1) % len(self._keys)
            ranks[collided] = self._ranks[slots[collided]]
            collided = collided[
                (ranks[collided] != _NO_RANK)
                & (self._keys[slots[collided]] != keys[collided])
            ]
        return ranks.reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)


class BytePairCodec:
    """BPE tokenizer over a vocabulary of ranked byte strings, with column functions to encode and decode.

    There are no special tokens. Rows are processed independently, so duplicate rows give duplicate results, empty
    input gives empty output, and other columns are unaffected.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _characters_unknown_to_tiktoken()
        self._pairs = MergeRankTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.token_lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a rank file with one base64 token and its rank per line. Executors do not need the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token ids, without truncation. Null or empty text gives an empty array."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.encode_batch, iter_text_chunks(batches))

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk_slice in iter_chunk_slices(
                    id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
                ):
                    yield self.decode_batch(id_lists[chunk_slice])

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of token ``ids`` and ``decoded`` bytes."""

        @arrow_udf("ids array<int>, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(self.encode_batch, iter_text_chunks(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, self.decode_batch(ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(sanitize_text(text))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts, buffering a bounded number of pieces regardless of text length."""
        encoded = []
        buffer = []
        n_pieces = np.zeros(len(texts), np.int64)
        for row, pieces in self._split(texts):
            n_pieces[row] += len(pieces)
            buffer += pieces
            if len(buffer) >= _PIECES_PER_BATCH:
                encoded.append(self._encode_pieces(buffer))
                buffer = []
        return concatenate_lists(
            pa.concat_arrays([*encoded, self._encode_pieces(buffer)]), n_pieces
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes."""
        ids = id_lists.flatten().fill_null(_PADDING).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        joined = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def _split(self, texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
        """Pre-tokenize texts, yielding each row index with its pieces. Long texts are yielded in several batches."""
        has_unknown_chars = pc.match_substring_regex(texts, self._too_new).to_pylist()
        for row, text in enumerate(texts.to_pylist()):
            if (
                has_unknown_chars[row]
                or self._pattern.groups
                or len(text) > CHUNK_BYTES
            ):
                matches = self._pattern.finditer(
                    regex.sub(self._too_new, _UNASSIGNED_CHAR, text)
                    if has_unknown_chars[row]
                    else text
                )
                while pieces := [
                    text[match.start() : match.end()]
                    for match in islice(matches, _PIECES_PER_BATCH)
                ]:
                    yield row, pieces
            else:
                yield row, self._pattern.findall(text)

    def _encode_pieces(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each piece, running BPE once per distinct piece that is not already a token."""
        pieces = pa.array(texts, pa.string()).dictionary_encode()
        distinct = pieces.dictionary.cast(pa.binary())
        vocab_ids = pc.index_in(distinct, self._tokens).fill_null(_PADDING).to_numpy()
        buckets = np.where(
            vocab_ids == _PADDING,
            np.searchsorted(_BUCKET_WIDTHS, pc.binary_length(distinct).to_numpy()),
            -1,
        )
        encoded = [
            to_list_array(
                vocab_ids[buckets < 0], np.ones(np.count_nonzero(buckets < 0), int)
            )
        ]
        for bucket in np.unique(buckets[buckets >= 0]):
            bucket_pieces = distinct.filter(buckets == bucket)
            if bucket < len(_BUCKET_WIDTHS):
                encoded.append(self._merge_rows(bucket_pieces))
            else:
                encoded.append(
                    pa.array(
                        map(self._merge_long_piece, bucket_pieces.to_pylist()),
                        pa.list_(pa.int32()),
                    )
                )
        inverse_order = np.argsort(np.argsort(buckets, kind="stable"))
        return pa.concat_arrays(encoded).take(inverse_order[pieces.indices.to_numpy()])

    def _merge_rows(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges to pieces of similar length, vectorized over the rows of a padded matrix."""
        data, lengths = flatten_bytes(pieces)
        # Pad both ends so that every pair has two neighbours. Column c of ranks corresponds to the pair (c, c + 1).
        ids = np.full((len(pieces), lengths.max() + 2), _PADDING, np.int32)
        ids[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = self._byte_ids[data]
        ranks = self._pairs.lookup(ids[:, :-1], ids[:, 1:])
        result = np.full_like(ids, _PADDING)
        piece_idx = np.arange(len(ids))
        while len(ids):
            pos = ranks.argmin(1)
            merged = ranks[np.arange(len(ids)), pos]
            active = merged != _NO_RANK
            result[piece_idx[~active], : ids.shape[1]] = ids[~active]
            ids = ids[active]
            ranks = ranks[active]
            piece_idx = piece_idx[active]
            pos = pos[active]
            merged = merged[active]
            rows = np.arange(len(ids))
            before_merge = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.lookup(ids[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.lookup(merged, ids[rows, pos + 1])
        is_token = result != _PADDING
        return to_list_array(result[is_token], is_token.sum(1))

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply the same merges with a heap, avoiding the matrix method's quadratic time on pieces over 1 KiB."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]


def _characters_unknown_to_tiktoken() -> str:
    """Return a character class of the letters and digits known to ``regex`` but not to tiktoken's Unicode version.

    tiktoken treats them as unassigned when splitting, so we must do the same to produce identical ids.
    """
    letter_or_digit = r"[\p{L}\p{N}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(letter_or_digit + "+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_filter = tiktoken.Encoding(
        "sieve", pat_str=letter_or_digit, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = char_filter.decode(char_filter.encode_ordinary(regex_chars))
    code_points = np.setdiff1d(
        *(
            np.frombuffer(text.encode("utf-32-le"), "<u4")
            for text in (regex_chars + _UNASSIGNED_CHAR, tiktoken_chars)
        )
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
