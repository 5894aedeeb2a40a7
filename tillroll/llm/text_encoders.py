"""Encode text with a ``tokenizers`` tokenizer into token ids packed as little-endian 32-bit integers."""

import os
import re
import string
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.batches import to_list_array

ID_BYTES = 4
_KNOWN_WORDS, _LONGEST_KNOWN_WORD = 340_000, 32
# Latin, Greek and Cyrillic.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes full texts with the tokenizer serialized in ``tokenizer_json``, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        return list(map(self._encode_text, texts.to_pylist()))

    def _encode_text(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


class WordEncoder(TextEncoder):
    """A caching encoder for tokenizers that drop whitespace and split by character class.

    It produces the same ids as ``TextEncoder`` several times faster by using a bounded word cache. On a cache miss, a
    word of plain letters with optional trailing punctuation goes directly to the tokenizer's model, skipping the more
    expensive normalization and pre-tokenization. The letters and punctuation eligible for this fast path, and their
    normalized forms, are determined by probing the tokenizer with each one.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._tokenize = self._tokenizer.model.tokenize
        # Store the cache in Arrow; Python objects would use several times more memory.
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        normalized = {letter: "".join(self._pieces(letter)) for letter in _LETTERS}
        plain_letters = [
            letter
            for letter in _LETTERS
            if self._pieces(f"a{letter}a") == [f"a{normalized[letter]}a"]
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            content.rstrip(string.punctuation).isalpha() for content in added_tokens
        ):
            plain_letters = []
        self._is_plain = re.compile(
            f"[{''.join(plain_letters)}]+" if plain_letters else "(?!)"
        ).fullmatch
        self._spelling = str.maketrans(normalized)
        self._marks = "".join(
            mark
            for mark in string.punctuation
            if self._pieces(f"a{mark}") == ["a", mark]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary)
        ids = pc.replace_with_mask(
            ids, ids.is_null(), self._learn(words.dictionary.filter(ids.is_null()))
        )
        return pc.binary_join(
            to_list_array(
                ids.take(words.indices), word_lists.value_lengths().to_numpy()
            ),
            b"",
        ).to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the cached token ids of distinct words, returning null for each cache miss."""
        word_idx = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        return (
            self._known["ids"]
            .take(pa.array(cache_idx, mask=cache_idx < 0))
            .combine_chunks()
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct uncached words, and cache as many as capacity allows."""
        stems = pc.ascii_rtrim(words, self._marks).dictionary_encode()
        cached_stem_ids = self._recall(stems.dictionary).take(stems.indices)
        encode_punctuation = cache(self._encode_text)

        def encode_word(word: str, stem_ids: bytes | None) -> bytes:
            if not self._is_plain(stem := word.rstrip(self._marks)):
                return self._encode_text(word)
            stem_ids = stem_ids or pack_token_ids(
                [token.id for token in self._tokenize(stem.translate(self._spelling))]
            )
            return stem_ids + encode_punctuation(word[len(stem) :])

        columns = (
            column.to_numpy(zero_copy_only=False) for column in (words, cached_stem_ids)
        )
        ids = pa.array(list(map(encode_word, *columns)), pa.binary())
        if free_slots := _KNOWN_WORDS - len(self._known):
            new_entries = pa.table([words, ids], schema=self._known.schema)
            new_entries = new_entries.filter(
                pc.less_equal(pc.utf8_length(words), _LONGEST_KNOWN_WORD)
            )
            self._known = pa.concat_tables(
                [self._known, new_entries[:free_slots]]
            ).combine_chunks()
        return ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]
