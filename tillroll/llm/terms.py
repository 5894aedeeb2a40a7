"""Word tokenization and mining of terms that indicate toxicity. A term is a word, or a stem with a trailing ``*``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    lit,
    log,
    rtrim,
    sort_array,
    struct,
    substring,
    when,
)

from tillroll.llm.batches import (
    CHUNK_BYTES,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    releasing_memory,
)
from tillroll.operators.joins import lookup
from tillroll.workspace import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Latin-1 symbols, general punctuation and symbols, CJK punctuation, and emoji.
_UNICODE_SEPARATORS = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)
_ASCII_FOLDING = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MIN_TOXIC_USES = 1.9
_MIN_RATE_RATIO = 8


class TokenizedTexts:
    """A batch of non-null texts, lowercased and split into words on punctuation and whitespace."""

    def __init__(self, texts: pa.Array):
        data, lengths = flatten_bytes(
            pc.replace_substring_regex(texts, _UNICODE_SEPARATORS, " ")
        )
        buffers = lengths_to_offsets(lengths).astype(
            np.int32
        ), data.tobytes().translate(_ASCII_FOLDING)
        word_lists = pc.ascii_split_whitespace(
            pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
        )
        words = word_lists.flatten().dictionary_encode()
        self.distinct = pc.utf8_lower(words.dictionary)
        is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        self.word = words.indices.to_numpy()[is_nonempty]
        self.text = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[is_nonempty]
        self.n_words = np.bincount(self.text, minlength=len(texts))

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, the index into ``terms`` and the count of each match, sorted by text then term.

        Each word counts toward the first term it matches.
        """
        term_idx = first_match(self.distinct, terms)[self.word]
        is_match = term_idx < len(terms)
        pairs, counts = np.unique(
            self.text[is_match] * len(terms) + term_idx[is_match], return_counts=True
        )
        return *np.divmod(pairs, max(1, len(terms))), counts

    def once_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the index into ``distinct`` of each unique (text, word) pair."""
        n_distinct = max(1, len(self.distinct))
        pairs = np.sort(self.text * n_distinct + self.word)
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_distinct)


def first_match(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching term for each word, or ``len(terms)`` if none matches."""
    by_stem_length: dict[int, list[int]] = {}
    for i, term in enumerate(terms):
        by_stem_length.setdefault(
            len(term) - 1 if term.endswith("*") else 0, []
        ).append(i)
    first_idx = np.full(len(words), len(terms))
    for length, term_indices in by_stem_length.items():
        candidates = pc.utf8_slice_codeunits(words, 0, length) if length else words
        matches = pc.index_in(
            candidates, pa.array([terms[i].removesuffix("*") for i in term_indices])
        )
        first_idx = np.minimum(
            first_idx,
            np.array([*term_indices, len(terms)])[matches.fill_null(-1).to_numpy()],
        )
    return first_idx


def select_top_terms(examples: DataFrame, per_text: int) -> list[str]:
    """Return the terms that rank in the top ``per_text`` of multiple toxic texts, most discriminative first.

    ``examples`` has the non-null columns ``text``, ``key``, ``group`` (duplicate group), ``weight`` and ``toxic`` (a
    probability). Each word counts toward its best-ranked matching term. The texts must come from different groups,
    since a single one may be mislabeled. All discriminative terms are considered through a join, and only the selected
    ones are collected to the driver.
    """
    words = (
        examples.filter(col("toxic") > 0.5)
        .select("key", "group", "text")
        .mapInArrow(_explode_words, "key long, group long, word string")
    )
    top_terms = (
        lookup(
            words.withColumn("term", _explode_terms("word")),
            materialize(rank_discriminative_terms(examples)),
            ["term"],
            "inner",
        )
        .groupBy("key", "group", "word")
        .agg(F.min(struct("rank", "term")).alias("best"))
        .groupBy("key", "group")
        .agg(F.slice(sort_array(collect_set("best")), 1, per_text).alias("leading"))
        .select("group", explode("leading").alias("best"))
        .groupBy("best")
        .agg((F.min("group") != F.max("group")).alias("in_several"))
        .filter("in_several")
    )
    return [row.best.term for row in sorted(top_terms.collect())]


def rank_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` that is far more frequent in toxic texts than in clean ones. A lower ``rank`` is better.

    ``examples`` has the non-null columns ``text``, ``toxic`` (a probability) and ``weight``. Terms are ranked by
    log-likelihood ratio, with ties going to the most specific term.
    """
    class_probs = {"toxic": col("toxic"), "clean": 1 - col("toxic")}
    weighted = examples.select(
        "text",
        *((prob * col("weight")).alias(name) for name, prob in class_probs.items()),
    )
    totals = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    n_toxic, n_clean = weighted.agg(*totals).first()
    if not n_toxic or not n_clean:
        return examples.sparkSession.createDataFrame(
            [], "term string, rank array<double>"
        )
    toxic = col("toxic")
    clean = col("clean") + 0.5
    toxic_rate = toxic / (toxic + clean)
    base_rate = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    rank = array(-F.round(log_likelihood_ratio, 6), -F.length(rtrim("term", lit("*"))))
    return (
        weighted.mapInArrow(
            _sum_word_weights, "word string, toxic double, clean double"
        )
        .groupBy("word")
        .agg(*totals)
        .withColumn("term", _explode_terms("word"))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(*totals)
        .filter(
            (toxic >= _MIN_TOXIC_USES)
            & (toxic / n_toxic >= _MIN_RATE_RATIO * clean / n_clean)
        )
        .select("term", rank.alias("rank"))
    )


def _explode_terms(column: str) -> Column:
    """Explode a word column into one row for the word and one per stem. Stems longer than the word are null."""
    stems = [
        when(F.length(column) >= n, concat(substring(column, 1, n), lit("*")))
        for n in STEM_LENGTHS
    ]
    return explode(array(column, *stems))


@releasing_memory
def _explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` into one row per distinct word."""
    for batch in batches:
        for chunk in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            words = TokenizedTexts(batch["text"][chunk])
            text_idx, word_idx = words.once_per_text()
            yield batch[chunk].drop_columns("text").take(text_idx).append_column(
                "word", words.distinct.take(word_idx)
            )


@releasing_memory
def _sum_word_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, sum the ``toxic`` and ``clean`` weights of the texts that contain it."""
    for batch in batches:
        for chunk in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), 2 * CHUNK_BYTES
        ):
            words = TokenizedTexts(batch["text"][chunk])
            text_idx, word_idx = words.once_per_text()
            weights_by_class = (
                batch[name][chunk].to_numpy()[text_idx] for name in ("toxic", "clean")
            )
            totals = [
                np.bincount(word_idx, weights, len(words.distinct)).astype(float)
                for weights in weights_by_class
            ]
            yield pa.record_batch(
                [words.distinct, *totals], names=["word", "toxic", "clean"]
            )
