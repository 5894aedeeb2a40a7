"""Toxicity scores by weak supervision.

1. Where some texts are labelled, their telling terms become further lexicon voters.
2. All voters vote on every text, and a label model learns their accuracies and correlations from the vote patterns.
3. A logistic regression on term counts is trained on the model's posterior labels, and so also learns terms that no
   voter knows. It alone gives the scores, from nothing but the text.

In every step a group of exact or near copies counts once, so that a much copied text cannot outweigh all the others.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, xxhash64

from tillroll.llm.batches import (
    to_list_array,
    flatten,
    releasing_memory,
    iter_text_chunks,
)
from tillroll.llm.copies import copy_groups, sketches, with_group_weights
from tillroll.llm.frames import is_sampled, sanitize_text
from tillroll.llm.label_model import LabelModel
from tillroll.llm.term_classifier import TermClassifier, TermCounts, count_terms
from tillroll.llm.terms import select_top_terms
from tillroll.llm.voters import MAX_VOTERS, NO_LEXICON_MATCH, Panel
from tillroll.operators.joins import lookup_by_id
from tillroll.workspace import materialize, store

_MINED_LEXICONS = 6
# The classifier gets only terms that lead in toxic texts; the many others would add up in a long clean text.
_TOP_TERMS = 3
_DROPOUT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A linear ``classifier``, with the ``panel`` and the ``label_model`` that taught it."""

    panel: Panel
    label_model: LabelModel
    classifier: TermClassifier

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. A null text scores like an empty one, below 0.05.

        Equal texts get equal scores, and no other column has a say.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.classifier.predict(texts))

        return _apply_text_udf(toxicity, "double", text)

    def voter_report(self) -> list[tuple[str, float, str | None]]:
        """Return each voter's name, its estimated accuracy, and the voter that it was found to depend on."""
        names, model = self.panel.names, self.label_model
        return [
            (name, float(accuracy), names[parent] if names[parent] != name else None)
            for name, accuracy, parent in zip(names, model.accuracies, model.parents)
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    panel: Panel = Panel(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_rows: int = 50_000,
) -> ToxicityModel:
    """Fit on ``docs``, helped by ``labels`` (an id and 0 or 1) if there are any.

    Term counts cover all labelled texts and the label model all texts. The classifier is trained on a sample of at most
    ``training_rows`` distinct texts, with the panel's terms and all that lead in several of its toxic texts.

    Labels without an id, a value or a document are ignored, and several for one id are averaged. Null texts are empty,
    and other columns are ignored. Without any texts, the model calls every text clean.
    """
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    texts = texts.withColumn("key", xxhash64("id", "text"))
    sketched = store(
        texts.select(
            "id", "key", _apply_text_udf(sketches, "binary", "text").alias("sketch")
        ),
        "sketches",
    )
    groups = store(copy_groups(sketched), "copy-groups")
    known = None
    if labels is not None:
        given = labels.select(
            col(id_column).alias("id"),
            (col(label_column).cast("int") > 0).alias("toxic"),
        )
        given = materialize(
            given.dropna()
            .groupBy("id")
            .agg(avg(col("toxic").cast("double")).alias("toxic"))
        )
        known = store(
            _join_weighted_texts(texts, lookup_by_id(groups, given, "id", "inner")),
            "labelled-texts",
        )
        panel = _with_mined_lexicons(panel, select_top_terms(known, per_text=1))
    label_model = _fit_label_model(texts, groups, known, panel)

    def posterior(some: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(panel.vote(some)))

    drawn = is_sampled("key", training_rows, groups.count())
    sample = _join_weighted_texts(texts.filter(drawn), groups.filter(drawn))
    sample = store(
        sample.withColumn("toxic", _apply_text_udf(posterior, "double", "text")),
        "training-texts",
    )
    terms = list(dict.fromkeys([*select_top_terms(sample, _TOP_TERMS), *panel.terms]))
    # Dropout costs some precision, but without labels it is the only way to terms that no voter knows.
    dropout = _DROPOUT if known is None else 0
    classifier = TermClassifier.fit(
        *_collect_training_examples(sample, terms, training_rows), terms, dropout
    )
    return ToxicityModel(panel, label_model, classifier)


def _apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    @releasing_memory
    def in_portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, iter_text_chunks(batches))

    in_portions.__name__ = function.__name__
    return arrow_udf(in_portions, result_type)(sanitize_text(text))


def _join_weighted_texts(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Give the ``chosen`` keys their ``text``, and a ``weight`` by the size of their ``group`` among the chosen."""
    weights = materialize(with_group_weights(chosen.drop("id")).distinct())
    return lookup_by_id(texts.select("key", "text"), weights, "key", "inner")


def _with_mined_lexicons(panel: Panel, terms: list[str]) -> Panel:
    """Deal ranked terms to several lexicons, whose agreement then tells the label model how good they are."""
    n_lexicons = min(_MINED_LEXICONS, MAX_VOTERS - len(panel.names), len(terms))
    mined = {f"mined_{at + 1}": terms[at::n_lexicons] for at in range(n_lexicons)}
    return replace(panel, lexicons={**panel.lexicons, **mined})


def _fit_label_model(
    texts: DataFrame, groups: DataFrame, known: DataFrame | None, panel: Panel
) -> LabelModel:
    """Fit on the weight of each vote pattern among all texts and among the labelled ones."""
    bits = 1 << np.arange(len(panel.names))

    def vote_pattern(some: pa.Array) -> pa.Array:
        return pa.array(panel.vote(some) @ bits)

    pattern = _apply_text_udf(vote_pattern, "long", "text")
    copies = materialize(
        with_group_weights(groups)
        .filter(col("weight") < 1)
        .select("key", "weight")
        .distinct()
    )
    voted = lookup_by_id(
        texts.select("key", pattern.alias("pattern")), copies, "key"
    ).fillna({"weight": 1.0})
    seen = voted.select("pattern", "weight", lit(0.0), lit(0.0)).toDF(
        "pattern", "all", "clean", "toxic"
    )
    if known is not None:
        weight, toxic = col("weight"), col("toxic")
        seen = seen.union(
            known.select(pattern, lit(0.0), weight * (1 - toxic), weight * toxic)
        )
    counted = (
        seen.groupBy("pattern")
        .agg(*map(_total, ("all", "clean", "toxic")))
        .toArrow()
        .sort_by("pattern")
    )
    patterns, n_all, *n_known = (column.to_numpy() for column in counted.columns)
    votes = patterns[:, None] & bits > 0
    says = np.array(panel.names) != NO_LEXICON_MATCH
    return LabelModel.fit(
        votes, says, np.maximum(n_all - sum(n_known), 0), np.stack(n_known, axis=1)
    )


def _total(name: str) -> Column:
    """Sum weights, rounded so that the order of the rows has no say."""
    return F.round(F.sum(name), 9).alias(name)


def _collect_training_examples(
    sample: DataFrame, terms: list[str], max_rows: int
) -> tuple[TermCounts, np.ndarray, np.ndarray]:
    """Collect the term counts, the label ``toxic`` and the ``weight`` of up to ``max_rows`` distinct texts."""

    def term_counts(texts: pa.Array) -> pa.Array:
        row, term, count, n_words = count_terms(texts, terms)
        lists = (
            to_list_array(values, np.bincount(row, minlength=len(texts)))
            for values in (term, count)
        )
        return pa.StructArray.from_arrays(
            [*lists, n_words], ["term", "count", "n_words"]
        )

    counts = _apply_text_udf(
        term_counts, "term array<long>, count array<long>, n_words long", "text"
    )
    examples = sample.select(
        xxhash64("text").alias("hash"), "toxic", "weight", counts.alias("counts")
    )
    examples = examples.groupBy("hash", "toxic", "counts").agg(_total("weight"))
    examples = (
        examples.orderBy("hash")
        .limit(max_rows)
        .select("toxic", "weight", "counts.*")
        .toArrow()
    )
    (term, lengths), (count, _) = flatten(examples["term"]), flatten(examples["count"])
    row = np.repeat(np.arange(len(lengths)), lengths)
    n_words, toxic, weight = (
        examples[name].to_numpy() for name in ("n_words", "toxic", "weight")
    )
    return TermCounts(row, term, count, n_words), toxic, weight
