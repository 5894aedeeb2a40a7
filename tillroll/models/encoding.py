"""Feature encoding: frequency-ordered label indexing, then standard scaling of five features.

The results match ``StringIndexer``, ``VectorAssembler`` and ``StandardScaler``. The difference is that the label
dictionary stays a distributed table: brand cardinality grows with the data, and ``StringIndexer`` would collect
all labels on the driver and serialize them with every task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillroll.functions.numbers import is_finite
from tillroll.operators.joins import fits_broadcast, lookup, total_bytes
from tillroll.operators.ranking import add_running_totals
from tillroll.operators.reshape import inline_rows, create_literal_df
from tillroll.schema import FEATURE_COLUMNS, LABEL_COLUMNS, MEASURE_COLUMNS
from tillroll.workspace import materialize

_DICTIONARY_SCHEMA = "feature string, label string, n_rows bigint, label_idx double"
_STATISTICS_SCHEMA = "slot int, feature string, mean double, stddev double"
_EMPTY_LABEL_STATS = Row(n_labels=0, n_bytes=0)


class NoCleanLinesError(ValueError):
    """Raised when there are no clean order lines to fit the encoding on."""


class Moments(NamedTuple):
    """Mean and sample standard deviation of one unscaled feature."""

    mean: float
    stddev: float

    def standardize(self, value: Column) -> Column:
        """Return the z-score of ``value``, or 0 for a constant feature."""
        return (value - self.mean) / self.stddev if self.stddev else lit(0.0)


@dataclass(frozen=True)
class LabelIndex:
    """Maps labels to indexes using a materialized ``dictionary`` in the format of ``build_label_dictionary``."""

    dictionary: DataFrame

    @cached_property
    def _sums(self) -> dict[str, Row]:
        """Per feature, the dictionary size and the exact count, sum and sum of squares of the training indexes."""
        index = col("label_idx").cast("decimal(12)")
        n_rows = col("n_rows")
        stats = self.dictionary.groupBy("feature").agg(
            count("*").alias("n_labels"),
            total_bytes(self.dictionary).alias("n_bytes"),
            struct(
                F.sum(n_rows), F.sum(index * n_rows), F.sum(index * index * n_rows)
            ).alias("powers"),
        )
        return {row["feature"]: row for row in stats.collect()}

    def unseen_index(self, feature: str) -> float:
        """Return the first unused index, which is assigned to unseen labels and nulls."""
        return float(self._sums.get(feature, _EMPTY_LABEL_STATS)["n_labels"])

    def is_broadcast(self) -> bool:
        """Return whether every feature's dictionary is broadcast, so that ``transform`` needs no shuffle."""
        return all(
            fits_broadcast(self.dictionary, stats["n_bytes"])
            for stats in self._sums.values()
        )

    def moments(self, feature: str) -> Moments:
        """Return the moments of a feature's index over the training data, without rescanning that data."""
        n, total, sum_squares = map(int, self._sums[feature]["powers"])
        variance = (n * sum_squares - total**2) / (n * (n - 1)) if n > 1 else 0.0
        return Moments(total / n, math.sqrt(variance))

    def transform(
        self, lines: DataFrame, label_columns: Sequence[str] = LABEL_COLUMNS
    ) -> DataFrame:
        """Add ``<column>_idx`` for each of ``label_columns``."""
        for name in label_columns:
            entries = self.dictionary.filter(col("feature") == name).select(
                col("label").alias(name), "label_idx"
            )
            lines = (
                lookup(
                    lines,
                    entries,
                    [name],
                    n_bytes=self._sums.get(name, _EMPTY_LABEL_STATS)["n_bytes"],
                )
                .withColumn(
                    f"{name}_idx", coalesce("label_idx", lit(self.unseen_index(name)))
                )
                .drop("label_idx")
            )
        return lines


@dataclass(frozen=True)
class FeatureModel:
    """A fitted encoding: the label ``index`` and the ``moments`` of each feature."""

    index: LabelIndex
    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, lines: DataFrame) -> "FeatureModel":
        """Fit on clean lines in one pass, deriving the index moments from the dictionary."""
        aggregates = [moments_of(name).alias(name) for name in MEASURE_COLUMNS]
        label_counts = materialize(
            _rank_label_counts(lines, LABEL_COLUMNS, 1, *aggregates)
        )
        global_stats = label_counts.filter(isnull("feature")).first()
        if global_stats is None:
            raise NoCleanLinesError(
                "No clean order line is left, so the feature encoding cannot be fitted."
            )
        index = LabelIndex(_to_label_dictionary(label_counts))
        moments = {name: Moments(*global_stats[name]) for name in MEASURE_COLUMNS}
        return cls(
            index,
            moments | {f"{name}_idx": index.moments(name) for name in LABEL_COLUMNS},
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add ``brand_idx``, ``category_idx`` and the array ``features_scaled`` to clean lines."""
        return self.index.transform(lines).withColumn(
            "features_scaled", self.standardize(assemble_features())
        )

    def standardize(self, features: Column) -> Column:
        """Standardise each element of an assembled feature array."""
        feature_moments = (self.moments[name] for name in FEATURE_COLUMNS)
        return array(
            *(
                moments.standardize(features[slot])
                for slot, moments in enumerate(feature_moments)
            )
        )

    def statistics(self) -> DataFrame:
        """Return each feature's mean and standard deviation, which can be used to invert the scaling."""
        rows = [
            (slot, name, *self.moments[name])
            for slot, name in enumerate(FEATURE_COLUMNS)
        ]
        return create_literal_df(
            self.index.dictionary.sparkSession,
            ("slot", "feature", "mean", "stddev"),
            rows,
        )

    def save(self, folder: str) -> None:
        """Write the model as two Parquet tables, ``dictionary`` and ``statistics``."""
        self.index.dictionary.write.mode("overwrite").parquet(f"{folder}/dictionary")
        self.statistics().write.mode("overwrite").parquet(f"{folder}/statistics")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureModel":
        """Load a saved model."""
        stats = (
            spark.read.schema(_STATISTICS_SCHEMA)
            .parquet(f"{folder}/statistics")
            .collect()
        )
        moments = {row["feature"]: Moments(row["mean"], row["stddev"]) for row in stats}
        return cls(
            LabelIndex(
                spark.read.schema(_DICTIONARY_SCHEMA).parquet(f"{folder}/dictionary")
            ),
            moments,
        )


def build_label_dictionary(
    lines: DataFrame,
    label_columns: Sequence[str] = LABEL_COLUMNS,
    weight: Column | int = 1,
) -> DataFrame:
    """Index each column's labels from 0 by descending frequency, breaking ties by ascending code point.

    ``weight`` is the number of lines that each row represents.
    """
    return _to_label_dictionary(_rank_label_counts(lines, label_columns, weight))


def assemble_features(columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Assemble columns into an array of doubles, replacing nulls with NaN."""
    return array(
        *(coalesce(col(name).cast("double"), lit(math.nan)) for name in columns)
    )


def moments_of(value: Column | str) -> Column:
    """Aggregate to a ``Moments`` struct. Detect constants by min == max, as merged partial sums have rounding error."""
    mean = avg(value)
    stddev = when(~is_finite(mean), math.nan).when(F.min(value) == F.max(value), 0.0)
    return struct(
        mean.alias("mean"), stddev.otherwise(stddev_samp(value)).alias("stddev")
    )


def compute_drift(
    encoded: DataFrame, model: FeatureModel, batch_column: str
) -> DataFrame:
    """Measure drift from the model for each batch of encoded lines: unseen label counts and scaled feature means."""
    unseen_counts = [
        count_if(col(f"{name}_idx") == model.index.unseen_index(name)).alias(
            f"n_unseen_{name}"
        )
        for name in LABEL_COLUMNS
    ]
    mean_shifts = [
        avg(col("features_scaled")[FEATURE_COLUMNS.index(feature)]).alias(
            f"{feature.removesuffix('_idx')}_shift"
        )
        for feature in ("price", "brand_idx", "category_idx")
    ]
    return encoded.groupBy(batch_column).agg(
        count("*").alias("n_rows"), *unseen_counts, *mean_shifts
    )


def weighted_correlations(
    counts: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return the Pearson correlation of each column pair, or null if either column is constant or not finite.

    Rows of ``counts`` are weighted by ``n_rows``. It is read twice: for the means, then for the centred co-moments.
    """
    weight = col("n_rows").cast("double")
    mean_exprs = [
        when(F.min(name) < F.max(name), F.sum(weight * col(name)) / F.sum(weight))
        for name in columns
    ]
    means = counts.agg(*(when(is_finite(mean), mean) for mean in mean_exprs)).first()
    centred = {
        name: col(name) - lit(mean).cast("double")
        for name, mean in zip(columns, means, strict=True)
    }

    def comoment(a: str, b: str) -> Column:
        return F.sum(weight * centred[a] * centred[b])

    pairs = list(combinations(columns, 2))
    values = array(
        *(
            try_divide(comoment(a, b), sqrt(comoment(a, a) * comoment(b, b)))
            for a, b in pairs
        )
    )
    rows = [(a, b, col("values")[index]) for index, (a, b) in enumerate(pairs)]
    return counts.agg(values.alias("values")).select(
        inline_rows(("feature_a", "feature_b", "correlation"), rows)
    )


def _rank_label_counts(
    lines: DataFrame,
    label_columns: Sequence[str],
    weight: Column | int,
    *aggregates: Column,
) -> DataFrame:
    """Return one indexed row per feature and label, plus a grand total row with a null feature."""
    feature = coalesce(*(when(grouping(name) == 0, name) for name in label_columns))
    label_counts = (
        lines.groupingSets([*([name] for name in label_columns), []], *label_columns)
        .agg(feature.alias("feature"), F.sum(lit(weight)).alias("n_rows"), *aggregates)
        .withColumn("label", coalesce(*label_columns))
        .filter(isnotnull("label") | isnull("feature"))
        .drop(*label_columns)
    )
    ranked = add_running_totals(
        label_counts, [desc("n_rows"), "label"], lit(1), ["feature"]
    )
    return ranked.select(
        *label_counts.columns, col("before").cast("double").alias("label_idx")
    )


def _to_label_dictionary(label_counts: DataFrame) -> DataFrame:
    return label_counts.filter(isnotnull("feature")).select(
        "feature", "label", "n_rows", "label_idx"
    )
