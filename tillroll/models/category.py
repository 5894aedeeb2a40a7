"""Predict an order line's first-level category from its brand and price.

The model is a majority-vote lookup table with back-off: it uses the brand and price band if there are enough
votes, then falls back to the brand, the price band, and finally the global mode. Votes are counted in one pass,
and the table stays distributed regardless of brand cardinality.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, log2, rint

from tillroll.operators.joins import lookup
from tillroll.operators.ranking import mode_per_group
from tillroll.schema import UNKNOWN
from tillroll.workspace import materialize

# Grouping keys for each back-off level, most specific first.
_GROUPING_KEYS = (("brand", "band"), ("brand",), ("band",))
# Four bands per doubling of the price make each band about 19% wide.
_BANDS_PER_DOUBLING = 4
# Minimum votes for the top label of a (brand, band) group to override the brand-level prediction.
_MIN_VOTES = 2


@dataclass(frozen=True)
class CategoryModel:
    """The most frequent ``label`` per ``brand`` and price ``band``, where a null key is a wildcard."""

    winners: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame) -> "CategoryModel":
        """Fit on the clean lines whose first-level category is known."""
        label_counts = (
            _with_price_band(lines.filter(col("category_level1") != UNKNOWN))
            .withColumnRenamed("category_level1", "label")
            .groupingSets(
                [[*keys, "label"] for keys in (*_GROUPING_KEYS, ())],
                "brand",
                "band",
                "label",
            )
            .agg(count("*").alias("n_rows"))
        )
        is_reliable = isnull("brand") | isnull("band") | (col("n_votes") >= _MIN_VOTES)
        return cls(
            materialize(
                mode_per_group(label_counts, ["brand", "band"], "label").filter(
                    is_reliable
                )
            )
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted``, which is null only if the training set was empty."""
        joined = _with_price_band(lines)
        candidate_columns = []
        for keys in _GROUPING_KEYS:
            candidate_columns.append("_by_" + "_".join(keys))
            joined = lookup(
                joined,
                self._winners_by(keys).withColumnRenamed(
                    "label", candidate_columns[-1]
                ),
                keys,
            )
        return joined.select(
            *lines.columns,
            coalesce(*candidate_columns, self._winners_by(()).scalar()).alias(
                "predicted"
            )
        )

    def _winners_by(self, keys: tuple[str, ...]) -> DataFrame:
        brand_filter, band_filter = (
            isnotnull(name) == (name in keys) for name in ("brand", "band")
        )
        return self.winners.filter(brand_filter & band_filter).select(*keys, "label")


def _with_price_band(lines: DataFrame) -> DataFrame:
    return lines.withColumn("band", rint(log2("price") * _BANDS_PER_DOUBLING))
