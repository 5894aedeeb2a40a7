"""Predict an order line's price from its encoded brand and category, and cross-validate the model."""

import math
import sys
from functools import reduce

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    unix_date,
)

from tillroll.functions.numbers import is_finite
from tillroll.models.stages import FeatureEncoder
from tillroll.operators.joins import lookup
from tillroll.workspace import materialize, store

N_FOLDS = 3
# A brand's mean and the category prior have equal weight when the brand has this many lines in the category.
_SMOOTHING_WEIGHT = 2
_GROUP_COLUMNS = ["category_idx", "brand_idx"]


class PriceEstimator(Estimator):
    """Learns the mean log price overall, per category, and per brand within a category."""

    def _fit(self, dataset: DataFrame) -> "PriceModel":
        sums = dataset.groupBy(*_GROUP_COLUMNS).agg(
            F.sum(log("price")).alias("log_sum"), count("*").alias("n_lines")
        )
        return PriceModel(materialize(sums))


class PriceModel(Model):
    """Adds ``predicted_price``: the geometric mean price per brand and category, smoothed towards the category mean."""

    def __init__(self, sums: DataFrame) -> None:
        super().__init__()
        self.sums = sums

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_mean = F.sum("log_sum") / F.sum("n_lines")
        category_means = self.sums.groupBy("category_idx").agg(
            log_mean.alias("log_mean")
        )
        prior = coalesce("log_mean", lit(self.sums.agg(log_mean).first()[0]))
        log_price = coalesce(
            (col("log_sum") + _SMOOTHING_WEIGHT * prior)
            / (col("n_lines") + _SMOOTHING_WEIGHT),
            prior,
        )
        price = least(
            greatest(exp(log_price), lit(math.ulp(0))), lit(sys.float_info.max)
        )
        joined = lookup(
            lookup(dataset, category_means, ["category_idx"]), self.sums, _GROUP_COLUMNS
        )
        return joined.select(*dataset.columns, price.alias("predicted_price"))


def assign_fold(date: Column) -> Column:
    """Assign dates to folds round-robin, so that all lines of an order share a fold. Null dates go to fold 0."""
    return coalesce(pmod(unix_date(date), lit(N_FOLDS)), lit(0))


def cross_validate(lines: DataFrame) -> DataFrame:
    """Return the lines with a finite price, adding ``fold`` and out-of-fold features and price predictions.

    The features and predictions are null if the other folds are empty.
    """
    lines = store(
        lines.filter(is_finite(col("price"))).withColumn(
            "fold", assign_fold(col("date"))
        ),
        "price-folds",
    )
    folds = sorted(row["fold"] for row in lines.select("fold").distinct().collect())
    if len(folds) < 2:
        output_types = {"features_scaled": "array<double>", "predicted_price": "double"}
        return lines.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
        )

    def predict_fold(fold: int) -> DataFrame:
        model = Pipeline(stages=[FeatureEncoder(), PriceEstimator()]).fit(
            lines.filter(col("fold") != fold)
        )
        scaled = vector_to_array("features_scaled").alias("features_scaled")
        return model.transform(lines.filter(col("fold") == fold)).select(
            *lines.columns, scaled, "predicted_price"
        )

    return reduce(DataFrame.union, map(predict_fold, folds))


def mse_by_fold(predictions: DataFrame) -> DataFrame:
    """Return the mean squared error of the log price for each fold of the ``cross_validate`` output."""
    squared_error = F.pow(log("predicted_price") - log("price"), 2)
    return predictions.groupBy("fold").agg(
        avg(squared_error).alias("mean_squared_log_error")
    )
