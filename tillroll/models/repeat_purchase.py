"""Repeat purchase prediction: a logistic regression on each buyer's purchase recency and frequency.

The model is trained on features from one horizon before the cutoff, where the labels are already known, and then
applied to the features as of the cutoff.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from tillroll.models.holdout import HOLDOUT_DAYS, holdout_cutoff
from tillroll.operators.cleaning import dated
from tillroll.workspace import materialize

_REGULARISATION = 0.001


def get_purchase_days(lines: DataFrame) -> DataFrame:
    """Materialize and return the distinct ``(user_id, date)`` pairs in the clean lines."""
    return materialize(dated(lines).select("user_id", "date").distinct())


def predict_repeat_purchase(
    purchase_days: DataFrame, cutoff: Column, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict, for each buyer as of ``cutoff``, the ``probability`` of a purchase in the next ``horizon`` days.

    Purchases after the cutoff only populate the ground truth ``bought_again``; they never leak into the model.
    """
    training = materialize(
        _build_buyer_features(purchase_days, date_sub(cutoff, horizon), horizon)
    )
    buyers = _build_buyer_features(purchase_days, cutoff, horizon)
    n_examples, n_positive = training.agg(count("*"), count_if("bought_again")).first()
    if n_positive in (0, n_examples):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        probability = lit((n_positive + 1) / (n_examples + 2))
    else:
        label = col("bought_again").cast("double")
        examples = training.withColumns(
            {"label": label, "features": array_to_vector("features")}
        )
        probability = _probability_expr(
            LogisticRegression(regParam=_REGULARISATION).fit(examples)
        )
    return buyers.select("user_id", "bought_again", probability.alias("probability"))


def backtest_repeat_purchase(
    lines: DataFrame, horizon: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict the last ``horizon`` days of the clean lines from the days before them."""
    purchase_days = get_purchase_days(lines)
    return predict_repeat_purchase(
        purchase_days, holdout_cutoff(purchase_days, horizon), horizon
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Convert the model to a column expression. Its ``transform`` would serialize the session, which can fail."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_buyer_features(
    purchase_days: DataFrame, cutoff: Column, horizon: int
) -> DataFrame:
    """Return each buyer's ``features`` as of ``cutoff``, and whether they bought again within the horizon."""
    days_ago = datediff(cutoff, "date")
    past_days_ago = when(days_ago >= 0, days_ago)
    aggs = {
        "recency": F.min(past_days_ago),
        "tenure": F.max(past_days_ago),
        "n_days": count(past_days_ago),
        "n_recent_days": count_if(past_days_ago < horizon),
    }
    features = array(*(log1p(name) for name in aggs), exp(-col("recency") / horizon))
    return (
        purchase_days.groupBy("user_id")
        .agg(
            bool_or(days_ago.between(-horizon, -1)).alias("bought_again"),
            *(aggs[name].alias(name) for name in aggs)
        )
        .filter(col("n_days") > 0)
        .select("user_id", "bought_again", features.alias("features"))
    )
