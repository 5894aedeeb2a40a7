"""Machine learning models trained on the clean order history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import clustering, price
from tillroll.models.category import CategoryModel
from tillroll.models.recommend import backtest_recommendations
from tillroll.models.repeat_purchase import backtest_repeat_purchase
from tillroll.operators.cleaning import add_time_columns, valid_rows
from tillroll.plans.customers import rfm_metrics
from tillroll.plans.features import encode_order_features
from tillroll.plans.inputs import (
    read_clean_history,
    read_clean_deliveries,
    read_raw_history,
)
from tillroll.schema import LABEL_COLUMNS, LINE_ID_COLUMNS
from tillroll.workspace import store

logger = logging.getLogger(__name__)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five clusters based on recency, frequency and monetary value."""
    return clustering.rfm_clusters(rfm_metrics(spark, data_dir))


def line_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line to one of eight clusters based on its feature vector."""
    return clustering.line_clusters(
        encode_order_features(spark, data_dir).select(
            *LINE_ID_COLUMNS, "features_scaled"
        )
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted probability of ordering in the last 90 days, with the actual outcome."""
    # The model only depends on each buyer's distinct purchase dates, so skip deduplication to avoid a shuffle.
    return backtest_repeat_purchase(
        add_time_columns(valid_rows(read_raw_history(spark, data_dir)))
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each delivered line's first-level category from brand and price, with a model trained on the history."""
    deliveries = read_clean_deliveries(spark, data_dir).select(
        "delivery_date", *LINE_ID_COLUMNS, "brand", "price", "category_level1"
    )
    return CategoryModel.fit(read_clean_history(spark, data_dir)).predict(deliveries)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each buyer, holding out the last 90 days from training."""
    return backtest_recommendations(read_clean_history(spark, data_dir))


def cross_validate_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's out-of-fold price prediction from brand and category, using three folds split by date."""
    columns = (
        *LINE_ID_COLUMNS,
        *LABEL_COLUMNS,
        "price",
        "fold",
        "features_scaled",
        "predicted_price",
    )
    predictions = store(
        price.cross_validate(read_clean_history(spark, data_dir)).select(*columns),
        "price-estimates",
    )
    logger.info(
        "Mean squared log error by fold: %s",
        dict(sorted(price.mse_by_fold(predictions).collect())),
    )
    return predictions
