"""Plans that fit the feature model on the order history, export its parameters and apply it to later deliveries."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.models import encoded_dataset, encoding
from tillroll.models.encoding import FeatureModel, LabelIndex
from tillroll.operators.deliveries import get_latest_versions
from tillroll.operators.ranking import count_rows
from tillroll.plans.inputs import read_clean_history, read_clean_deliveries
from tillroll.schema import (
    LABEL_COLUMNS,
    LINE_ID_COLUMNS,
    MEASURE_COLUMNS,
    PREPARED_COLUMNS,
)
from tillroll.sources.monthly import read_by_month
from tillroll.sources.tables import replace_table
from tillroll.workspace import materialize, generate_temp_path, store

logger = logging.getLogger(__name__)


def encode_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add label indexes and a scaled five-feature vector to each clean line; return the fifteen prepared columns."""
    lines = store(read_clean_history(spark, data_dir), "clean-lines")
    return FeatureModel.fit(lines).transform(lines).select(*PREPARED_COLUMNS)


def _index_labels(
    lines: DataFrame,
    label_columns: tuple[str, ...] = LABEL_COLUMNS,
    weight: Column | int = 1,
) -> DataFrame:
    lines = store(lines, "labelled-lines")
    return LabelIndex(
        materialize(encoding.build_label_dictionary(lines, label_columns, weight))
    ).transform(lines, label_columns)


def brand_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order line with its brand index."""
    return _index_labels(
        read_clean_history(spark, data_dir).select(*LINE_ID_COLUMNS, "brand"),
        ("brand",),
    )


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order line with the index of its full category path."""
    return _index_labels(
        read_clean_history(spark, data_dir).select(*LINE_ID_COLUMNS, "category"),
        ("category",),
    )


def unscaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order line with its unscaled five-feature vector."""
    indexed = _index_labels(
        read_clean_history(spark, data_dir).select(
            *LINE_ID_COLUMNS, *LABEL_COLUMNS, *MEASURE_COLUMNS
        )
    )
    return indexed.select(
        *LINE_ID_COLUMNS, encoding.assemble_features().alias("features_raw")
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order line with its five-feature vector before and after scaling."""
    encoded = encode_order_features(spark, data_dir)
    return encoded.select(
        *LINE_ID_COLUMNS,
        encoding.assemble_features().alias("features_raw"),
        "features_scaled"
    )


def label_indexes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the brand and category dictionaries, so that indexes can be decoded and reused."""
    dictionary = encoding.build_label_dictionary(read_clean_history(spark, data_dir))
    return replace_table(
        dictionary, output or generate_temp_path(spark, "label-indexes")
    )


def scaler_statistics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each feature's mean and standard deviation, so that scaling can be inverted."""
    statistics = FeatureModel.fit(read_clean_history(spark, data_dir)).statistics()
    return replace_table(
        statistics, output or generate_temp_path(spark, "scaler-statistics")
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant and constant features."""
    counts = count_rows(
        read_clean_history(spark, data_dir), *LABEL_COLUMNS, *MEASURE_COLUMNS
    )
    return encoding.weighted_correlations(_index_labels(counts, weight=col("n_rows")))


def encode_deliveries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save a model on the history, then encode each delivery with it so that features stay comparable."""
    model_path = output or generate_temp_path(spark, "feature-model")
    FeatureModel.fit(read_clean_history(spark, data_dir)).save(model_path)
    encoded = FeatureModel.load(spark, model_path).transform(
        read_clean_deliveries(spark, data_dir)
    )
    return encoded.select(
        "delivery_date",
        *LINE_ID_COLUMNS,
        *LABEL_COLUMNS,
        "price",
        "brand_idx",
        "category_idx",
        "features_scaled"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's feature drift against the model fitted on the history, to decide when to refit."""
    model = FeatureModel.fit(read_clean_history(spark, data_dir))
    return encoding.compute_drift(
        model.transform(read_clean_deliveries(spark, data_dir)), model, "delivery_date"
    )


def refit_and_reencode(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refit the feature model on the merged history and deliveries, and report which label indexes changed.

    ``output`` is overwritten with the merged lines encoded by the history-only model, then re-encoded after the refit.
    """
    path = output or generate_temp_path(spark, "refitted-orders")
    history = store(
        read_clean_history(spark, data_dir, keep=["raw_time"]), "clean-lines"
    )
    baseline_model = FeatureModel.fit(history)
    versions = history.unionByName(
        read_clean_deliveries(spark, data_dir), allowMissingColumns=True
    )
    encoded_dataset.write_encoded(
        get_latest_versions(versions, arrange_by=["year_month"]),
        baseline_model,
        path,
        arranged=True,
    )
    logger.info(
        "Months encoded anew: %s", sorted(encoded_dataset.refit(spark, path), key=str)
    )
    return encoded_dataset.compare_label_indexes(
        read_by_month(spark, path), baseline_model
    )


def decode_stored_indexes(spark: SparkSession, dataset: str) -> DataFrame:
    """Decode each index in a prepared dataset to its brand or category, with row counts, given only its path."""
    return encoded_dataset.decode_indexes(spark, dataset)
