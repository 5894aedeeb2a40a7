import math

import pytest
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tests.shop import line
from tillroll.models.encoding import (
    FeatureModel,
    NoCleanLinesError,
    weighted_correlations,
    compute_drift,
)
from tillroll.operators.ranking import count_rows
from tillroll.plans.inputs import read_clean_history
from tillroll.schema import FEATURE_COLUMNS
from tillroll.workspace import materialize


def make_clean_lines(spark, *overrides):
    return materialize(
        shop.make_clean_df(
            spark,
            [line(order_id=str(n), **fields) for n, fields in enumerate(overrides)],
        )
    )


def scaled(lines_df):
    return [
        row[0]
        for row in collect_rows(
            FeatureModel.fit(lines_df).transform(lines_df).select("features_scaled")
        )
    ]


def test_encoding_matches_spark_ml(spark, small_tables):
    lines_df = materialize(read_clean_history(spark, small_tables))
    indexer = StringIndexer(
        inputCols=["brand", "category"], outputCols=["brand_idx", "category_idx"]
    )
    vectors_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="slots"
    ).transform(indexer.fit(lines_df).transform(lines_df))
    scaler = StandardScaler(inputCol="slots", outputCol="scaled", withMean=True).fit(
        vectors_df
    )
    expected_df = (
        scaler.transform(vectors_df)
        .withColumn("scaled", vector_to_array("scaled"))
        .drop("slots")
    )
    assert_same_rows(
        collect_rows(FeatureModel.fit(lines_df).transform(lines_df)),
        collect_rows(expected_df),
    )


def test_single_row_scales_to_zero(spark):
    assert scaled(make_clean_lines(spark, {})) == [[0.0] * 5]


def test_constant_price_scales_to_exactly_zero(strained):
    assert (
        scaled(make_clean_lines(strained, *[{"price": 0.1}] * 47)) == [[0.0] * 5] * 47
    )


def test_infinite_price_yields_nan_only_in_price_features(spark):
    lines_df = make_clean_lines(
        spark, {"price": math.inf, "brand": "a"}, {"brand": "b"}, {"brand": "c"}
    )
    assert_same_rows(
        scaled(lines_df),
        [[math.nan, math.nan, 0.0, index, 0.0] for index in (-1.0, 0.0, 1.0)],
    )


def test_fit_raises_without_clean_lines(spark):
    with pytest.raises(NoCleanLinesError, match="No clean order line"):
        FeatureModel.fit(make_clean_lines(spark, {"price": 0.0}))


def test_saved_model_encodes_unseen_labels_without_refitting(spark, tmp_path):
    history_df = make_clean_lines(
        spark,
        *({"brand": brand, "price": float(n)} for n, brand in enumerate("bba", start=1))
    )
    FeatureModel.fit(history_df).save(str(tmp_path))
    model = FeatureModel.load(spark, str(tmp_path))

    labels_df = shop.columns(spark, brand=["a", "b", "new", None])
    assert dict(collect_rows(model.index.transform(labels_df, ["brand"]))) == {
        "b": 0,
        "a": 1,
        "new": 2,
        None: 2,
    }

    encoded_df = model.transform(
        make_clean_lines(spark, {"brand": "new", "category_code": "new", "price": 5.0})
    )
    assert_same_rows(
        collect_rows(encoded_df.select("features_scaled")),
        [([3.0, 3.0, 0.0, 5 / math.sqrt(3), 0.0],)],
    )
    assert_same_rows(
        collect_rows(compute_drift(model.transform(history_df), model, "quantity")),
        [(1, 3, 0, 0, 0.0, 0.0, 0.0)],
    )


def test_correlation_is_null_for_constant_and_infinite_columns(spark):
    df = shop.columns(
        spark,
        up=[1.0, 2.0, 3.0],
        down=[6.0, 4.0, 2.0],
        flat=[0.1] * 3,
        wild=[1.0, math.inf, 2.0],
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(
            weighted_correlations(count_rows(df, *df.columns), df.columns)
        )
    }
    assert actual.pop(("up", "down")) == -1
    assert list(actual.values()) == [None] * 5
