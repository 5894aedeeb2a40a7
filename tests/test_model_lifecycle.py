"""Tests for the feature encoder as a pyspark.ml stage, in cross-validation, and when refitted on a stored dataset."""

import math
import re
from datetime import date

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrameWriter

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.faults import Crash, crash_in_move, list_data_files
from tests.shop import line
from tillroll.models import price
from tillroll.models.encoded_dataset import (
    decode_indexes,
    refit,
    stored_model,
    write_encoded,
)
from tillroll.models.encoding import FeatureModel
from tillroll.models.stages import FeatureEncoder
from tillroll.plans.features import refit_and_reencode
from tillroll.plans.features_sql import REFIT_AND_REENCODE
from tillroll.plans.learning import cross_validate_price_model
from tillroll.sources.monthly import read_by_month
from tillroll.sources.staging import UnfinishedRewriteError


def make_daily_lines(spark, *sales):
    """Build clean order lines from (day of March 2024, brand, price) tuples. March 3 falls in fold 0."""
    rows = [
        line(
            order_id=str(i),
            event_time=f"2024-03-{day} 12:00:00",
            brand=brand,
            price=amount,
        )
        for i, (day, brand, amount) in enumerate(sales)
    ]
    return shop.make_clean_df(spark, rows)


def test_encoder_stage_supports_cross_validation_and_persistence(spark, tmp_path):
    lines_df = make_daily_lines(
        spark, *((1, "abc"[i % 3], float(i)) for i in range(1, 30))
    )
    regression = LinearRegression(
        featuresCol="features_scaled", labelCol="price", regParam=1e-6
    )
    pipeline = Pipeline(stages=[FeatureEncoder(), regression])
    evaluator = RegressionEvaluator(labelCol="price")
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[{}],
        evaluator=evaluator,
        numFolds=2,
        seed=1,
    )
    cv_model = validator.fit(lines_df)
    assert cv_model.avgMetrics[0] < 0.01
    cv_model.bestModel.save(f"{tmp_path}/chain")
    assert (
        evaluator.evaluate(PipelineModel.load(f"{tmp_path}/chain").transform(lines_df))
        < 0.01
    )


def test_held_out_prices_and_labels_do_not_leak_into_training(spark):
    lines_df = make_daily_lines(
        spark, (3, "a", 1000.0), (4, "b", 2.0), (5, "b", 8.0), (4, "b", math.inf)
    )
    first_fold_df = (
        price.cross_validate(lines_df)
        .where("fold = 0")
        .select("price", "predicted_price", "features_scaled")
    )
    scaled_price = 995 / math.sqrt(18)
    assert_same_rows(
        collect_rows(first_fold_df),
        [(1000.0, 4.0, [scaled_price, scaled_price, 0.0, 0.0, 0.0])],
    )


def test_single_fold_yields_null_predictions(spark):
    predictions_df = price.cross_validate(make_daily_lines(spark, (4, "a", 1.0)))
    assert collect_rows(
        predictions_df.select("fold", "features_scaled", "predicted_price")
    ) == [(1, None, None)]


def test_price_model_beats_category_mean_baseline(spark, medium_tables):
    predictions_df = cross_validate_price_model(spark, medium_tables)
    predictions_pdf = predictions_df.select(
        "fold", "category", "price", "predicted_price"
    ).toPandas()
    predictions_pdf["truth"] = np.log(predictions_pdf.price)
    for fold, test_pdf in predictions_pdf.groupby("fold"):
        train_pdf = predictions_pdf[predictions_pdf.fold != fold]
        baseline = test_pdf.category.map(
            train_pdf.groupby("category").truth.mean()
        ).fillna(train_pdf.truth.mean())
        assert ((np.log(test_pdf.predicted_price) - test_pdf.truth) ** 2).mean() < (
            (baseline - test_pdf.truth) ** 2
        ).mean()


@pytest.mark.parametrize("step", [2, 4])
def test_interrupted_refit_blocks_reads_and_noop_refit_rewrites_nothing(
    spark, tmp_path, step
):
    path = str(tmp_path)
    lines_df = make_daily_lines(spark, (1, "a", 1.0), (1, "b", 2.0), (2, "b", 3.0))
    write_encoded(lines_df, FeatureModel.fit(lines_df.where("brand = 'a'")), path)
    with crash_in_move(step), pytest.raises(Crash):
        refit(spark, path)
    for read in (read_by_month, stored_model):
        with pytest.raises(UnfinishedRewriteError):
            read(spark, path)
    refit(spark, path)
    brands_df = decode_indexes(spark, path).where("feature = 'brand'").drop("feature")
    assert sorted(collect_rows(brands_df)) == [(0.0, "b", 2), (1.0, "a", 1)]
    files_before = list_data_files(tmp_path / "year_month=2024-03")
    assert (
        refit(spark, path) == set()
        and list_data_files(tmp_path / "year_month=2024-03") == files_before
    )


def test_write_and_refit_do_not_shuffle_feature_vectors(spark, tmp_path, monkeypatch):
    history = [
        line(order_id=str(i), brand=brand, price=1.0 + i)
        for i, brand in enumerate("aab")
    ]
    deliveries = [
        line(order_id=str(i), brand="b", delivery_date=date(2024, 3, 4)) for i in (0, 3)
    ]
    tables = shop.write_tables(
        tmp_path, order_lines=history, order_deliveries=deliveries
    )
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def capture_plan(writer, *columns):
        plans.append(get_physical_plan(writer._df))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    assert_matches_sql(refit_and_reencode(spark, tables), REFIT_AND_REENCODE, tables)
    write_shuffles, refit_shuffles = (
        re.findall(r"\) Exchange\n(Input.*)", plan) for plan in plans
    )
    assert write_shuffles and not any(
        "features_scaled" in columns for columns in write_shuffles
    )
    assert refit_shuffles == []
