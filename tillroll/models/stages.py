"""The feature encoding as a ``pyspark.ml`` stage, for use in a ``Pipeline`` or a ``CrossValidator``."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tillroll.models.encoding import FeatureModel


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a ``FeatureModel`` on clean lines. Unlike ``StringIndexer``, it keeps the labels in a distributed table."""

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        return FeatureEncoderModel(FeatureModel.fit(dataset))


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``brand_idx``, ``category_idx`` and the vector ``features_scaled`` using the fitted ``encoding``."""

    def __init__(self, encoding: FeatureModel | None = None) -> None:
        super().__init__()
        self.encoding = encoding

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoding.transform(dataset).withColumn(
            "features_scaled", array_to_vector("features_scaled")
        )


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.encoding.save(path)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        stage = super().load(path)
        stage.encoding = FeatureModel.load(self.sparkSession, path)
        return stage
