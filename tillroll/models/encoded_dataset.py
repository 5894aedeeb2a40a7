"""The prepared dataset, stored with its feature model in a subfolder that Parquet readers ignore."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    concat,
    count,
    zip_with,
)

from tillroll.models.encoding import FeatureModel
from tillroll.operators.ranking import count_rows
from tillroll.operators.reshape import inline_rows
from tillroll.schema import (
    CLEAN_COLUMNS,
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    PREPARED_COLUMNS,
)
from tillroll.session import setting
from tillroll.sources import files, staging
from tillroll.sources.monthly import read_by_month, write_by_month
from tillroll.sources.partitioned import Partition, PartitionedTable

MODEL_FOLDER = "_model"
# Smaller differences between scaled values are floating-point noise from summation order.
_ROUNDING_TOLERANCE = 1e-9


def write_encoded(
    lines: DataFrame,
    model: FeatureModel,
    path: str,
    n_rows: int | None = None,
    arranged: bool = False,
) -> PartitionedTable:
    """Overwrite ``path`` with clean lines encoded by ``model``, and save the model alongside them.

    Set ``arranged`` if each partition already holds few months; the shuffle is then skipped if the model is broadcast.
    """
    table = write_by_month(
        _encode_by_month(lines, model, arranged), path, n_rows, arranged=True
    )
    model.save(f"{table.path}/{MODEL_FOLDER}")
    return table


def stored_model(spark: SparkSession, path: str) -> FeatureModel:
    """Load the feature model stored with the dataset at ``path``."""
    staging.check_no_pending_swaps(spark, path)
    return FeatureModel.load(spark, f"{path}/{MODEL_FOLDER}")


def decode_indexes(spark: SparkSession, path: str) -> DataFrame:
    """Count the stored lines per ``feature`` and ``label_idx``, and look up each ``label`` in the model."""
    indexes = inline_rows(
        ("feature", "label_idx"), [(name, col(f"{name}_idx")) for name in LABEL_COLUMNS]
    )
    counts = count_rows(
        read_by_month(spark, path).select(indexes), "feature", "label_idx"
    )
    labels = stored_model(spark, path).index.dictionary.drop("n_rows")
    return counts.join(labels, ["feature", "label_idx"], "left").select(
        "feature", "label_idx", "label", "n_rows"
    )


def refit(spark: SparkSession, path: str) -> set[Partition]:
    """Refit the model on the stored lines, then rewrite and return the month partitions whose encoding changed.

    The model and the partitions are swapped together, and reads fail until the swap completes.
    """
    staging.finish_pending_swaps(spark, path)
    stored_lines = read_by_month(spark, path)
    model = FeatureModel.fit(stored_lines)
    table = PartitionedTable(spark, path, stored_lines.schema)
    indexes = array(*(f"{name}_idx" for name in LABEL_COLUMNS))
    encoded = model.transform(
        stored_lines.withColumn(
            "before", concat(indexes, vector_to_array("features_scaled"))
        )
    )
    after = concat(indexes, "features_scaled")
    is_close = zip_with(
        "before",
        after,
        lambda old, new: (old == new) | (F.abs(old - new) < _ROUNDING_TOLERANCE),
    )
    months = table.partitions_of(encoded.filter(array_contains(is_close, False)))

    def write_staged(staging_dir: str) -> None:
        # Use about one task per existing file to preserve file sizes and the size of the pre-write sort.
        with setting(
            spark, "spark.sql.files.minPartitionNum", max(len(replaced_files), 1)
        ):
            _encode_by_month(
                table.read(months), model, arranged=True
            ).write.partitionBy("year_month").parquet(staging_dir)
        model.save(f"{staging_dir}/{MODEL_FOLDER}")

    prefixes = tuple(
        f"{folder.rpartition('/')[2]}/"
        for month, folder in table.folders().items()
        if month in months
    )
    replaced_files = [
        name for name in files.list_data_files(spark, path) if name.startswith(prefixes)
    ]
    staging.swap_files(spark, path, [*replaced_files, MODEL_FOLDER], write_staged)
    return months


def compare_label_indexes(
    stored_lines: DataFrame, previous_model: FeatureModel
) -> DataFrame:
    """Compare the stored label indexes with those from ``previous_model``, per month and label."""
    scaled = col("scaled")
    lines = stored_lines.withColumnsRenamed(
        {f"{name}_idx": f"new_{name}" for name in LABEL_COLUMNS}
    )
    lines = lines.withColumn("scaled", vector_to_array("features_scaled")).drop(
        "features_scaled"
    )
    lines = previous_model.index.transform(lines)
    labels = [
        (
            name,
            col(name),
            col(f"{name}_idx"),
            col(f"new_{name}"),
            scaled[FEATURE_COLUMNS.index(f"{name}_idx")],
        )
        for name in LABEL_COLUMNS
    ]
    return (
        lines.select(
            "year_month",
            "scaled",
            inline_rows(("feature", "label", "old", "new", "slot"), labels),
        )
        .groupBy("year_month", "feature", "label")
        .agg(
            count("*").alias("n_rows"),
            F.max("old").alias("old_idx"),
            F.max("new").alias("new_idx"),
            (F.max("old") != F.max("new")).alias("moved"),
            F.max("slot").alias("new_scaled"),
            avg(scaled[FEATURE_COLUMNS.index("price")]).alias("mean_scaled_price"),
        )
    )


def _encode_by_month(
    lines: DataFrame, model: FeatureModel, arranged: bool
) -> DataFrame:
    """Encode lines and partition them by month. Where possible, shuffle before encoding widens the rows."""
    if not model.index.is_broadcast():
        return _encode_lines(lines, model).hint("rebalance", "year_month")
    lines = lines.select(*CLEAN_COLUMNS)
    return _encode_lines(
        lines if arranged else lines.hint("rebalance", "year_month"), model
    )


def _encode_lines(lines: DataFrame, model: FeatureModel) -> DataFrame:
    encoded = model.transform(lines.drop("features_scaled"))
    return encoded.withColumn(
        "features_scaled", array_to_vector("features_scaled")
    ).select(*PREPARED_COLUMNS)
