"""Price caps fitted on historical data, used to detect outliers in incoming prices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull

from tillroll.operators.joins import lookup
from tillroll.operators.quantiles import CAP_QUANTILE, quantile_from_counts


@dataclass(frozen=True)
class PriceCaps:
    """The price ``cap`` per category, with the global cap stored under a null category."""

    table: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame, q: float = CAP_QUANTILE) -> "PriceCaps":
        """Compute exact quantiles of the clean prices in one pass. Save and reload them before repeated use."""
        counts = lines.groupingSets(
            [["category", "price"], ["price"]], "category", "price"
        ).agg(count("*").alias("n_rows"))
        return cls(
            quantile_from_counts(counts, "price", q, ["category"]).withColumnRenamed(
                "value", "cap"
            )
        )

    def save(self, path: str) -> None:
        """Write the caps as a Parquet table."""
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceCaps":
        """Load saved caps."""
        return cls(spark.read.schema("category string, cap double").parquet(path))

    def exceeded_by(self, lines: DataFrame) -> DataFrame:
        """Return the lines priced strictly above their ``cap``. Unseen categories fall back to the global cap."""
        global_cap = self.table.filter(isnull("category")).select("cap").scalar()
        lines_with_caps = lookup(lines, self.table, ["category"]).withColumn(
            "cap", coalesce("cap", global_cap)
        )
        return lines_with_caps.filter(col("price") > col("cap"))
