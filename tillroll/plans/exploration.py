"""Summary statistics, samples and approximate aggregates of the clean order history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import exploration, quality, quantiles, sketches
from tillroll.operators.cleaning import dated
from tillroll.operators.ranking import top_values
from tillroll.operators.reshape import stack_sections
from tillroll.plans.inputs import read_clean_history
from tillroll.schema import LINE_ID_COLUMNS, LINE_KEY
from tillroll.sources import files
from tillroll.sources.csv_exports import read_exports
from tillroll.sources.monthly import read_by_month
from tillroll.workspace import store


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary clean order lines with their derived columns, as a sanity check."""
    columns = ("event_time", "price", "quantity", "total_amount", "date", "year_month")
    return exploration.preview(read_clean_history(spark, data_dir), columns)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of price, amount and quantity."""
    return exploration.describe_numeric(read_clean_history(spark, data_dir))


def price_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of price."""
    return quantiles.exact_quantile(read_clean_history(spark, data_dir), "price")


def clipped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its price clipped at the 99th percentile."""
    lines = read_clean_history(spark, data_dir).select(
        "user_id", "order_id", "product_id", "event_time", "price"
    )
    return quantiles.clip_at_quantile(lines, "price")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the clipped prices with 60 equal-width bins."""
    return quantiles.clipped_histogram(read_clean_history(spark, data_dir), "price")


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by order line count."""
    return top_values(read_clean_history(spark, data_dir), "brand")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten first-level categories by order line count."""
    return top_values(read_clean_history(spark, data_dir), "category_level1")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten first-level categories, each with its share of the top-ten total."""
    return exploration.top_shares(
        read_clean_history(spark, data_dir), "category_level1"
    )


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the order lines."""
    return exploration.seeded_sample(
        read_clean_history(spark, data_dir, keep=["raw_time"]), LINE_KEY
    ).drop("raw_time")


def sampled_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by order line count in the sample; counts are not extrapolated."""
    return top_values(seeded_sample(spark, data_dir), "brand")


def explore_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price, brand, month and category chart data from a single sample."""
    return exploration.build_chart_data(seeded_sample(spark, data_dir))


def explore_exports(
    spark: SparkSession, path: str, *, sample: bool = False
) -> DataFrame:
    """Compute null and duplicate percentages and the data for the four charts in a single scan of the CSV exports.

    If ``path`` is a prepared dataset, return only the chart data. With ``sample``, the charts use a 5% sample.
    """

    def build_chart_sections(lines: DataFrame) -> DataFrame:
        lines = exploration.seeded_sample(lines, LINE_ID_COLUMNS) if sample else lines
        return exploration.build_chart_data(
            lines, with_price_range=True
        ).withColumnRenamed("panel", "section")

    if not files.is_file(spark, path) and files.glob(
        spark, f"{path}/year_month=*/*.parquet"
    ):
        return build_chart_sections(read_by_month(spark, path))
    key_summary = store(
        quality.summarize_by_key(read_exports(spark, path)), "line-tally"
    )
    sections = {
        "null_pct": quality.null_profile_from_summary(key_summary).drop("null_count"),
        "duplicates": quality.dedup_report_from_summary(key_summary).unpivot(
            [], None, "item", "value"
        ),
    }
    return stack_sections("section", sections).union(
        build_chart_sections(quality.clean_lines_from_summary(key_summary))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th price percentiles per first-level category and overall."""
    return sketches.approx_percentiles(
        read_clean_history(spark, data_dir), "price", "category_level1"
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer counts by month and first-level category, with subtotals and a grand total."""
    lines = dated(read_clean_history(spark, data_dir))
    cube = sketches.approx_distinct_cube(
        lines, "user_id", ("year_month", "category_level1")
    )
    return cube.withColumnRenamed("n_distinct", "n_users")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, brands and users that appear in at least 0.5% of order lines, with approximate counts."""
    return sketches.approx_frequent_values(
        read_clean_history(spark, data_dir), ("product_id", "brand", "user_id")
    )
