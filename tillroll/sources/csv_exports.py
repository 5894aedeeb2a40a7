"""Readers for CSV order exports, which have a header line and the eight raw columns in fixed order.

Parsing is permissive. Header names are ignored, blank lines are skipped, short lines are padded with nulls, extra
fields are dropped, and empty fields and unparseable prices become null. Use ``find_malformed_lines`` to locate
lines with the wrong field count or an unparseable price.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, regexp_replace, size, split, when

from tillroll.functions.numbers import PRICE_PATTERN, parse_price
from tillroll.schema import RAW_COLUMNS

# Read every column as a string; parse_price converts the price afterwards.
_CSV_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
# The CSV parser preallocates this many fields and fails on lines that exceed the limit.
MAX_FIELDS = 2**20
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": "\\",
    "maxColumns": str(MAX_FIELDS),
}
_QUOTED_FIELD_PATTERN = r'(?<=^|,)"(?:[^"\\]++|\\.)*+"'
# Fast path: eight unquoted fields, the seventh empty or a valid price. Most lines match and pass without CSV parsing.
_PLAIN_LINE_PATTERN = rf'^(?:[^,"]*+,){{6}}{PRICE_PATTERN}?,[^,"]*+\z'


def _with_parsed_price(df: DataFrame) -> DataFrame:
    return df.withColumn("price", parse_price(col("price")))


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the exports at ``path`` (a file, directory or glob pattern) as raw rows, without schema inference."""
    return _with_parsed_price(
        spark.read.schema(_CSV_SCHEMA).options(header=True, **_CSV_OPTIONS).csv(path)
    )


def stream_exports(spark: SparkSession, input_dir: str, **options: object) -> DataFrame:
    """Stream exports from ``input_dir``. Files must appear atomically. ``options`` are passed to the file source."""
    return _with_parsed_price(
        spark.readStream.schema(_CSV_SCHEMA)
        .options(header=True, **_CSV_OPTIONS, **options)
        .csv(input_dir)
    )


def find_malformed_lines(text_lines: DataFrame) -> DataFrame:
    """Find data lines with the wrong field count or an unparseable price in ``(file_name, line_no, line_text)`` rows."""
    line_text = col("line_text")
    expected_n_fields = len(RAW_COLUMNS)
    non_blank_df = text_lines.filter(line_text.rlike(r"[^ \t]"))
    headers_df = non_blank_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    n_fields = size(split(regexp_replace(line_text, _QUOTED_FIELD_PATTERN, ""), ","))
    raw_price = from_csv(line_text, _CSV_SCHEMA, _CSV_OPTIONS)["price"]
    error_type = (
        when(col("n_fields") < expected_n_fields, "too_few_fields")
        .when(col("n_fields") > expected_n_fields, "too_many_fields")
        .otherwise("bad_price")
    )
    return (
        non_blank_df.filter(~line_text.rlike(_PLAIN_LINE_PATTERN))
        .withColumn("n_fields", n_fields)
        .filter(
            (col("n_fields") != expected_n_fields)
            | (parse_price(raw_price).isNull() & raw_price.isNotNull())
        )
        .join(headers_df, ["file_name", "line_no"], "left_anti")
        .select("file_name", "line_no", "n_fields", error_type.alias("problem"))
    )
