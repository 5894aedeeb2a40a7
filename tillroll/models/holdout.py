"""Time-based holdout split for evaluating predictions on the most recent days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, unix_date

HOLDOUT_DAYS = 90


def holdout_cutoff(df: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Return the inclusive training cutoff, ``days`` before the latest ``date``, as a constant column."""
    cutoff = df.agg(unix_date(F.max("date")) - days).first()[0]
    return date_from_unix_date(lit(cutoff).cast("int"))
