"""Column expressions for parsing export timestamps and deriving calendar periods in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    pmod,
    regexp_replace,
    regexp_substr,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Matches a leading year-month-day hour:minute:second with optional zero padding. Year 0 is invalid.
_TIMESTAMP_PATTERN = r"^ ?(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?!\d)"


def strip_zone_suffix(text: Column) -> Column:
    """Remove a single trailing `` UTC`` suffix (case-sensitive)."""
    return regexp_replace(text, r" UTC$", "")


def parse_event_time(text: Column) -> Column:
    """Parse the leading date and time in ``text`` as a UTC timestamp, returning null if invalid.

    Extra spaces and unpadded fields are accepted. Anything after the seconds (time zone, fractional seconds) is
    ignored. Invalid dates and other formats return null, regardless of the session's ANSI mode or parser policy.
    """
    single_spaced = when(
        text.contains("  "), regexp_replace(text, " +", " ")
    ).otherwise(text)
    timestamp_ntz = regexp_substr(single_spaced, lit(_TIMESTAMP_PATTERN)).try_cast(
        "timestamp_ntz"
    )
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("long"))


def format_event_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss UTC`` (the export format), regardless of the session time zone."""
    seconds = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    time_str = format_string(
        " %02d:%02d:%02d UTC",
        floor(seconds / 3600),
        floor(seconds / 60) % 60,
        seconds % 60,
    )
    return concat(utc_date(timestamp).cast("string"), time_str)


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def year_month(date: Column) -> Column:
    """Return the month of a date as ``yyyy-MM``."""
    return substring(date.cast("string"), 1, 7)


def month_index(date: Column) -> Column:
    """Return a month index for a date, such that consecutive months differ by one."""
    return year(date) * 12 + month(date)
