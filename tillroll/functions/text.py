"""Column expressions for brand names and dot-separated category paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    lower,
    size,
    split,
    substring_index,
    trim,
)


def normalize_label(text: Column) -> Column:
    """Lowercase a label and trim surrounding spaces. Tabs, non-breaking spaces and accents are preserved."""
    return lower(trim(text))


def path_root(path: Column) -> Column:
    """Return the first level of a category path, or the whole path if it has no dot."""
    return substring_index(path, ".", 1)


def path_depth(path: Column) -> Column:
    """Count the levels of a category path, including empty levels."""
    return size(split(path, r"\."))


def path_prefix(path: Column, depth: Column) -> Column:
    """Return the first ``depth`` levels of a category path: ``a..b`` has the prefixes ``a``, ``a.`` and ``a..b``."""
    return call_function("substring_index", path, lit("."), depth)
