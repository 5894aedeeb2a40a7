"""Column expressions for prices and percentages."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

# Java floating-point syntax: decimal, or hexadecimal with a binary exponent, plus an optional type suffix.
_DECIMAL = r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}+(?:\.\p{XDigit}*)?|\.\p{XDigit}+)[pP][+-]?\d+"
PRICE_PATTERN = (
    rf"(?:\s*[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?|NaN|Infinity)\s*|-?Inf)"
)


def parse_price(text: Column) -> Column:
    """Parse a price, returning null if invalid. Stricter than a cast, which accepts ``nan`` and ``+inf``."""
    return when(text.rlike(rf"^{PRICE_PATTERN}\z"), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def percent(part: Column, total: Column, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0. Rounds half to even, like pandas."""
    scale = 10**decimals
    return rint(try_divide(part, total) * 100 * scale) / scale
