"""Integer parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, regexp_replace, when

# An optionally signed decimal with no exponent; may be padded by whitespace or control characters.
_PADDING_PATTERN = r"[\x00-\x20\x7f]*+"
_DECIMAL_PATTERN = rf"\A{_PADDING_PATTERN}(?<sign>[+-]?)(?=[\d.])(?<whole>\d*+)(?:\.\d*+)?{_PADDING_PATTERN}\z"


def lenient_int(text: Column) -> Column:
    """Parse the integer part of a decimal string: ``' 75.9'`` is 75 and ``'.5'`` is 0.

    Returns null for values that have units or exponents, or that overflow 32 bits.
    """
    return regexp_replace(text, _DECIMAL_PATTERN, "${sign}0${whole}").try_cast("int")


def strict_int(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer; return null otherwise."""
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("int"))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide, rounding toward negative infinity; exact even beyond double precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
