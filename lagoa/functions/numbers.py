"""Numeric parsing for report text. Invalid input returns null, with or without ANSI mode.

Spark inlines an expression into every filter that uses it, so the parsers reference each expensive
subexpression only once.
"""

import math
import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PART_PATTERN = r"\A\s*[+-]?[0-9]++(?=(?:\.[0-9]*+)?\s*\z)"
_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]+)?\s*\z"
)


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer, truncating any digits after a decimal point."""
    # Fast path: nearly all values contain only digits and can skip the more expensive regex.
    is_digits_only = F.ltrim(text, F.lit(string.digits)) == ""
    integer_part = F.regexp_substr(text, F.lit(_INTEGER_PART_PATTERN))
    return F.when(is_digits_only, text).otherwise(integer_part).try_cast("int")


def has_fraction(text: Column) -> Column:
    """Check whether numeric text has a non-zero fractional part, which `parse_int` truncates."""
    return text.rlike(r"\.0*[1-9]")


def parse_decimal_comma(text: Column, thousands_separator: str | None = None) -> Column:
    """Parse a finite 32-bit float from text with a decimal comma or point.

    If `thousands_separator` is set, it is first removed from correctly grouped numbers ('1.024,5',
    '1.000'). The option has no effect on other text ('12.5', '0.512').
    """
    if thousands_separator:
        text = _strip_thousands_separator(text, thousands_separator)
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("float")
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(number))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def clamp(number: Column, lower: float, upper: float) -> Column:
    """Clamp a number to the range [lower, upper], preserving nulls."""
    return F.when(number < lower, lower).when(number > upper, upper).otherwise(number)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def _strip_thousands_separator(text: Column, separator: str) -> Column:
    pattern = rf"\A\s*[1-9][0-9]{{0,2}}(?:{re.escape(separator)}[0-9]{{3}})++(?:,[0-9]+)?\s*\z"
    is_grouped = text.contains(separator) & text.rlike(pattern)
    return F.when(is_grouped, F.replace(text, F.lit(separator))).otherwise(text)
