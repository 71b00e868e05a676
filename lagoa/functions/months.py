"""Helpers for YYYYMM month keys (202403) and sequential month indexes used for arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of plausible report years. It limits every time series to 1,200 months.
FIRST_YEAR = 2000
LAST_YEAR = 2099
CALENDAR_MONTHS = 12 * (LAST_YEAR - FIRST_YEAR + 1)


def is_report_year(year: Column) -> Column:
    return year.between(FIRST_YEAR, LAST_YEAR)


def is_month(month: Column) -> Column:
    return month.between(1, 12)


def is_calendar_month(year: Column, month: Column) -> Column:
    return is_report_year(year) & is_month(month)


def month_key(year: Column, month: Column) -> Column:
    """Return year * 100 + month, or null on overflow, as Spark may evaluate it before a filter."""
    return F.try_add(F.try_multiply(year, F.lit(100)), month)


def month_index(key: Column) -> Column:
    """Convert a YYYYMM key to the number of months since January of year 0."""
    return (key / 100).cast("int") * 12 + key % 100 - 1


def month_key_from_index(index: Column) -> Column:
    return (index / 12).cast("int") * 100 + index % 12 + 1


def quarter(month: Column) -> Column:
    return F.ceil(month / 3)


def half_year(month: Column) -> Column:
    return F.ceil(month / 6)
