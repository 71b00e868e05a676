"""Surrogate keys derived from a row's own values, so fact tables need no dimension lookup."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagoa.functions.months import is_calendar_month, month_key

_INT32_MIN = -(2**31)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))


def year_month_key(year: Column, month: Column) -> Column:
    """Build a YYYYMM key, or return null if the result is not a valid 32-bit integer.

    Invalid dates also get a key: month 123 is truncated to 12. A negative month gives null.
    """
    digits = F.concat(year.cast("string"), F.lpad(month.cast("string"), 2, "0"))
    calendar_key = F.when(is_calendar_month(year, month), month_key(year, month))
    return calendar_key.otherwise(digits.try_cast("int"))


def hash_key(*columns: str) -> Column:
    """Return the absolute 32-bit Murmur3 hash. `_INT32_MIN` would overflow, so it stays negative.

    Nulls are skipped, so (a, null) and (null, a) collide. Use `safe_hash_key` to distinguish them.
    """
    abs_hash = F.abs(F.hash(*columns).cast("bigint"))
    return F.coalesce(abs_hash.try_cast("int"), F.lit(_INT32_MIN))


def safe_hash_key(*columns: str) -> Column:
    """Return a 64-bit hash of the column values and their null flags."""
    return F.xxhash64(*_with_null_flags(columns))


def fingerprint(*columns: str) -> tuple[Column, Column]:
    """Fingerprint non-nested columns with two differently seeded 64-bit hashes.

    At 128 bits, the probability of any collision among a trillion distinct rows is about 1e-15.
    """
    hash_inputs = _with_null_flags(columns)
    return F.xxhash64(*hash_inputs), F.xxhash64(F.lit(1), *hash_inputs)


def _with_null_flags(columns: Sequence[str]) -> list[Column]:
    return [expr for name in columns for expr in (F.isnull(name), F.col(name))]
