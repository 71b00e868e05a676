"""Evaluate expensive columns only once per row by blocking predicate pushdown.

Spark pushes filters, including those inferred from joins, down to the scan by inlining the
expression behind each column reference. A number parsed from text would be parsed repeatedly,
without enabling any data skipping. Filters on a generator's output are not pushed down.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXPENSIVE_METADATA_KEY = "costly"


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but later filters reuse the new columns instead of recomputing them."""
    for name, expr in columns.items():
        df = df.withColumn(name, F.stack(F.lit(1), expr))
    return df


def mark_expensive(df: DataFrame, column: str) -> DataFrame:
    """Flag `df` as computed on the fly, in the metadata of `column`. Stored tables drop the flag."""
    return df.withMetadata(column, {_EXPENSIVE_METADATA_KEY: True})


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Like `where`, but filter a DataFrame marked as expensive after its columns are computed.

    Other DataFrames get a regular filter, which is pushed down to the scan.
    """
    if not any(_EXPENSIVE_METADATA_KEY in field.metadata for field in df.schema):
        return df.filter(condition)
    return with_computed(df, {"_kept": condition}).filter("_kept").drop("_kept")
