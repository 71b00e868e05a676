"""Column-level data profiling."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoa.functions.numbers import sum_or_zero
from lagoa.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its name, data type and non-null count."""
    names, types = (F.lit(list(values)) for values in zip(*rows.dtypes))
    counts_sql = ", ".join(f"count({quoted(name)})" for name in rows.columns)
    column_stats = F.arrays_zip(
        names.alias("column_name"), types.alias("data_type"), "filled_rows"
    )
    return rows.selectExpr(f"array({counts_sql}) AS filled_rows").select(
        F.inline(column_stats)
    )


def profile_text_columns(rows: DataFrame) -> DataFrame:
    """Return each column's null, blank and distinct counts, length range and most frequent value.

    A single scan computes value counts per column, and all statistics are derived from those.
    """
    value, count = F.col("value"), F.col("count")
    unpivoted = rows.unpivot(
        [], [quoted(name) for name in rows.columns], "column_name", "value"
    )
    zero_counts = rows.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(rows.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value, count))
    )
    return value_counts.groupBy("column_name").agg(
        sum_or_zero(F.when(value.isNull(), count)).alias("null_rows"),
        sum_or_zero(F.when(F.trim(value) == "", count)).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(most_frequent["count"], F.lit(0)).alias("top_rows"),
    )
