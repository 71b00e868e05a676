"""Operators on time-ordered rows per key: run detection (gaps and islands) and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagoa.operators.joins import join_null_safe


def find_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the `run_no`, `first` and `last` time and `length` of each run of equal `value_cols`.

    `df` must have one row per key and time, with a bounded number of periods (such as months).
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    state = F.struct(*value_cols)
    return (
        df.withColumn("starts", ~state.eqNullSafe(F.lag(state).over(window)))
        .withColumn("run_no", F.count_if("starts").over(window).cast("int"))
        .groupBy(*keys, "run_no", *value_cols)
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("length"),
        )
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
) -> DataFrame:
    """Left join each row to the latest strictly earlier `history` row with the same key.

    `history` must have one row per key and time, with a bounded number of periods. Only `history`
    is windowed, making each entry valid until the next. `df` is joined to those intervals, so it
    can have any number of rows per key.
    """
    valid_until = F.lead(history_time_col).over(
        Window.partitionBy(*keys).orderBy(history_time_col)
    )
    in_interval = (F.col(history_time_col) < F.col(time_col)) & (
        F.isnull("_until") | (F.col(time_col) <= F.col("_until"))
    )
    intervals = history.withColumn("_until", valid_until)
    return join_null_safe(df, intervals, keys, "left", in_interval).drop("_until")
