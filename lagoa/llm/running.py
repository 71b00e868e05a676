"""Distributed running totals that avoid a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagoa.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Column | None = None,
) -> DataFrame:
    """Add an inclusive cumulative sum for each entry in `totals`, ordered by `order_by` ascending.

    Sums reset for each value of `within`, including null. Tied rows are accumulated one at a time.
    The data is range-partitioned, so a large group spans many partitions; each is summed locally
    and then offset by the totals of the preceding partitions. Tied rows share a partition, so if
    ties are common, end `order_by` with a materialized row id to avoid skew.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        F.struct((F.lit(0) if within is None else within).alias("value")).alias(
            "group"
        ),
        F.struct(*order_by).alias("order"),
        F.struct(*(value.alias(name) for name, value in totals.items())).alias("own"),
    )
    partitioned = keyed.repartitionByRange("group", "order").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    offset_window = Window.partitionBy("group").orderBy("range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy("group", "range")
        .agg(*(F.sum(F.col("own")[name]).alias(name) for name in totals))
        .withColumn(
            "before",
            F.struct(*(F.sum(name).over(offset_window).alias(name) for name in totals)),
        )
        .select("group", "range", "before")
    )
    local_window = Window.partitionBy("group", "range").orderBy("order")
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        (
            F.sum(F.col("own")[name]).over(local_window)
            + F.zeroifnull(F.col("before")[name])
        ).alias(name)
        for name in totals
    )
    return partitioned.join(partition_offsets, ["group", "range"]).select(
        "row.*", *running_totals
    )
