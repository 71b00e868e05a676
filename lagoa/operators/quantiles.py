"""Exact weighted percentiles without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagoa.operators.joins import join_null_safe

# There are 2**23 floats between consecutive powers of two, so a band holds fewer than a million
# distinct values, and all positive floats fit in fewer than 4,500 bands.
BANDS_PER_DOUBLING = 16


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute `total_weight`, `weighted_mean` and named `percentiles` of a positive float per key.

    A percentile is the smallest value whose cumulative weight reaches that percentage of the total.
    Weights are summed per distinct value. Running sums are then computed within narrow log-scale
    bands and across the band totals, so every window partition has a bounded number of rows.
    """
    band = F.floor(F.log2(value_col) * BANDS_PER_DOUBLING)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight_col).alias("weight"))
        .withColumn("band", band)
    )
    window = Window.partitionBy(*keys)
    band_totals = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("in_band"))
        .withColumn(
            "below_band",
            F.sum("in_band").over(window.orderBy("band")) - F.col("in_band"),
        )
        .withColumn("in_group", F.sum("in_band").over(window))
    )
    running_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    joined = join_null_safe(
        histogram.withColumn("within_band", running_weight),
        band_totals,
        [*keys, "band"],
    )
    scaled_cum_weight = (F.col("below_band") + F.col("within_band")) * 100
    return joined.groupBy(*keys).agg(
        F.sum("weight").alias("total_weight"),
        (
            F.sum(F.col(value_col).cast("double") * F.col("weight")) / F.sum("weight")
        ).alias("weighted_mean"),
        *(
            F.min(
                F.when(
                    scaled_cum_weight >= F.col("in_group") * percent, F.col(value_col)
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
