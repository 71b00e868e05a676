"""Approximate distinct provider counts and heavy-hitter detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.analytics.holdings import OPERATION_KEY
from lagoa.plans.lake import Lake
from lagoa.plans.silver import read_bronze_rows, filter_dated_rows, read_silver_rows
from lagoa.session import scoped_defaults
from lagoa.sources.tables import Table

PROVIDER_SKETCHES = "provider_sketches"

# 2**14 registers: a sketch of at most 16 KB, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# Above this many groups, a task falls back from hash-based to sort-based aggregation. The threshold
# covers 27 states over twelve years, using at most 128 MB.
_SKETCH_AGGREGATION_CONFIG = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

HEAVY_HITTER_PERCENT = 1

_DISTINCT_COUNT_KEYS = {"providers": ("cnpj",), "operations": OPERATION_KEY}


def build_monthly_sketches(silver: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of providers and operations per state and month."""
    operations = filter_dated_rows(silver, "uf", *OPERATION_KEY)
    return operations.groupBy("uf", "ano", "mes").agg(
        *(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS).alias(name)
            for name, columns in _DISTINCT_COUNT_KEYS.items()
        )
    )


def write_sketches(table: Table, silver: DataFrame) -> DataFrame:
    """Write and return the monthly sketches. Map-side aggregation avoids shuffling input rows."""
    with scoped_defaults(silver.sparkSession, _SKETCH_AGGREGATION_CONFIG):
        return table.overwrite(build_monthly_sketches(silver)).read()


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate monthly, yearly and all-time distinct counts per state."""
    grouping_sets = [["uf", "ano", "mes"], ["uf", "ano"], ["uf"]]
    return sketches.groupingSets(grouping_sets, "uf", "ano", "mes").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_KEYS
        )
    )


def heavy_providers(
    rows: DataFrame, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return providers that account for at least `min_percent` of rows with a non-null `cnpj`.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = rows.filter(F.isnotnull("cnpj")).groupBy("cnpj").count()
    total = counts.select(F.sum("count")).scalar()
    return counts.select(
        "cnpj", F.col("count").alias("estimated_rows"), total.alias("total_rows")
    ).filter(F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate distinct providers and operations from them."""
    table = Lake.scratch(spark).control(PROVIDER_SKETCHES)
    return distinct_counts(write_sketches(table, read_silver_rows(spark, data_dir)))


def approx_heavy_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers that account for a large share of report rows and cause data skew."""
    return heavy_providers(read_bronze_rows(spark, data_dir))
