"""Data quality reports on bronze data and on how the silver load handles it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.numbers import has_fraction, parse_decimal_comma, parse_int
from lagoa.model import PLAN_KEY
from lagoa.operators.bloom import split_by_bloom_filter
from lagoa.operators.profile import profile_text_columns
from lagoa.operators.spreading import get_shuffle_partitions
from lagoa.plans.silver import read_bronze_rows, read_silver_rows
from lagoa.session import SMALL_SPLITS, scoped_defaults
from lagoa.sources.workspace import materialize


def cast_losses(bronze: DataFrame) -> DataFrame:
    """Return the raw values that numeric casts turn into null or truncate, parsing each once."""
    raw_value = F.col("raw_value")
    speed_loss = F.when(parse_decimal_comma(raw_value).isNull(), "nulled")
    integer_loss = F.when(parse_int(raw_value).isNull(), "nulled").when(
        has_fraction(raw_value), "cut"
    )
    loss = F.when(F.col("column_name") == "velocidade", speed_loss).otherwise(
        integer_loss
    )
    value_counts = (
        bronze.unpivot(
            [], ["ano", "mes", "velocidade", "acessos"], "column_name", "raw_value"
        )
        .groupBy("column_name", "raw_value")
        .agg(F.count(raw_value).alias("row_count"))
    )
    # Nulls are excluded by their count of 0. Depending on the count also stops Spark from pushing
    # the predicate below the aggregation, where it would parse every row.
    return value_counts.select(
        "column_name",
        "raw_value",
        F.when(F.col("row_count") > 0, loss).alias("loss"),
        "row_count",
    ).filter(F.isnotnull("loss"))


def repeated_plans(silver: DataFrame) -> DataFrame:
    """Return plans with multiple rows in a month. A `distinct_counts` of 1 means exact duplicates.

    A well-formed report has one row per plan, so grouping all rows by plan would keep nearly all
    of them in memory. The first pass over `silver` counts only plan key hashes. The second groups
    the candidate duplicates by their actual values, so hash collisions cannot affect the result.
    """
    hashed_rows = silver.select(
        *PLAN_KEY, "acessos", F.xxhash64(*PLAN_KEY).alias("plan_hash")
    )
    candidates, _ = split_by_bloom_filter(
        hashed_rows, _find_duplicate_hashes(hashed_rows), ["plan_hash"]
    )
    return (
        candidates.groupBy(*PLAN_KEY, "acessos")
        .count()
        .groupBy(*PLAN_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("acessos").alias("distinct_counts"),
            F.sum(F.col("acessos") * F.col("count")).alias("total_acessos"),
            F.max("acessos").alias("max_acessos"),
        )
        .filter(F.col("row_count") > 1)
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Materialize duplicate hashes, starting with at least one shuffle partition per scan task."""
    duplicate_hashes = (
        df.groupBy("plan_hash").count().filter(F.col("count") > 1).select("plan_hash")
    )
    with scoped_defaults(df.sparkSession, SMALL_SPLITS):
        num_partitions = max(df.rdd.getNumPartitions(), get_shuffle_partitions(df))
        shuffle_conf = {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
            # Hashes take about 10x their shuffle size in memory, so the default 64 MB would spill.
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        }
        with scoped_defaults(df.sparkSession, shuffle_conf):
            return materialize(duplicate_hashes, "repeated")


def silver_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric strings the silver load silently nulls or truncates, and how often."""
    return cast_losses(read_bronze_rows(spark, data_dir))


def repeated_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans reported more than once in a month, which the fact table would sum together."""
    return repeated_plans(read_silver_rows(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column to detect data quality issues and skew."""
    return profile_text_columns(read_bronze_rows(spark, data_dir))
