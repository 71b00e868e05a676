"""Audit the star join for groups dropped by unmatched keys and fan-out from duplicate keys."""

from collections.abc import Mapping
from itertools import accumulate
from math import prod
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.functions.keys import hash_key, safe_hash_key
from lagoa.functions.numbers import sum_or_zero
from lagoa.operators.joins import join_null_safe
from lagoa.operators.profile import union_all
from lagoa.operators.star import Dimension, Star, read_dimensions, write_dimensions
from lagoa.plans.gold import TECHNOLOGY_ATTRIBUTES, access_star
from lagoa.plans.lake import Lake
from lagoa.plans.silver import read_bronze_rows, read_silver_rows

DimensionFrames = Mapping[str, DataFrame]


def with_match_counts(
    star: Star, rows: DataFrame, members: DimensionFrames
) -> DataFrame:
    """Add a column named after each dimension with the number of matching dimension rows."""
    for dimension in star.dimensions:
        counts = _count_rows_per_key(dimension, members).withColumnRenamed(
            "count", dimension.name
        )
        rows = join_null_safe(rows, counts, [dimension.key], "left")
    return rows.fillna(0, [dimension.name for dimension in star.dimensions])


def key_conflicts(star: Star, silver: DataFrame, members: DimensionFrames) -> DataFrame:
    """Return duplicate dimension keys and the number of fact groups that each one fans out."""
    duplicate_keys = union_all(
        _count_rows_per_key(dimension, members)
        .filter(F.col("count") > 1)
        .select(*_labelled_key(dimension), F.col("count").alias("dimension_rows"))
        for dimension in star.dimensions
    )
    keys = F.array(
        *(F.struct(*_labelled_key(dimension)) for dimension in star.dimensions)
    )
    usage = (
        star.groups(silver)
        .select(F.inline(keys))
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("fact_groups"))
    )
    return duplicate_keys.join(usage, ["dimension", "key_value"], "left").fillna(
        0, ["fact_groups"]
    )


def orphans(star: Star, silver: DataFrame, members: DimensionFrames) -> DataFrame:
    """Count the rows and accesses lost per null or unmatched key, aggregating before any join."""
    measures = {"silver_rows": F.count("*"), "acessos": F.sum("acessos")}
    groups = with_match_counts(star, star.groups(silver, measures=measures), members)
    keys = (
        F.struct(*_labelled_key(dimension), F.col(dimension.name).alias("matches"))
        for dimension in star.dimensions
    )
    return (
        groups.select(F.inline(F.array(*keys)), "silver_rows", "acessos")
        .filter(F.col("matches") == 0)
        .groupBy("dimension", "key_value")
        .agg(
            F.count("*").alias("fact_groups"),
            F.sum("silver_rows").alias("silver_rows"),
            sum_or_zero("acessos").alias("lost_acessos"),
        )
    )


def reconcile(star: Star, silver: DataFrame, members: DimensionFrames) -> DataFrame:
    """Reconcile monthly totals: fact_acessos = silver_acessos - lost_acessos + added_acessos."""
    measures = {"silver_rows": F.count("*"), "total": sum_or_zero("acessos")}
    groups = with_match_counts(
        star, star.groups(silver, ["ano", "mes", "regiao"], measures), members
    )
    fanout = prod(F.col(dimension.name) for dimension in star.dimensions)
    total = F.col("total")
    return groups.groupBy("ano", "mes").agg(
        F.sum("silver_rows").alias("silver_rows"),
        sum_or_zero(F.when(F.isnull("regiao"), F.col("silver_rows"))).alias(
            "no_region_rows"
        ),
        F.sum(total).alias("silver_acessos"),
        sum_or_zero(F.when(fanout == 0, total)).alias("lost_acessos"),
        sum_or_zero(F.when(fanout > 1, total * (fanout - 1))).alias("added_acessos"),
        F.sum(fanout).alias("fact_rows"),
        F.sum(total * fanout).alias("fact_acessos"),
    )


def join_steps(star: Star, silver: DataFrame, members: DimensionFrames) -> DataFrame:
    """Count fact rows and accesses before any join (step 0) and after each dimension join."""
    totals = star.groups(silver, measures={"total": sum_or_zero("acessos")})
    groups = with_match_counts(star, totals, members)
    names = [dimension.name for dimension in star.dimensions]
    cumulative_fanouts = accumulate(map(F.col, names), mul, initial=F.lit(1))
    steps = (
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).cast("string").alias("dimension"),
            sum_or_zero(fanout).alias("fact_rows"),
            sum_or_zero(fanout * F.col("total")).alias("total_acessos"),
        )
        for step, (name, fanout) in enumerate(zip([None, *names], cumulative_fanouts))
    )
    return groups.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def technology_keys(rows: DataFrame) -> DataFrame:
    """Return each technology combination with its short hash key and its null-safe key.

    `shared_by` counts the combinations with the same short key. Evaluating `safe_key` raises an
    error if two combinations collide on it.
    """
    key_count = F.count("*").over(Window.partitionBy("safe_key"))
    collision_error = F.raise_error(
        F.concat(F.lit("two technologies share the key "), "safe_key")
    )
    return (
        rows.select(*TECHNOLOGY_ATTRIBUTES)
        .distinct()
        .withColumn("sk_tecnologia", hash_key(*TECHNOLOGY_ATTRIBUTES))
        .withColumn("shared_by", F.count("*").over(Window.partitionBy("sk_tecnologia")))
        .withColumn("safe_key", safe_hash_key(*TECHNOLOGY_ATTRIBUTES))
        .withColumn(
            "safe_key",
            F.when(key_count > 1, collision_error).otherwise(F.col("safe_key")),
        )
    )


def _count_rows_per_key(dimension: Dimension, members: DimensionFrames) -> DataFrame:
    return (
        members[dimension.name]
        .filter(F.isnotnull(dimension.key))
        .groupBy(dimension.key)
        .count()
    )


def _labelled_key(dimension: Dimension) -> tuple[Column, Column]:
    return (
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).cast("string").alias("key_value"),
    )


def _load_audit_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Star, DataFrame, DimensionFrames]:
    star = access_star()
    silver = read_silver_rows(spark, data_dir)
    lake = Lake.scratch(spark)
    write_dimensions(star, silver, lake.gold)
    return star, silver, read_dimensions(star, lake.gold)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys and the number of fact groups they fan out."""
    star = access_star()
    silver = read_silver_rows(spark, data_dir)
    return key_conflicts(star, silver, star.members(silver))


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and accesses that the star join drops, by dimension and missing key."""
    return orphans(*_load_audit_inputs(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals between silver and the fact table."""
    return reconcile(*_load_audit_inputs(spark, data_dir))


def fact_join_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each of the four dimension joins changes the fact table's rows and accesses."""
    return join_steps(*_load_audit_inputs(spark, data_dir))


def tecnologia_safe_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each technology a null-safe key and report hash collisions on the short key."""
    return technology_keys(read_bronze_rows(spark, data_dir))
