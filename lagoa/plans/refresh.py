"""Incremental refresh of the gold layer from a silver table partitioned by month.

Table properties record the silver partitions each table was built from, and the fact table is
committed last. If a refresh is interrupted, the next one finds the same backlog and completes it.

Unaffected silver partitions are never read. Dimensions are built from a much smaller table of
distinct attribute combinations per month, which also identifies the months that reference a key.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.operators.joins import join_null_safe
from lagoa.operators.profile import union_all
from lagoa.operators.star import UNIQUE, Dimension, Star, read_dimensions
from lagoa.plans.deliveries import read_feed_rows, create_monthly_lake, restate_slices
from lagoa.plans.gold import FACT, access_star
from lagoa.plans.lake import MONTH, Lake
from lagoa.session import SMALL_SPLITS, run_concurrently, scoped_defaults
from lagoa.sources.tables import (
    TableProperties,
    Partition,
    TableState,
    Table,
    collect_partitions,
)
from lagoa.sources.workspace import materialize

MONTHLY_MEMBERS = "monthly_members"
MATCHED_KEYS = "matched_keys"

_BUILT_FROM = "built_from"


def refresh_gold(lake: Lake) -> set[Partition]:
    """Refresh the dimensions and the fact table, and return the months that were rebuilt.

    The first refresh of a lake builds every month. An existing fact table keeps the `unique`
    setting it was loaded with; a new one defaults to unique.
    """
    silver, fact = lake.silver(), lake.gold(FACT)
    source = silver.state()
    if source is None or source.partition_by != MONTH:
        raise ValueError("a refresh needs a silver table that is laid out by month")
    months = _find_stale_months(fact, source)
    if months == set():
        return months

    star = access_star()
    unique = fact.notes().get(UNIQUE, True)
    steps = [partial(_refresh_monthly_members, lake, star, source)]
    if months is not None:
        steps.append(partial(_snapshot_fact_key_counts, lake, star, unique))
    monthly_members, *old_counts = run_concurrently(lake.spark, steps)
    # Most combinations recur every month, so deduplicate them in one pass for all dimensions.
    members = materialize(monthly_members.drop(MONTH).distinct(), "members")
    writes = [
        partial(
            lake.gold(dimension.name).overwrite,
            dimension.members(_filter_by_dimension(dimension, members)),
        )
        for dimension in star.dimensions
    ]
    run_concurrently(lake.spark, writes)
    if months is not None:
        other_month_members = monthly_members.filter(~F.col(MONTH).isin(months))
        months |= _months_using_changed_keys(
            star, other_month_members, *old_counts, _key_counts(lake, star, unique)
        )

    monthly_star = replace(
        star, grain=[*star.grain, MONTH], columns=[*star.columns, MONTH]
    )
    fact_rows = monthly_star.fact(
        silver.read(months), read_dimensions(star, lake.gold), unique
    )
    with scoped_defaults(lake.spark, SMALL_SPLITS):
        _write_months(
            fact, fact_rows, months, {_BUILT_FROM: source.stamps, UNIQUE: unique}
        )
    return source.partitions() if months is None else months


def _find_stale_months(table: Table, source: TableState) -> set[Partition] | None:
    """Return the silver months changed since `table` was refreshed, or None if it never was."""
    built_from = table.notes().get(_BUILT_FROM)
    return None if built_from is None else source.partitions_changed_since(built_from)


def _write_months(
    table: Table, df: DataFrame, months: set[Partition] | None, notes: TableProperties
) -> Table:
    if months is None:
        return table.overwrite(df, MONTH, notes)
    return table.replace_partitions(df, months, notes)


def _refresh_monthly_members(lake: Lake, star: Star, source: TableState) -> DataFrame:
    """Refresh the monthly attribute combinations of all dimensions in one pass.

    Assumes that no two dimensions share an attribute.
    """
    table = lake.control(MONTHLY_MEMBERS)
    months = _find_stale_months(table, source)
    grouping_sets = [[MONTH, *dimension.attributes] for dimension in star.dimensions]
    dimension_names = (
        F.when(F.grouping(dim.attributes[0]) == 0, dim.name) for dim in star.dimensions
    )
    monthly_members = (
        lake.silver()
        .read(months)
        .groupingSets(
            grouping_sets,
            *dict.fromkeys(column for columns in grouping_sets for column in columns)
        )
        .agg(F.coalesce(*dimension_names).alias("dimension"))
    )
    return _write_months(
        table, monthly_members, months, {_BUILT_FROM: source.stamps}
    ).read()


def _filter_by_dimension(dimension: Dimension, members: DataFrame) -> DataFrame:
    return members.filter(F.col("dimension") == dimension.name)


def _key_counts(lake: Lake, star: Star, unique: bool) -> DataFrame:
    """Return the join fan-out (`copies`) for each `key` of each stored `dimension`."""
    keys = union_all(
        lake.gold(dimension.name)
        .read()
        .select(F.lit(dimension.name), F.col(dimension.key).cast("string"))
        .toDF("dimension", "key")
        for dimension in star.dimensions
    )
    fan_out = F.lit(1) if unique else F.count("*")
    return (
        keys.filter(F.isnotnull("key"))
        .groupBy("dimension", "key")
        .agg(fan_out.alias("copies"))
    )


def _snapshot_fact_key_counts(lake: Lake, star: Star, unique: bool) -> DataFrame:
    """Snapshot the key counts the stored fact table was built with, before dimensions change."""
    snapshot = lake.control(MATCHED_KEYS)
    fact_properties = lake.gold(FACT).notes()
    if snapshot.notes() != fact_properties:
        snapshot.overwrite(_key_counts(lake, star, unique), notes=fact_properties)
    return snapshot.read()


def _months_using_changed_keys(
    star: Star, monthly_members: DataFrame, old_counts: DataFrame, new_counts: DataFrame
) -> set[Partition]:
    changed_keys = (
        old_counts.unionByName(new_counts)
        .groupBy(new_counts.columns)
        .count()
        .filter(F.col("count") == 1)
    )
    key_exprs = (
        F.when(
            F.col("dimension") == dimension.name, dimension.key_value().cast("string")
        )
        for dimension in star.dimensions
    )
    monthly_keys = monthly_members.select(
        MONTH, "dimension", F.coalesce(*key_exprs).alias("key")
    )
    return collect_partitions(
        join_null_safe(monthly_keys, changed_keys, ["dimension", "key"], "left_semi"),
        MONTH,
    )


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, apply deliveries to silver, refresh affected months and return the fact table."""
    lake = create_monthly_lake(spark, data_dir)
    refresh_gold(lake)
    restate_slices(lake, read_feed_rows(spark, data_dir))
    refresh_gold(lake)
    return lake.gold(FACT).read().drop(MONTH)
