"""Merge incremental deliveries into a silver table partitioned by month.

Only the affected partitions are read and rewritten. Merged rows retain their `line_id`,
`delivery_id` and `sent_at`, so merges are idempotent and deliveries can be applied in any order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.keys import all_not_null
from lagoa.functions.numbers import sum_or_zero
from lagoa.model import PLAN_KEY, SILVER_COLUMNS, SLICE_KEY
from lagoa.operators.bloom import split_by_bloom_filter
from lagoa.operators.computed import mark_expensive
from lagoa.operators.joins import join_null_safe
from lagoa.operators.ranking import top_n_per_key
from lagoa.plans.lake import MONTH, Lake
from lagoa.plans.silver import (
    read_bronze_rows,
    conform,
    load_silver,
    read_silver_rows,
    with_month,
)
from lagoa.session import run_concurrently
from lagoa.sources.datasets import open_dataset
from lagoa.sources.tables import Table, collect_partitions
from lagoa.sources.workspace import materialize

LINES_WITHOUT_SLICE = "lines_without_slice"


def latest_first(tiebreaker: str) -> list[Column]:
    """Return a descending sort order on `sent_at`, then `tiebreaker`. Null timestamps sort last."""
    return [F.desc_nulls_last("sent_at"), F.desc(tiebreaker)]


def deduplicate_lines(feed: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` once per `line_id`. Duplicates of a line are identical in every column."""
    return feed.select("line_id", *columns).distinct()


def upsert_lines(lake: Lake, feed: DataFrame) -> Table:
    """Upsert the most recently sent line per plan and month, replacing its matching silver rows."""
    plan_keys = feed.select(*PLAN_KEY).distinct()
    return _merge(lake.silver(), feed, plan_keys, partial(_get_latest_lines, feed))


def restate_slices(lake: Lake, feed: DataFrame) -> Table:
    """Replace all silver rows of each delivered slice with its most recently sent delivery.

    Lines with an incomplete slice key are quarantined.
    """
    has_slice = all_not_null(*SLICE_KEY)
    silver, _ = run_concurrently(
        lake.spark,
        [
            partial(_restate_slices, lake.silver(), feed.filter(has_slice)),
            partial(
                _quarantine_lines,
                lake.quarantine(LINES_WITHOUT_SLICE),
                feed.filter(~has_slice),
            ),
        ],
    )
    return silver


def compute_slice_changes(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each delivered slice's rows and accesses in `silver` with its latest delivery."""
    delivery_totals = (
        deduplicate_lines(feed, *SLICE_KEY, "delivery_id", "sent_at", "acessos")
        .filter(all_not_null(*SLICE_KEY))
        .groupBy(*SLICE_KEY, "delivery_id")
        .agg(
            F.max("sent_at").alias("sent_at"),
            F.count("*").alias("new_rows"),
            sum_or_zero("acessos").alias("new_acessos"),
        )
    )
    silver_totals = silver.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("old_rows"), F.sum("acessos").alias("old_acessos")
    )
    change_kind = (
        F.when(F.col("old_rows") == 0, "new")
        .when(F.col("new_acessos") > F.col("old_acessos"), "up")
        .when(F.col("new_acessos") < F.col("old_acessos"), "down")
        .otherwise("same")
    )
    return (
        top_n_per_key(delivery_totals, SLICE_KEY, latest_first("delivery_id"))
        .join(silver_totals, list(SLICE_KEY), "left")
        .fillna(0, ["old_rows", "old_acessos"])
        .select(
            *SLICE_KEY,
            "delivery_id",
            "old_rows",
            "old_acessos",
            "new_rows",
            "new_acessos"
        )
        .withColumn("change_kind", change_kind)
    )


def _restate_slices(silver: Table, feed: DataFrame) -> Table:
    """Materialize one row per slice, then merge. Only copying the lines needs the full feed."""
    slices = materialize(_get_latest_delivery_per_slice(feed), "slices")
    get_latest = partial(_get_latest_delivery_lines, feed, slices)
    return _merge(silver, slices, slices.select(*SLICE_KEY), get_latest)


def _merge(
    silver: Table,
    slices: DataFrame,
    keys: DataFrame,
    get_latest: Callable[[DataFrame | None], DataFrame],
) -> Table:
    """Replace the rows matching `keys`, which fall within `slices`, with those from `get_latest`.

    `get_latest` receives the previously merged lines for those keys, or None on the first merge.
    Most existing rows in a partition are outside the delivered slices and are copied without a
    shuffle.
    """
    months = collect_partitions(with_month(slices), MONTH)
    # Force a sort-merge join: based on their compressed size, Spark would broadcast hundreds of
    # megabytes of keys.
    keys = keys.hint("merge")
    candidates, unaffected = split_by_bloom_filter(
        silver.read(months), slices, SLICE_KEY
    )
    matched = None
    if "line_id" in candidates.columns:
        previously_merged = candidates.filter(F.isnotnull("line_id"))
        matched = join_null_safe(previously_merged, keys, keys.columns, "left_semi")
    unmatched = join_null_safe(candidates, keys, keys.columns, "left_anti")
    merged = unaffected.unionByName(unmatched).unionByName(
        get_latest(matched), allowMissingColumns=True
    )
    return silver.replace_partitions(merged, months)


def _union_with_existing(feed: DataFrame, earlier: DataFrame | None) -> DataFrame:
    lines = with_month(feed).drop("received_at")
    return (
        lines
        if earlier is None
        else lines.unionByName(earlier, allowMissingColumns=True)
    )


def _get_latest_lines(feed: DataFrame, earlier: DataFrame | None) -> DataFrame:
    return top_n_per_key(
        _union_with_existing(feed, earlier), PLAN_KEY, latest_first("line_id")
    )


def _get_latest_delivery_per_slice(lines: DataFrame) -> DataFrame:
    """Return the most recently sent delivery for each slice in `lines`."""
    deliveries = lines.select(*SLICE_KEY, "delivery_id", "sent_at")
    return top_n_per_key(deliveries, SLICE_KEY, latest_first("delivery_id"))


def _get_latest_delivery_lines(
    feed: DataFrame, slices: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    if earlier is not None:
        slices = _get_latest_delivery_per_slice(
            slices.unionByName(earlier.select(slices.columns))
        )
    lines = _union_with_existing(feed, earlier)
    return lines.join(
        slices.hint("merge"), [*SLICE_KEY, "delivery_id"], "left_semi"
    ).distinct()


def _quarantine_lines(quarantine: Table, lines: DataFrame) -> None:
    if quarantine.exists():
        lines = lines.join(quarantine.read(), "line_id", "left_anti")
    quarantine.append(lines.distinct())


def read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery feed, cast to the silver column types."""
    return mark_expensive(conform(open_dataset(spark, data_dir, "acessos_feed")), "ano")


def create_monthly_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and load the bronze dataset into silver, partitioned by month."""
    lake = Lake.scratch(spark)
    load_silver(lake, read_bronze_rows(spark, data_dir), by_month=True)
    return lake


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered lines into silver by plan key; unaffected rows have a null line_id."""
    silver = upsert_lines(
        create_monthly_lake(spark, data_dir), read_feed_rows(spark, data_dir)
    )
    return silver.read().select(*SILVER_COLUMNS, "line_id")


def silver_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the delivered slices in silver; unaffected rows have a null delivery_id."""
    silver = restate_slices(
        create_monthly_lake(spark, data_dir), read_feed_rows(spark, data_dir)
    )
    return silver.read().select(*SILVER_COLUMNS, "delivery_id")


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest delivery of each slice with the initial load."""
    return compute_slice_changes(
        read_silver_rows(spark, data_dir), read_feed_rows(spark, data_dir)
    )
