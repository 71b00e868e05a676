"""Streaming tables maintained from the feed of delivered lines.

Duplicate lines and the remaining lines of a delivery can arrive arbitrarily late, so there is no
watermark and late data is never dropped. The state holds one id per line and a few aggregates per
group. It is stored in RocksDB and shuffled either by line id or after a partial aggregation.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lagoa.functions.keys import all_not_null
from lagoa.functions.numbers import sum_or_zero
from lagoa.model import PROVIDER_ATTRIBUTES, SILVER_COLUMNS, SLICE_KEY
from lagoa.operators.ranking import top_n_per_key
from lagoa.operators.star import write_dimensions
from lagoa.plans.deliveries import latest_first
from lagoa.plans.gold import access_star
from lagoa.plans.lake import BUCKET, FIRST_RECEIVED, MONTH, NEW_PROVIDER, YEAR, Lake
from lagoa.plans.silver import conform, read_silver_rows, with_month
from lagoa.sources.datasets import open_dataset
from lagoa.sources.tables import Partition, Table, collect_partitions
from lagoa.streaming.runtime import (
    append_idempotent,
    backfill,
    bucket_properties,
    hash_bucket,
    persisted,
    rewrite_affected_partitions,
    start,
    upsert,
)

DELIVERED_LINES = "delivered_lines"
LIVE_TOTALS = "live_totals"
DAILY_VOLUME = "daily_volume"
PUBLISHED_TOTALS = "published_totals"
REVISION_ALERTS = "revision_alerts"

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_MEMBER_COLUMNS = ("cnpj", *PROVIDER_ATTRIBUTES)
_ALERT_KEY = ("delivery_id", *SLICE_KEY)

# Bucket reserved for providers that came from the batch load rather than the feed.
_LOADED = -1


def append_lines(
    lake: Lake, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Conform and deduplicate the delivered lines, then append them to silver/delivered_lines."""
    lines = _deduplicate_feed(
        feed, "delivery_id", "sent_at", "received_at", *SILVER_COLUMNS
    )
    table = lake.table("silver", DELIVERED_LINES).create_if_missing(lines.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_idempotent(table, batch, DELIVERED_LINES, batch_id)

    return start(lake, DELIVERED_LINES, lines, write_batch, interval)


def track_totals(
    lake: Lake, feed: DataFrame, interval: str | None = None, buckets: int | None = None
) -> StreamingQuery:
    """Maintain gold/live_totals: the aggregates of each slice's most recently sent delivery.

    `buckets` sets the number of buckets per month. A batch reads and rewrites only affected ones.
    """
    deliveries = with_month(
        _deduplicate_feed(feed, *_ALERT_KEY, "sent_at", "acessos", "velocidade")
        .filter(all_not_null(*SLICE_KEY))
        .groupBy(*SLICE_KEY, "delivery_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("acessos").alias("total_acessos"),
            F.max("velocidade").alias("top_speed"),
            F.max("sent_at").alias("sent_at"),
        )
    )
    schema = deliveries.withColumnRenamed(MONTH, BUCKET).schema
    table = lake.gold(LIVE_TOTALS).create_if_missing(
        schema, BUCKET, bucket_properties(feed, buckets)
    )
    # A municipality code starts with its state code, so a typical delivery maps to one bucket.
    bucket = hash_bucket(
        table, "cnpj", F.substring("codigo_ibge", 1, 2), within=F.col(MONTH)
    )
    deliveries = deliveries.withColumn(BUCKET, bucket).drop(MONTH)

    def write_batch(updates: DataFrame, _: int) -> None:
        def merge_latest(existing: DataFrame, _: set[Partition]) -> DataFrame:
            # A delivery's sent_at never decreases, so only an updated one can replace a stored row.
            # If the stored delivery itself was updated, the row with more lines is the newer one.
            order_by = [*latest_first("delivery_id"), F.desc("line_count")]
            return top_n_per_key(existing.unionByName(updates), SLICE_KEY, order_by)

        rewrite_affected_partitions(table, updates, merge_latest)

    return start(lake, LIVE_TOTALS, deliveries, write_batch, interval)


def monitor_days(
    lake: Lake, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain gold/daily_volume: line, access and late-line totals by sent date and region."""
    is_late = F.col("received_at") > F.col("sent_at") + F.expr(LATENESS_THRESHOLD)
    daily_volume = (
        _deduplicate_feed(feed, "sent_at", "received_at", "regiao", "acessos")
        .groupBy(F.to_date("sent_at").alias("sent_day"), "regiao")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("acessos").alias("total_acessos"),
            F.count_if(is_late).alias("late_lines"),
        )
        .withColumn(YEAR, F.year("sent_day"))
    )
    table = lake.gold(DAILY_VOLUME).create_if_missing(daily_volume.schema, YEAR)

    def write_batch(updates: DataFrame, _: int) -> None:
        upsert(table, updates, ["sent_day", "regiao"])

    return start(lake, DAILY_VOLUME, daily_volume, write_batch, interval)


def publish_totals(lake: Lake, silver_df: DataFrame) -> Table:
    """Write each slice's total, if positive, as the baseline for revision alerts."""
    totals = (
        silver_df.filter(all_not_null(*SLICE_KEY))
        .groupBy(*SLICE_KEY)
        .agg(F.sum("acessos").alias("published_acessos"))
        .filter(F.col("published_acessos") > 0)
    )
    return lake.gold(PUBLISHED_TOTALS).overwrite(with_month(totals), MONTH)


def watch_revisions(
    lake: Lake, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain gold/revision_alerts: deliveries that change a published total by more than 50%.

    An alert is deleted if later lines of its delivery bring the sum back within the threshold. If
    the published totals do not exist yet, they are computed from the silver table.
    """
    delivered_totals = with_month(
        _deduplicate_feed(feed, *_ALERT_KEY, "acessos")
        .filter(all_not_null(*SLICE_KEY))
        .groupBy(*_ALERT_KEY)
        .agg(sum_or_zero("acessos").alias("delivered_acessos"))
    )
    published = lake.gold(PUBLISHED_TOTALS)
    if not published.exists():
        publish_totals(lake, lake.silver().read())
    schema = StructType(list(delivered_totals.schema)).add("published_acessos", "long")
    table = lake.gold(REVISION_ALERTS).create_if_missing(schema, MONTH)

    def build_alerts(updates: DataFrame, months: set[Partition]) -> DataFrame:
        abs_diff = F.abs(F.col("delivered_acessos") - F.col("published_acessos"))
        joined = updates.join(published.read(months).drop(MONTH), list(SLICE_KEY))
        return joined.filter(abs_diff * 2 > F.col("published_acessos"))

    def write_batch(updates: DataFrame, _: int) -> None:
        upsert(table, updates, _ALERT_KEY, build_alerts)

    return start(lake, REVISION_ALERTS, delivered_totals, write_batch, interval)


def extend_providers(
    lake: Lake, feed: DataFrame, interval: str | None = None, buckets: int | None = None
) -> StreamingQuery:
    """Upsert new providers, and new versions of existing ones, into dim_empresa.

    The table is the only state, since keeping the earliest arrival is idempotent. `buckets` sets
    the number of buckets for added members. A batch rewrites only buckets with a new member or an
    earlier arrival time, and never rewrites members from the batch load.
    """
    table = lake.gold("dim_empresa")
    existing = table.read()
    if BUCKET not in existing.columns:
        metadata_columns = {
            BUCKET: F.lit(_LOADED),
            FIRST_RECEIVED: F.lit(None).cast("timestamp_ntz"),
            NEW_PROVIDER: F.lit(False),
        }
        properties = {**table.notes(), **bucket_properties(feed, buckets)}
        table.overwrite(existing.withColumns(metadata_columns), BUCKET, properties)
    bucket = hash_bucket(table, *_MEMBER_COLUMNS)

    def write_batch(batch: DataFrame, _: int) -> None:
        incoming = batch.groupBy(*_MEMBER_COLUMNS).agg(
            F.min("received_at").alias("received_at")
        )
        with persisted(incoming):
            affected_buckets = collect_partitions(
                incoming.withColumn(BUCKET, bucket), BUCKET
            )
            updates = _find_changed_members(
                table.read({_LOADED, *affected_buckets}), incoming
            )
            upsert(table, updates.withColumn(BUCKET, bucket), _MEMBER_COLUMNS)

    providers = feed.filter(F.isnotnull("cnpj")).select(*_MEMBER_COLUMNS, "received_at")
    return start(lake, "extend_providers", providers, write_batch, interval)


def read_added_providers(lake: Lake) -> DataFrame:
    """Return members added by the feed, with first arrival time and whether the cnpj was new."""
    members = lake.gold("dim_empresa").read().filter(F.col(BUCKET) != _LOADED)
    return members.select(
        *_MEMBER_COLUMNS,
        F.col(FIRST_RECEIVED).alias("first_received_at"),
        F.col(NEW_PROVIDER).alias("new_provider"),
    )


def _find_changed_members(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming members that are new or were received before their stored arrival time."""
    is_batch_loaded = F.col("loaded")
    received_at = F.col("received_at")
    members = (
        existing.join(incoming, "cnpj", "left_semi")
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            F.bool_or(F.col(BUCKET).eqNullSafe(_LOADED)).alias("loaded"),
            F.min(FIRST_RECEIVED).alias("on_record"),
            F.min(received_at).alias("received_at"),
        )
        .withColumn(
            NEW_PROVIDER, ~F.bool_or(is_batch_loaded).over(Window.partitionBy("cnpj"))
        )
    )
    is_changed = ~is_batch_loaded & (
        F.isnull("on_record") | (received_at < F.col("on_record"))
    )
    return members.filter(is_changed).select(
        *_MEMBER_COLUMNS, received_at.alias(FIRST_RECEIVED), NEW_PROVIDER
    )


def _deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    return conform(feed).select("line_id", *columns).dropDuplicates(["line_id"])


def _run_feed_stream(
    lake: Lake, data_dir: str, start_query: Callable[[Lake, DataFrame], StreamingQuery]
) -> Lake:
    feed = open_dataset(lake.spark, data_dir, "acessos_feed")
    backfill(feed, "received_at", partial(start_query, lake))
    return lake


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a silver table and return it, with one typed row per line."""
    lake = _run_feed_stream(Lake.scratch(spark), data_dir, append_lines)
    return lake.table("silver", DELIVERED_LINES).read()


def stream_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the live totals, where newer deliveries supersede older ones."""
    lake = _run_feed_stream(Lake.scratch(spark), data_dir, track_totals)
    return lake.gold(LIVE_TOTALS).read().drop("sent_at", BUCKET)


def stream_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily aggregates per region."""
    lake = _run_feed_stream(Lake.scratch(spark), data_dir, monitor_days)
    return lake.gold(DAILY_VOLUME).read().drop(YEAR)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial load's totals, compare the streamed feed to them, and return alerts."""
    lake = Lake.scratch(spark)
    publish_totals(lake, read_silver_rows(spark, data_dir))
    alerts = (
        _run_feed_stream(lake, data_dir, watch_revisions).gold(REVISION_ALERTS).read()
    )
    return alerts.select(*_ALERT_KEY, "published_acessos", "delivered_acessos")


def stream_new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider dimension, extend it from the feed, and return the added members."""
    lake = Lake.scratch(spark)
    write_dimensions(
        access_star(),
        read_silver_rows(spark, data_dir),
        lake.gold,
        only=["dim_empresa"],
    )
    return read_added_providers(_run_feed_stream(lake, data_dir, extend_providers))
