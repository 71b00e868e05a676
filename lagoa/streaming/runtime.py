"""Shared streaming helpers: file sources, checkpoint recovery and idempotent batch writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lagoa.operators.joins import join_null_safe
from lagoa.operators.spreading import SHUFFLE_PARTITIONS, get_shuffle_partitions
from lagoa.plans.lake import Lake
from lagoa.session import scoped_defaults
from lagoa.sources.filesystem import Folder
from lagoa.sources.tables import TableProperties, Partition, Table, collect_partitions
from lagoa.sources.workspace import create_scratch_folder

FOLDER_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 256 * 1024**3,
    # A moved file keeps its modification time, and by default Spark skips files over a week old.
    "maxFileAge": "36500d",
}

BACKFILL_BATCHES = 3

_BUCKETS_PROPERTY = "buckets"

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders in size-limited batches."""
    return spark.readStream.load(folder, "parquet", schema, **FOLDER_OPTIONS)


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream `name`, passing each batch's new or updated rows to `write_batch`.

    With a trigger `interval` such as '1 minute', the query runs indefinitely. Without one, it
    processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with scoped_defaults(stream_df.sparkSession, STATE_DEFAULTS):
        return writer.start(checkpointLocation=f"{lake.root}/checkpoints/{name}")


@contextmanager
def persisted(batch: DataFrame) -> Iterator[None]:
    """Persist a batch within the context, so reusing it does not recompute a stateful operator."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def append_idempotent(
    table: Table, batch: DataFrame, stream_name: str, batch_id: int
) -> None:
    """Append a batch, unless the table properties show that it was committed before a restart."""
    last_batch_id = table.notes().get(stream_name, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the checkpoint of {stream_name}; was that reset?"
        )
    if last_batch_id < batch_id:
        table.append(batch, notes={stream_name: batch_id})
    else:
        # The stream's state advances only if the batch is computed.
        batch.write.save(format="noop", mode="append")


def rewrite_affected_partitions(
    table: Table,
    updates: DataFrame,
    merge: Callable[[DataFrame, set[Partition]], DataFrame],
) -> None:
    """Rewrite the partitions affected by `updates`, applying `merge` to their existing rows."""
    partition_column = table.state().partition_by
    with persisted(updates):
        if partitions := collect_partitions(updates, partition_column):
            merged = merge(table.read(partitions), partitions)
            table.replace_partitions(
                merged.hint("rebalance", F.col(partition_column)), partitions
            )


def upsert(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, set[Partition]], DataFrame] | None = None,
) -> None:
    """Upsert `updates` on `keys`, rewriting only the affected partitions.

    Matching rows are replaced by `updates`, or by `transform(updates, partitions)` if given.
    Updates carry totals rather than increments, so replaying a batch is idempotent.
    """

    def merge(existing: DataFrame, partitions: set[Partition]) -> DataFrame:
        unchanged = join_null_safe(existing, updates.select(*keys), keys, "left_anti")
        return unchanged.unionByName(
            transform(updates, partitions) if transform else updates
        )

    rewrite_affected_partitions(table, updates, merge)


def bucket_properties(df: DataFrame, num_buckets: int | None) -> TableProperties:
    """Return a new table's bucket count property, by default derived from the cluster size."""
    return {_BUCKETS_PROPERTY: num_buckets or isqrt(get_shuffle_partitions(df)) + 1}


def hash_bucket(
    table: Table, *keys: Column | str, within: Column | None = None
) -> Column:
    """Return a bucket id from the hash of `keys`, with separate buckets per value of `within`."""
    num_buckets = table.notes()[_BUCKETS_PROPERTY]
    bucket = F.pmod(F.hash(*keys), F.lit(num_buckets))
    return bucket if within is None else within * num_buckets + bucket


def backfill(
    history: DataFrame,
    arrival_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = BACKFILL_BATCHES,
) -> None:
    """Replay historical rows through a stream, unchanged and in `arrival_column` order.

    The history is split into periods of equal length. The query stops after each period and
    resumes from its checkpoint for the next, simulating scheduled runs. If the history is empty,
    the query still runs once to create its tables.
    """
    spark = history.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, "backfill"))
    staging_dir = Folder(spark, f"{folder.path}/waiting")
    input_dir = Folder(spark, f"{folder.path}/inbox")
    with_period = history.withColumn(
        "period", _arrival_period(history, arrival_column, num_batches)
    )
    with_period.write.parquet(staging_dir.path, partitionBy="period")
    input_dir.create()
    stream_df = read_parquet_stream(spark, input_dir.path, history.schema)
    periods = sorted(
        staging_dir.subfolders(), key=lambda name: int(name.partition("=")[2])
    )
    with scoped_defaults(
        spark, {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(history))}
    ):
        for period in periods:
            folder.rename(f"waiting/{period}", f"inbox/{period}")
            start_query(stream_df).awaitTermination()
        if not periods:
            start_query(stream_df).awaitTermination()


def _arrival_period(
    history: DataFrame, arrival_column: str, num_periods: int
) -> Column:
    arrival_ts = F.unix_seconds(F.col(arrival_column).cast("timestamp"))
    min_ts, max_ts = (
        bound or 0
        for bound in history.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    return F.coalesce(
        F.width_bucket(arrival_ts, F.lit(min_ts), F.lit(max_ts + 1), num_periods),
        F.lit(1),
    )
