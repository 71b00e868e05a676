"""Bulk counting and lookup of 64-bit fingerprints.

A corpus has about as many n-grams as words, so one row per n-gram would shuffle several times the
size of the text. Fingerprints are shuffled as arrays instead: a packed row holds one task's sorted,
distinct `key`s for one `shard` (a range of the key space), plus value arrays of the same length.
A sharded table has one packed row per shard and is bucketed so that it is never shuffled.

Keys are aggregated map-side, so a hot key takes no more space in a packed row than a rare one, and
load is balanced across shards.

Sharded tables and lookups store integer arrays as binary values. The JVM copies these in bulk,
whereas it converts arrays element by element, to and from both Arrow and Parquet.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoa.llm.arrays import (
    as_lists,
    segment_offsets,
    dense_ranks,
    distinct,
    flatten_lists,
    search_sorted,
    run_starts,
    argsort_keys,
)
from lagoa.operators.spreading import get_shuffle_partitions
from lagoa.sources.workspace import eager_shuffle_cleanup, create_scratch_folder

Columns = dict[str, np.ndarray]
PackFn = Callable[[np.ndarray, np.ndarray], pa.Array]

# Parquet options for multi-megabyte rows, so that readers buffer only a few at a time.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ShardedLookup(NamedTuple):
    """A sharded table, the `columns` to fetch, and a function that derives its sorted keys."""

    table: DataFrame
    columns: Sequence[str]
    keys: Callable[[Columns], np.ndarray] = itemgetter("key")


def combine_fingerprints(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of fingerprints into one, using the SplitMix64 multipliers."""
    mixed = first.view(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed += second.view(np.uint64)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def write_bucketed(
    dfs: Iterable[DataFrame], label: str, by: str = "shard"
) -> DataFrame:
    """Write DataFrames to shared scratch space, bucketed to match `repartition_and_group`.

    They are computed sequentially, so only one DataFrame's shuffle files exist at a time.
    """
    dfs = list(dfs)
    spark = dfs[0].sparkSession
    num_buckets = get_shuffle_partitions(dfs[0])
    table_name = f"lagoa_{uuid.uuid4().hex}"
    path = create_scratch_folder(spark, label)
    try:
        with eager_shuffle_cleanup(spark):
            for df in dfs:
                writer = df.write.bucketBy(num_buckets, by).options(
                    path=path, **LARGE_ROW_WRITE_OPTIONS
                )
                writer.saveAsTable(table_name, "parquet", "append")
        return spark.table(table_name)
    finally:
        # This drops only the catalog entry; the files and the returned DataFrame remain valid.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def map_rows(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply `map_fn` to one large row at a time and return the rows of the tables it yields."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                for table in map_fn(batch.slice(index, 1)):
                    yield from table.to_batches()

    return df.mapInArrow(map_partition, schema)


def aggregate_by_key(columns: Columns, sum_columns: Sequence[str]) -> Columns:
    """Sum `sum_columns` per `key`, sorted by key. Other columns must be determined by the key."""
    order = argsort_keys(columns["key"])
    starts = run_starts(columns["key"][order])
    first_indices = order[starts]
    return {
        name: (
            np.add.reduceat(values[order], starts)
            if name in sum_columns
            else values[first_indices]
        )
        for name, values in columns.items()
    }


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `as_lists`, but encode each list of 64-bit integers as one binary value."""
    if values.dtype != np.int64:
        return as_lists(values, offsets)
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values, "<i8"))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def pack_by_shard(
    columns: Columns, num_shards: int, pack_fn: PackFn = as_lists, **tags: int
) -> pa.Table:
    """Pack columns already sorted by `key` into one row per shard, with `tags` as constant columns."""
    shard_ids = assign_shards(columns["key"], num_shards)
    starts = run_starts(shard_ids)
    offsets = np.append(starts, len(shard_ids))
    return pa.table(
        {"shard": shard_ids[starts]}
        | {
            name: np.full(len(starts), tag, dtype=np.int64)
            for name, tag in tags.items()
        }
        | {name: pack_fn(values, offsets) for name, values in columns.items()}
    )


def unpack_columns(rows: pa.Table | pa.RecordBatch) -> Columns:
    """Flatten each array column of the packed rows into one NumPy array."""
    return {
        field.name: unpack_values(rows[field.name])
        for field in rows.schema
        if _is_array(field)
    }


def unpack_values(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode and concatenate arrays produced by `packed`, skipping nulls."""
    if pa.types.is_list(arrays.type):
        return flatten_lists(arrays)
    parts = [
        np.frombuffer(array.as_buffer(), "<i8") for array in arrays if array.is_valid
    ]
    return (
        parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.int64), *parts])
    )


def repartition_and_group(df: DataFrame, *keys: str):
    """Group by `keys` with an explicit partition count so that AQE does not coalesce partitions.

    Use this for rows whose size in bytes does not reflect their processing cost.
    """
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def with_lookups(
    probe_df: DataFrame,
    lookups: Sequence[ShardedLookup],
    num_shards: int,
    keys_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    combine_fn: Callable[[pa.Table, Iterator[Columns]], pa.Table],
    schema: str,
) -> DataFrame:
    """Join large rows, each with a unique `part` number, to sharded tables.

    `keys_fn` yields a probe row's join keys for each of `lookups`, in order. `combine_fn` then
    receives the row and each table's values for those keys, with zero for missing keys. Requests
    shuffle only distinct keys, and responses shuffle only their values, in the same order.
    """
    # Join the tables rather than unioning them to preserve their bucketing.
    shard_data = probe_df.sparkSession.range(num_shards, numPartitions=1).toDF("shard")
    shard_data = shard_data.repartition(get_shuffle_partitions(probe_df), "shard")
    for index, (table, _, _) in enumerate(lookups):
        prefixed_columns = (
            F.col(name).alias(f"{index}:{name}")
            for name in table.columns
            if name != "shard"
        )
        shard_data = shard_data.join(
            table.select("shard", *prefixed_columns).hint("merge"), "shard", "left"
        )
    lookup_specs = [(lookup.columns, lookup.keys) for lookup in lookups]
    column_types = {
        name: dict(table.dtypes)[name] for table, names, _ in lookups for name in names
    }
    routing_schema = "shard long, table long, part long"

    def build_requests(probe_row: pa.RecordBatch) -> Iterator[pa.Table]:
        for index, keys in enumerate(keys_fn(probe_row)):
            request_columns = {"key": distinct(keys)}
            yield pack_by_shard(
                request_columns,
                num_shards,
                packed,
                table=index,
                part=get_part_number(probe_row),
            )

    def probe_shard(requests: pa.Table, shard_data: pa.Table) -> pa.Table:
        responses, arrays = [], unpack_columns(shard_data)
        for index, (names, get_table_keys) in enumerate(lookup_specs):
            table_requests = _filter_by_table(requests, index)
            table_columns = {
                name.removeprefix(f"{index}:"): values
                for name, values in arrays.items()
            }
            keys = unpack_values(table_requests["key"])
            matched, indices = search_sorted(get_table_keys(table_columns), keys)
            offsets = segment_offsets(
                pc.binary_length(table_requests["key"]).to_numpy() // keys.itemsize
            )
            table_responses = table_requests.drop_columns("key")
            for name in names:
                result_values = np.zeros(len(matched), table_columns[name].dtype)
                result_values[matched] = table_columns[name][indices]
                table_responses = table_responses.append_column(
                    name, packed(result_values, offsets)
                )
            responses.append(table_responses)
        return pa.concat_tables(responses, promote_options="default")

    def merge_responses(probe_row: pa.Table, responses: pa.Table) -> pa.Table:
        def iter_lookup_results() -> Iterator[Columns]:
            for index, keys in enumerate(keys_fn(probe_row)):
                table_responses = _filter_by_table(responses, index).sort_by("shard")
                indices = dense_ranks(keys)
                yield {
                    name: unpack_values(table_responses[name])[indices]
                    for name in lookup_specs[index][0]
                }

        return combine_fn(probe_row, iter_lookup_results())

    requests = repartition_and_group(
        map_rows(probe_df, build_requests, f"{routing_schema}, key binary"), "shard"
    )
    responses = requests.cogroup(shard_data.groupBy("shard")).applyInArrow(
        probe_shard,
        ", ".join(
            [
                routing_schema,
                *(f"{name} {dtype}" for name, dtype in column_types.items()),
            ]
        ),
    )
    return (
        probe_df.groupBy("part")
        .cogroup(repartition_and_group(responses, "part"))
        .applyInArrow(merge_responses, schema)
    )


def get_part_number(row: pa.Table | pa.RecordBatch) -> int:
    return row["part"][0].as_py()


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> 32) + (1 << 31)) * num_shards >> 32


def _is_array(field: pa.Field) -> bool:
    return pa.types.is_list(field.type) or field.type in (
        pa.binary(),
        pa.large_binary(),
    )


def _filter_by_table(rows: pa.Table, table_index: int) -> pa.Table:
    return rows.filter(pc.equal(rows["table"], table_index))
