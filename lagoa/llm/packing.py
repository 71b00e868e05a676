"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so the plan is built from a length histogram with at
most `capacity` entries, regardless of corpus size. Each chunk is then assigned a slot by its rank
among chunks of the same length. Packing is therefore global rather than per partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.arrays import segment_offsets, slice_by_bytes, segment_positions
from lagoa.llm.corpus import document_id, document_text
from lagoa.llm.running import with_running_totals
from lagoa.llm.tokenizer import Vocabulary
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize

SEQUENCE_LENGTH = 2048
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split only documents longer than `capacity`.

    Returns one row per chunk with `doc_id`, `piece`, `start`, `length` and `ids` (little-endian
    32-bit integers). Only a document's first chunk can be shorter than `capacity`. Null or empty
    text produces just `eos_id`. Duplicate rows and rows with a null id are chunked normally; other
    columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    eos = np.array([eos_id], "<u4")

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = [
            np.concatenate((ids, eos))
            for ids in broadcast_vocab.value.encode(batch["text"])
        ]
        token_counts = np.array([len(ids) for ids in encoded], np.int64)
        doc_indices, chunk_indices = segment_positions(-(-token_counts // capacity))
        ends = ((token_counts - 1) % capacity + 1)[
            doc_indices
        ] + chunk_indices * capacity
        lengths = np.minimum(ends, capacity)
        buffers = (
            (segment_offsets(lengths) * eos.itemsize).astype(np.int32),
            np.concatenate(encoded),
        )
        ids = pa.Array.from_buffers(
            pa.binary(), len(chunk_indices), [None, *map(pa.py_buffer, buffers)]
        )
        return pa.record_batch(
            [
                batch["doc_id"].take(doc_indices),
                chunk_indices.astype(np.int32),
                ends - lengths,
                lengths,
                ids,
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_batch(batch[rows])
            for batch in batches
            for rows in slice_by_bytes(batch["text"], 4 << 20)
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(document_id(), document_text()).mapInArrow(
        chunk_partition, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add or replace each chunk's `sequence_id` and `offset`, preserving other columns.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal `length` are ordered by a
    hash of `doc_id` and `piece`, so assignment is deterministic. Duplicate rows each get a slot.
    Rows whose length is null or outside [1, `capacity`] get nulls. Empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row_id"),
        "length",
        F.xxhash64("doc_id", "piece").alias("shuffled"),
        F.struct("*").alias("row"),
    )
    chunks = materialize(chunks, "pieces", compression="zstd")
    valid_chunks = chunks.filter(F.col("length").between(1, capacity))
    length_counts = dict(valid_chunks.groupBy("length").count().collect())
    plan = np.array(list(_generate_slots(length_counts, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, plan.T)))
    )

    chunk_keys = valid_chunks.drop("row")
    order_by = ["shuffled", "row_id"]
    ranked = with_running_totals(
        chunk_keys, order_by, {"rank": F.lit(1)}, within=F.col("length")
    )
    index_in_slot = F.col("rank") - 1 - F.col("first_rank")
    join_condition = (
        (ranked.length == slots.length)
        & (index_in_slot >= 0)
        & (F.col("rank") <= F.col("end_rank"))
    )
    num_sequences = F.call_function(
        "div", F.col("end_rank") - F.col("first_rank"), "per_sequence"
    )
    # Assign round-robin so adjacent ranks, such as duplicate documents, go to different sequences.
    assignments = ranked.join(F.broadcast(slots), join_condition).select(
        "row_id",
        (F.col("first_sequence") + index_in_slot % num_sequences).alias("sequence_id"),
        (
            slots["offset"]
            + F.call_function("div", index_in_slot, num_sequences) * slots.length
        ).alias("offset"),
    )
    return chunks.join(assignments, "row_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its chunks' concatenated `ids`, `doc_ids` and `offsets`."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed_chunks.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def build_packing_manifest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each chunk's sequence assignment, with an `ids_crc32` checksum instead of its ids."""
    chunks = tokenize_and_chunk(docs, vocabulary)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bin packing patterns (the chunk lengths in one bin) and their repeat counts.

    Each pattern combines the longest remaining chunk with the subset that best fills the rest of
    the bin (Fleszar and Hindi, 2002), and repeats while enough chunks remain. This at least halves
    the remaining count of some length and leaves it below `capacity`, so the bound on the number
    of patterns depends only on the capacity.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        max_length = next(iter(remaining))
        pattern = _solve_subset_sum(
            remaining | {max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Find the combination of lengths with the largest sum up to `max_sum`, using a bitset.

    Longer chunks are tried first and the search stops at an exact fit, which saves short chunks
    for the bins that need them.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length, available in length_counts.items():
        for _ in range(min(available, max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> total) & 1:
            selected[length] += 1
            total -= length
    return selected


def _generate_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement for each length in each pattern; see `_SLOT_COLUMNS`."""
    assigned, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * repeats, count, sequence_id, offset
            assigned[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing manifest for all documents, using sequences of 2,048 tokens."""
    return build_packing_manifest(
        open_dataset(spark, data_dir, "documents"), Vocabulary()
    )
