"""Near-duplicate document detection using exact Jaccard similarity of word shingles.

1. Compute each shingle's document frequency. A shingle that occurs once cannot be in any overlap,
   so documents with too few shared shingles are pruned. This eliminates most documents.
2. Partition the remaining documents into cells by their rarest shared shingles; see `linking`.
3. Build an inverted index per tile and use DivideSkip to find pairs with the required overlap.

Shingles are compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.llm.arrays import (
    as_lists,
    segment_offsets,
    distinct,
    flatten_lists,
    list_lengths,
    segment_positions,
)
from lagoa.llm.divide_skip import InvertedIndex
from lagoa.llm.linking import (
    TILE_KEYS,
    threshold_to_fraction,
    find_similar_pairs,
    find_similarity_components,
    with_component_id,
)
from lagoa.llm.shards import (
    LARGE_ROW_WRITE_OPTIONS,
    combine_fingerprints,
    repartition_and_group,
    map_rows,
    pack_by_shard,
    get_part_number,
)
from lagoa.llm.word_blocks import BLOCK_WORDS, WordBlocks, word_fingerprints
from lagoa.operators.joins import join_null_safe
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize, materialize_and_cleanup

_FREQUENCY_SCHEMA = "shard long, part long, key array<long>, documents array<long>"
_EDGE_COLUMNS = ("a", "b", "overlap", "union")


class JaccardJoin(NamedTuple):
    """Similar pairs of distinct shingle sets, and the documents that each set represents.

    `pairs` has (doc_id, other_id, overlap, jaccard) for matching representatives, lower id first.
    `members` has (doc_id, n_shingles, representative_id, n_links). The representative is the lowest
    id with the same set, and `n_links` counts direct matches, including exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_words: int = BLOCK_WORDS,
    tile_keys: int = TILE_KEYS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    A document's set holds its distinct shingles of `shingle_words` lower-cased words; a shorter
    text is a single shingle. Sets match when their Jaccard similarity is at least `threshold`.
    `block_words` and `tile_keys` limit memory per task and do not affect the result.

    Null, empty or blank texts have no shingles and never match; long texts are not truncated.
    Rows with the same id are returned separately but form one graph node. Rows with a null id never
    match and have no component. Other columns are ignored. Empty input produces empty output.
    """
    min_similarity = threshold_to_fraction(threshold)

    def build_components() -> DataFrame:
        blocks = WordBlocks.of(docs, block_words=block_words)
        shingles = _find_shared_shingles(blocks, shingle_words, min_similarity)
        search = partial(_find_edges, min_similarity, spanning=True)
        components = find_similarity_components(
            _select_candidate_sets(shingles), search, tile_keys
        )
        return with_component_id(
            shingles.select("doc_id", "n_shingles"), "doc_id", components
        )

    return materialize_and_cleanup(build_components, "near-duplicates")


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_words: int = BLOCK_WORDS,
    tile_keys: int = TILE_KEYS,
) -> JaccardJoin:
    """Return every matching pair underlying `jaccard_components`, with its similarity.

    Exact duplicates are listed as members, not as pairs. The pair count is still quadratic in the
    size of a near-duplicate cluster, so prefer `jaccard_components` if only clusters are needed.

    A null, empty or blank text is its own representative and has no matches; long texts are not
    truncated. For duplicate ids the text that sorts first is used. Rows with a null id are dropped.
    Other columns are ignored. Empty input produces empty output.
    """
    min_similarity = threshold_to_fraction(threshold)
    texts = _deduplicate_by_id(docs.select("doc_id", "text")).select("row.*")
    shingles = _find_shared_shingles(
        WordBlocks.of(texts, block_words=block_words), shingle_words, min_similarity
    )
    search = partial(_find_edges, min_similarity, spanning=False)
    edges, duplicate_edges = find_similar_pairs(
        _select_candidate_sets(shingles), search, tile_keys
    )
    pairs = edges.select("b", "a", "overlap", F.col("overlap") / F.col("union"))
    pairs = materialize(pairs.toDF("doc_id", "other_id", "overlap", "jaccard"), "pairs")
    members = shingles.join(
        duplicate_edges.toDF("doc_id", "original"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("original", "doc_id").alias("representative_id"),
    )
    return JaccardJoin(pairs, _with_edge_counts(materialize(members, "members"), pairs))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each of the `jaccard_components`, unchanged.

    Ties on that id are broken by the text that sorts first. All rows with a null id are kept.
    """
    components = jaccard_components(docs, **options)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    deduplicated = _deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "left_anti")
    return deduplicated.select("row.*").union(docs.filter(F.isnull("doc_id")))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one `row` struct per non-null `doc_id`, choosing the text that sorts first."""
    rows = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return rows.withColumn("copy", row_number).filter("copy = 1")


def _with_edge_counts(members: DataFrame, pairs: DataFrame) -> DataFrame:
    join_key = "representative_id"
    group_sizes = members.groupBy(join_key).agg(F.count("*").alias("documents"))
    directed_edges = pairs.select("doc_id", "other_id").union(
        pairs.select("other_id", "doc_id")
    )
    neighbor_sizes = join_null_safe(
        directed_edges.toDF("linked_id", join_key), group_sizes, [join_key]
    )
    combined_sizes = group_sizes.union(neighbor_sizes.select("linked_id", "documents"))
    edge_counts = combined_sizes.groupBy(join_key).agg(
        (F.sum("documents") - 1).alias("n_links")
    )
    return join_null_safe(members, edge_counts, [join_key])


def _select_candidate_sets(shingles: DataFrame) -> DataFrame:
    return shingles.filter((F.col("prefix") > 0) & F.isnotnull("doc_id")).select(
        F.col("doc_id").alias("id"),
        F.col("n_shingles").alias("size"),
        "keys",
        F.slice("keys", 1, F.col("prefix").cast("int")).alias("prefix"),
    )


def _find_shared_shingles(
    blocks: WordBlocks, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return each document's shared shingles, rarest first, or none if too few for a match."""
    n_shards = blocks.shards

    def count_shingles(block: pa.RecordBatch) -> Iterator[pa.Table]:
        keys, doc_counts = np.unique(
            _build_shingle_sets(block, shingle_words)[0], return_counts=True
        )
        columns = {"key": keys, "documents": doc_counts}
        yield pack_by_shard(columns, n_shards, part=get_part_number(block))

    def select_shared_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        keys, sizes = _build_shingle_sets(block, shingle_words)
        frequency_indices = (
            pc.index_in(keys, pa.array(flatten_lists(frequencies["key"])))
            .fill_null(-1)
            .to_numpy()
        )
        doc_indices = segment_positions(sizes)[0]
        n_shared = np.bincount(
            doc_indices[frequency_indices >= 0], minlength=len(sizes)
        )
        min_overlap = np.maximum(_ceil_multiply(sizes, min_similarity), 1)
        is_candidate = n_shared >= min_overlap
        selected = np.flatnonzero((frequency_indices >= 0) & is_candidate[doc_indices])
        doc_counts = flatten_lists(frequencies["documents"])[
            frequency_indices[selected]
        ]
        selected = selected[
            np.lexsort((keys[selected], doc_counts, doc_indices[selected]))
        ]
        return pa.table(
            {
                "doc_id": pc.list_flatten(block["doc_ids"]),
                "n_shingles": sizes,
                "keys": as_lists(
                    keys[selected], segment_offsets(n_shared * is_candidate)
                ),
                "prefix": (n_shared - min_overlap + 1) * is_candidate,
            }
        )

    counts = map_rows(blocks.rows, count_shingles, _FREQUENCY_SCHEMA)
    shared_keys = repartition_and_group(counts, "shard").applyInArrow(
        _find_shared_keys, _FREQUENCY_SCHEMA
    )
    shingles = (
        blocks.rows.groupBy("part")
        .cogroup(
            repartition_and_group(
                materialize(shared_keys, "frequencies", **LARGE_ROW_WRITE_OPTIONS),
                "part",
            )
        )
        .applyInArrow(
            select_shared_shingles,
            "doc_id long, n_shingles long, keys array<long>, prefix long",
        )
    )
    return materialize(shingles, "shingles", **LARGE_ROW_WRITE_OPTIONS)


def _build_shingle_sets(
    block: pa.Table | pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingles, concatenated, and the count per document."""
    lengths = flatten_lists(block["lengths"])
    # Zero-pad each document so that a short text still produces one full shingle.
    padded = np.insert(
        word_fingerprints(block), np.repeat(np.cumsum(lengths), shingle_words), 0
    )
    keys = padded
    for offset in range(1, shingle_words):
        keys = combine_fingerprints(keys[:-1], padded[offset:])
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    sets = [
        distinct(keys[start : start + n])
        for start, n in zip(segment_offsets(lengths + shingle_words), counts)
    ]
    return np.concatenate(sets), np.array(
        [len(shingles) for shingles in sets], dtype=np.int64
    )


def _find_shared_keys(counts: pa.Table) -> pa.Table:
    """Return, per block, a shard's keys found in multiple documents and their document counts."""
    keys = flatten_lists(counts["key"])
    key_indices = np.unique(keys, return_inverse=True)[1]
    doc_counts = np.bincount(key_indices, flatten_lists(counts["documents"])).astype(
        np.int64
    )[key_indices]
    shared_indices = np.flatnonzero(doc_counts > 1)
    offsets = np.searchsorted(
        shared_indices, segment_offsets(list_lengths(counts["key"]))
    )
    result = counts.select(["shard", "part"])
    result = result.append_column("key", as_lists(keys[shared_indices], offsets))
    result = result.append_column(
        "documents", as_lists(doc_counts[shared_indices], offsets)
    )
    return result.filter(np.diff(offsets) > 0)


def _find_edges(
    min_similarity: Fraction, queries: DataFrame, targets: DataFrame, spanning: bool
) -> DataFrame:
    """Return all edges with overlap and union, or if `spanning`, enough (a, b) to span components."""
    column_names = _EDGE_COLUMNS[:2] if spanning else _EDGE_COLUMNS

    def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_tile_edges(queries, targets, min_similarity, spanning)), np.int64
        )
        return pa.table(
            dict(zip(column_names, edges.reshape(-1, len(_EDGE_COLUMNS)).T))
        )

    # Both sides may be the same DataFrame, so re-alias the columns to avoid self-join ambiguity.
    targets = targets.select(*(F.col(name).alias(name) for name in targets.columns))
    tiles = repartition_and_group(queries, "tile").cogroup(
        repartition_and_group(targets, "tile")
    )
    return tiles.applyInArrow(
        search_tile, ", ".join(f"`{name}` long" for name in column_names)
    )


def _find_tile_edges(
    queries: pa.Table, targets: pa.Table, min_similarity: Fraction, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the edges in one tile. If `spanning`, skip targets already connected to the query."""
    target_key_counts = list_lengths(targets["keys"])
    inverted_index = InvertedIndex(flatten_lists(targets["keys"]), target_key_counts)
    ids, sizes, groups = (targets[name].to_numpy() for name in ("id", "size", "group"))
    labels = np.concatenate((groups, queries["group"].to_numpy()))
    target_labels, query_labels = np.split(labels, [len(groups)])
    key_sets = np.split(
        flatten_lists(queries["keys"]), np.cumsum(list_lengths(queries["keys"]))
    )
    for query_index, query in enumerate(
        queries.select(["id", "size", "group"]).to_pylist()
    ):
        min_overlap = _ceil_multiply(
            sizes + query["size"], min_similarity / (1 + min_similarity)
        )
        is_candidate = (groups < query["group"]) & (min_overlap <= target_key_counts)
        is_candidate &= target_labels != query_labels[query_index]
        for target_index, overlap in inverted_index.search(
            key_sets[query_index], min_overlap, is_candidate
        ):
            yield query["id"], ids[target_index], overlap, query["size"] + sizes[
                target_index
            ] - overlap
            if spanning:
                labels[labels == query_labels[query_index]] = target_labels[
                    target_index
                ]
                is_candidate &= target_labels != target_labels[target_index]


def _ceil_multiply(counts: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-counts * ratio.numerator // ratio.denominator)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(open_dataset(spark, data_dir, "documents"))
