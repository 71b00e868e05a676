"""Exact connected components of similar sets, without enumerating all pairs in a component.

Prefix filtering: two sets can reach a Jaccard threshold only if their prefixes (their rarest keys)
overlap (Chaudhuri, Ganti and Kaushik, 2006). Sets that share a prefix key are therefore assigned
to one cell, identified by their lowest id, and only sets in the same cell are compared.

A large cell is usually one cluster of near-duplicates. It is first hash-partitioned into small
tiles, whose edges connect the cluster in linear time. Only the members outside the cell's largest
component are then searched against the whole cell, using a grid of bounded-size tiles.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagoa.operators.graphs import connected_components
from lagoa.operators.joins import join_null_safe
from lagoa.sources.workspace import materialize

SMALL_TILE_SIZE = 8
TILE_KEYS = 256_000
# Fixed overhead per set, measured in keys, so that tiles of very small sets are also bounded.
_KEYS_PER_SET = 1_000
_MIN_GROUP_ID = -(2**63)

# Takes queries and targets, both (tile, group, id, size, keys), and returns edges (a, b) between
# ids. The edges must connect each query to every similar target in its tile with a lower group.
SearchFn = Callable[[DataFrame, DataFrame], DataFrame]


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a ratio of small integers so rounding never drops a boundary pair."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def find_similarity_components(
    sets: DataFrame, search: SearchFn, tile_keys: int = TILE_KEYS
) -> DataFrame:
    """Return the `component_id` (the component's lowest id) for each `id` that has a match.

    `sets` has (id, size, keys, prefix) and is read several times. `size` counts all of a set's keys,
    but `keys` may omit those unique to it. Equal sets must list their keys in the same order.
    """
    unique_sets, duplicate_edges = _deduplicate_sets(sets)
    members = _assign_cells(unique_sets)
    set_keys = unique_sets.select("id", "size", "keys")

    small_tiles = _build_small_tiles(members).join(set_keys, "id")
    components = compute_component_ids(
        search(small_tiles, small_tiles).unionByName(duplicate_edges)
    )
    unresolved = _find_unresolved_members(members, components, tile_keys)
    if unresolved.isEmpty():
        return components
    edges = search(
        *(side.join(set_keys, "id") for side in _build_grid_tiles(unresolved))
    )
    return compute_component_ids(edges.unionByName(components.toDF("a", "b")))


def find_similar_pairs(
    sets: DataFrame, search: SearchFn, tile_keys: int = TILE_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Return matches among distinct `sets`, and edges (a, b) from duplicates to representatives.

    Cells are searched in full, so every similar pair is returned if `search` skips no targets.
    """
    unique_sets, duplicate_edges = _deduplicate_sets(sets)
    members = _assign_cells(unique_sets)
    grid_widths = members.groupBy("cell").agg(
        F.ceil(F.sum("weight") / tile_keys).alias("width")
    )
    grid = join_null_safe(members, grid_widths, ["cell"])
    grid = materialize(
        grid.withColumns({"group": F.col("id"), "height": F.col("width")}), "grid"
    )
    set_keys = unique_sets.select("id", "size", "keys")
    return (
        search(
            *(side.join(set_keys, "id") for side in _build_grid_tiles(grid))
        ).distinct(),
        duplicate_edges,
    )


def compute_component_ids(edges: DataFrame) -> DataFrame:
    """Return the `component_id` of each `id` connected to another by `edges` (a, b)."""
    nodes = materialize(connected_components(edges), "components")
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    components = nodes.join(min_ids, "component").select(
        F.col("node").alias("id"), "component_id"
    )
    return materialize(components, "classes")


def with_component_id(df: DataFrame, join_key: str, components: DataFrame) -> DataFrame:
    """Add `component_id` by joining on `join_key`, defaulting to the key for unmatched rows."""
    joined = df.join(components.withColumnRenamed("id", join_key), join_key, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", join_key))


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by 128-bit digest, returning unique sets and edges to them from duplicates."""
    discriminator = F.when(F.size("keys") < F.col("size"), F.col("id"))
    digest = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "size", "keys", discriminator)
        for seed in (0, 1)
    }
    sets = sets.withColumns(digest)
    representatives = sets.groupBy(*digest).agg(F.min("id").alias("first"))
    duplicates = join_null_safe(
        sets.select("id", *digest), representatives, list(digest)
    )
    duplicates = materialize(duplicates.filter(F.col("id") != F.col("first")), "copies")
    unique_sets = sets.join(duplicates, ["id", *digest], "left_anti").distinct()
    return materialize(unique_sets, "originals"), duplicates.select("id", "first").toDF(
        "a", "b"
    )


def _assign_cells(sets: DataFrame) -> DataFrame:
    weight = (F.size("keys") + _KEYS_PER_SET).alias("weight")
    postings = sets.select("id", weight, F.explode("prefix").alias("key"))
    cells = postings.groupBy("key").agg(
        F.min("id").alias("cell"), F.max("id").alias("last")
    )
    members = postings.join(cells.filter(F.col("cell") < F.col("last")), "key")
    members = materialize(members.select("cell", "id", "weight").distinct(), "cells")
    return members.join(
        members.groupBy("cell").agg(F.count("*").alias("crowd")), "cell"
    )


def _build_small_tiles(members: DataFrame) -> DataFrame:
    """Use one tile per small cell, and hash-partition large cells twice so their tiles overlap."""
    n_tiles = F.ceil(F.col("crowd") / SMALL_TILE_SIZE)
    salts = F.sequence(F.lit(0), (n_tiles > 1).cast("int"))
    bucket = F.pmod(F.xxhash64("cell", "deal", "id"), n_tiles)
    return members.withColumn("deal", F.explode(salts)).select(
        _tile_id(F.col("deal"), bucket), F.col("id").alias("group"), "id"
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, tile_keys: int
) -> DataFrame:
    """Return members of large cells that still have multiple components, with grid dimensions."""
    large_cell_members = with_component_id(
        members.filter(F.col("crowd") > SMALL_TILE_SIZE), "id", components
    )
    cells = (
        large_cell_members.groupBy("cell", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("weight", "component_id")).alias("main"),
            F.sum("weight").alias("all"),
        )
        .filter(F.col("all") > F.col("main.weight"))
    )
    in_largest_component = F.col("component_id") == F.col("main.component_id")
    unresolved = large_cell_members.join(cells, "cell").select(
        "cell",
        "id",
        F.when(in_largest_component, _MIN_GROUP_ID)
        .otherwise(F.col("component_id"))
        .alias("group"),
        F.ceil((F.col("all") - F.col("main.weight")) / tile_keys).alias("height"),
        F.ceil(F.col("all") / tile_keys).alias("width"),
    )
    return materialize(unresolved, "undecided")


def _build_grid_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    def replicate_rows(df: DataFrame, dimension: str) -> DataFrame:
        return df.withColumn(
            "each", F.explode(F.sequence(F.lit(0), F.col(dimension) - 1))
        )

    row, column = (
        F.pmod(F.xxhash64("id"), F.col(dimension)) for dimension in ("height", "width")
    )
    queries = replicate_rows(members.filter(F.col("group") > _MIN_GROUP_ID), "width")
    return (
        queries.select(_tile_id(row, F.col("each")), "group", "id"),
        replicate_rows(members, "height").select(
            _tile_id(F.col("each"), column), "group", "id"
        ),
    )


def _tile_id(row: Column, column: Column) -> Column:
    return F.concat_ws(":", "cell", row, column).alias("tile")
