"""Near-duplicate embedding detection using an exact range join in metric space.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector's home cell is
that of its nearest pivot. By the triangle inequality, it can match a vector from another cell only
if that cell's pivot is at most twice the radius farther away, so it is replicated only to such
cells. Replication between two cells goes in one direction, so each pair is compared once
(Das Sarma, He and Chaudhuri, 2014).

Cells are joined independently, and large cells are split into tiles. Each tile returns per-vector
match counts and a spanning forest rather than all matching pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.arrays import as_lists, segment_offsets, flatten_lists
from lagoa.llm.linking import compute_component_ids, with_component_id
from lagoa.llm.shards import repartition_and_group
from lagoa.operators.joins import join_null_safe
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize

_SPACE_KEY = ["label", "dimensions"]
_CELL_KEY = [*_SPACE_KEY, "pivot"]
# Added to the radius so that rounding errors never exclude a candidate cell.
_TOLERANCE = 1e-6
_ROWS_PER_CHUNK = 1024
_CELLS_PER_BATCH = 8


def cosine_components(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    cell_rows: int = 1024,
    max_pivots: int = 1024,
    strip_rows: int = 4096,
) -> DataFrame:
    """Cluster rows with the same `label` whose `embedding` similarity is at least `min_cosine`.

    Returns each row's `vec_id`, `n_links` (number of matching rows), `component_id` (its component's
    lowest id) and `kept` (whether it has that id). Similarity is computed in double precision.
    About one in `cell_rows` vectors per label is sampled as a pivot, up to `max_pivots`, and each
    tile compares two strips of about `strip_rows` rows. These settings do not affect the result.

    A row never matches if its id or label is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Vectors of different lengths never match. Duplicate vectors
    are compared once but counted per occurrence; rows with the same id form one graph node.
    Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, not at {min_cosine}")
    prepared = _prepare_vectors(vectors)
    points = (
        prepared.filter(F.isnotnull("vector"))
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumns(
            {"dimensions": F.size("vector"), "point": F.monotonically_increasing_id()}
        )
    )
    points = materialize(points, "points")
    partitioned = _partition_by_pivot(
        points, math.sqrt(2 - 2 * min_cosine) + _TOLERANCE, cell_rows, max_pivots
    )
    matches = repartition_and_group(
        _build_tiles(materialize(partitioned, "cells"), strip_rows),
        *_CELL_KEY,
        "first",
        "second",
    )
    matches = matches.applyInArrow(
        lambda tile: _join_tile(tile, min_cosine),
        "point long, links long, a long, b long",
    )
    matches = materialize(matches, "tile-links")

    members = join_null_safe(prepared, points, ["label", "vector"], "left")
    members = materialize(members.select("vec_id", "point", "id", "copies"), "members")
    components = compute_component_ids(
        matches.select("a", "b").union(members.select("vec_id", "id"))
    )
    edge_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    members_with_counts = join_null_safe(members, edge_counts, ["point"], "left")
    return with_component_id(members_with_counts, "vec_id", components).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Select each row's id, label and `vector`, setting `vector` to null for invalid rows."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    has_id_and_label = F.isnotnull("vec_id") & F.isnotnull("label")
    valid_vector = F.when(
        has_id_and_label & is_finite & F.exists(vector, lambda value: value != 0),
        vector,
    )
    return vectors.select(
        F.col("vec_id").cast("long"), "label", valid_vector.alias("vector")
    )


def _partition_by_pivot(
    points: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Add each point's nearest pivot (`home`) and the `pivots` of all cells it is assigned to.

    Each space's points are hashed into bounded-size batches, with its pivots replicated to each.
    """
    spaces = points.groupBy(_SPACE_KEY).agg(
        F.min("point").alias("space"), F.count("*").alias("crowd")
    )
    points = join_null_safe(points, materialize(spaces, "spaces"), _SPACE_KEY)
    n_points = F.col("crowd")
    point_hash = F.xxhash64("space", "point")
    n_pivots = F.least(F.ceil(n_points / cell_rows), F.lit(max_pivots))
    is_pivot = (F.col("point") == F.col("space")) | (
        F.pmod(point_hash, n_points) < n_pivots - 1
    )
    sampled_pivots = materialize(points.filter(is_pivot), "pivots")

    def assign_cells(batch: pa.Table, sampled_pivots: pa.Table) -> pa.Table:
        pivots = _l2_normalize(
            _to_matrix(
                sampled_pivots.sort_by("point")[:max_pivots],
                _get_dimensions(sampled_pivots),
            )
        )
        starts = range(0, max(len(batch), 1), _ROWS_PER_CHUNK)
        chunks = (batch.slice(start, _ROWS_PER_CHUNK) for start in starts)
        return pa.concat_tables(_with_cells(chunk, pivots, radius) for chunk in chunks)

    n_batches = F.ceil(n_points / (cell_rows * _CELLS_PER_BATCH))
    points = points.withColumn("batch", F.pmod(point_hash, n_batches))
    sampled_pivots = sampled_pivots.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), n_batches - 1))
    )
    cell_columns = {
        "home": F.lit(None).cast("long"),
        "pivots": F.lit(None).cast("array<long>"),
    }
    cogrouped = repartition_and_group(points, "space", "batch").cogroup(
        repartition_and_group(sampled_pivots, "space", "batch")
    )
    return cogrouped.applyInArrow(assign_cells, points.withColumns(cell_columns).schema)


def _with_cells(points: pa.Table, pivots: np.ndarray, radius: float) -> pa.Table:
    distances = _pairwise_distances(
        _l2_normalize(_to_matrix(points, pivots.shape[1])), pivots
    )
    home = distances.argmin(axis=1)[:, None]
    pivot_indices = np.arange(len(pivots))
    home_distances = np.take_along_axis(distances, home, axis=1)
    is_candidate = distances - home_distances <= 2 * radius
    # In Euclidean space, the point must also be within the radius of the pivots' bisector.
    pivot_distances = _pairwise_distances(pivots[home.ravel()], pivots)
    is_candidate &= (
        distances**2 - home_distances**2 <= 2 * radius * pivot_distances + _TOLERANCE
    )
    can_replicate = (home < pivot_indices) ^ ((home + pivot_indices) % 2 == 1)
    cell_mask = (home == pivot_indices) | (is_candidate & can_replicate)
    assigned_pivots = as_lists(
        np.nonzero(cell_mask)[1], segment_offsets(cell_mask.sum(axis=1))
    )
    return points.append_column("home", pa.array(home.ravel())).append_column(
        "pivots", assigned_pivots
    )


def _build_tiles(partitioned: DataFrame, strip_rows: int) -> DataFrame:
    """Hash each cell into strips, home points before replicas, and pair the strips into tiles."""
    rows = partitioned.withColumn("pivot", F.explode("pivots"))
    is_home = F.col("pivot") == F.col("home")
    strip_counts = rows.groupBy(_CELL_KEY).agg(
        F.ceil(F.count_if(is_home) / strip_rows).alias("own"),
        F.ceil(F.count_if(~is_home) / strip_rows).alias("foreign"),
    )
    n_home_strips = F.col("own")
    n_replica_strips = F.col("foreign")
    point_hash = F.xxhash64("point")
    strip = F.when(is_home, F.pmod(point_hash, n_home_strips)).otherwise(
        n_home_strips + F.pmod(point_hash, n_replica_strips)
    )
    paired_strips = F.sequence(
        F.lit(0),
        F.when(is_home, n_home_strips + n_replica_strips).otherwise(n_home_strips) - 1,
    )
    return (
        join_null_safe(rows, strip_counts.filter(n_home_strips > 0), _CELL_KEY)
        .withColumns({"strip": strip, "other": F.explode(paired_strips)})
        .withColumns(
            {"first": F.least("strip", "other"), "second": F.greatest("strip", "other")}
        )
        .select(
            *_CELL_KEY, "first", "second", "strip", "point", "id", "copies", "vector"
        )
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["strip"], tile[name])) for name in ("first", "second")
    )
    left_vectors, right_vectors = (
        _l2_normalize(_to_matrix(side, _get_dimensions(tile))) for side in (left, right)
    )
    chunks = np.array_split(left_vectors, len(left_vectors) // _ROWS_PER_CHUNK + 1)
    adjacency = np.concatenate(
        [chunk @ right_vectors.T >= min_cosine for chunk in chunks]
    )
    is_self_join = tile["first"][0] == tile["second"][0]
    if is_self_join:
        np.fill_diagonal(adjacency, False)
    results = []
    sides = zip(
        (left, right),
        (right, left),
        (adjacency, adjacency.T),
        _find_component_roots(adjacency),
    )
    for side, other, matrix, roots in sides:
        has_match = roots >= 0
        edge_counts = np.einsum(
            "ij,j->i", matrix[has_match], other["copies"].to_numpy()
        )
        results.append(
            pa.table(
                {
                    "point": side["point"].filter(has_match),
                    "links": (
                        np.zeros_like(edge_counts)
                        if is_self_join and results
                        else edge_counts
                    ),
                    "a": side["id"].filter(has_match),
                    "b": left["id"].take(roots[has_match]),
                }
            )
        )
    return pa.concat_tables(results)


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest row index in each row's and column's component, or -1 if it has no edges."""
    row_roots, column_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = np.array([root] if row_roots[root] < 0 else [], int)
        while len(frontier):
            row_roots[frontier] = root
            neighbors = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (column_roots < 0)
            )
            column_roots[neighbors] = root
            frontier = np.flatnonzero(
                adjacency[:, neighbors].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots


def _get_dimensions(rows: pa.Table) -> int:
    return rows["dimensions"][0].as_py()


def _to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    return flatten_lists(rows["vector"]).reshape(len(rows), dimensions)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, prescaling by a power of two so squaring cannot overflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count and component, using cosine >= 0.93 within its label."""
    return cosine_components(open_dataset(spark, data_dir, "embeddings"))
