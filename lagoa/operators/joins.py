"""Skew-resistant joins that stay parallel when a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagoa.operators.spreading import get_shuffle_partitions, repartition_by_hash
from lagoa.sources.workspace import materialize

ROWS_PER_TILE = 256


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the key columns of `rows`.

    Also use this to join rows to an aggregate over the same keys. With plain equality, Spark
    reuses the aggregate's partitioning, so adaptive query execution (AQE) cannot split a hot key.
    Null-safe keys give the join its own shuffles, which AQE can split.
    """
    renamed = other.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    on = key_conditions if condition is None else [*key_conditions, condition]
    return rows.join(renamed, on, how).drop(*(f"_other_{key}" for key in keys))


def join_tiled(left: DataFrame, right: DataFrame, key: str, tile_by: str) -> DataFrame:
    """Run a salted many-to-many inner join that spreads a hot key's matches across tasks.

    AQE detects skew in a join's input, not in its output. Each key's left rows are therefore
    hashed on `tile_by` into tiles (salt buckets) of about `ROWS_PER_TILE` rows, and its right rows
    are replicated to every tile. Keys with few rows have one tile and are not replicated.
    """
    tile_counts = left.groupBy(key).agg(
        F.ceil(F.count(tile_by) / ROWS_PER_TILE).alias("_tiles")
    )
    hot_keys = tile_counts.filter(F.col("_tiles") > 1)
    num_tiles = F.coalesce("_tiles", F.lit(1))
    salted_left = join_null_safe(left, hot_keys, [key], "left").withColumn(
        "_tile", F.pmod(F.xxhash64(tile_by), num_tiles)
    )
    replicated_right = join_null_safe(right, hot_keys, [key], "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    num_partitions = get_shuffle_partitions(left)
    return (
        salted_left.drop("_tiles")
        .repartition(num_partitions, key, "_tile")
        .hint("merge")
        .join(replicated_right.drop("_tiles"), [key, "_tile"])
        .drop("_tile")
    )


def join_ranges(
    rows: DataFrame, ranges: DataFrame, value_col: str, lower_col: str, upper_col: str
) -> DataFrame:
    """Left join each row to the ranges where `lower_col` < `value_col` <= `upper_col`.

    Bounds may be infinite. Each range is exploded into one bucket per order of magnitude that it
    spans, which turns a nested loop join into an equi-join.
    """
    buckets = F.sequence(_magnitude(F.col(lower_col)), _magnitude(F.col(upper_col)))
    return join_null_safe(
        rows.withColumn("_magnitude", _magnitude(F.col(value_col))),
        ranges.withColumn("_magnitude", F.explode(buckets)),
        ["_magnitude"],
        "left",
        (F.col(lower_col) < F.col(value_col)) & (F.col(value_col) <= F.col(upper_col)),
    ).drop("_magnitude")


def fill_grid(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add a null-filled row for each combination of observed axis values missing from `cells`.

    The first axis should have the highest cardinality. It is repartitioned across all tasks and
    cross joined with the materialized combinations of the others, which Spark broadcasts only if
    small. `cells` must have no null axis values, and should be materialized as it is read repeatedly.
    """
    return _build_axis_combinations(cells, axes).join(cells, list(axes), "left")


def _build_axis_combinations(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    axis_values = cells.select(axes[0]).distinct()
    if len(axes) == 1:
        return axis_values
    subgrid = _build_axis_combinations(cells, axes[1:]).hint("rebalance")
    return repartition_by_hash(axis_values, axes[0]).crossJoin(
        materialize(subgrid, "axes")
    )


def _magnitude(number: Column) -> Column:
    """Return a signed log2 bucket from -64 to 64, monotonically non-decreasing in `number`."""
    return (F.signum(number) * F.least(F.log2(F.abs(number) + 1), F.lit(64))).cast(
        "int"
    )
