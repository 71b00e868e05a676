import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagoa.llm import metric_join
from lagoa.llm.metric_join import cosine_components
from tests.llm.corpora import (
    make_df,
    reference_components,
    sorted_tuples,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(rows, min_cosine):
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector, _ in rows]
    edges = [
        (a, b)
        for a, left in enumerate(unit_vectors)
        for b, right in enumerate(unit_vectors)
        if a != b and rows[a][2] == rows[b][2] and len(left) == len(right)
        if left @ right >= min_cosine
    ]
    component_ids = reference_components(range(len(rows)), edges)
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows))
    return [
        (i, degrees[i], component_ids[i], component_ids[i] == i)
        for i in range(len(rows))
    ]


@pytest.mark.parametrize("min_cosine", [0.93, 0.99])
def test_matches_brute_force_across_cells_and_tiles(spark, min_cosine):
    rng = np.random.default_rng(13)
    centre = rng.normal(size=16)
    vectors = [
        *rng.normal(size=(300, 3)),
        *rng.normal(size=(100, 16)),
        *(centre + rng.normal(size=(200, 16)) * rng.uniform(0, 0.5, (200, 1))),
        *[centre] * 40,
        centre * 7,
    ]
    shuffled = [vectors[i].tolist() for i in rng.permutation(len(vectors))]
    rows = [(i, vector, int(i % 5 == 0)) for i, vector in enumerate(shuffled)]
    actual = cosine_components(
        make_df(spark, rows, VECTOR_SCHEMA), min_cosine, cell_rows=25, strip_rows=25
    )
    assert sorted(actual.collect()) == brute_force_clusters(rows, min_cosine)


def make_circle_vectors(spark, label):
    """Return 1,000 evenly spaced points on the unit circle."""
    angle = F.col("point") * (2 * math.pi / 1_000)
    columns = {"vector": F.array(F.cos(angle), F.sin(angle)), "dimensions": F.lit(2)}
    return (
        spark.range(1_000, numPartitions=2)
        .toDF("point")
        .withColumns(columns | {"label": label})
    )


def test_only_points_near_a_boundary_are_replicated(spark):
    partitioned = metric_join._partition_by_pivot(
        make_circle_vectors(spark, F.lit(0)), radius=0.01, cell_rows=100, max_pivots=10
    )
    assert 1_000 < partitioned.agg(F.sum(F.size("pivots"))).first()[0] < 1_100


def test_labels_in_disjoint_regions_are_split_into_cells(spark):
    arcs = make_circle_vectors(spark, F.floor(F.col("point") / 100))
    partitioned = metric_join._partition_by_pivot(
        arcs, radius=0.001, cell_rows=10, max_pivots=100
    )
    assert partitioned.select("label", "home").distinct().count() > 70


def test_handles_nulls_duplicates_and_invalid_or_extreme_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        *[(32, [1.0, 1.0], 1)] * 2,
    ]
    actual = cosine_components(
        with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA))
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, None]]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 32, 32)]
    )


def test_empty_input(spark):
    assert cosine_components(make_df(spark, [], VECTOR_SCHEMA)).collect() == []
