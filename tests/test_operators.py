"""Tests comparing the generic operators with brute-force results on small random inputs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagoa.operators import graphs, joins
from lagoa.operators.edit_distance import find_similar_texts, signatures
from lagoa.operators.logistic import fit_logistic
from lagoa.operators.quantiles import weighted_percentiles
from lagoa.operators.sequences import join_as_of, find_runs
from lagoa.operators.set_similarity import find_similar_sets
from tests.support import assert_same_rows, edit_distance, make_df


def mutate_text(rng, text, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("seed", [3, 8, 32])
def test_find_similar_texts_matches_brute_force(spark, seed):
    rng, alphabet = random.Random(seed), "abç😀"
    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in (2, 4, 8, 9, 32, 33, 35, 90)
    ]
    texts = {mutate_text(rng, stem, alphabet) for stem in stems for _ in range(15)}
    texts |= {"same" + "".join(rng.choices(alphabet[:2], k=8)) for _ in range(200)}
    texts |= {mutate_text(rng, "sameabababab", alphabet) for _ in range(40)}
    pairs = itertools.combinations(sorted(texts), 2)
    expected = [
        (a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= 2
    ]
    df = make_df(spark, [(text,) for text in texts], "text string")
    assert_same_rows(find_similar_texts(df), expected)


def test_find_similar_texts_matches_brute_force_on_short_strings(spark):
    texts = [
        "".join(letters)
        for n in range(7)
        for letters in itertools.product("ab", repeat=n)
    ]
    pairs = itertools.combinations(sorted(texts), 2)
    expected = [
        (a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= 2
    ]
    df = make_df(spark, [(text,) for text in texts], "text string")
    assert_same_rows(find_similar_texts(df), expected)


def test_common_suffix_does_not_inflate_or_skew_signatures(spark):
    rng = random.Random(0)
    stems = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(10_000)
    }
    df = signatures(
        make_df(spark, [(f"{stem} telecom ltda",) for stem in stems], "text string")
    )
    row_count, max_bucket_size = (
        df.groupBy("signature").count().agg(F.sum("count"), F.max("count")).first()
    )
    assert row_count == 28 * len(stems) and max_bucket_size < 20


@pytest.mark.parametrize("seed", [1, 2])
def test_find_similar_sets_matches_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 3)
    rng, sets = random.Random(seed), []
    for size in (2, 3, 4, 6, 7, 8, 12, 16, 31, 64, 130):
        base = [0, *rng.sample(range(1, 3 * size), size - 1)]
        sets += [set(base), set(base), set(base[: size // 2]), set(base[size // 2 :])]
        for _ in range(15):
            subset = rng.sample(base, rng.randint(size // 2, size))
            sets.append({*subset, *rng.sample(range(999), rng.randint(0, size // 2))})
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and 2 * len(left & right) >= len(left | right)
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    assert_same_rows(
        find_similar_sets(make_df(spark, members, "owner int, item int")), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(2000 + n, 2000 + (n + 1) % 9) for n in range(9)]
    edges_df = make_df(
        spark, path + star + cycle * 2 + [(7000, 7000), (7001, None)], "a int, b int"
    )
    by_component = graphs.connected_components(edges_df).groupBy("component")
    stats_df = by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert_same_rows(stats_df, [(0, 300, 301), (1000, 1199, 200), (2000, 2008, 9)])


def test_resolve_chains_finds_terminal_nodes_and_rejects_cycles(spark):
    links = [(n, n + 1) for n in range(32)] + [(32, None), (50, 30), (60, None)]
    chains_df = graphs.resolve_chains(
        make_df(spark, links, "id int, next int"), "id", "next", 32
    )
    expected = [(n, n + 1, 32, 32 - n) for n in range(32)]
    assert_same_rows(
        chains_df, expected + [(32, None, 32, 0), (50, 30, 32, 3), (60, None, 60, 0)]
    )
    with pytest.raises(ValueError, match="loops"):
        graphs.resolve_chains(
            make_df(spark, [(1, 2), (2, 1)], "id int, next int"), "id", "next", 4
        )


@pytest.mark.parametrize("iterations", [0, 3, 12])
def test_bipartite_page_rank_matches_power_iteration(spark, iterations):
    weights = np.array([[1, 0, 5], [2, 2, 0], [0, 0, 9], [7, 0, 0]])
    adjacency = np.block([[np.zeros((4, 4)), weights], [weights.T, np.zeros((3, 3))]])
    scores = np.full(7, 1 / 7)
    for _ in range(iterations):
        scores = 0.15 / 7 + 0.85 * adjacency @ (scores / adjacency.sum(axis=1))
    edges = [
        (a, b, int(weight)) for (a, b), weight in np.ndenumerate(weights) if weight
    ]
    ranked_df = graphs.bipartite_page_rank(
        make_df(spark, edges, "a int, b int, w bigint"), "a", "b", "w", iterations, 0.85
    )
    expected = [
        (a, int(np.count_nonzero(weights[a])), float(scores[a])) for a in range(4)
    ]
    assert_same_rows(ranked_df, expected)


def test_weighted_percentiles_match_numpy_on_repeated_values(spark):
    rng = random.Random(4)
    rows = [(None, rng.randint(1, 4000) / 8, rng.randint(1, 9)) for _ in range(500)]
    rows += [("even", 1.0, 5), ("even", 2.0, 4), ("even", 2.0**100, 1)]
    percentiles = {"p10": 10, "p50": 50, "p90": 90, "p100": 100}
    expected = []
    for key in (None, "even"):
        values = [value for k, value, weight in rows if k == key for _ in range(weight)]
        exact = np.percentile(values, list(percentiles.values()), method="inverted_cdf")
        expected.append((key, len(values), float(np.mean(values)), *map(float, exact)))
    weighted_df = make_df(spark, rows, "k string, v float, w int")
    assert_same_rows(
        weighted_percentiles(weighted_df, ["k"], "v", "w", percentiles), expected
    )


def test_tiled_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 4)
    left_df = make_df(
        spark, [(min(n, 5), n) for n in range(40)] + [(None, 0)], "k int, a int"
    )
    right_df = make_df(
        spark, [(n % 7, n) for n in range(20)] + [(None, 0)], "k int, b int"
    )
    assert_same_rows(
        joins.join_tiled(left_df, right_df, "k", "a"), left_df.join(right_df, "k")
    )


def test_range_join_handles_overlapping_negative_and_unbounded_ranges(spark):
    infinity = float("inf")
    ranges = [
        (-infinity, -3.0),
        (-3.0, 0.0),
        (0.5, 1.0),
        (0.75, 1e30),
        (1e25, infinity),
    ]
    values = [-1e300, -3.0, -2.5, 0.0, 0.25, 0.5, 1.0, 7.0, 1e28, 1e300, None]
    expected = [
        (value, *match)
        for value in values
        for match in [r for r in ranges if value is not None and r[0] < value <= r[1]]
        or [(None, None)]
    ]
    df = make_df(spark, [(value,) for value in values], "x double")
    ranges_df = make_df(spark, ranges, "low double, high double")
    assert_same_rows(joins.join_ranges(df, ranges_df, "x", "low", "high"), expected)


def test_fill_grid_returns_every_key_combination(spark):
    cells = {(n % 3, n % 7, n % 5): n for n in range(12)}
    df = make_df(
        spark, [(*key, n) for key, n in cells.items()], "a int, b int, c int, n int"
    )
    expected = [
        (*key, cells.get(key))
        for key in itertools.product(range(3), range(7), range(5))
    ]
    assert_same_rows(joins.fill_grid(df, ["a", "b", "c"]), expected)


def test_as_of_join_matches_latest_strictly_earlier_record(spark):
    df = make_df(
        spark, [("a", t) for t in (1, 2, 5, 6, 99)] + [("b", 9)], "k string, t int"
    )
    history_df = make_df(spark, [("a", 1), ("a", 5), ("c", 0)], "k string, since int")
    assert_same_rows(
        join_as_of(df, history_df, ["k"], "t", "since"),
        [
            ("a", 1, None),
            ("a", 2, 1),
            ("a", 5, 1),
            ("a", 6, 5),
            ("a", 99, 5),
            ("b", 9, None),
        ],
    )


def test_runs_span_gaps_and_restart_on_value_change(spark):
    values = [(1, None), (2, None), (4, "x"), (9, "x"), (10, None)]
    df = make_df(
        spark, [("k", *entry) for entry in values], "k string, t int, v string"
    )
    assert_same_rows(
        find_runs(df, ["k"], "t", ["v"]),
        [("k", 1, None, 1, 2, 2), ("k", 2, "x", 4, 9, 2), ("k", 3, None, 10, 10, 1)],
    )


def test_logistic_regression_recovers_known_probabilities(spark):
    true_prob = 1 / (1 + F.exp(2 - 0.8 * F.col("a") + 1.5 * F.col("b")))
    df = spark.range(200_000).selectExpr(
        "id % 5 AS a", "id % 2 AS b", "rand(1) AS draw"
    )
    df = df.withColumn("label", F.col("draw") < true_prob)
    predicted_prob = fit_logistic(df, {"a": 4, "b": 1}, "label")
    assert df.agg(F.max(F.abs(predicted_prob - true_prob))).first()[0] < 0.01
    with pytest.raises(ValueError, match="combinations"):
        fit_logistic(df, {"a": 9999, "b": 9999}, "label")
