import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagoa.llm.divide_skip import InvertedIndex
from lagoa.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    reference_jaccard_clusters,
    sorted_tuples,
    random_prose,
    with_clashing_columns,
    split_words,
)

SETS = st.sets(st.integers(-12, 12), max_size=20)


def shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width=5, threshold_pct=75):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in enumerate(texts)
    ]
    component_ids = reference_jaccard_clusters(shingle_sets, threshold_pct)
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.tuples(SETS, st.integers(1, 12), st.booleans()), max_size=25), SETS)
def test_divide_skip_returns_exactly_the_candidates_meeting_min_overlap(targets, query):
    index = InvertedIndex(
        np.array([key for keys, _, _ in targets for key in keys], np.int64),
        np.array([len(keys) for keys, _, _ in targets], np.int64),
    )
    min_overlaps = np.array([min_overlap for _, min_overlap, _ in targets], np.int64)
    candidate_mask = np.array([is_candidate for _, _, is_candidate in targets], bool)
    assert list(
        index.search(np.array(list(query), np.int64), min_overlaps, candidate_mask)
    ) == [
        (i, len(keys & query))
        for i, (keys, min_overlap, is_candidate) in enumerate(targets)
        if is_candidate and len(keys & query) >= min_overlap
    ]


def test_divide_skip_is_correct_when_many_short_posting_lists_must_match():
    rng = np.random.default_rng(0)
    membership = (
        rng.random((60, 400)) < np.linspace(0.3, 1, 60)[rng.permutation(60), None]
    )
    index = InvertedIndex(np.nonzero(membership)[1], membership.sum(axis=1))
    for query in membership:
        min_overlaps = np.full(60, int(query.sum() * 0.9))
        actual = list(
            index.search(np.flatnonzero(query), min_overlaps, np.ones(60, bool))
        )
        overlaps = (membership & query).sum(axis=1)
        assert actual == [
            (i, overlaps[i]) for i in np.flatnonzero(overlaps >= min_overlaps)
        ]


def test_components_match_brute_force_on_clusters_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base = random_prose(rng, 120)
    shared_prefix = random_prose(rng, 60)
    long_text = random_prose(rng, 30_000)
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 3, 4, 5]))
        for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {random_prose(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    texts += [random_prose(rng, rng.randint(1, 50)) for _ in range(40)]
    texts.append(random_prose(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[:100_000] + random_prose(rng, 15_000),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
    ]
    texts += ["a b", "a b", "x " * 50, "x " * 9, "x " * 4]
    rng.shuffle(texts)
    actual = jaccard_components(
        make_documents(spark, texts), block_words=20_000, tile_keys=30_000
    )
    assert sorted(actual.collect()) == brute_force_clusters(texts)


def test_pairs_and_members_cover_every_edge(spark):
    rng = random.Random(2)
    base = random_prose(rng, 120)
    long_text = random_prose(rng, 20_000)
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 0, 1, 2, 3, 5])) for _ in range(70)
    ]
    texts += [
        *texts[:5],
        long_text,
        apply_random_edits(rng, long_text, 200),
        None,
        "",
        "",
        "a b",
        "A  b",
        "c",
    ]
    shingle_sets = [shingles(text) for text in texts]
    canonical_ids = [
        shingle_sets.index(keys) if keys else i for i, keys in enumerate(shingle_sets)
    ]
    edges = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for a, left in enumerate(shingle_sets)
        for b, right in enumerate(shingle_sets)
        if a < b and left and 4 * len(left & right) >= 3 * len(left | right)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "~ sorts after the first text"),
        (None, base),
    ]
    pairs, members = jaccard_pairs(
        with_clashing_columns(make_documents(spark, rows)), tile_keys=15_000
    )
    assert sorted(pairs.collect()) == [
        edge for edge in edges if set(edge[:2]) <= set(canonical_ids)
    ]
    assert sorted(members.collect()) == [
        (i, len(keys), canonical_ids[i], sum(i in edge[:2] for edge in edges))
        for i, keys in enumerate(shingle_sets)
    ]


def test_pair_matches_at_threshold_but_not_just_below(spark):
    doc_specs = [("a", 7), ("a", 10), ("b", 69), ("b", 99)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in doc_specs
    ]
    actual = jaccard_components(
        make_documents(spark, texts), shingle_words=1, threshold=0.7
    )
    assert sorted(actual.collect()) == [(0, 7, 0), (1, 10, 0), (2, 69, 2), (3, 99, 3)]


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (7, "a b"),
        (7, "c"),
        (3, "c"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (8, None), (9, "d"), (9, "d")])
    )
    assert sorted_tuples(jaccard_components(docs).collect()) == sorted_tuples(
        [(None, 1, None)] * 2
        + [(5, 1, 3), (7, 1, 3), (9, 1, 9)] * 2
        + [(3, 1, 3), (8, 0, 8)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_tuples(deduplicated.select("doc_id").collect()) == [
        (3,),
        (8,),
        (9,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []
    assert [df.collect() for df in jaccard_pairs(make_documents(spark, []))] == [[], []]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(make_documents(spark, []), threshold=0)
