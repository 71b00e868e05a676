import random
from collections import Counter
from itertools import accumulate

import pytest

from lagoa.llm.mixing import cycled_weights, mix_sources, named_weights
from tests.llm.corpora import (
    make_documents,
    sorted_tuples,
    with_clashing_columns,
    split_words,
)


def reference_allocation(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    counts = {"B": 4, "a": 300, "a10": 60, "a2": 60, "é": 2, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [
        None if source == "é" else "w\t" * rng.randint(0, 20) for source in sources
    ]
    docs = make_documents(spark, texts, sources)
    return docs, texts, sources, mix_sources(docs, cycled_weights())


def test_sources_meet_their_capped_targets(corpus):
    _, texts, sources, mix = corpus
    sizes, sampled_words = Counter(), Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(split_words(text))
    targets = reference_allocation(
        sizes, dict(zip(sizes, (5, 2, 1, 5, 2, 1))), sizes.total()
    )
    actual = sorted(mix.report().collect())
    assert [row[:2] for row in actual] == list(
        enumerate(len(split_words(text)) for text in texts)
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in [row.size * repeats for repeats in range(4)]
        sampled_words[row.source] += row.taken
    assert sampled_words["B"] == 3 * sizes["B"]
    assert all(
        abs(sampled_words[source] - target) <= 25 for source, target in targets.items()
    )
    assert sizes.total() - 20 < sampled_words.total() <= sizes.total()


def test_schedule_follows_weighted_fair_queueing_order(corpus):
    mix = corpus[-1]
    targets = {row.source: row.target for row in mix.targets.collect()}
    schedule = mix.schedule.orderBy("position", "size").collect()
    *positions, _ = accumulate((row.size for row in schedule), initial=0)
    assert [row.position for row in schedule] == positions
    scheduled_words = Counter()
    epochs = Counter()
    prev_finish_time = 0
    for row in (row for row in schedule if row.size):
        scheduled_words[row.source] += row.size
        assert (
            row.finish_time
            == scheduled_words[row.source] / targets[row.source]
            >= prev_finish_time
        )
        assert row.epoch >= epochs[row.source]
        prev_finish_time, epochs[row.source] = row.finish_time, row.epoch


def test_first_half_of_mix_preserves_source_proportions(corpus):
    docs, *_, mix = corpus
    rows = mix.with_positions(with_clashing_columns(docs)).collect()
    assert sorted_tuples(row[:5] for row in rows) == sorted_tuples(
        mix.apply(docs).collect()
    )
    targets = {row.source: row.target for row in mix.targets.collect()}
    sampled_words = Counter()
    for row in (row for row in rows if row.position < sum(targets.values()) / 2):
        sampled_words[row.source] += len(split_words(row.text))
    assert all(
        abs(sampled_words[source] - target / 2) <= 25
        for source, target in targets.items()
    )


def test_mix_is_independent_of_partitioning(corpus):
    docs, *_, mix = corpus
    repartitioned_mix = mix_sources(docs.repartition(5), cycled_weights())
    assert sorted(repartitioned_mix.report().collect()) == sorted(
        mix.report().collect()
    )


def test_resampling_edge_case_rows_preserves_all_columns(spark):
    rows = [
        (None, "a b"),
        (1, "c"),
        (1, "c"),
        (1, "d"),
        (2, "long " * 100_000),
        (3, "e"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows, ["in"] * 5 + [None]))
    mix = mix_sources(
        docs, named_weights({"in": 0.5, "absent": 2}), share=5, max_epochs=2
    )
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns
    assert sorted_tuples(mixed.collect()) == sorted_tuples(
        docs.filter("source = 'in'").collect() * 2
    )
    assert sorted(row.taken for row in mix.report().collect()) == [
        0,
        2,
        2,
        2,
        4,
        200_000,
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input(spark, texts):
    actual = mix_sources(make_documents(spark, texts), cycled_weights()).report()
    assert sorted(actual.collect()) == [
        (i, 0, 0, 0.0, 0, "web") for i in range(len(texts))
    ]
