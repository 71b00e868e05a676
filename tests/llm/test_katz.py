import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from lagoa.llm.katz import KatzModel, good_turing_discounts
from lagoa.llm.shards import with_lookups
from lagoa.llm.word_blocks import WordBlocks
from tests.llm.corpora import (
    make_documents,
    sorted_tuples,
    with_clashing_columns,
    split_words,
)
from tests.support import executed_plan

START, END, UNSEEN = " start", " end", " unseen"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def reference_katz(texts, order):
    """Fit a pure-Python Katz backoff model; return its P(word | context) and unigram counts."""
    counts = defaultdict(Counter)
    for length in range(1, order + 1):
        for *context, word in (
            ngram for text in texts for ngram in extract_ngrams(text, length)
        ):
            counts[tuple(context)][word] += 1
    n = Counter(
        (len(context), r)
        for context, successors in counts.items()
        for r in successors.values()
    )

    def discounted_count(context, r):
        k = len(context)
        if r > 5 or not n[k, 1] or n[k, 1] == 6 * n[k, 6]:
            return r
        correction = 6 * n[k, 6] / n[k, 1]
        ratio = ((r + 1) * n[k, r + 1] / n[k, r] / r - correction) / (1 - correction)
        return r * ratio if 0 < ratio < 1 else r

    @cache
    def seen_probs(context):
        discounted = {
            word: discounted_count(context, r) for word, r in counts[context].items()
        }
        total = counts[context].total()
        return {
            word: r / (total + (sum(discounted.values()) == total))
            for word, r in discounted.items()
        }

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in seen_probs(context))
            if context
            else 0
        )
        return (1 - sum(seen_probs(context).values())) / (1 - lower_order_mass)

    def probability(ngram):
        context, word = ngram[:-1], ngram[-1]
        if word in seen_probs(context):
            return seen_probs(context)[word]
        return backoff_weight(context) * (probability(ngram[1:]) if context else 1)

    return probability, counts[()]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = [f"W{rank}" for rank in range(1, 900)]
    weights = [rank**-1.2 for rank in range(1, 900)]
    sizes = [rng.randint(1, 40) for _ in range(150)] + [3_000]
    random_texts = [" ".join(rng.choices(words, weights, k=size)) for size in sizes]
    return [*random_texts, *["always together"] * 12, None, "", " \n", "É é w1\x0cw2"]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, texts, order):
    docs = with_clashing_columns(make_documents(spark, texts))
    corpus = WordBlocks.of(docs, F.col("doc_id") % 5 == 1, block_words=1_000)
    actual = KatzModel.fit(corpus, order).score(corpus, passes=2).collect()
    probability, counts = reference_katz(
        [t for i, t in enumerate(texts) if i % 5 != 1], order
    )
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        ngrams = extract_ngrams(texts[row.doc_id], order)
        word_counts = [counts[ngram[-1]] for ngram in ngrams]
        base_probs = (
            (count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            for count in word_counts
        )
        assert row[1:5] == (
            row.doc_id % 5 == 1,
            len(ngrams),
            sum(map(bool, word_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, base_probs)))
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams)
        )


def test_reference_probabilities_sum_to_one_for_seen_and_unseen_contexts(texts):
    probability, counts = reference_katz(texts, 3)
    seen_contexts = [(START, START), ("w1", "w1"), (START, "always")]
    for context in [*seen_contexts, ("w1", UNSEEN), (UNSEEN, "w2")]:
        total = sum(probability((*context, word)) for word in [*counts, UNSEEN])
        assert total == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_count():
    n = {1: 1000, 2: 350, 3: 180, 4: 110, 5: 75, 6: 55}
    discounts = good_turing_discounts(n, 5)
    assert sum(n[r] * r * (1 - discounts[r]) for r in n) == pytest.approx(n[1])


def test_scores_new_corpus_with_nulls_and_duplicates_against_sparse_shards(spark):
    model = KatzModel.fit(
        WordBlocks.of(make_documents(spark, ["a a"] * 9), block_words=1)
    )
    rows = [(None, "a b c d"), (1, "a"), (1, "a"), (2, None)]
    actual = model.score(WordBlocks.of(make_documents(spark, rows))).collect()
    probability, _ = reference_katz(["a a"] * 9, 2)
    assert sorted_tuples(
        (row.doc_id, round(row.score, 9)) for row in actual
    ) == sorted_tuples(
        (
            doc_id,
            round(
                sum(
                    math.log10(probability(ngram)) for ngram in extract_ngrams(text, 2)
                ),
                9,
            ),
        )
        for doc_id, text in rows
    )


def test_scoring_does_not_shuffle_model_or_corpus(spark, monkeypatch):
    corpus = WordBlocks.of(make_documents(spark, ["a b", "b c"]))
    monkeypatch.setattr("lagoa.llm.katz.materialize", lambda df, _: df)
    plan = executed_plan(KatzModel.fit(corpus).score(corpus))
    # One shuffle each for the shard IDs, lookup requests and lookup responses.
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 3


def test_counts_are_stored_as_binary_and_word_lookups_are_deduplicated(
    spark, monkeypatch
):
    lookup_counts = []

    def spy_with_lookups(blocks, tables, shards, get_keys, *args):
        lookup_counts.extend(map(len, get_keys(blocks.toArrow())))
        return with_lookups(blocks, tables, shards, get_keys, *args)

    corpus = WordBlocks.of(make_documents(spark, ["a b " * 500]))
    model = KatzModel.fit(corpus)
    monkeypatch.setattr("lagoa.llm.katz.with_lookups", spy_with_lookups)
    assert model.score(corpus).select("n_tokens", "n_known").collect() == [
        (1_001, 1_001)
    ]
    # Keys per table: two words and END; the empty context; every bigram; two words, END and START.
    assert lookup_counts == [3, 1, 1_001, 4]
    assert {dtype for _, dtype in model.levels[1].ngrams.drop("shard").dtypes} == {
        "binary"
    }


def test_empty_input(spark):
    empty_corpus = WordBlocks.of(make_documents(spark, []))
    model = KatzModel.fit(empty_corpus)
    assert model.score(empty_corpus).collect() == []
    actual = model.score(WordBlocks.of(make_documents(spark, ["a b"])))
    assert actual.collect() == [(0, False, 3, 0, 0, 0.0, 0.0)]
