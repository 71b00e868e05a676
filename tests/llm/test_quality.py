import random

import numpy as np
import pyarrow as pa
import pytest

from lagoa.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, ByteNetwork, chunk_texts
from lagoa.llm.quality import classify, drop_rejected, fit_classifier, quality_scores
from lagoa.sources.datasets import open_dataset
from tests.llm.corpora import (
    make_documents,
    make_df,
    random_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def corrupt_text(text):
    """Insert symbols before each space to create synthetic low-quality text."""
    return text.replace(" ", "#$% ")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(8)
    texts = [
        random_prose(rng, 50) if i % 2 else corrupt_text(random_prose(rng, 50))
        for i in range(60)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, "x"),
        (60, None),
        (61, random_prose(rng, 30_000)),
    ]
    labels = [(i, i % 2) for i in [*range(62), 1, 999]] + [(None, 1), (3, None)]
    docs = with_clashing_columns(make_documents(spark, rows))
    return fit_classifier(docs, make_df(spark, labels, LABEL_SCHEMA), steps=100)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = open_dataset(spark, sample_dir, "labels")
    rows = (
        quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )


@pytest.mark.parametrize("size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1_000])
def test_every_filter_window_is_contained_in_a_chunk(size):
    text = "".join(random.Random(size).choices("abcdefghijklmnopqrstuvwxyz", k=size))
    chunks, counts = chunk_texts(pa.array(["<", text, ">"]))
    decoded = [chunk.tobytes().rstrip(b"\xff").decode() for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(decoded), 1] and all(
        chunk in text for chunk in decoded
    )
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in decoded)
        for i in range(size)
    )


def test_gradients_match_finite_differences(classifier):
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in classifier)
    )
    texts, labels = pa.array(["some words", "other#$% text"]), np.array([1, 0])

    def loss(weights):
        return -np.log(
            np.abs(ByteNetwork(*weights).probabilities(texts) - 1 + labels)
        ).mean()

    for layer, gradient in enumerate(network.gradients(chunk_texts(texts)[0], labels)):
        step = rng.normal(0, 1e-5, gradient.shape)
        plus, minus = list(network), list(network)
        plus[layer], minus[layer] = network[layer] + step, network[layer] - step
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), abs=2e-9
        )


def test_scores_full_text_and_preserves_edge_case_rows(spark, classifier):
    rng = random.Random(9)
    clean_text = random_prose(rng, 300)
    long_text = random_prose(rng, 60_000)
    texts = [
        clean_text,
        clean_text,
        corrupt_text(clean_text),
        clean_text + corrupt_text(long_text),
        corrupt_text(clean_text) + long_text,
        None,
        "",
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    actual = sorted(classify(docs, classifier).collect())
    assert [row.predicted for row in actual[:5]] == [1, 1, 0, 0, 1]
    assert (
        actual[0].score == actual[1].score
        and 0 <= actual[5].score == actual[6].score <= 1
    )
    accepted = [
        row for row, scored in zip(sorted(docs.collect()), actual) if scored.predicted
    ]
    assert sorted(drop_rejected(docs, classifier).collect()) == accepted


def test_empty_training_set_scores_one_half(spark):
    empty_docs = make_documents(spark, [])
    classifier = fit_classifier(empty_docs, make_df(spark, [], LABEL_SCHEMA))
    assert classify(empty_docs, classifier).collect() == []
    assert classifier.probabilities(pa.array(["", "any text"])).tolist() == [0.5, 0.5]
