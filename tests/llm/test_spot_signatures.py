import random
import re

import pytest
from pyspark.sql import functions as F

from lagoa.llm.spot_signatures import (
    ANTECEDENTS,
    STOPWORDS,
    SpotSignatureConfig,
    fingerprint,
    jaccard_similarity,
    cluster_by_signatures,
)
from lagoa.sources.workspace import materialize
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_df,
    reference_jaccard_clusters,
    sorted_tuples,
    random_prose,
    with_clashing_columns,
)
from tests.support import settings, stage_totals


def reference_signatures(text, config=SpotSignatureConfig()):
    words = re.findall(r"[^\W_]+", (text or "").lower())

    def build_chain(next_words):
        return tuple(
            next_words[config.distance - 1 :: config.distance][: config.chain_length]
        )

    signatures = {
        (word, *chain)
        for i, word in enumerate(words)
        if word in ANTECEDENTS
        if (
            chain := build_chain(
                [w for w in words[i + 1 : i + 60] if w not in ANTECEDENTS + STOPWORDS]
            )
        )
    }
    return (
        signatures
        or {(w, *build_chain(words[i + 1 :])) for i, w in enumerate(words)}
        or {text or ""}
    )


def with_signatures(docs):
    return materialize(
        docs.withColumn("signatures", SpotSignatureConfig().signatures(F.col("text"))),
        "test",
    )


def test_chains_skip_stopwords():
    assert reference_signatures("Menu | The cat is on a Mat, asleep. The") == {
        ("the", "cat", "mat"),
        ("is", "mat", "asleep"),
        ("a", "mat", "asleep"),
    }


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(chain_length=3, distance=2)]
)
def test_jaccard_similarity_matches_reference(spark, spots):
    rng = random.Random(14)
    texts = [random_prose(rng, size) for size in [*range(1, 40), 10_000]]
    pairs = [(text, apply_random_edits(rng, text, 3)) for text in texts]
    pairs += [
        (None, ""),
        ("", "?!"),
        ("?!", "!?"),
        ("no anchors here", "No anchors, there"),
    ]
    pairs += [("Home | The cat sat", "Login | THE Cat; sat"), ("the", "of the")]
    pairs += [("Der Bär", "der bär")]
    left, right = (spots.signatures(F.col(side)) for side in ("left", "right"))
    actual = make_df(spark, pairs, "left string, right string").select(
        F.size(left),
        jaccard_similarity(left, right),
        fingerprint(left) == fingerprint(right),
    )
    signature_pairs = [
        [reference_signatures(text, spots) for text in pair] for pair in pairs
    ]
    assert actual.collect() == [
        (len(a), len(a & b) / len(a | b), a == b) for a, b in signature_pairs
    ]


def test_clusters_match_brute_force_across_length_partitions(spark):
    rng = random.Random(15)
    base_text = random_prose(rng, 150)
    words = random_prose(rng, 900).split()
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 20)) for _ in range(150)]
    texts += [
        " ".join(words[:size])
        for size in (60, 75, 90, 160, 190, 230, 330, 400, 700, 800)
    ]
    texts += [random_prose(rng, rng.randint(1, 60)) for _ in range(40)] + [
        None,
        "",
        "?",
    ]
    rng.shuffle(texts)
    actual = cluster_by_signatures(
        with_signatures(make_documents(spark, texts)), tile_keys=30_000
    )
    expected = reference_jaccard_clusters(
        [(i, reference_signatures(text)) for i, text in enumerate(texts)]
    )
    assert sorted(actual.select("doc_id", "component_id").collect()) == sorted(
        expected.items()
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "the cat"),
        (4, "the cat"),
        (4, "the cat"),
        (2, "The cat!"),
        (1, "a dog"),
    ]
    actual = cluster_by_signatures(
        with_clashing_columns(with_signatures(make_documents(spark, rows)))
    )
    assert sorted_tuples(actual.select("doc_id", "component_id", "size").collect()) == [
        (*pair, "extra") for pair in [(1, 1), (2, 2), (4, 2), (4, 2), (None, None)]
    ]


def test_unmatched_documents_are_not_shuffled(spark):
    texts = [
        " ".join(f"the w{doc_id} x{i}" for i in range(20)) for doc_id in range(500)
    ]
    docs = with_signatures(make_documents(spark, [*texts, texts[0]]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stage_totals(spark) as matching_metrics:
            clusters = cluster_by_signatures(docs)
        with stage_totals(spark) as labelling_metrics:
            actual = {row.doc_id: row.component_id for row in clusters.collect()}
    assert actual == {doc_id: doc_id % 500 for doc_id in range(501)}
    # Each of the 10,000 signatures is shuffled once to compute its document frequency.
    assert (
        matching_metrics["shuffled_rows"] < 11_000
        and labelling_metrics["shuffled_rows"] < 20
    )


def test_empty_input(spark):
    assert (
        cluster_by_signatures(with_signatures(make_documents(spark, []))).collect()
        == []
    )
