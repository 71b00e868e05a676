"""Train a byte-level quality classifier on labelled documents and score the whole corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from lagoa.llm.corpus import document_id, document_text, held_out
from lagoa.sources.datasets import open_dataset

NUM_FOLDS = 3
ACCEPTANCE_THRESHOLD = 0.5


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4_000,
    chunks_per_example: int = 64,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train on `text` in `docs` to predict the 0/1 `label_col` in `labels`, joined on `doc_id`.

    Training uses a bounded sample: up to `max_examples` labelled documents selected by id hash,
    with long documents reduced to `chunks_per_example` evenly spaced chunks. With the defaults this
    is at most 33 MB. Selecting the sample does not shuffle the texts.

    Null labels and null ids are ignored. Ids are deduplicated using the minimum label and text.
    Unless both classes are present, the classifier gives every text the same score.
    """
    valid_labels = labels.filter(F.col(label_col).cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy(document_id()).agg(
        F.min(F.col(label_col).cast("int")).alias("label")
    )
    valid_labels = valid_labels.join(docs.select(document_id()), "doc_id", "left_semi")
    sample = valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        def sample_evenly(chunks: np.ndarray) -> bytes:
            indices = np.linspace(
                0, len(chunks) - 1, min(len(chunks), chunks_per_example)
            )
            return chunks[indices.round().astype(int)].tobytes()

        chunked_texts = (
            chunk_texts(texts.slice(index, 1))[0] for index in range(len(texts))
        )
        return pa.array(map(sample_evenly, chunked_texts), pa.binary())

    examples = sorted(
        docs.select(document_id(), document_text())
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(sample_chunks(F.min("text")).alias("chunks"))
        .collect()
    )
    chunks = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in examples
    ]
    return ByteNetwork.fit(
        chunks, np.array([row.label for row in examples]), steps, seed
    )


def quality_score(classifier: ByteNetwork) -> Column:
    """Return the probability of label 1, based only on the full `text`. Null is scored as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(classifier.probabilities(texts)) for texts in batches)

    return score(document_text())


def classify(docs: DataFrame, classifier: ByteNetwork) -> DataFrame:
    """Add or replace `score` and `predicted`, which is 1 when the score is at least 0.5."""
    scored = docs.withColumn("score", quality_score(classifier))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def drop_rejected(docs: DataFrame, classifier: ByteNetwork) -> DataFrame:
    """Filter to the rows that `classify` would predict as 1, leaving their columns unchanged."""
    return docs.filter(quality_score(classifier) >= ACCEPTANCE_THRESHOLD)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the fold held out for evaluation."""
    return open_dataset(spark, data_dir, "labels").filter(~held_out(NUM_FOLDS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on two of the three folds."""
    docs = open_dataset(spark, data_dir, "documents")
    scored = classify(docs, fit_classifier(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id", held_out(NUM_FOLDS).alias("held_out"), "score", "predicted"
    )
