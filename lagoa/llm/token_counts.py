"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over those
rows give totals, quantiles and the tokens retained at any context limit, without rereading texts.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.corpus import document_text
from lagoa.llm.running import with_running_totals
from lagoa.llm.tokenizer import Vocabulary
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize


def with_token_count(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text` (0 if null or empty)."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(map(len, broadcast_vocab.value.encode(texts)), pa.int64())

    return docs.withColumn("n_tokens", count_tokens(document_text()))


def build_length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, also treated as a context limit.

    Each row has the number of `documents` of exactly that length, the `longer_documents` and their
    `longer_tokens`, the `quantile` (fraction of documents that fit), the `truncated_tokens` left
    after truncating to that length, and the corpus-wide `total_documents` and `total_tokens`.

    Null and empty texts have length 0, duplicate rows are all counted, and columns other than
    `text` are ignored. Empty input gives empty output.
    """
    lengths = with_token_count(docs.select("text"), vocabulary)
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    counts = materialize(counts, "lengths")
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    totals = counts.agg(F.sum(doc_count), F.sum(length * doc_count)).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
    suffix_sums = with_running_totals(
        counts,
        [-length],
        {"tail_documents": doc_count, "tail_tokens": length * doc_count},
    )
    longer_documents = F.col("tail_documents") - doc_count
    longer_tokens = F.col("tail_tokens") - length * doc_count
    return suffix_sums.select(
        "n_tokens",
        "documents",
        longer_documents.alias("longer_documents"),
        longer_tokens.alias("longer_tokens"),
        ((total_documents - longer_documents) / total_documents).alias("quantile"),
        (total_tokens - longer_tokens + length * longer_documents).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the `longer_documents` and the retained `truncated_tokens` per `context_limit`."""
    limit = F.col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )

    def total_above_limit(suffix_sum):
        return F.max(F.when(F.col("n_tokens") > limit, suffix_sum).otherwise(0))

    longer_documents = total_above_limit(F.col("longer_documents") + F.col("documents"))
    longer_tokens = total_above_limit(
        F.col("longer_tokens") + F.col("n_tokens") * F.col("documents")
    )
    return exploded.groupBy("context_limit").agg(
        longer_documents.alias("longer_documents"),
        (F.max("total_tokens") - longer_tokens + limit * longer_documents).alias(
            "truncated_tokens"
        ),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest `n_tokens` that fits each `share` of the documents without truncation."""
    exact_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    cumulative_documents = F.col("total_documents") - F.col("longer_documents")
    return (
        histogram.withColumn("share", F.explode(exact_probabilities))
        .filter(cumulative_documents >= F.col("share") * F.col("total_documents"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact histogram of document lengths and the tokens kept at each context limit."""
    return build_length_histogram(
        open_dataset(spark, data_dir, "documents"), Vocabulary()
    )
