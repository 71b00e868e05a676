"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that processes the full output of the previous
stage. All but the last preserve the document schema. `sf_dir` contains `documents.parquet` and
`labels.parquet`.

Every stage processes long texts without truncation, accepts nulls in any column, and returns empty
output for empty input. Extra columns, regardless of name, pass through unchanged until the last
stage, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm import jaccard_join, mixing, packing, quality, secret_scan
from lagoa.llm.tokenizer import Vocabulary
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if none are labelled.

    Scores depend only on the text, so duplicate rows get the same result and rows with a null id
    are scored too. Null text is scored as an empty string, and a score of exactly 0.5 passes.
    """
    classifier = quality.fit_classifier(docs, quality.training_labels(spark, sf_dir))
    return quality.drop_rejected(docs, classifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 75% Jaccard similarity of five-word shingles.

    Rows with null text, no words or a null id never match and are kept. Among rows that share an
    id, the one whose text sorts first is kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, merging overlapping matches.

    All rows are kept, including duplicates, and null or empty texts are unchanged. `n_chars` is
    recomputed for modified texts.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    redacted = secret_scan.redact(rows, secret_scan.compute_rejection_cutoffs(docs))
    text_changed = F.col("text") != F.col("row.text")
    n_chars = F.when(text_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match source weights of 5, 2, 1, 5, ...

    The total word count is roughly preserved. The null source is ordered last. Null and empty texts
    count as zero words, duplicate rows are ranked individually, and a row hash breaks ties.
    """
    return mixing.mix_sources(docs, mixing.cycled_weights()).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token `ids` and position in a 2,048-token sequence.

    Every copy of a duplicate document is packed, and null or empty text yields only the end token.
    Chunks of equal length are ordered by a hash of their token ids. Rows with a null id are packed
    too.
    """
    chunks = packing.tokenize_and_chunk(docs, Vocabulary())
    return packing.pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage."""
    docs = open_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
