"""Shared expressions for corpus operators: document columns, word counts and the holdout split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def held_out(n_folds: int) -> Column:
    """Check whether a document is in the one fold of `n_folds` that is held out from training."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(1)
