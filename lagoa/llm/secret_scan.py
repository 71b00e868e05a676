"""Detect and redact secrets: known patterns and any other random-looking tokens.

Every long run of key characters is a candidate and is checked with the tests in `randomness`. A
candidate is discarded when the tests reject randomness, as they do for words, paths and numbers.
Each false rejection leaks a key, so the false discovery rate (FDR) is controlled across the corpus
with the Benjamini-Hochberg procedure. It is applied per length bucket, with a stricter rate for
longer tokens, where real structure is easier to detect.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.corpus import document_text
from lagoa.llm.randomness import randomness_p_value
from lagoa.llm.running import with_running_totals
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
MIN_CANDIDATE_LENGTH = 20
PLACEHOLDER = "[SECRET]"

_CANDIDATE_PATTERNS = [
    f"[A-Za-z0-9{extra}]{{{MIN_CANDIDATE_LENGTH},}}" for extra in ("", "+/", "_-")
]
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in SECRET_PATTERNS.values()), *_CANDIDATE_PATTERNS]
)
_FDR_DECAY_PER_DOUBLING = 0.25

# Maps each length bucket to the p-value at or below which candidates are discarded as non-random.
Cutoffs = Mapping[int, float]


class SecretSpan(NamedTuple):
    """A secret's location as code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def compute_rejection_cutoffs(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> Cutoffs:
    """Compute the p-value cutoff per length bucket, testing each distinct candidate in `text` once.

    Each bucket spans a doubling of length. `false_discovery_rate` applies to the first bucket and
    is divided by four for each subsequent one. Buckets with no rejections are omitted.
    """

    @F.arrow_udf("array<string>")
    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates = (
            {text[start:end] for start, end in _find_candidate_spans(text)}
            for text in _prefilter_texts(texts)
        )
        return pa.array(map(list, candidates), pa.list_(pa.string()))

    def compute_p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in (batch["token"].to_pylist() for batch in batches):
            buckets = pa.array(
                (_length_bucket(len(token)) for token in tokens), pa.int32()
            )
            p_values = pa.array(map(randomness_p_value, tokens), pa.float64())
            yield pa.record_batch({"length_class": buckets, "p": p_values})

    tokens = docs.select(
        F.explode(extract_candidates(document_text())).alias("token")
    ).distinct()
    scored = tokens.mapInArrow(compute_p_values, "length_class int, p double")
    scored = materialize(
        scored.withColumn("row_id", F.monotonically_increasing_id()), "candidates"
    )
    ranked = with_running_totals(
        scored, ["p", "row_id"], {"rank": F.lit(1)}, F.col("length_class")
    )
    bucket_fdr = false_discovery_rate * F.pow(
        F.lit(_FDR_DECAY_PER_DOUBLING), "length_class"
    )
    rejected = ranked.join(
        scored.groupBy("length_class").count(), "length_class"
    ).filter(F.col("p") <= bucket_fdr * F.col("rank") / F.col("count"))
    return dict(rejected.groupBy("length_class").agg(F.max("p")).collect())


def with_secrets(
    docs: DataFrame, cutoffs: Cutoffs, whole_matches: bool = False
) -> DataFrame:
    """Add or replace `secrets`: all (kind, start, end) spans in the full `text`, sorted by start.

    Matches of the same known kind never overlap. Different kinds may, and ties on start follow the
    order of `SECRET_PATTERNS`. A random token is included unless another span contains it. Null and
    empty texts have no secrets. All rows, including duplicates, and other columns are preserved.

    An assignment's span covers only its value, or starts at the key name if `whole_matches` is set.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans = (
            _find_secret_spans(text, cutoffs, whole_matches)
            for text in _prefilter_texts(texts)
        )
        return pa.array(spans, pa.list_(span_type))

    return docs.withColumn("secrets", scan(document_text()))


def redact(
    docs: DataFrame, cutoffs: Cutoffs, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, merging overlapping spans.

    Texts without secrets, including nulls, and all other columns are unchanged.
    """

    def redact_text(text: str) -> str | None:
        segments, cursor = [], 0
        for span in _find_secret_spans(text, cutoffs):
            if span.start >= cursor:
                segments.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        return placeholder.join([*segments, text[cursor:]]) if segments else None

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact_text, _prefilter_texts(texts)), pa.string())

    return docs.withColumn("text", F.coalesce(redact_batch(document_text()), "text"))


def _prefilter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text, or an empty string if a single linear-time scan finds no pattern match."""
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    for text, has_match in zip(texts, matches):
        yield (
            text.as_buffer().to_pybytes().decode(errors="replace") if has_match else ""
        )


def _find_candidate_spans(text: str) -> set[tuple[int, int]]:
    return {
        match.span()
        for pattern in _CANDIDATE_PATTERNS
        for match in re.finditer(pattern, text)
    }


def _length_bucket(length: int) -> int:
    return (length // MIN_CANDIDATE_LENGTH).bit_length() - 1


def _find_secret_spans(
    text: str, cutoffs: Cutoffs, whole_matches: bool = False
) -> list[SecretSpan]:
    pattern_spans = [
        SecretSpan(kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    random_spans = [
        SecretSpan(RANDOM_KIND, start, end)
        for start, end in _find_candidate_spans(text)
        if randomness_p_value(text[start:end])
        > cutoffs.get(_length_bucket(end - start), -1)
    ]
    uncovered_spans, max_end = [], 0
    for span in sorted(
        pattern_spans + random_spans, key=lambda span: (span.start, -span.end)
    ):
        if span.kind == RANDOM_KIND and span.end > max_end:
            uncovered_spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(pattern_spans + uncovered_spans, key=lambda span: span.start)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, digest of pattern matches, and all `spans`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = open_dataset(spark, data_dir, "documents")
    return with_secrets(
        docs, compute_rejection_cutoffs(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )
