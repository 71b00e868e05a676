"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Articles and auxiliary verbs are frequent in prose and rare in menus, tables and banners. Each
occurrence anchors a signature, made of the anchor and the chain of content words after it. A
document's fingerprint is its set of signatures, so it captures prose and ignores most boilerplate.

Implemented entirely with native Spark expressions, joins and aggregations.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.corpus import document_id
from lagoa.llm.linking import (
    TILE_KEYS,
    threshold_to_fraction,
    find_similarity_components,
    with_component_id,
)
from lagoa.operators.bloom import split_by_bloom_filter
from lagoa.operators.joins import join_null_safe
from lagoa.operators.spreading import get_shuffle_partitions
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANTECEDENTS = """
    a an the is are was were be has have had
    der die das den dem ein eine ist sind war hat
    le la les un une est sont ont
    el los las una es son fue
""".split()

# The most common prepositions, conjunctions and pronouns in those languages. Chains skip them.
STOPWORDS = """
    and as at by for from in it of on or that this to with
    als auf für im mit nicht sich und von zu
    au avec dans de des du en et par pas pour que qui sur
    al con del lo no para por se su y
""".split()

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: each chain has `chain_length` content words, spaced `distance` apart."""

    anchors: Sequence[str] = tuple(ANTECEDENTS)
    fillers: Sequence[str] = tuple(STOPWORDS)
    chain_length: int = 2
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the full text's sorted, distinct 64-bit signatures, ignoring case and punctuation.

        Chains may be truncated at the end of the text. If the anchors yield no signature, every
        word is used as an anchor. If there are no words, the text itself is hashed. The result is
        therefore never empty. Null is treated as the empty string.
        """
        text = F.coalesce(text, F.lit(""))

        def build_signatures(words: Column) -> Column:
            unanchored = F.transform(
                words, lambda word, i: self._chain(word, words, i + 1)
            )
            return _default_if_empty(
                self._anchored(words),
                _default_if_empty(unanchored, F.array(F.xxhash64(text))),
            )

        words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
        return F.sort_array(F.array_distinct(_let(words, build_signatures)))

    def _anchored(self, words: Column) -> Column:
        common_words = [*self.anchors, *self.fillers]
        positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(common_words), i))
        )

        def build_chains(content_words: Column) -> Column:
            # The n-th common word, at position p, is preceded by p - n content words.
            def signature_at(position: Column, n: Column) -> Column:
                anchor = F.get(words, position)
                start = position - n
                has_signature = anchor.isin(*self.anchors) & (
                    start + self.distance <= F.size(content_words)
                )
                return F.when(has_signature, self._chain(anchor, content_words, start))

            return F.array_compact(F.transform(positions, signature_at))

        return _let(
            F.filter(words, lambda word: ~word.isin(common_words)), build_chains
        )

    def _chain(self, anchor: Column, words: Column, start: Column) -> Column:
        offsets = range(
            self.distance - 1, self.distance * self.chain_length, self.distance
        )
        return F.xxhash64(anchor, *(F.get(words, start + offset) for offset in offsets))


def fingerprint(signatures: Column) -> Column:
    """Format a signature set as a string of space-separated, 16-digit hex values."""
    hex_values = F.transform(
        signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.array_join(hex_values, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    overlap = F.size(F.array_intersect(left, right))
    return overlap / (F.size(left) + F.size(right) - overlap)


def cluster_by_signatures(
    docs: DataFrame, threshold: float = 0.75, tile_keys: int = TILE_KEYS
) -> DataFrame:
    """Add or replace `component_id`, the minimum `doc_id` connected through matching `signatures`.

    Two sets match if their Jaccard similarity is at least `threshold`. Candidates are bucketed by
    size, since only sets of similar size can match, and prefix-filtered to those that share a rare
    signature (see `linking`). Neither step loses a match. Most signatures occur only once and most
    rows have no match; both are filtered out before the joins shuffle. `docs` is read four times,
    so it should be materialized.

    Rows without signatures or without an id match nothing, and the latter get a null component.
    Rows that share an id form one node. All rows are preserved; empty input gives empty output.
    """
    min_similarity = threshold_to_fraction(threshold)
    sets = materialize(_prune_sets(docs, min_similarity), "signatures")
    components = find_similarity_components(
        sets, partial(_find_matches, min_similarity), tile_keys
    )
    matched_ids = components.select(F.col("id").alias("_id"))
    keyed_docs = docs.drop("component_id").withColumn("_id", document_id())
    candidates, unmatched = split_by_bloom_filter(keyed_docs, matched_ids, ["_id"])
    unmatched = unmatched.withColumn("component_id", F.col("_id"))
    return (
        with_component_id(candidates, "doc_id", components)
        .unionByName(unmatched)
        .drop("_id")
    )


def _prune_sets(docs: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Keep sets with enough shared signatures to match, and key the rarest ones by size bucket."""
    postings = docs.filter(F.isnotnull("doc_id")).select(
        document_id().alias("id"),
        F.size("signatures").cast("long").alias("size"),
        F.xxhash64("signatures").alias("version"),
        "signatures",
    )
    postings = postings.withColumn("key", F.explode("signatures")).drop("signatures")
    shared_keys = (
        postings.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    shared_keys = materialize(shared_keys, "shared-signatures")
    postings, _ = split_by_bloom_filter(postings, shared_keys, ["key"])
    rarest_first = F.sort_array(F.collect_set(F.struct("holders", "key")))["key"]
    sets = join_null_safe(postings, shared_keys, ["key"]).groupBy(
        "id", "size", "version"
    )
    sets = sets.agg(rarest_first.alias("keys"))

    min_match_size = _ceil_multiply(F.col("size"), min_similarity)
    rarest_keys = F.slice("keys", 1, (F.size("keys") - min_match_size + 1).cast("int"))
    size_buckets = F.sequence(F.floor(F.log2(min_match_size)), F.floor(F.log2("size")))
    prefix = F.transform(
        size_buckets,
        lambda bucket: F.transform(rarest_keys, lambda key: F.xxhash64(bucket, key)),
    )
    return sets.filter(F.size("keys") >= min_match_size).select(
        "id", "size", "keys", F.flatten(prefix).alias("prefix")
    )


def _find_matches(
    min_similarity: Fraction, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find matching pairs within each tile, intersecting only sets whose sizes allow a match."""
    query, target = F.col("query"), F.col("target")
    left, right = (
        df.select("tile", F.struct("group", "id", "size", "keys").alias(name))
        .repartition(get_shuffle_partitions(df), "tile")
        .hint("merge")
        for df, name in ((queries, "query"), (targets, "target"))
    )
    min_overlap = _ceil_multiply(
        query["size"] + target["size"], min_similarity / (1 + min_similarity)
    )
    is_candidate = F.least(F.size(query["keys"]), F.size(target["keys"])) >= min_overlap
    overlap = F.size(F.array_intersect(query["keys"], target["keys"]))
    return (
        left.join(right, "tile")
        .filter(
            (target["group"] < query["group"]) & is_candidate & (overlap >= min_overlap)
        )
        .select(query["id"].alias("a"), target["id"].alias("b"))
    )


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    dividend = count * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", dividend, F.lit(ratio.denominator))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` uses it in higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _default_if_empty(values: Column, fallback: Column) -> Column:
    return _let(
        values, lambda array: F.when(F.size(array) > 0, array).otherwise(fallback)
    )


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its near-duplicate cluster at 75% similarity."""
    signatures = SpotSignatureConfig().signatures(F.col("text")).alias("signatures")
    docs = open_dataset(spark, data_dir, "documents").select(document_id(), signatures)
    return cluster_by_signatures(materialize(docs, "signed")).select(
        "doc_id", fingerprint(F.col("signatures")).alias("fingerprint"), "component_id"
    )
