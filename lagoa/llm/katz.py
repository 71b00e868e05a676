"""Distributed training and scoring of an n-gram language model with Katz backoff (Katz, 1987).

For each order the model has two sharded tables: n-gram counts, and context totals with backoff
weights. Nothing is pruned and no table is broadcast, so the model grows with the corpus. N-grams
are identified by 64-bit fingerprints.

A text's tokens are its words plus an end token; a start token provides the initial context. All
out-of-vocabulary words share one outcome, which gets the mass left over by unigram discounting.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.arrays import segment_offsets, flatten_lists
from lagoa.llm.corpus import held_out
from lagoa.llm.shards import (
    Columns,
    ShardedLookup,
    combine_fingerprints,
    repartition_and_group,
    map_rows,
    aggregate_by_key,
    packed,
    pack_by_shard,
    assign_shards,
    write_bucketed,
    unpack_columns,
    unpack_values,
    with_lookups,
)
from lagoa.llm.word_blocks import WordBlocks, word_indices
from lagoa.operators.profile import union_all
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize

# Large shuffles are split into this many passes to reduce peak disk usage.
COUNTING_PASSES = 2
SCORING_PASSES = 3

_START, _END = 1, 2
_NGRAM_SCHEMA = "shard long, context binary, suffix binary, count binary"
_CONTEXT_SUMS_SCHEMA = (
    "shard long, key binary, shorter binary, "
    "total binary, freed array<double>, covered array<double>"
)
_CONTEXT_SCHEMA = "shard long, key binary, total binary, backoff array<double>"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class _DictionaryEncoded(NamedTuple):
    """One key per token in a block, stored as an index into a possibly much smaller `keys` array."""

    keys: np.ndarray
    places: np.ndarray

    def by_token(self) -> np.ndarray:
        return self.keys[self.places]


@dataclass(frozen=True)
class NgramLevel:
    """Model tables and discounts for one n-gram order.

    An n-gram is identified by its two (n-1)-grams, `context` and `suffix`.
    `discounts[r]` scales a count of r; the last entry is 1 and applies to all higher counts.
    """

    ngrams: DataFrame
    contexts: DataFrame
    discounts: np.ndarray


@dataclass(frozen=True)
class KatzModel:
    levels: tuple[NgramLevel, ...]
    shards: int
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls, corpus: WordBlocks, order: int = 2, discount_cutoff: int = 5
    ) -> "KatzModel":
        """Train on all documents that are not held out, counting duplicate rows each time.

        Good-Turing discounting is applied to counts up to and including `discount_cutoff`.
        """
        if order < 1:
            raise ValueError(f"the order must be at least 1, not {order}")
        levels: list[NgramLevel] = []
        for level_order in range(1, order + 1):
            ngrams = _count_ngrams(corpus, level_order)
            discounts = good_turing_discounts(
                _collect_counts_of_counts(ngrams, discount_cutoff + 1), discount_cutoff
            )
            lower_level = levels[-1] if levels else None
            contexts = _compute_backoff_weights(
                ngrams, discounts, lower_level, corpus.shards
            )
            levels.append(NgramLevel(ngrams, contexts, discounts))
        counts = _count_frequencies_by_shard(levels[0].ngrams)
        train_tokens, vocab_size = counts.agg(
            F.sum(F.col("times") * F.col("n")), F.sum("n")
        ).first()
        return cls(tuple(levels), corpus.shards, train_tokens or 0, vocab_size or 0)

    def score(self, corpus: WordBlocks, passes: int = SCORING_PASSES) -> DataFrame:
        """Return one row per document with `score`, the log10 probability of its full text.

        `n_known` is how many of its `n_tokens` were seen in training. `base_score` is a unigram
        baseline with add-0.5 smoothing. The number of `passes` does not affect the result.

        A null, empty or blank text has only the end token. Duplicate rows and rows with a null id
        are scored normally. A model with no training data has only the out-of-vocabulary outcome
        and scores 0. Empty input produces empty output.
        """
        lookups = []
        for level in self.levels:
            lookups.append(ShardedLookup(level.ngrams, ["count"], _ngram_keys))
            lookups.append(ShardedLookup(level.contexts, ["total", "backoff"]))
        discounts = [level.discounts for level in self.levels]
        train_tokens = self.tokens
        vocab_size = self.vocabulary

        def iter_lookup_keys(block: pa.RecordBatch) -> Iterator[np.ndarray]:
            for ngrams, contexts in _iter_token_ngrams(block, len(discounts)):
                yield from (ngrams.keys, contexts.keys)

        def score_block(block: pa.Table, lookup_results: Iterator[Columns]) -> pa.Table:
            level_stats = []
            for (ngrams, contexts), level_discounts in zip(
                _iter_token_ngrams(block, len(discounts)), discounts
            ):
                counts = next(lookup_results)["count"][ngrams.places]
                context = {
                    name: values[contexts.places]
                    for name, values in next(lookup_results).items()
                }
                level_stats.append((counts, context, level_discounts))
            unigram_counts = level_stats[0][0]
            baseline_log_probs = np.log10(
                (unigram_counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
            )
            n_tokens = flatten_lists(block["lengths"]) + 1
            doc_offsets = segment_offsets(n_tokens)[:-1]
            return pa.table(
                {
                    "doc_id": pc.list_flatten(block["doc_ids"]),
                    "held_out": pc.list_flatten(block["held_out"]),
                    "n_tokens": n_tokens,
                    "n_known": np.add.reduceat(
                        unigram_counts > 0, doc_offsets, dtype=np.int64
                    ),
                    "train_tokens": np.full(
                        len(doc_offsets), train_tokens, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(baseline_log_probs, doc_offsets),
                    "score": np.add.reduceat(
                        np.log10(_compute_probabilities(level_stats)), doc_offsets
                    ),
                }
            )

        passes = min(passes, corpus.shards)
        pass_scores = []
        for pass_index in range(passes):
            blocks = corpus.rows.filter(
                F.pmod(F.xxhash64("part"), F.lit(passes)) == pass_index
            )
            scores = with_lookups(
                blocks,
                lookups,
                self.shards,
                iter_lookup_keys,
                score_block,
                _SCORE_SCHEMA,
            )
            pass_scores.append(materialize(scores, "scores"))
        return union_all(pass_scores)


def good_turing_discounts(
    counts_of_counts: Mapping[int, int], discount_cutoff: int
) -> np.ndarray:
    """Return Katz discount ratios indexed by count. Ratios outside (0, 1) fall back to 1."""
    n = np.array(
        [counts_of_counts.get(count, 0) for count in range(discount_cutoff + 2)], float
    )
    counts = np.arange(1, discount_cutoff + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (discount_cutoff + 1) * n[-1] / n[1]
        ratios = ((counts + 1) * n[2:] / (counts * n[1:-1]) - correction) / (
            1 - correction
        )
    return np.concatenate(([1], np.where((ratios > 0) & (ratios < 1), ratios, 1), [1]))


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


def _compute_probabilities(
    level_stats: list[tuple[np.ndarray, Columns, np.ndarray]],
) -> np.ndarray | float:
    """Compute each token's Katz probability from its n-gram count and context at each order."""
    if not level_stats:
        return 1.0
    counts, context, discounts = level_stats[-1]
    backoff_probs = np.where(
        context["total"] > 0, context["backoff"], 1
    ) * _compute_probabilities(level_stats[:-1])
    discounted_counts = _apply_discounts(counts, discounts)
    return np.divide(
        discounted_counts, context["total"], out=backoff_probs, where=counts > 0
    )


def _encode_tokens(block: pa.Table | pa.RecordBatch) -> _DictionaryEncoded:
    words = flatten_lists(block["vocabulary"])
    doc_ends = np.cumsum(flatten_lists(block["lengths"]))
    indices = np.insert(word_indices(block), doc_ends, len(words))
    return _DictionaryEncoded(np.append(words, _END), indices.astype(np.intp))


def _iter_token_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> Iterator[tuple[_DictionaryEncoded, _DictionaryEncoded]]:
    """Yield the n-gram ending at each token and its context, for each n up to `order`.

    Unigrams stay dictionary-encoded, so looking them up only sorts the block's vocabulary.
    """
    words, indices = _encode_tokens(block)
    ngrams = _DictionaryEncoded(
        combine_fingerprints(np.zeros_like(words), words), indices
    )
    yield ngrams, _DictionaryEncoded(np.zeros(1, np.int64), np.zeros_like(indices))
    for _ in range(1, order):
        contexts = _preceding_ngrams(block, ngrams)
        ngrams = _DictionaryEncoded(
            combine_fingerprints(contexts.by_token(), ngrams.by_token()),
            np.arange(len(indices)),
        )
        yield ngrams, contexts


def _preceding_ngrams(
    block: pa.Table | pa.RecordBatch, ngrams: _DictionaryEncoded
) -> _DictionaryEncoded:
    """Return the n-gram preceding each token, or the start token at the start of a document."""
    indices = np.roll(ngrams.places, 1)
    indices[segment_offsets(flatten_lists(block["lengths"]) + 1)[:-1]] = len(
        ngrams.keys
    )
    return _DictionaryEncoded(np.append(ngrams.keys, _START), indices)


def _ngram_keys(ngrams: Columns) -> np.ndarray:
    """Recompute n-gram keys, which is cheaper than storing or shuffling them."""
    return combine_fingerprints(ngrams["context"], ngrams["suffix"])


def _with_key(ngrams: Columns) -> Columns:
    return {"key": _ngram_keys(ngrams)} | ngrams


def _count_ngrams(corpus: WordBlocks, order: int) -> DataFrame:
    n_shards = corpus.shards
    passes = min(COUNTING_PASSES, order, n_shards)

    def aggregate_counts(ngrams: Columns) -> pa.Table:
        return pack_by_shard(
            aggregate_by_key(ngrams, ["count"]), n_shards, packed
        ).drop_columns("key")

    def count_shards(pass_index: int) -> DataFrame:
        def count_block(block: pa.RecordBatch) -> Iterator[pa.Table]:
            token_mask = np.repeat(
                ~flatten_lists(block["held_out"]), flatten_lists(block["lengths"]) + 1
            )
            if order == 1:
                words, indices = _encode_tokens(block)
                counts = np.bincount(indices[token_mask], minlength=len(words))
                words = words[counts > 0]
                counts = counts[counts > 0]
                ngrams = _with_key({"context": np.zeros_like(words), "suffix": words})
            else:
                *_, (suffixes, _) = _iter_token_ngrams(block, order - 1)
                context = _preceding_ngrams(block, suffixes).by_token()
                ngrams = _with_key({"context": context, "suffix": suffixes.by_token()})
                token_mask &= (
                    assign_shards(ngrams["key"], n_shards) % passes == pass_index
                )
                selected = np.flatnonzero(token_mask)
                ngrams = {name: values[selected] for name, values in ngrams.items()}
                counts = np.ones(len(selected), np.int64)
            yield aggregate_counts(ngrams | {"count": counts})

        counts = repartition_and_group(
            map_rows(corpus.rows, count_block, _NGRAM_SCHEMA), "shard"
        )
        return counts.applyInArrow(
            lambda rows: aggregate_counts(_with_key(unpack_columns(rows))),
            _NGRAM_SCHEMA,
        )

    return write_bucketed(map(count_shards, range(passes)), "ngrams")


def _count_frequencies_by_shard(ngrams: DataFrame) -> DataFrame:
    """Return the number of n-grams (`n`) with each occurrence count (`times`), per shard."""

    def count_frequencies(shard: pa.RecordBatch) -> Iterator[pa.Table]:
        frequencies, n_ngrams = np.unique(
            unpack_values(shard["count"]), return_counts=True
        )
        yield pa.table({"times": frequencies, "n": n_ngrams})

    return map_rows(ngrams.select("count"), count_frequencies, "times long, n long")


def _collect_counts_of_counts(ngrams: DataFrame, max_count: int) -> dict[int, int]:
    counts = _count_frequencies_by_shard(ngrams).filter(F.col("times") <= max_count)
    return dict(counts.groupBy("times").sum("n").collect())


def _compute_backoff_weights(
    ngrams: DataFrame,
    discounts: np.ndarray,
    lower_level: NgramLevel | None,
    n_shards: int,
) -> DataFrame:
    """Compute each context's total count and the backoff weight that normalizes its probabilities.

    The weight is the mass `freed` by discounting, divided by the mass that the lower-order context
    assigns to words unseen in this context. If discounting frees no mass, the context's total is
    incremented by one so that no text has zero probability.
    """
    lower_discounts = lower_level.discounts if lower_level else discounts

    def aggregate_sums(sums: Columns) -> pa.Table:
        return pack_by_shard(
            aggregate_by_key(sums, ["total", "freed", "covered"]), n_shards, packed
        )

    def sum_by_context(
        shard: Columns, get_suffix_column: Callable[[str], np.ndarray]
    ) -> pa.Table:
        return aggregate_sums(
            {
                "key": shard["context"],
                "shorter": get_suffix_column("context"),
                "total": shard["count"],
                "freed": shard["count"] - _apply_discounts(shard["count"], discounts),
                "covered": _apply_discounts(
                    get_suffix_column("count"), lower_discounts
                ),
            }
        )

    def compute_shard_weights(
        shard: Columns, get_lower_column: Callable[[str], np.ndarray]
    ) -> pa.Table:
        pseudocount = shard["freed"] == 0
        total = shard["total"] + pseudocount
        unseen_mass = 1 - shard["covered"] / np.maximum(get_lower_column("total"), 1)
        backoff = (shard["freed"] + pseudocount) / total / unseen_mass
        return pack_by_shard(
            {"key": shard["key"], "total": total, "backoff": backoff}, n_shards, packed
        )

    suffix_lookup = (
        ShardedLookup(lower_level.ngrams, ["count", "context"], _ngram_keys)
        if lower_level
        else None
    )
    partial_sums = _join_lower_order(
        ngrams, "suffix", suffix_lookup, n_shards, sum_by_context, _CONTEXT_SUMS_SCHEMA
    )
    sums = repartition_and_group(partial_sums, "shard").applyInArrow(
        lambda rows: aggregate_sums(unpack_columns(rows)), _CONTEXT_SUMS_SCHEMA
    )
    total_lookup = (
        ShardedLookup(lower_level.contexts, ["total"]) if lower_level else None
    )
    sums = write_bucketed([sums], "context-sums")
    contexts = _join_lower_order(
        sums, "shorter", total_lookup, n_shards, compute_shard_weights, _CONTEXT_SCHEMA
    )
    return write_bucketed([contexts], "contexts")


def _join_lower_order(
    table: DataFrame,
    join_key: str,
    lookup: ShardedLookup | None,
    n_shards: int,
    transform: Callable[[Columns, Callable[[str], np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each shard and its joined lower-order columns (zeros for unigrams)."""

    def apply_without_lookup(shard: pa.RecordBatch) -> Iterator[pa.Table]:
        yield transform(
            unpack_columns(shard),
            lambda _: np.zeros_like(unpack_values(shard[join_key])),
        )

    def apply_with_lookup(
        shard: pa.Table, lookup_results: Iterator[Columns]
    ) -> pa.Table:
        return transform(unpack_columns(shard), next(lookup_results).get)

    if lookup is None:
        return map_rows(table, apply_without_lookup, schema)
    parts = table.withColumnRenamed("shard", "part")
    return with_lookups(
        parts,
        [lookup],
        n_shards,
        lambda shard: [unpack_values(shard[join_key])],
        apply_with_lookup,
        schema,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on 80% of the corpus."""
    corpus = WordBlocks.of(open_dataset(spark, data_dir, "documents"), held_out(5))
    return KatzModel.fit(corpus).score(corpus)
