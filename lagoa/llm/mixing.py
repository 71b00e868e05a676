"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count, including that document, divided by the source's target. Sorting
by finish time interleaves the sources proportionally throughout, and the mixture is the prefix that
fits the budget. Only ids and sizes are sorted, and all logic uses native Spark expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.corpus import document_id, document_text, word_count
from lagoa.llm.running import with_running_totals
from lagoa.operators.joins import join_null_safe
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize

DEFAULT_WEIGHTS = (5, 2, 1)

# Adds a `weight` column to a DataFrame of (source, source_size).
WeightingFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0
) -> WeightingFn:
    """Assign weights by source name. Unlisted and null sources get `default_weight`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(item) for pair in weights.items() for item in pair)
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
        )

    return add_weights


def cycled_weights(weights: Sequence[float] = DEFAULT_WEIGHTS) -> WeightingFn:
    """Assign `weights` round-robin to sources sorted in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [F.isnull("source"), "source"], {"rank": F.lit(1)}
        )
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", F.lit(list(weights))[weight_index]).drop(
            "rank"
        )

    return add_weights


@dataclass(frozen=True)
class SourceMixture:
    """A mixing plan: per-row `sizes`, per-source `targets` and the `schedule` of sampled rows.

    The schedule has one row per sampled occurrence, with its `epoch` and its `position`, the number
    of words that precede it in the mixture.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and sampled words (`taken`)."""
        sampled_words = self.schedule.groupBy("row_id").agg(
            F.sum("size").alias("taken")
        )
        joined = join_null_safe(
            self.sizes.join(sampled_words, "row_id", "left"), self.targets, ["source"]
        )
        taken = F.zeroifnull("taken").alias("taken")
        return joined.select("doc_id", "size", "source_size", "target", taken, "source")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs`, the mixture's input, unchanged, once per sampled occurrence.

        Rows with the same id, source and text are treated as interchangeable.
        """
        sample_counts = self.schedule.groupBy("identity").agg(
            F.count("*").alias("uses")
        )
        copy_index = F.explode(F.sequence(F.lit(1), "uses"))
        return (
            _deduplicate_documents(docs)
            .join(sample_counts, "identity")
            .select("row", copy_index)
            .select("row.*")
        )

    def with_positions(self, docs: DataFrame) -> DataFrame:
        """Like `apply`, but add or replace the `epoch` and `position` of each occurrence.

        Any prefix by position is a smaller mixture with the same proportions, so a training run
        that reads rows in this order can stop at any point.
        """
        occurrences = self.schedule.select("identity", "epoch", "position")
        unique_docs = _deduplicate_documents(docs.drop("epoch", "position"))
        return join_null_safe(occurrences, unique_docs, ["identity"]).select(
            "row.*", "epoch", "position"
        )


def mix_sources(
    docs: DataFrame,
    weighting_fn: WeightingFn,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMixture:
    """Mix whole documents up to a budget of `share` times the total word count.

    The budget is allocated by weight, with each source capped at `max_epochs` times its size. Any
    excess is redistributed among the other sources. A source falls short of its target by less
    than one of its documents. The order depends only on the rows and `seed`.

    A null source forms its own group. Null, empty or blank texts have size 0 and are scheduled
    normally, unless their source has no target. Finish time ties are broken by row hash. Duplicate
    rows and rows with a null id are queued normally. Other columns are ignored, and empty input
    produces empty output.
    """
    sizes = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        _document_key(),
        document_id(),
        F.col("source").cast("string").alias("source"),
        word_count(document_text()).alias("size"),
    )
    sizes = materialize(sizes, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(weighting_fn(sources), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = materialize(
        _allocate_capped_targets(sources, budget, max_epochs), "targets"
    )

    queued = sizes.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    queued = queued.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "identity"))
    queued = with_running_totals(
        queued,
        ["epoch", "lot", "row_id"],
        {"served": F.col("size")},
        within=F.col("source"),
    )
    finish_times = join_null_safe(
        queued, targets.filter(F.col("target") > 0), ["source"]
    )
    finish_times = finish_times.withColumn(
        "finish_time", F.col("served") / F.col("target")
    )
    interleaved = with_running_totals(
        finish_times, ["finish_time", "lot", "row_id"], {"sent": F.col("size")}
    )
    schedule = interleaved.filter(F.col("sent") <= budget).select(
        *sizes.columns,
        "epoch",
        "finish_time",
        (F.col("sent") - F.col("size")).alias("position")
    )
    return SourceMixture(sizes, targets, schedule)


def _document_key() -> Column:
    content_hash = F.xxhash64(F.isnull("source"), "source", F.isnull("text"), "text")
    return F.struct(document_id(), content_hash.alias("content")).alias("identity")


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return docs.select(_document_key(), F.struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )


def _allocate_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets min(cap, weight * water level) words.

    Sources saturate in order of cap / weight. Each source gives a candidate level by assuming that
    only the sources before it are capped. No candidate exceeds the true level and one equals it,
    so the maximum is used.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    active_sources = sources.filter(weight > 0)
    total_cap = active_sources.agg(F.sum(cap)).first()[0] or 0
    uncapped_totals = with_running_totals(
        active_sources,
        [-cap / weight, "source"],
        {"open_caps": cap, "open_weight": weight},
    )
    water_level = F.max(
        (budget - total_cap + F.col("open_caps")) / F.col("open_weight")
    )
    target = F.least(cap, weight * (uncapped_totals.agg(water_level).first()[0] or 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document with source weights 5, 2, 1, 5, ..."""
    return mix_sources(
        open_dataset(spark, data_dir, "documents"), cycled_weights()
    ).report()
