"""Exact similarity self-join that finds all pairs of full texts within an edit distance of two.

An edit changes at most three trigrams, so each text in a matching pair has at most six that the
other lacks. Under a global trigram ordering, they must therefore share two of their first eight
(Wang, Li and Feng, 2012). A text's signatures are the 28 pairs of its eight rarest trigrams, and
only texts that share a signature are compared. A frequent suffix such as " telecom ltda"
contributes to signatures only when a name has few other trigrams.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoa.operators.joins import join_null_safe, join_tiled
from lagoa.sources.workspace import materialize

MAX_DISTANCE = 2

_QGRAM_SIZE = 3
_SIGNATURE_QGRAMS = _QGRAM_SIZE * MAX_DISTANCE + 2


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return similar pairs `text_a` < `text_b` of distinct `text` values, with their `distance`."""
    text_signatures = materialize(signatures(texts), "signatures")
    a, b = F.col("text_a"), F.col("text_b")
    left, right = (
        text_signatures.toDF("signature", f"text_{side}", f"length_{side}")
        for side in "ab"
    )
    distance = F.levenshtein(a, b, MAX_DISTANCE)
    is_candidate = (F.abs(F.col("length_a") - F.col("length_b")) <= MAX_DISTANCE) & (
        a < b
    )
    return (
        join_tiled(left, right, "signature", tile_by="text_a")
        .filter(is_candidate & (distance >= 0))
        .select(a, b)
        .distinct()
        .withColumn("distance", distance)
    )


def signatures(texts: DataFrame) -> DataFrame:
    """Return up to 28 rows of (signature, text, length) for each text."""
    texts = materialize(
        texts.select(F.monotonically_increasing_id().alias("id"), "text"), "texts"
    )
    padding = F.lit("\0" * (_QGRAM_SIZE - 1))
    padded = texts.select("id", F.concat(padding, "text", padding).alias("text"))
    starts = F.sequence(F.lit(1), F.length("text") - _QGRAM_SIZE + 1)
    distinct_grams = F.array_distinct(
        F.transform(starts, lambda start: F.substring("text", start, _QGRAM_SIZE))
    )
    grams = padded.select("id", F.explode(distinct_grams).alias("gram"))
    grams_with_counts = join_null_safe(grams, grams.groupBy("gram").count(), ["gram"])
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    # Append the same two sentinel grams to every list so very short texts also share a signature.
    prefix = F.slice(F.concat(rarest_first, F.lit(["1", "2"])), 1, _SIGNATURE_QGRAMS)
    pair_exprs = (
        f"if(size(grams) > {second}, xxhash64(grams[{first}], grams[{second}]), NULL)"
        for first, second in combinations(range(_SIGNATURE_QGRAMS), 2)
    )
    signature = F.explode(F.array_compact(F.expr(f"array({', '.join(pair_exprs)})")))
    return (
        grams_with_counts.groupBy("id")
        .agg(prefix.alias("grams"))
        .join(texts, "id")
        .select(signature.alias("signature"), "text", F.length("text").alias("length"))
    )
