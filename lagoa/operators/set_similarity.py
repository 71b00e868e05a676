"""Exact set similarity self-join: find all pairs of sets with Jaccard similarity >= 0.5.

Joining on single items would pair up all sets that contain the same frequent item. Sets are joined
on item pairs instead, chosen so that the number of signatures is about the size of the set:

* Items are hashed into c buckets. Sets that share c + 1 items must share two in the same bucket.
  Larger sets require a larger overlap, so c grows with set size and each bucket stays small.
* The c + 1 rarest shared items lie within a prefix of each set ordered by frequency, so the most
  frequent items need no signature (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).

Both sets must use the same c, which depends on the size class, floor(log2(size)), of the larger
one. Similar sets differ in size by at most a factor of two, so each set generates signatures for
its own class and the next.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagoa.functions.keys import fingerprint
from lagoa.operators.joins import join_null_safe, join_tiled
from lagoa.operators.spreading import repartition_by_hash
from lagoa.sources.workspace import materialize

# Similar sets of this size or larger share at least two items.
MIN_SET_SIZE = 3


def find_similar_sets(members: DataFrame) -> DataFrame:
    """Return similar pairs `owner_a` < `owner_b` with their `shared` item count and `similarity`.

    `members` must contain distinct (`owner`, `item`) rows. Sets smaller than `MIN_SET_SIZE` are
    ignored. Identical sets are deduplicated to one representative (`leader`) for comparison, and
    its matches are then expanded to the whole group.
    """
    owners = materialize(_with_representatives(members), "owners")
    is_representative = F.col("owner") == F.col("leader")
    representative_pairs = _find_similar_representatives(
        join_null_safe(
            members, owners.filter(is_representative).drop("leader"), ["owner"]
        )
    )
    identical_pairs = owners.filter(~is_representative).selectExpr(
        "leader", "leader AS other_leader", "size AS shared", "1D AS similarity"
    )
    partially_expanded = (
        join_null_safe(
            owners,
            representative_pairs.unionByName(identical_pairs.distinct()),
            ["leader"],
        )
        .withColumn("equal_sets", F.col("leader") == F.col("other_leader"))
        .drop("leader", "size")
        .withColumnsRenamed({"owner": "other", "other_leader": "leader"})
    )
    return (
        join_tiled(owners, partially_expanded, "leader", tile_by="owner")
        .filter(~F.col("equal_sets") | (F.col("owner") < F.col("other")))
        .select(
            F.least("owner", "other").alias("owner_a"),
            F.greatest("owner", "other").alias("owner_b"),
            "shared",
            "similarity",
        )
    )


def _with_representatives(members: DataFrame) -> DataFrame:
    """Return each `owner` with its set `size` and `leader`, the lowest owner with the same set."""
    set_fingerprint = F.array(*map(F.bit_xor, fingerprint("item"))).alias("contents")
    sets = members.groupBy("owner").agg(F.count("*").alias("size"), set_fingerprint)
    sets = sets.filter(F.col("size") >= MIN_SET_SIZE)
    representatives = sets.groupBy("contents").agg(F.min("owner").alias("leader"))
    return join_null_safe(sets, representatives, ["contents"]).drop("contents")


def _find_similar_representatives(members: DataFrame) -> DataFrame:
    members = materialize(_with_item_frequency(members), "members")
    signatures = materialize(_build_signatures(members), "signatures")
    larger = signatures.filter("own_class").select("signature", "owner", "size")
    smaller = signatures.select(
        "signature", F.col("owner").alias("other"), F.col("size").alias("other_size")
    )
    size = F.col("size")
    other_size = F.col("other_size")
    is_ordered = (other_size < size) | (
        (other_size == size) & (F.col("other") < F.col("owner"))
    )
    candidates = (
        join_tiled(larger, smaller, "signature", tile_by="owner")
        .filter(is_ordered & (other_size * 2 >= size))
        .drop("signature")
        .distinct()
    )
    overlap = F.col("count")
    return (
        repartition_by_hash(candidates, "owner", "other")
        .join(members.select(F.col("owner").alias("other"), "item"), "other")
        .join(members.select("owner", "item"), ["owner", "item"], "left_semi")
        .groupBy("owner", "other", "size", "other_size")
        .count()
        .filter(overlap * 3 >= size + other_size)
        .select(
            F.col("owner").alias("leader"),
            F.col("other").alias("other_leader"),
            overlap.alias("shared"),
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
    )


def _with_item_frequency(members: DataFrame) -> DataFrame:
    """Add each item's frequency as a log-scaled `level` with at most 256 distinct values."""
    levels = members.groupBy("item").agg(
        F.floor(F.log2(F.count("*")) * 4).alias("level")
    )
    return join_null_safe(members, levels, ["item"])


def _build_signatures(members: DataFrame) -> DataFrame:
    level_window = Window.partitionBy("owner").orderBy("level")
    rarer_item_counts = (
        members.groupBy("owner", "level")
        .count()
        .select(
            "owner",
            "level",
            (F.sum("count").over(level_window) - F.col("count")).alias("rarer"),
        )
    )
    size = F.col("size")
    own_class = F.col("own_class")
    class_min_size = F.pow(2.0, F.length(F.bin(size)) - own_class.cast("int")).cast(
        "bigint"
    )
    num_buckets = F.ceil(class_min_size / 4)
    size_lower_bound = F.greatest(F.ceil(size / 2), F.lit(MIN_SET_SIZE))
    min_candidate_size = F.when(own_class, size_lower_bound).otherwise(class_min_size)
    min_overlap = F.ceil((size + min_candidate_size) / 3)
    item_hash = F.xxhash64("item")
    remaining_items = F.slice("items", F.col("index") + 2, F.array_size("items"))
    return (
        join_null_safe(members, rarer_item_counts, ["owner", "level"])
        .withColumn("own_class", F.explode(F.lit([True, False])))
        .filter(F.col("rarer") <= size - min_overlap + num_buckets)
        .groupBy("owner", "size", "own_class", F.pmod(item_hash, num_buckets))
        .agg(F.sort_array(F.collect_list(item_hash)).alias("items"))
        .select("*", F.posexplode("items").alias("index", "first"))
        .withColumn("second", F.explode(remaining_items))
        .select(
            "owner",
            "size",
            "own_class",
            F.xxhash64(class_min_size, "first", "second").alias("signature"),
        )
    )
