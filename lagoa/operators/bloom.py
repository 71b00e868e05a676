"""Bloom filtering to identify most of a join's non-matching rows without shuffling them."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB, enough for 16 million keys.
MAX_BLOOM_BLOCKS = 1 << 19
_KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]


def split_by_bloom_filter(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    max_blocks: int = MAX_BLOOM_BLOCKS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may occur in `other` and rows whose keys definitely do not.

    Matching is null-safe. The keys of `other` are aggregated into a split-block Bloom filter, where
    each key sets one bit in every word of one block. Only the filter is broadcast. The false
    positive rate is about 0.1%, rising once the filter reaches `max_blocks`, and there are no false
    negatives. Both inputs are read twice and must be deterministic.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    (num_keys,) = other.agg(F.approx_count_distinct(key_hash)).first()
    num_blocks = min(num_keys // _KEYS_PER_BLOCK + 1, max_blocks)
    masks = {
        word: _bit_mask(F.col("_hash"), index)
        for index, word in enumerate(_WORD_COLUMNS)
    }

    def assign_block(side: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("_hash"), F.lit(num_blocks))
        return side.withColumn("_hash", key_hash).withColumn("_block", block)

    words = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_filter = assign_block(other).groupBy("_block").agg(*words)
    joined = assign_block(df).join(F.broadcast(bloom_filter), "_block", "left")
    is_candidate = reduce(
        and_, (F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    temp_cols = ["_hash", "_block", *_WORD_COLUMNS]
    return joined.filter(is_candidate).drop(*temp_cols), joined.filter(
        ~is_candidate
    ).drop(*temp_cols)


def _bit_mask(key_hash: Column, index: int) -> Column:
    """Return a single-bit mask, positioned by the `index`-th group of six bits in the hash."""
    bit_position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
