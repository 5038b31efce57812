"""A Bloom filter stored as a bounded-size table, for prefiltering wide rows in the scan stage.

This is a split-block filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): each key hashes to one block of eight words and sets one bit in each word. Blocks are built with an
aggregation and probed with a broadcast join, so both steps stay in the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

_WORDS_PER_BLOCK = 8
# 16 bits per key gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# Caps the filter at 64 MB. Beyond 33 million keys the false positive rate rises, reaching 1% at 50 million.
MAX_BLOCKS = 1 << 20


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, expected_keys: int, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return the rows of `df` that match a row of `keys`, plus a few false positives, without shuffling `df`.

    The columns of `keys` form the join key and must have the same types on both sides. `expected_keys` sizes
    the filter; exceeding it raises the false positive rate but never causes false negatives.
    """
    num_blocks = min(expected_keys // _KEYS_PER_BLOCK + 1, max_blocks)
    key_hash = xxhash64(*keys.columns)
    hash_cols = {"_block": pmod(key_hash, lit(num_blocks)), "_bits": xxhash64(key_hash)}

    word_aggs = (
        bit_or(_bit_mask(word_index)).alias(f"_word_{word_index}")
        for word_index in range(_WORDS_PER_BLOCK)
    )
    bloom_table = (
        keys.withColumns(hash_cols)
        .groupBy(col("_block").alias("_filled"))
        .agg(*word_aggs)
    )
    all_bits_set = reduce(
        and_,
        (
            col(f"_word_{word_index}").bitwiseAND(_bit_mask(word_index)) != 0
            for word_index in range(_WORDS_PER_BLOCK)
        ),
    )
    candidates = df.withColumns(hash_cols).join(
        broadcast(bloom_table), (col("_block") == col("_filled")) & all_bits_set, "semi"
    )
    return candidates.drop(*hash_cols)


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))")
