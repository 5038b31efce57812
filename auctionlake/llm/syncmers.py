"""Document fingerprinting with closed syncmers, implemented entirely in Spark SQL expressions.

A k-mer is a closed syncmer if its s-mer with the smallest hash is its first or its last (Edgar,
"Syncmers are more sensitive than minimizers for selecting conserved k-mers in biological sequences",
2021). Selection depends only on the k-mer and not on its context, so a passage has the same anchors
wherever it appears, and any k - s consecutive k-mers include an anchor. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_union,
    col,
    concat,
    concat_ws,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from auctionlake.llm.columns import text_or_empty
from auctionlake.llm.words import UNSPACED_SCRIPTS

# In scripts written without spaces, each character counts as a word.
_WORD = rf"[^\s{UNSPACED_SCRIPTS}]+|[{UNSPACED_SCRIPTS}]"
_HASH_BITS = 48


def fingerprint_documents(docs: DataFrame, k: int = 5, s: int = 2) -> DataFrame:
    """Add an `anchors` column from `closed_syncmers` and a `fingerprint` column of their hex-encoded hashes.

    Equal texts, including duplicate rows, have equal fingerprints. A null or blank text has an empty fingerprint.
    """
    anchored_df = docs.withColumn("anchors", closed_syncmers(text_or_empty(), k, s))
    return anchored_df.withColumn("fingerprint", anchors_to_hex(col("anchors")))


def closed_syncmers(text: Column, k: int = 5, s: int = 2) -> Column:
    """Return a text's closed syncmers of `k` words, in order, as structs of a word `position` and a 48-bit `hash`.

    An s-mer tied for the minimum counts as the minimum. The text is left-padded with `k - 1` empty words at
    negative positions, so that every word ends a k-mer. An s-mer made entirely of padding gets the smallest
    possible hash, so even a one-word text has an anchor. A null or blank text has none.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must be positive and less than k.")

    def make_anchor(start: Column, *hashes: Column) -> Column:
        kmer_hash = shiftrightunsigned(xxhash64(*hashes), 64 - _HASH_BITS)
        return struct((start - (k - 1)).alias("position"), kmer_hash.alias("hash"))

    def select_anchors(smer_hashes: Column) -> Column:
        def is_closed(start: Column) -> Column:
            first, *middle, last = (
                smer_hashes[start + offset] for offset in range(k - s + 1)
            )
            return (
                least(first, last) <= least(lit(2**63 - 1), *middle)
                if middle
                else lit(True)
            )

        # The s-mers at these offsets cover the whole k-mer, so their hashes identify it.
        offsets = sorted({*range(0, k - s, s), k - s})
        starts = F.filter(
            sequence(lit(0), F.size(smer_hashes) - (k - s + 1)), is_closed
        )
        return transform(
            starts,
            lambda start: make_anchor(
                start, *(smer_hashes[start + offset] for offset in offsets)
            ),
        )

    def words_to_anchors(words: Column) -> Column:
        starts = sequence(lit(0), F.size(words) - s)
        smer_hashes = transform(
            starts,
            lambda start: xxhash64(*(words[start + offset] for offset in range(s))),
        )
        padded_hashes = concat(array_repeat(lit(-(2**63)), k - s), smer_hashes)
        return when(F.size(words) >= s, _let(padded_hashes, select_anchors)).otherwise(
            array()
        )

    return _let(
        concat(array_repeat(lit(""), s - 1), regexp_extract_all(text, lit(_WORD), 0)),
        words_to_anchors,
    )


def anchors_to_hex(anchors: Column) -> Column:
    """Format the anchor hashes, in order, as a space-separated lowercase hex string."""
    return lower(concat_ws(" ", transform(anchors["hash"], lambda value: F.hex(value))))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of anchor hashes, from 0 to 1, or 1 if both are empty."""
    union_size = F.size(array_union(left, right))
    total_size = F.size(array_distinct(left)) + F.size(array_distinct(right))
    return _let(
        union_size,
        lambda size: when(size > 0, (total_size - size) / size).otherwise(1.0),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Match two anchor arrays by hash, returning structs of `position` and `other_position` in the order of `left`.

    A shared passage appears as a run of pairs with a constant offset. A hash that occurs multiple times
    is matched once, using its last position in `left` and its first in `right`.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors, lambda anchor: array(anchor["hash"], lit(side), anchor["position"])
        )

    def match_adjacent(anchor: Column, next_anchor: Column) -> Column:
        is_match = (anchor[0] == next_anchor[0]) & (anchor[1] < next_anchor[1])
        return when(
            is_match,
            struct(anchor[2].alias("position"), next_anchor[2].alias("other_position")),
        )

    def find_matches(merged: Column) -> Column:
        return sort_array(
            array_compact(
                zip_with(merged, F.slice(merged, 2, F.size(merged)), match_adjacent)
            )
        )

    return _let(
        sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        find_matches,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]
