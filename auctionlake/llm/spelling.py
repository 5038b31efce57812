"""Group spelling variants under a canonical form, using a similarity join on pivotal bigrams.

The filter follows Deng, Li and Feng, "A Pivotal Prefix Based Filtering Algorithm for String Similarity
Search" (2014). A word's prefix is its three rarest bigrams, and its pivots are two non-overlapping prefix
bigrams. A single edit leaves at least one pivot intact. So for two words at edit distance 1, the one whose
prefix ends with the rarer bigram has a pivot in the other's prefix, at most one position away. Only these
candidate pairs are verified.

Bigrams have low cardinality, so most buckets are oversized. Matching words are identical outside the range
containing the edit, so an oversized bucket is recursively split on that range until it is small. No pair is lost.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from auctionlake.llm.arrays import (
    flatten_bytes,
    lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    make_struct_array,
    iter_text_slices,
)
from auctionlake.llm.columns import make_text_udf, text_or_empty
from auctionlake.llm.words import to_code_points
from auctionlake.operators.execution import broadcast_counted
from auctionlake.operators.graph import find_roots
from auctionlake.session import materialize_as_table

_LETTERS = r"[A-Za-z\u00C0-\u00FF]"
# A bigram is encoded as the low bytes of its two code points. Collisions can only add candidates.
_NUM_BIGRAMS = 1 << 16
_PREFIX_GRAMS, _PIVOTS = 3, 2
_PREFIX_SCHEMA = (
    "array<struct<gram: int, first: int, last: int, first_pivot: int, last_pivot: int>>"
)


def extract_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """Return one (`doc_id`, `word`) row per run of at least `min_length` Latin-1 letters, with A-Z lowercased.

    Null or empty text yields no rows, duplicate rows yield duplicate words, and other columns are dropped.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"{_LETTERS}{{{min_length},}}+"), 0
    )
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"),
        translate(word, string.ascii_uppercase, string.ascii_lowercase),
    )
    # Plain explode would add a size filter that makes Spark evaluate the regex twice per text.
    words_df = docs.select("doc_id", explode_outer(matches).alias("word")).filter(
        word.isNotNull()
    )
    return words_df.withColumn("word", lowercased.otherwise(word))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each `word` with at least `min_length` code points and `min_count` occurrences, and its count `n`."""
    word_counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return word_counts.filter(col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, dominance: float = 10, *, bucket_limit: int = 48
) -> DataFrame:
    """Add `n_near`, `form`, `form_n` and `root` to distinct (`word`, `n`) rows, as returned by `count_words`.

    `n_near` is the number of neighbors at edit distance 1. `form` is the most frequent neighbor, with ties broken
    by code point order, if it is at least `dominance` times as frequent as the word; otherwise `form` and its count
    `form_n` are null. `root` is found by following `form` transitively, and may be the word itself. Other columns
    are dropped, and an empty vocabulary yields no rows. See `find_near_pairs` for short and null words.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could each be the other's form."
        )
    vocabulary = materialize_as_table(
        vocabulary.select("word", col("n").cast("bigint"))
    )

    def make_edge(word_col: str, neighbor_col: str, neighbor_count_col: str) -> Column:
        neighbor = struct(
            (-col(neighbor_count_col)).alias("rarity"), col(neighbor_col).alias("word")
        )
        return struct(col(word_col).alias("word"), neighbor.alias("rival"))

    symmetric_edges = array(
        make_edge("word", "other", "other_n"), make_edge("other", "word", "n")
    )
    neighbors_df = find_near_pairs(vocabulary, bucket_limit).select(
        inline(symmetric_edges)
    )
    by_word = vocabulary.unionByName(neighbors_df, allowMissingColumns=True).groupBy(
        "word"
    )
    stats_df = by_word.agg(
        F.max("n").alias("n"),
        F.count("rival").alias("n_near"),
        F.min("rival").alias("best"),
    )
    best_count = -col("best.rarity")
    is_dominant = best_count >= col("n") * dominance
    form_columns = {
        "form": when(is_dominant, col("best.word")),
        "form_n": when(is_dominant, best_count),
    }
    forms_df = materialize_as_table(stats_df.withColumns(form_columns).drop("best"))

    roots_df = find_roots(
        forms_df.select("word", "form").dropna().toDF("node", "parent")
    )
    joined_df = forms_df.join(
        roots_df.select(col("node").alias("word"), "root"), "word", "left"
    )
    return joined_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_near_pairs(vocabulary: DataFrame, bucket_limit: int = 48) -> DataFrame:
    """Return all word pairs at Levenshtein distance 1, in code points, as `word`, `n`, `other` and `other_n`.

    `word` precedes `other` in code point order. Null words are excluded, as are words under four code points,
    which are too short for two pivots. The vocabulary is read twice. `bucket_limit` affects only performance.
    """
    words = vocabulary.filter(F.length("word") >= 2 * _PIVOTS).select("word", "n")
    frequencies = _count_bigrams(words)
    prefix_udf = make_text_udf(
        _PREFIX_SCHEMA,
        lambda: lambda batch: compute_pivotal_prefixes(batch, frequencies),
    )
    prefixes_df = materialize_as_table(
        words.withColumn("prefix", prefix_udf(col("word")))
    )

    # Pairs join on the shorter word's length, so index each word under both its length and its length minus one.
    length = F.length("word")
    entries = prefixes_df.select(
        "word", "n", array_max("prefix.gram").alias("prefix_end"), inline("prefix")
    )
    entries = entries.withColumn("shorter", explode(array(length, length - 1)))
    entries = _assign_buckets(entries, bucket_limit).withColumn(
        "excess", length - col("shorter")
    )

    pivot_df = entries.filter(col("last_pivot") >= 0).alias("pivot")
    other_df = entries.alias("other")
    is_candidate = expr(
        """pivot.bucket = other.bucket AND pivot.excess + other.excess < 2
        AND (pivot.prefix_end < other.prefix_end OR pivot.prefix_end = other.prefix_end AND pivot.word < other.word)
        AND pivot.first_pivot - pivot.excess <= other.last AND other.first <= pivot.last_pivot + other.excess"""
    )
    verified_df = pivot_df.join(
        other_df.hint("merge"),
        is_candidate & (levenshtein("pivot.word", "other.word", 1) == 1),
    )
    word_structs = [struct(f"{side}.word", f"{side}.n") for side in ("pivot", "other")]
    pairs = verified_df.select(
        least(*word_structs).alias("first"), greatest(*word_structs).alias("second")
    )
    return (
        pairs.select("first.*", "second.*")
        .toDF("word", "n", "other", "other_n")
        .distinct()
    )


def compute_pivotal_prefixes(words: pa.Array, frequencies: np.ndarray) -> pa.Array:
    """Return the distinct prefix bigrams of each word, identified and sorted by frequency rank, rarest first.

    Each has its `first` and `last` position in the word, and its first and last position as a pivot, or -1. The
    prefix includes every occurrence of the third rarest bigram, so that ties cannot cause a missed match.
    """
    grams, counts = _extract_bigrams(words)
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))[grams]
    offsets = lengths_to_offsets(counts)
    in_prefix = np.zeros(len(grams), bool)
    is_pivot = np.zeros(len(grams), bool)
    for count in np.unique(counts).tolist():
        gram_indices = offsets[:-1][counts == count, None] + np.arange(count)
        prefix_end = np.partition(ranks[gram_indices], _PREFIX_GRAMS - 1)[
            :, _PREFIX_GRAMS - 1, None
        ]
        in_prefix[gram_indices] = ranks[gram_indices] <= prefix_end
        costs = np.where(
            in_prefix[gram_indices], frequencies[grams[gram_indices]], np.inf
        )
        is_pivot[
            gram_indices[:, :1] + select_min_cost_disjoint_bigrams(costs, _PIVOTS)
        ] = True

    word_ids = lengths_to_segment_ids(counts)
    positions = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)
    keys = word_ids * _NUM_BIGRAMS + ranks
    prefix_indices = np.flatnonzero(in_prefix)
    prefix_indices = prefix_indices[np.argsort(keys[prefix_indices], kind="stable")]
    run_offsets = find_run_offsets(keys[prefix_indices])
    positions = positions[prefix_indices]
    is_pivot = is_pivot[prefix_indices]
    run_starts = run_offsets[:-1]
    last_pivot = np.maximum.reduceat(np.where(is_pivot, positions, -1), run_starts)
    first_pivot = np.minimum.reduceat(
        np.where(is_pivot, positions, np.repeat(last_pivot, np.diff(run_offsets))),
        run_starts,
    )
    prefix_entries = make_struct_array(
        gram=ranks[prefix_indices[run_starts]].astype(np.int32),
        first=positions[run_starts],
        last=positions[run_offsets[1:] - 1],
        first_pivot=first_pivot,
        last_pivot=last_pivot,
    )
    return lists(prefix_entries, find_run_offsets(word_ids[prefix_indices[run_starts]]))


def select_min_cost_disjoint_bigrams(costs: np.ndarray, num_bigrams: int) -> np.ndarray:
    """For each row of `costs`, return the positions of `num_bigrams` non-overlapping bigrams with minimum total cost.

    Uses dynamic programming: the best `k` ending at position `j` cost that bigram plus the best `k - 1` up to `j - 2`.
    """
    totals = [costs]
    for _ in range(num_bigrams - 1):
        best_previous = np.full_like(costs, np.inf)
        best_previous[:, 2:] = np.minimum.accumulate(totals[-1], axis=1)[:, :-2]
        totals.append(costs + best_previous)
    positions = np.arange(costs.shape[1])
    max_position = costs.shape[1]
    selected = []
    for total in reversed(totals):
        selected.append(
            np.where(positions <= max_position, total, np.inf).argmin(
                axis=1, keepdims=True
            )
        )
        max_position = selected[-1] - 2
    return np.hstack(selected[::-1])


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams of all words as a flat array, and the bigram count per word."""
    low_bytes = to_code_points(flatten_bytes(words)[0].tobytes().decode()) & 255
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - 1)
    return low_bytes[starts] << 8 | low_bytes[starts + 1], lengths - 1


def _count_bigrams(words: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_BIGRAMS, np.int64)
        for chunk in (
            batch["word"][rows]
            for batch in batches
            for rows in iter_text_slices(batch["word"])
        ):
            totals += np.bincount(_extract_bigrams(chunk)[0], minlength=_NUM_BIGRAMS)
        yield pa.record_batch(
            {"gram": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = words.select("word").mapInArrow(
        count_partition, "gram bigint, uses bigint"
    )
    frequencies = np.zeros(_NUM_BIGRAMS, np.int64)
    for gram, count in partial_counts.groupBy("gram").sum("uses").collect():
        frequencies[gram] = count
    return frequencies


def _assign_buckets(entries: DataFrame, bucket_limit: int) -> DataFrame:
    """Add `bucket`: a hash of the bigram, the shorter length, and the text outside the range that may contain the edit.

    The range starts as the whole word. If a bucket exceeds `bucket_limit` entries, each entry is replaced by one per
    half of its range. Single-character ranges are not split further, since the alphabet size bounds their buckets.
    """
    low = col("low")
    high = col("high")
    shorter_length = col("shorter")
    bucket = xxhash64(
        "gram",
        shorter_length,
        low,
        high,
        left("word", low),
        right("word", shorter_length - high),
    )
    mid = shiftright(low + high, 1)
    half_ranges = array(array(low, mid), array(mid, high))
    full_range = array(array(low, high))

    entries = entries.withColumns({"low": lit(0), "high": shorter_length}).withColumn(
        "bucket", bucket
    )
    pending_df = entries
    while True:
        bucket_sizes = pending_df.filter(high - low > 1).groupBy("bucket").count()
        oversized_df = materialize_as_table(
            bucket_sizes.filter(col("count") > bucket_limit).select(
                "bucket", lit(True).alias("cut")
            )
        )
        if not (num_oversized := oversized_df.count()):
            return entries
        flagged_df = entries.drop("cut").join(
            broadcast_counted(oversized_df, num_oversized), "bucket", "left"
        )
        split_df = flagged_df.withColumn(
            "stretch", explode(when(col("cut"), half_ranges).otherwise(full_range))
        )
        bounds = {"low": col("stretch")[0], "high": col("stretch")[1]}
        entries = (
            split_df.withColumns(bounds).drop("stretch").withColumn("bucket", bucket)
        )
        pending_df = entries.filter("cut")
