"""Select documents that resemble a target dataset by importance resampling over hashed n-gram features.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The corpus and the
target are each modelled as a distribution over feature buckets. A document's weight is the mean log ratio of
its features, and taking the top weights after adding Gumbel noise samples without replacement. Logarithms are
stored as fixed-point integers (thousandths), so sums do not depend on partitioning. No text is shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    row_number,
    sha2,
    substring,
    when,
)

from auctionlake.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    make_struct_array,
    iter_text_slices,
)
from auctionlake.llm.columns import (
    doc_id_sort_key,
    make_text_udf,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from auctionlake.llm.crc import PositionTable
from auctionlake.llm.words import SPACE_BYTE, Words
from auctionlake.session import materialize_as_table, side_by_side

_WEIGHT_SCALE = 1000
# Byte lookup table: lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to a space.
_WORD_BYTES = np.array(
    [
        (
            byte
            if byte > 127
            else ord(chr(byte).lower()) if chr(byte).isalnum() else SPACE_BYTE
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to `max_words` words, hashed into `buckets` buckets with CRC-32.

    Words are split on non-alphanumeric ASCII characters, and only A to Z are lowercased.
    """

    max_words: int = 1
    buckets: int = 10_000

    def of(
        self, texts: pa.Array, crc_table: PositionTable
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to `max_words`, yield the bucket of every n-gram and the n-gram count of each text."""
        data, offsets = flatten_bytes(texts)
        words = Words(unflatten_bytes(_WORD_BYTES[data], offsets))
        joined_words, word_starts = words.spaced()
        for n in range(1, self.max_words + 1):
            counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
            first_word_idx = concat_ranges(words.offsets[:-1], counts)
            yield crc_table.checksums(
                joined_words,
                word_starts[first_word_idx],
                word_starts[first_word_idx + n] - 1,
            ) % self.buckets, counts


@dataclass(frozen=True, eq=False)
class LogRatios:
    """Per-bucket log ratio of target probability to corpus probability, in thousandths."""

    features: HashedNgramFeatures
    by_bucket: np.ndarray


def fit_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> LogRatios:
    """Estimate log ratios from feature counts in the `text` column of both DataFrames, with add-one smoothing.

    Duplicate rows are each counted and null texts have no features. An empty DataFrame gives a uniform distribution.
    """
    corpus_counts, target_counts = side_by_side(
        docs.sparkSession,
        lambda: _count_features(docs, features),
        lambda: _count_features(target, features),
    )
    ratios = (
        (target_counts + 1.0)
        * float(corpus_counts.sum() + len(corpus_counts))
        / ((corpus_counts + 1.0) * float(target_counts.sum() + len(target_counts)))
    )
    return LogRatios(
        features,
        np.array(
            [math.floor(_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
        ),
    )


def compute_importance_weights(docs: DataFrame, log_ratios: LogRatios) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the mean log ratio of a text's features, rounded down.

    All three are 0 if the text is null or has no words. Duplicate rows get the same weight.
    """

    def make_weight_fn():
        crc_table = PositionTable()

        def compute_weights(texts: pa.Array) -> pa.Array:
            ngrams = list(log_ratios.features.of(texts, crc_table))
            total = sum(
                sum_segments(log_ratios.by_bucket[buckets], lengths_to_offsets(counts))
                for buckets, counts in ngrams
            )
            n_features = sum(counts for _, counts in ngrams)
            return make_struct_array(
                n_words=ngrams[0][1],
                n_features=n_features,
                weight=total // np.maximum(n_features, 1),
            )

        return compute_weights

    return expand_struct(
        docs,
        make_text_udf(
            "n_words bigint, n_features bigint, weight bigint", make_weight_fn
        )(text_or_empty()),
    )


def sample_by_weight(
    weighted_df: DataFrame, percent: int = 10, *, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add `score`, the weight plus Gumbel noise, and `rank`, which is 1-based for sampled rows and null otherwise.

    Takes the output of `compute_importance_weights` and samples the top `percent` by score, rounded down, of the
    rows with at least `min_words` words. Ties go to the smaller `doc_id`, with nulls last. The noise depends only
    on `seed` and the id, so reruns sample the same rows and duplicate rows get consecutive ranks. The input is
    materialized once, so drop unneeded columns first; only rows at or above the cutoff score are shuffled.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100.")
    scored_df = materialize_as_table(
        weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    is_eligible = col("n_words") >= min_words
    # Safe to collect: log ratios and noise are logs of 64-bit counts in thousandths, giving under 120,000 distinct scores.
    histogram = sorted(
        scored_df.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    *rank_offsets, total = itertools.accumulate(
        (count for _, count in histogram), initial=0
    )
    sample_size = total * percent // 100
    top_score_offsets = [
        (score, offset)
        for (score, _), offset in zip(histogram, rank_offsets)
        if offset < sample_size
    ]

    unranked_df = scored_df.withColumn("rank", lit(None).cast("bigint"))
    if not top_score_offsets:
        return unranked_df
    is_candidate = is_eligible & (col("score") >= top_score_offsets[-1][0])
    offset_col = unique_column_name(scored_df, "before")
    offsets_df = weighted_df.sparkSession.createDataFrame(
        pa.table(list(zip(*top_score_offsets)), ["score", offset_col])
    )
    global_rank = col(offset_col) + row_number().over(
        Window.partitionBy("score").orderBy(doc_id_sort_key(), "n_features")
    )
    ranked_df = (
        unranked_df.filter(is_candidate)
        .join(broadcast(offsets_df), "score")
        .withColumn("rank", global_rank)
    )
    candidates_df = ranked_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    ).drop(offset_col)
    return unranked_df.filter(~is_candidate).unionByName(candidates_df)


def _count_features(df: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the features in each bucket. Each task pre-aggregates, emitting at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc_table = PositionTable()
        totals = np.zeros(features.buckets, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"])
        ):
            for buckets, _ in features.of(texts, crc_table):
                totals += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "features": totals[totals > 0]}
        )

    partial_counts_df = df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, features bigint"
    )
    counts = np.zeros(features.buckets, np.int64)
    for bucket, count in partial_counts_df.groupBy("bucket").sum("features").collect():
        counts[bucket] = count
    return counts


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_WEIGHT_SCALE * log(-log(uniform)))
