"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two fingerprints
within the Hamming radius agree on all bits of at least one mask, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, pmod, struct, xxhash64

from auctionlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from auctionlake.llm.columns import (
    MAX_DOC_ID,
    doc_id_sort_key,
    make_text_udf,
    text_or_empty,
    unique_column_name,
)
from auctionlake.llm.words import Words
from auctionlake.operators.execution import broadcast_counted, skew_safe_join
from auctionlake.operators.graph import with_connected_component
from auctionlake.session import materialize_as_table

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_ROWS_PER_GROUP = 200_000
# About a 64 MB hash table of row keys with one or two numeric values. Above this limit, the texts are shuffled once.
_MAX_BROADCAST_ROWS = 400_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of non-null text as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is 1 if it is set in the XXH64 hash
    of more than half of the space-joined shingles, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return make_text_udf(
        "bigint", lambda: lambda texts: _compute_fingerprints(texts, shingle_words)
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the minimum `doc_id` in the document's connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and empty texts
    have fingerprint 0 and are matched like any other. Duplicate rows are preserved. `component_id` is null if
    no row in the group has an id. `bucket_limit` controls the work per task and never affects the result.
    """
    key_col = unique_column_name(docs, "key")
    group_col = unique_column_name(docs, "group")
    members = _assign_groups(docs, shingle_words, max_distance, bucket_limit)
    groups = materialize_as_table(
        members.select(
            col("key").alias(key_col),
            struct("fingerprint", "first.id").alias(group_col),
        )
    )
    groups = broadcast_counted(groups, groups.count(), _MAX_BROADCAST_ROWS)
    return (
        skew_safe_join(docs.withColumn(key_col, _row_key()), groups, [key_col])
        .withColumn("fingerprint", col(group_col)["fingerprint"])
        .withColumn("component_id", nullif(col(group_col)["id"], lit(MAX_DOC_ID)))
        .drop(key_col, group_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Keep only the row with the minimum `doc_id` in each group from `near_duplicate_groups`, unchanged.

    Ties on the id are broken by the text hash, and exact duplicates are reduced to one row.
    """
    members = _assign_groups(docs, shingle_words, max_distance, bucket_limit)
    is_first = col("key") == col("first")
    # Most rows are retained, so only the keys of duplicates are joined back to the documents.
    duplicate_keys = materialize_as_table(
        members.filter(~is_first | (col("count") > 1)).select(
            "key", is_first.alias("is_first")
        )
    )
    num_keys, has_repeated_first = duplicate_keys.agg(
        count("*"), F.max("is_first")
    ).first()
    duplicate_keys = broadcast_counted(duplicate_keys, num_keys, _MAX_BROADCAST_ROWS)

    keyed_df = docs.select(_row_key().alias("key"), struct("*").alias("row"))
    deduped_df = keyed_df.join(duplicate_keys, "key", "anti")
    if has_repeated_first:
        deduped_df = deduped_df.union(
            keyed_df.join(
                duplicate_keys.filter("is_first"), "key", "semi"
            ).dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return 2^(radius + 1) - 1 extensions of `base_mask`, such that any `radius` free bits are excluded by some mask.

    Each free bit is assigned a binary vector of length radius + 1, and mask `v` includes the bits whose vector
    has an odd dot product with `v`. Any `radius` vectors are orthogonal to some `v`. Unit vectors and other
    odd-weight vectors are assigned first, which gives every mask about half of the free bits.
    """
    vectors = range(1, 2 << radius)
    sorted_vectors = sorted(
        vectors, key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count())
    )
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    assignments = [
        (bit, sorted_vectors[i % len(sorted_vectors)])
        for i, bit in enumerate(free_bits)
    ]
    return [
        base_mask
        | sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 4096
) -> DataFrame:
    """Return edges (`one`, `other`) between the distinct values of `fingerprint`.

    The edges yield the same connected components as all pairs within Hamming distance `radius`. Each bucket
    emits fewer edges than it has members. A bucket with more than `bucket_limit` members is split by applying
    covering masks to its remaining free bits. Each round halves those bits, so a few rounds bound every bucket.
    """
    if not 0 <= radius <= 10:
        raise ValueError(
            "The distance must be between 0 and 10 bits; each further bit doubles the tables."
        )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    pending_df = fingerprints.select(lit(0).cast("bigint").alias("mask"), "fingerprint")
    edge_dfs = []
    while True:
        num_groups = max(
            parallelism, pending_df.count() * (2 << radius) // _ROWS_PER_GROUP
        )
        bucketed_df = pending_df.mapInArrow(
            lambda batches: _expand_covering_masks(batches, radius),
            "mask bigint, fingerprint bigint",
        )
        bucketed_df = bucketed_df.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = bucketed_df.groupBy("bucket").count()
        oversized_df = materialize_as_table(
            bucket_sizes.filter(col("count") > max(bucket_limit, 1 << radius))
        )
        num_oversized = oversized_df.count()
        bucketed_df = skew_safe_join(
            bucketed_df,
            broadcast_counted(oversized_df, num_oversized),
            ["bucket"],
            "left",
        )
        edge_dfs.append(
            bucketed_df.filter(col("count").isNull())
            .select(
                pmod("bucket", lit(num_groups)).alias("group"), "bucket", "fingerprint"
            )
            .groupBy("group")
            .applyInArrow(
                lambda buckets: _find_spanning_edges(buckets, radius),
                "one bigint, other bigint",
            )
        )
        if not num_oversized:
            return reduce(DataFrame.union, edge_dfs)
        pending_df = materialize_as_table(
            bucketed_df.filter(col("count").isNotNull())
            .select("mask", "fingerprint")
            .distinct()
        )


def _row_key() -> Column:
    return struct(
        doc_id_sort_key().alias("id"), xxhash64(text_or_empty()).alias("text")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row `key` with its `count`, `fingerprint` and `first`, the minimum key in its group.

    Fingerprints are deduplicated before edges are computed.
    """
    keyed_df = docs.select(
        _row_key().alias("key"), simhash(text_or_empty(), shingle_words).alias("node")
    )
    keyed_df = materialize_as_table(keyed_df.groupBy("key", "node").count())
    nodes = materialize_as_table(
        keyed_df.groupBy("node").agg(F.min("key").alias("key"))
    )
    edges = link_fingerprints(
        nodes.select(col("node").alias("fingerprint")), radius, bucket_limit
    )
    nodes = with_connected_component(nodes, edges)
    representatives = nodes.groupBy("component").agg(F.min("key").alias("first"))
    nodes = skew_safe_join(nodes, representatives, ["component"]).select(
        "node", "first"
    )
    return skew_safe_join(keyed_df, nodes, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    data, word_offsets = words.spaced()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    starts = word_offsets[first_words]
    ends = (
        word_offsets[
            first_words
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )

    data, digest, bit_counts = (
        data.tobytes(),
        xxhash.xxh64_intdigest,
        np.zeros((len(texts), 64), np.int64),
    )
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        hashes = [
            digest(data[start:end], _SEED)
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += sum_segments(
            bits, np.clip(offsets - batch_start, 0, len(bits)), np.int32
        )
    return pa.array(np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8"))


def _expand_covering_masks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base_masks, indices = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        masks = np.array(
            [build_covering_masks(mask, radius) for mask in base_masks.tolist()],
            np.uint64,
        ).view(np.int64)
        fingerprints = np.repeat(batch["fingerprint"].to_numpy(), masks.shape[1])
        yield pa.record_batch(
            {"mask": masks[indices].ravel(), "fingerprint": fingerprints}
        )


def _find_spanning_edges(rows: pa.Table, radius: int) -> pa.Table:
    """Compare fingerprints pairwise within each bucket, and link each to the minimum of its connected component."""
    rows = rows.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")])
    sizes = np.diff(find_run_offsets(rows["bucket"].to_numpy()))
    fingerprints = rows["fingerprint"].to_numpy()[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    for step in range(1, sizes.max(initial=0)):
        left = left[left + step < bucket_ends[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= radius]
        while len(matches := matches[roots[matches] != roots[matches + step]]):
            left_roots = roots[matches]
            right_roots = roots[matches + step]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
    has_parent = roots != np.arange(len(fingerprints))
    return pa.table(
        {"one": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
    )
