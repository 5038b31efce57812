"""Multi-pass corpus processing that shuffles the text once and computes global key counts between passes.

The two substring operators examine every position of every text. One row per position would be many
times the size of the corpus, so they work on shards: a few megabytes of whole documents that a task holds
as arrays. Shard assignment and document order depend only on content, so a position within a shard is
stable across passes and across task retries after executor loss.

Keys are shuffled as arrays, one row per receiver. The numbers of shards and buckets both grow with the corpus, so
a shard does not send to every bucket directly. Instead, keys go through a tree aggregation with enough relay levels
to limit each sender to `_FAN_OUT` receivers. Each relay sums the counts per key, and totals return along the same path.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from auctionlake.llm.arrays import (
    flatten_lists,
    lists,
    mix64,
    lengths_to_segment_ids,
    find_run_offsets,
)
from auctionlake.llm.columns import doc_id_sort_key, text_or_empty, unique_column_name

SHARD_BYTES = 4 << 20
# Estimated per-row overhead, so that empty texts also count toward the shard size.
_ROW_BYTES = 64
# Each counting task aggregates about this many shards' worth of keys.
_SHARDS_PER_BUCKET = 4
# Approximate upper bound on the shards' worth of data per task, in any pass.
_SHARDS_PER_TASK = 32
# Maximum receivers per sender. At this fan-out, 100 TB needs two relay levels.
_FAN_OUT = 256
_MIXED_MARK = 0
# A key is a (bucket, tag) pair. If a row's keys span several buckets, `shifts` holds their offsets from its bucket.
_KEYS_SCHEMA = "shard bigint, bucket bigint, tags array<int>, shifts array<int>"
_REQUEST_SCHEMA = _KEYS_SCHEMA + ", counts array<{}>, marks array<bigint>"
_RESPONSE_SCHEMA = (
    _KEYS_SCHEMA + ", buckets bigint, counts array<bigint>, mixed array<boolean>"
)


class Shard(NamedTuple):
    """The documents of one shard, sorted by ascending id."""

    number: int
    ids: np.ndarray
    texts: pa.Array


class ShardKeys(NamedTuple):
    """The 64-bit hashes that a shard submits for counting.

    If `owners` is given, it must be non-decreasing, and each key is counted once per owner. If `marks` is
    given, `census` also reports whether a key has more than one distinct mark across the corpus.
    """

    hashes: np.ndarray
    owners: np.ndarray | None = None
    marks: np.ndarray | None = None


class _KeyCounts(NamedTuple):
    """Distinct truncated keys in ascending order, with their counts. `marks` is empty if no marks were supplied."""

    keys: np.ndarray
    counts: np.ndarray
    marks: np.ndarray


class ShardedCorpus:
    """Documents hash-partitioned into shards of about `shard_bytes`. Duplicate texts are distributed like any rows."""

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        total_bytes = (
            docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(parallelism, total_bytes // shard_bytes + 1)
        self._buckets = max(parallelism, self.count // _SHARDS_PER_BUCKET)
        self._docs = docs
        # Pack the passthrough columns into a struct with positional names to avoid name collisions.
        keyed_df = docs.select(doc_id_sort_key(), text_or_empty(), "*")
        aliases = [f"c{i}" for i in range(len(docs.columns))]
        passthrough = [
            col(alias).isNull().alias(alias) if name.lower() == "text" else alias
            for alias, name in zip(aliases, docs.columns)
        ]
        df = keyed_df.toDF("id", "text", *aliases).select(
            "id", "text", struct(*passthrough).alias("row")
        )
        self._rows = self._dealt(
            df.withColumn("shard", pmod(xxhash64("id", "text"), lit(self.count))),
            "shard",
        )

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        """Group shard output by `key`, using a partition count that scales with the corpus."""
        return self._dealt(df, key).groupBy(key)

    def map(
        self,
        func: Callable[[Shard, pa.Table], pa.Table],
        side_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each shard and its matching rows of `side_df`, cogrouped on the `shard` column."""
        return self._with_notes(
            lambda rows, side_rows: func(
                _table_to_shard(_sort_documents(rows)), side_rows
            ),
            side_df,
            schema,
        )

    def census(
        self,
        key_func: Callable[..., ShardKeys],
        min_count: int,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Count keys across all shards. Return a side input for `lookup_counts` with counts of at least `min_count`.

        `key_func` receives each shard, plus its rows of `side_df` if given. Each shard pre-aggregates its keys,
        so even a hot key is sent only once. Keys are truncated to a bucket and 32 bits, so rare collisions merge
        the counts and marks of different keys. Counts are never underestimated and are consistent across shards.
        """
        buckets, span = self._buckets, 1
        while span * _FAN_OUT < buckets:
            span *= _FAN_OUT

        def build_shard_requests(rows: pa.Table, *side_rows: pa.Table) -> pa.Table:
            shard = _table_to_shard(_sort_documents(rows))
            return _build_requests(
                shard.number, _count_keys(key_func(shard, *side_rows), buckets), span
            )

        schema = _REQUEST_SCHEMA.format("int")
        if side_df is None:
            requests_df = self._rows.groupBy("shard").applyInArrow(
                lambda rows: build_shard_requests(rows), schema
            )
        else:
            requests_df = self._with_notes(
                lambda rows, side_rows: build_shard_requests(rows, side_rows),
                side_df,
                schema,
            )
        return self._answered(requests_df, span, min_count)

    def rewrite(
        self,
        func: Callable[[Shard, pa.Table], pa.Array],
        side_df: DataFrame,
        fields: str,
    ) -> DataFrame:
        """Add or replace `fields` using the struct that `func` returns for each document. Null `text` stays null."""

        def rewrite_shard(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            rows = _sort_documents(rows)
            return pa.table(
                {"row": rows["row"], "new": func(_table_to_shard(rows), side_rows)}
            )

        new_schema = StructType.fromDDL(fields)
        new_col = unique_column_name(self._docs, "new")
        result = self._with_notes(
            rewrite_shard,
            side_df,
            StructType([self._rows.schema["row"]]).add("new", new_schema),
        )
        columns = {name: col(new_col)[name] for name in new_schema.names}
        columns["text"] = when(~col("text"), columns["text"])
        return (
            result.select("row.*", "new")
            .toDF(*self._docs.columns, new_col)
            .withColumns(columns)
            .drop(new_col)
        )

    def _answered(self, requests_df: DataFrame, span: int, min_count: int) -> DataFrame:
        """Resolve requests whose keys cover up to `span` buckets. Each relay acts as a `shard` for the next level."""
        buckets = self._buckets
        next_span = span // _FAN_OUT
        by_bucket = self.grouped(requests_df, "bucket")

        def aggregate_counts(requests: pa.Table) -> pa.Table:
            totals, indices = _merge_key_counts(requests)
            mixed = (
                totals.marks == _MIXED_MARK
                if len(totals.marks)
                else np.zeros(len(totals.keys), bool)
            )
            return _build_responses(
                requests,
                (totals.counts * (totals.counts >= min_count))[indices],
                mixed[indices],
                buckets,
            )

        def relay_requests(requests: pa.Table) -> pa.Table:
            return _build_requests(
                requests["bucket"][0].as_py(), _merge_key_counts(requests)[0], next_span
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_responses(
                requests,
                *_lookup_truncated_keys(responses, _unpack_keys(requests)),
                buckets,
            )

        if span == 1:
            return by_bucket.applyInArrow(
                lambda requests: aggregate_counts(requests), _RESPONSE_SCHEMA
            )
        relayed_df = by_bucket.applyInArrow(
            lambda requests: relay_requests(requests), _REQUEST_SCHEMA.format("bigint")
        )
        responses_by_relay = self._answered(relayed_df, next_span, min_count).groupBy(
            "shard"
        )
        return by_bucket.cogroup(responses_by_relay).applyInArrow(
            lambda requests, responses: relay_responses(requests, responses),
            _RESPONSE_SCHEMA,
        )

    def _dealt(self, df: DataFrame, key: str) -> DataFrame:
        # Omit the partition count when the session default is enough, so that AQE can coalesce partitions.
        num_partitions = self.count // _SHARDS_PER_TASK
        default_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            df.repartition(num_partitions, key)
            if num_partitions > default_partitions
            else df.repartition(key)
        )

    def _with_notes(
        self, func: Callable, side_df: DataFrame, schema: str | StructType
    ) -> DataFrame:
        return (
            self._rows.groupBy("shard")
            .cogroup(side_df.groupBy("shard"))
            .applyInArrow(func, schema)
        )


def lookup_counts(
    responses: pa.Table, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's global count (0 if below the `census` threshold) and whether it has multiple distinct marks."""
    return _lookup_truncated_keys(
        responses,
        (
            _truncate_hashes(hashes, responses["buckets"][0].as_py())
            if len(responses)
            else hashes
        ),
    )


def _lookup_truncated_keys(
    responses: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not len(responses):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    indices = (
        pc.index_in(keys, pa.array(_unpack_keys(responses))).fill_null(-1).to_numpy()
    )
    counts = np.append(flatten_lists(responses["counts"])[0], 0)
    mixed = np.append(flatten_lists(responses["mixed"])[0], False)
    return counts[indices], mixed[indices]


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("id", "ascending"), ("text", "ascending")])


def _table_to_shard(rows: pa.Table) -> Shard:
    return Shard(
        rows["shard"][0].as_py(), rows["id"].to_numpy(), rows["text"].combine_chunks()
    )


def _truncate_hashes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    hashes = mix64(hashes)
    return ((hashes >> 32) * buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _reduce_marks(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    min_marks = np.minimum.reduceat(marks, starts)
    return np.where(
        min_marks == np.maximum.reduceat(marks, starts), min_marks, _MIXED_MARK
    )


def _count_keys(keys: ShardKeys, buckets: int) -> _KeyCounts:
    truncated = _truncate_hashes(keys.hashes, buckets)
    order = np.argsort(truncated, kind="stable")
    starts = find_run_offsets(truncated[order])[:-1]
    increments = np.ones(len(order), np.int32)
    if keys.owners is not None:
        increments[1:] = np.diff(keys.owners[order]) != 0
        increments[starts] = 1
    marks = (
        np.empty(0, np.int64)
        if keys.marks is None
        else _reduce_marks(keys.marks.view(np.int64)[order] | 1, starts)
    )
    return _KeyCounts(
        truncated[order[starts]],
        np.add.reduceat(increments, starts, dtype=np.int32),
        marks,
    )


def _merge_key_counts(requests: pa.Table) -> tuple[_KeyCounts, np.ndarray]:
    """Merge the key counts of several senders. Return the totals and each requested key's index into them."""
    keys = _unpack_keys(requests)
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.int64)
    run_offsets = find_run_offsets(keys[order])
    indices[order], starts = (
        lengths_to_segment_ids(np.diff(run_offsets)),
        run_offsets[:-1],
    )
    counts = np.add.reduceat(
        flatten_lists(requests["counts"])[0][order], starts, dtype=np.int64
    )
    if len(marks := flatten_lists(requests["marks"])[0]):
        marks = _reduce_marks(marks[order], starts)
    return _KeyCounts(keys[order[starts]], counts, marks), indices


def _build_requests(sender: int, key_counts: _KeyCounts, span: int) -> pa.Table:
    """Build one request row per range of `span` buckets. Senders are spread across the range's `span` receivers."""
    shifts = (key_counts.keys >> 32) % span - sender % span
    receivers = (key_counts.keys >> 32) - shifts
    offsets = find_run_offsets(receivers)
    return pa.table(
        {
            "shard": np.full(len(offsets) - 1, sender),
            "bucket": receivers[offsets[:-1]],
            "tags": lists(key_counts.keys.astype(np.int32), offsets),
            "shifts": lists(shifts.astype(np.int32), offsets * shifts.any()),
            "counts": lists(key_counts.counts, offsets),
            "marks": lists(key_counts.marks, offsets * bool(len(key_counts.marks))),
        }
    )


def _build_responses(
    requests: pa.Table, counts: np.ndarray, mixed: np.ndarray, buckets: int
) -> pa.Table:
    """Build one response row per sender, containing only its keys with a nonzero count."""
    has_count = counts > 0
    bucket = requests["bucket"][0].as_py()
    keys = _unpack_keys(requests)[has_count]
    senders = np.repeat(
        requests["shard"].to_numpy(), np.asarray(pc.list_value_length(requests["tags"]))
    )[has_count]
    shifts = (keys >> 32) - bucket
    offsets = find_run_offsets(senders)
    return pa.table(
        {
            "shard": senders[offsets[:-1]],
            "bucket": np.full(len(offsets) - 1, bucket),
            "tags": lists(keys.astype(np.int32), offsets),
            "shifts": lists(shifts.astype(np.int32), offsets * shifts.any()),
            "buckets": np.full(len(offsets) - 1, buckets),
            "counts": lists(counts[has_count], offsets),
            "mixed": lists(mixed[has_count], offsets),
        }
    )


def _unpack_keys(rows: pa.Table) -> np.ndarray:
    tags, lengths = flatten_lists(rows["tags"])
    buckets = np.repeat(rows["bucket"].to_numpy(), lengths)
    shifts, shift_lengths = flatten_lists(rows["shifts"])
    if len(shifts):
        buckets[np.repeat(shift_lengths > 0, lengths)] += shifts
    return buckets << 32 | tags.view(np.uint32)
