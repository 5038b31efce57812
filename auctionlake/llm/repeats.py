"""Shared helpers for the two substring deduplication operators: anchors, excerpt shuffling and removal spans."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from auctionlake.llm.arrays import (
    unflatten_bytes,
    spans_to_mask,
    flatten_lists,
    lists,
    merge_spans,
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
    sum_segments,
    make_struct_array,
    rolling_hashes,
)
from auctionlake.llm.shards import ShardedCorpus

# Each row is an excerpt of `length` symbols; `starts` lists its positions in one shard that tie for earliest.
# Rows are shuffled by `group`, and hot excerpts are then reshuffled by `last_group`. A row with null `content`
# instead holds spans to remove, from `starts` to `ends` (exclusive).
EXCERPT_SCHEMA = (
    "content binary, id bigint, shard bigint, starts array<int>, ends array<int>, length bigint, "
    "group bigint, last_group bigint"
)
REMOVED_SCHEMA = "removed array<struct<start: bigint, end: bigint>>"

# Number of windows to anchor, or excerpts to copy, at a time.
CHUNK_SIZE = 1 << 15
_POSITION_BITS = 24


class Anchors(NamedTuple):
    """Runs of consecutive windows, from `first` to `end` (exclusive), that share the anchor starting at `position`."""

    first: np.ndarray
    end: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the positions in concatenated texts where a window can start without crossing a text boundary."""
    return spans_to_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - window + 1)
    )


def find_anchors(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor_width: int
) -> Anchors:
    """Anchor each window at its minimizer: the leftmost run of `anchor_width` symbols with the smallest hash.

    Identical windows have the same anchor at the same offset, so a window with a unique anchor cannot be a duplicate.
    """
    is_valid_start = window_start_mask(offsets, window)
    num_candidates = window - anchor_width + 1
    chunks = [Anchors(*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64))]
    for chunk_start in range(0, len(symbols) - window + 1, CHUNK_SIZE):
        hashes = rolling_hashes(
            symbols[chunk_start : chunk_start + CHUNK_SIZE + window - 1], anchor_width
        )
        min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        num_covered = 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            num_covered = num_covered + step
        positions = np.where(
            is_valid_start[chunk_start : chunk_start + len(min_keys)],
            min_keys.view(np.int64) & (1 << _POSITION_BITS) - 1,
            -1,
        )
        run_offsets = find_run_offsets(positions)
        is_valid_run = positions[run_offsets[:-1]] >= 0
        run_starts = run_offsets[:-1][is_valid_run]
        run_ends = run_offsets[1:][is_valid_run]
        chunks.append(
            Anchors(
                run_starts + chunk_start,
                run_ends + chunk_start,
                positions[run_starts] + chunk_start,
                hashes[positions[run_starts]],
            )
        )
    return Anchors(*map(np.concatenate, zip(*chunks)))


def build_excerpt_table(
    shard: int, starts: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build one row per occurrence in a shard, with its `content`, `id`, `length`, `group` and any extra columns."""
    num_rows = len(starts)
    start_lists = lists(starts.astype(np.int32), np.arange(num_rows + 1))
    null_columns = {
        "ends": pa.nulls(num_rows, start_lists.type),
        "last_group": pa.nulls(num_rows, pa.int64()),
    }
    return pa.table(
        {
            **columns,
            "shard": np.full(num_rows, shard),
            "starts": start_lists,
            **null_columns,
        }
    )


def replace_columns(table: pa.Table, **replacements: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        {name: replacements.get(name, table[name]) for name in table.column_names},
        schema=table.schema,
    )


def deduplicate_excerpts(excerpts: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the earliest copy of each excerpt, by `id` and then `offset` if present, and the spans of later copies.

    Later copies are duplicates regardless of the rest of the corpus, so their content need not be shuffled further.
    """
    sort_keys = [
        excerpts[name].to_numpy()
        for name in ("offset", "id")
        if name in excerpts.column_names
    ]
    order = np.lexsort(sort_keys)
    shards = excerpts["shard"].to_numpy()
    content_codes, _ = factorize(excerpts["content"].combine_chunks())
    earliest_rows = order[np.unique(content_codes[order], return_index=True)[1]][
        content_codes
    ]
    starts, occurrence_counts = flatten_lists(excerpts["starts"])
    rows = lengths_to_segment_ids(occurrence_counts)
    is_duplicate = np.any([key != key[earliest_rows] for key in sort_keys], axis=0)[
        rows
    ]
    ends = starts[is_duplicate] + excerpts["length"].to_numpy()[rows[is_duplicate]]
    duplicate_spans = _build_span_table(
        excerpts.schema, shards[rows[is_duplicate]], starts[is_duplicate], ends
    )

    rows = rows[~is_duplicate]
    starts = starts[~is_duplicate]
    tie_groups, first_indices = factorize(content_codes[rows] << 32 | shards[rows])
    tied_starts = lists(
        starts[np.argsort(tie_groups, kind="stable")],
        lengths_to_offsets(np.bincount(tie_groups)),
    )
    return (
        replace_columns(excerpts.take(rows[first_indices]), starts=tied_starts),
        duplicate_spans,
    )


def salt_hot_excerpts(
    excerpts: pa.Table, is_hot: np.ndarray, num_groups: int
) -> pa.Table:
    """Salt the group key of hot excerpts by shard range, so they are deduplicated again before their final group.

    This limits skew: for a passage in all N shards, a group at either stage receives only about sqrt(N) copies.
    """
    group = excerpts["group"].to_numpy()
    salt = excerpts["shard"].to_numpy() // math.isqrt(num_groups)
    return replace_columns(
        excerpts,
        group=(group + is_hot * salt) % num_groups,
        last_group=pa.array(group, mask=~is_hot),
    )


def find_removal_spans(
    corpus: ShardedCorpus,
    excerpts: DataFrame,
    search_fn: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Find the spans to remove from each shard. `search_fn` returns one group's spans via `collect_repeated_spans`."""

    def process_group(table: pa.Table) -> pa.Table:
        is_span = pc.field("content").is_null()
        is_hot = pc.field("last_group").is_valid()
        results = [table.filter(is_span)]
        salted = table.filter(is_hot)
        unsalted = table.filter(~is_span & ~is_hot)
        if len(salted):
            results += deduplicate_excerpts(
                replace_columns(
                    salted, group=salted["last_group"], last_group=pa.nulls(len(salted))
                )
            )
        if len(unsalted):
            results.append(search_fn(unsalted))
        return pa.concat_tables(results)

    first_pass_df = corpus.grouped(excerpts, "group").applyInArrow(
        lambda table: process_group(table), excerpts.schema
    )
    spans_df = corpus.grouped(first_pass_df, "group").applyInArrow(
        lambda table: process_group(table), excerpts.schema
    )
    return spans_df.select("shard", "starts", "ends")


def collect_repeated_spans(
    excerpts: pa.Table, match_starts: np.ndarray, match_ends: np.ndarray
) -> pa.Table:
    """Return the spans to remove from each shard, given the range within each excerpt that also occurs earlier."""
    starts, occurrence_counts = flatten_lists(excerpts["starts"])
    rows = lengths_to_segment_ids(occurrence_counts)
    return _build_span_table(
        excerpts.schema,
        excerpts["shard"].to_numpy()[rows],
        starts + match_starts[rows],
        starts + match_ends[rows],
    )


def _build_span_table(
    schema: pa.Schema, shards: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    # Pack the shard into the high 32 bits of each position so that a single merge handles all shards.
    non_empty = starts < ends
    shard_bases = shards << 32
    # Don't merge spans that are merely adjacent, since they may belong to different texts.
    starts, inclusive_ends = merge_spans(
        (shard_bases + starts)[non_empty], (shard_bases + ends)[non_empty] - 1
    )
    offsets = find_run_offsets(starts >> 32)
    shards = starts[offsets[:-1]] >> 32
    null_table = pa.table(
        [pa.nulls(len(shards), field.type) for field in schema], schema=schema
    )
    starts = lists(starts.astype(np.int32), offsets)
    ends = lists(inclusive_ends.astype(np.int32) + 1, offsets)
    return replace_columns(
        null_table, shard=shards, group=shards, starts=starts, ends=ends
    )


class RemovalSpans:
    """A shard's merged removal spans. Text `t` starts at `text_offsets[t]`, and its spans at index `offsets[t]`."""

    def __init__(self, spans: pa.Table, text_offsets: np.ndarray) -> None:
        starts = flatten_lists(spans["starts"])[0]
        ends = flatten_lists(spans["ends"])[0]
        # Insert a one-position gap after each text so that spans in adjacent texts are not merged.
        gaps = np.searchsorted(text_offsets, starts, "right") - 1
        starts, ends = merge_spans(starts + gaps, ends + gaps)
        self.offsets = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        self.texts = lengths_to_segment_ids(np.diff(self.offsets))
        self.starts, self.ends = starts - self.texts, ends - self.texts
        self._origins = text_offsets[self.texts]

    def column(self) -> pa.Array:
        """Return each text's spans, relative to the start of that text."""
        return lists(
            make_struct_array(
                start=self.starts - self._origins, end=self.ends - self._origins
            ),
            self.offsets,
        )

    def cut(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Array:
        """Return the texts with the spans removed. `starts` and `ends` (exclusive) are the spans' byte positions."""
        remaining_lengths = np.diff(byte_offsets) - sum_segments(
            ends - starts, self.offsets
        )
        return unflatten_bytes(
            data[~spans_to_mask(len(data), starts, ends)],
            lengths_to_offsets(remaining_lengths),
        )
