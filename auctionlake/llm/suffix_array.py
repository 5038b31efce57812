"""Exact substring deduplication using a sparse suffix array sorted with hash comparisons.

1. Anchor every window of `min_bytes` at its minimizer and count the anchors across the corpus.
2. Partition the excerpts around repeated anchors into groups by anchor hash. Hot anchors are split
   across several groups by window hash, which limits skew while keeping equal windows together.
3. In each group, mergesort the suffixes that start at the anchors. Two suffixes are compared by
   binary searching their polynomial prefix hashes for the first mismatching byte. The reversed
   prefixes that end at the anchors are sorted the same way.
4. Verify both orders against the raw bytes. On a hash collision, retry the sort with a new base.
5. Two windows are equal if and only if enough bytes match on both sides of their anchors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from auctionlake.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lists,
    mix64,
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    make_struct_array,
    extract_substrings,
    rolling_hashes,
)
from auctionlake.llm.repeats import (
    EXCERPT_SCHEMA,
    REMOVED_SCHEMA,
    CHUNK_SIZE,
    RemovalSpans,
    salt_hot_excerpts,
    build_excerpt_table,
    find_anchors,
    find_removal_spans,
    deduplicate_excerpts,
    collect_repeated_spans,
    replace_columns,
)
from auctionlake.llm.shards import (
    SHARD_BYTES,
    ShardKeys,
    Shard,
    ShardedCorpus,
    lookup_counts,
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    shard_bytes: int = SHARD_BYTES,
    group_suffixes: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings are matched against the input
    text, may overlap, and never cross document boundaries. The result is exact. Added columns:

    - `n_bytes`: the length of the input text;
    - `removed`: the maximal removed spans, as byte offsets `start` and `end`;
    - `kept`: the remaining bytes.

    `text` is replaced by the decoded remaining bytes, dropping any partial UTF-8 characters. A null text
    has zero bytes and stays null. Duplicate rows tie, so neither is earlier and both get the same result.
    Rows with a null id sort last and are treated as sharing one id. `shard_bytes` and `group_suffixes`
    control task size and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    shards = ShardedCorpus(docs, shard_bytes)
    width = (min_bytes + 3) // 4
    num_groups = 2 * shards.count
    repeated_df = shards.census(
        lambda shard: ShardKeys(
            find_anchors(*flatten_bytes(shard.texts), min_bytes, width).hash
        ),
        2,
    )
    excerpts_df = shards.map(
        lambda shard, counts: pa.concat_tables(
            _iter_excerpts(shard, counts, min_bytes, width, num_groups, group_suffixes)
        ),
        repeated_df,
        f"{EXCERPT_SCHEMA}, offset bigint, anchor bigint",
    )
    spans = find_removal_spans(
        shards, excerpts_df, lambda group: _repeats(group, min_bytes, width)
    )
    return shards.rewrite(
        _remove_spans,
        spans,
        f"text string, n_bytes bigint, {REMOVED_SCHEMA}, kept binary",
    )


class HashedSuffixes:
    """Suffixes with precomputed polynomial prefix hashes. Suffix `i` is the first `lengths[i]` bytes of `rows[i]`."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, base: int) -> None:
        self._rows = rows
        self._lengths = lengths
        self._stride = rows.shape[1] + 1
        hashes = np.zeros((len(rows), self._stride), np.uint64)
        np.multiply(
            rows, np.cumprod(np.full(rows.shape[1], base, np.uint64)), out=hashes[:, 1:]
        )
        self._hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Binary search for each pair's longest common prefix (LCP) length. A hash collision can overestimate it."""
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left = left * self._stride
        right = right * self._stride
        lcp = np.zeros(len(max_lcp), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                self._hashes[left + candidate] == self._hashes[right + candidate],
                candidate,
                lcp,
            )
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes pairwise: negative if left < right, zero if equal, positive if left > right."""
        lcp = self.common_extension(left, right)
        return self._byte_at(left, lcp) - self._byte_at(right, lcp)

    def mergesort(self, buckets: np.ndarray) -> np.ndarray:
        """Return the suffix indices sorted by bucket, then lexicographically.

        All merges of one run length are vectorized: each suffix binary searches for its rank in the paired run.
        """
        order = np.argsort(buckets, kind="stable")
        offsets = find_run_offsets(buckets[order])
        bucket_starts = np.repeat(offsets[:-1], np.diff(offsets))
        sizes = np.repeat(np.diff(offsets), np.diff(offsets))
        run_length = 1
        while len(positions := np.flatnonzero(sizes > run_length)):
            bucket_start = bucket_starts[positions]
            suffixes = order[positions]
            run_offset = (positions - bucket_start) // run_length * run_length
            paired_offset = run_offset ^ run_length
            in_second_run = run_offset & run_length > 0
            paired_start = bucket_start + np.minimum(paired_offset, sizes[positions])
            low = paired_start.copy()
            high = bucket_start + np.minimum(
                paired_offset + run_length, sizes[positions]
            )
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) >> 1
                # Keep the sort stable: on ties, suffixes from the first run come first.
                sorts_after = (
                    self.compare(order[middle], suffixes[active])
                    < in_second_run[active]
                )
                low[active[sorts_after]] = middle[sorts_after] + 1
                high[active[~sorts_after]] = middle[~sorts_after]
            order[positions - run_length * in_second_run + low - paired_start] = (
                suffixes
            )
            run_length *= 2
        return order

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair shares its first `lcp` bytes and is in sorted order."""
        prefix_mask = np.arange(self._rows.shape[1]) < lcp[:, None]
        in_order = self._byte_at(left, lcp) <= self._byte_at(right, lcp)
        return (
            in_order.all()
            and not (prefix_mask & (self._rows[left] != self._rows[right])).any()
        )

    def _byte_at(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        values = self._rows[
            suffixes, np.minimum(positions, self._rows.shape[1] - 1)
        ].astype(np.int16)
        return np.where(positions < self._lengths[suffixes], values, -1)


def build_suffix_array(
    rows: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the verified suffix array and its longest common prefix (LCP) array, computed per bucket.

    The hash `bases` are tried in turn until the result passes verification. Defaults to random odd bases.
    """
    rng = np.random.default_rng(0)
    for base in bases or (int(rng.integers(2**63)) * 2 + 1 for _ in itertools.count()):
        suffixes = HashedSuffixes(rows, lengths, base)
        order = suffixes.mergesort(buckets)
        successors = np.flatnonzero(np.diff(buckets[order]) == 0) + 1
        left = order[successors - 1]
        right = order[successors]
        lcp = np.zeros(len(order), np.int64)
        lcp[successors] = suffixes.common_extension(left, right)
        if np.bincount(order, minlength=len(order)).all() and suffixes.verify(
            left, right, lcp[successors]
        ):
            return order, lcp
    raise ArithmeticError("Every hash base collided.")


def _iter_excerpts(
    shard: Shard,
    anchor_counts: pa.Table,
    window: int,
    width: int,
    num_groups: int,
    limit: int,
) -> Iterator[pa.Table]:
    """Yield the excerpts around repeated anchors. `offset` is relative to the text and `anchor` to the excerpt."""
    data, offsets = flatten_bytes(shard.texts)
    anchors = find_anchors(data, offsets, window, width)
    counts, _ = lookup_counts(anchor_counts, anchors.hash)
    repeated = np.flatnonzero(counts)
    for chunk in np.array_split(repeated, len(repeated) // CHUNK_SIZE + 1):
        starts = anchors.first[chunk]
        ends = anchors.end[chunk] + window - 1
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        excerpts = build_excerpt_table(
            shard.number,
            starts,
            content=extract_substrings(data, starts, ends),
            id=shard.ids[doc_indices],
            length=ends - starts,
            group=(mix64(anchors.hash[chunk]) % num_groups).view(np.int64),
            offset=starts - offsets[doc_indices],
            anchor=anchors.position[chunk] - starts,
            parts=(counts[chunk] - 1) // limit + 1,
        )
        excerpts, resolved = deduplicate_excerpts(excerpts)
        num_parts = excerpts["parts"].to_numpy()
        excerpts = excerpts.drop_columns("parts")
        yield from (excerpts.filter(num_parts == 1), resolved.drop_columns("parts"))
        if (is_hot := num_parts > 1).any():
            split = _split_hot_excerpts(
                excerpts.filter(is_hot), num_parts[is_hot], window, num_groups
            )
            yield from deduplicate_excerpts(
                salt_hot_excerpts(split, np.ones(len(split), bool), num_groups)
            )


def _split_hot_excerpts(
    excerpts: pa.Table, num_parts: np.ndarray, window: int, num_groups: int
) -> pa.Table:
    """Hash-partition each excerpt's windows into `num_parts` groups, giving each the slice that covers its windows."""
    data, offsets = flatten_bytes(excerpts["content"].combine_chunks())
    num_windows = np.diff(offsets) - window + 1
    positions = concat_ranges(offsets[:-1], num_windows)
    row_indices = lengths_to_segment_ids(num_windows)
    part_ids = (mix64(rolling_hashes(data, window)[positions]) >> 1).view(
        np.int64
    ) % num_parts[row_indices]
    codes, first_indices = factorize(row_indices * num_parts.max() + part_ids)
    last_positions = np.zeros_like(first_indices)
    np.maximum.at(last_positions, codes, positions)

    split = excerpts.take(row_indices[first_indices])
    shifts = positions[first_indices] - offsets[row_indices[first_indices]]
    starts, num_copies = flatten_lists(split["starts"])
    return replace_columns(
        split,
        content=extract_substrings(
            data, positions[first_indices], last_positions + window
        ),
        length=last_positions + window - positions[first_indices],
        starts=lists(
            starts + np.repeat(shifts, num_copies).astype(np.int32),
            lengths_to_offsets(num_copies),
        ),
        offset=split["offset"].to_numpy() + shifts,
        anchor=split["anchor"].to_numpy() - shifts,
        group=(split["group"].to_numpy() + part_ids[first_indices]) % num_groups,
    )


def _rank_by_id_and_offset(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by id and offset, and the dense ranks in that order."""
    order = np.lexsort((offsets, ids))
    is_new_rank = np.zeros(len(order), bool)
    is_new_rank[1:] = (np.diff(ids[order]) != 0) | (np.diff(offsets[order]) != 0)
    return order, np.cumsum(is_new_rank)


def _repeats(excerpts: pa.Table, window: int, width: int) -> pa.Table:
    positions = excerpts["offset"].to_numpy() + excerpts["anchor"].to_numpy()
    order, ranks = _rank_by_id_and_offset(excerpts["id"].to_numpy(), positions)
    excerpts = excerpts.take(order)
    data, offsets = flatten_bytes(excerpts["content"].combine_chunks())
    num_excerpts = len(excerpts)
    lengths = np.diff(offsets)
    prefix_lengths = excerpts["anchor"].to_numpy()
    suffix_lengths = lengths - prefix_lengths
    anchors = offsets[:-1] + prefix_lengths

    buckets, _ = factorize(extract_substrings(data, anchors, anchors + width))
    views = sliding_window_view(np.pad(data, window), window)
    forward_order, forward_lcp = build_suffix_array(
        views[anchors + window], suffix_lengths, buckets
    )
    backward_order, backward_lcp = build_suffix_array(
        views[anchors, width - 1 :][:, ::-1].copy(), prefix_lengths, buckets
    )
    forward_ranks = np.argsort(forward_order)
    backward_ranks = np.argsort(backward_order)

    # Every window of an excerpt contains its anchor, so the duplicate windows form one contiguous span.
    starts = lengths.copy()
    ends = np.zeros(num_excerpts, np.int64)
    for anchor_offset in range(window - width + 1):
        candidates = np.flatnonzero(
            (prefix_lengths >= anchor_offset)
            & (suffix_lengths >= window - anchor_offset)
        )
        suffix_classes = np.cumsum(forward_lcp < window - anchor_offset)[
            forward_ranks[candidates]
        ]
        prefix_classes = np.cumsum(backward_lcp < anchor_offset)[
            backward_ranks[candidates]
        ]
        codes, first_indices = factorize(
            suffix_classes * (num_excerpts + 1) + prefix_classes
        )
        duplicates = candidates[
            ranks[candidates] > ranks[candidates[first_indices]][codes]
        ]
        starts[duplicates] = prefix_lengths[duplicates] - anchor_offset
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    return collect_repeated_spans(excerpts, starts, ends)


def _remove_spans(shard: Shard, spans: pa.Table) -> pa.Array:
    data, offsets = flatten_bytes(shard.texts)
    removal = RemovalSpans(spans, offsets)
    kept_bytes = removal.cut(data, offsets, removal.starts, removal.ends)
    texts = pa.array(
        [value.decode(errors="ignore") for value in kept_bytes.to_pylist()], pa.string()
    )
    return make_struct_array(
        text=texts, n_bytes=np.diff(offsets), removed=removal.column(), kept=kept_bytes
    )
