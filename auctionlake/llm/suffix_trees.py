"""Cross-document passage deduplication using word-level suffix trees partitioned by prefix.

1. Two counting passes over the corpus prune the suffixes that cannot start a maximal repeat: those whose
   first window occurs in no other document, and those whose window is always preceded by the same word.
2. Count the remaining suffixes by their first 1, 2, 4, ... words. Each is partitioned by its shortest
   prefix that is rare enough for the group to fit in memory, so frequent prefixes are extended further.
3. Each group builds the subtrees under its prefixes from the actual words. An internal node at least one
   window deep is a repeat. For each leaf, the number of words removed is the depth of its lowest ancestor
   that also has a leaf from an earlier document.

Each suffix is truncated where the next selected suffix of its text continues the match, so a long repeat is
found in overlapping segments and the shuffle size stays proportional to the amount of repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auctionlake.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    mix64,
    factorize,
    lengths_to_segment_ids,
    concat_ranges,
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
    window_start_mask,
)
from auctionlake.llm.shards import (
    SHARD_BYTES,
    ShardKeys,
    Shard,
    ShardedCorpus,
    lookup_counts,
)
from auctionlake.llm.words import Words

# Within a long repeat, about one in this many windows is sampled by hash to start a new suffix.
_RESTART = 64


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    *,
    shard_bytes: int = SHARD_BYTES,
    group_suffixes: int = 10_000,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    input text and never cross document boundaries. Repeats within a single document are kept. Added columns:

    - `n_words`: the word count of the input text;
    - `removed`: the maximal removed spans, as word indices `start` and `end`.

    Each span is deleted from `text` with its leading whitespace, or its trailing whitespace if it starts
    the text; the rest is unchanged. A null text has zero words and stays null. Rows with the same id are
    not deduplicated against each other. Rows with a null id sort last and are treated as sharing one id.
    `shard_bytes` and `group_suffixes` control task size and do not affect the result.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2.")
    shards = ShardedCorpus(docs, shard_bytes)
    selector = _SuffixSelector(min_words, group_suffixes, 2 * shards.count)
    shared_anchors_df = shards.census(selector.anchor_keys, 2)
    shared_windows_df = shards.census(selector.window_keys, 2, shared_anchors_df)
    hot_prefixes_df = shards.census(
        selector.prefix_keys, group_suffixes + 1, shared_windows_df
    )
    counts_df = shared_windows_df.selectExpr("*", "true AS of_windows").unionByName(
        hot_prefixes_df.selectExpr("*", "false AS of_windows")
    )
    suffixes_df = shards.map(
        lambda shard, counts: pa.concat_tables(
            selector.grouped_suffixes(shard, counts)
        ),
        counts_df,
        EXCERPT_SCHEMA,
    )
    spans = find_removal_spans(
        shards, suffixes_df, lambda group: _repeats(group, min_words)
    )
    return shards.rewrite(
        _remove_spans, spans, f"text string, n_words bigint, {REMOVED_SCHEMA}"
    )


class SuffixTree(NamedTuple):
    """A suffix tree stored as arrays indexed by internal node (the root is 0), plus the parent of each leaf.

    `depth` is the number of symbols from the root, and `earliest` is the minimum leaf id in a node's subtree.
    """

    parent: np.ndarray
    depth: np.ndarray
    earliest: np.ndarray
    leaf_parent: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, offsets: np.ndarray, ids: np.ndarray
    ) -> SuffixTree:
        """Build the tree by extending all edges one symbol at a time. Suffixes must be sorted by ascending `ids`."""
        num_leaves = len(ids)
        vocab_size = int(symbols.max(initial=0)) + 1
        parents = [np.zeros(1, np.int64)]
        depths = [np.zeros(1, np.int64)]
        min_ids = [ids[:1]]
        leaf_parent = np.zeros(num_leaves, np.int64)
        num_nodes = 1
        depth = 0
        active = np.arange(num_leaves)
        edges = np.zeros(num_leaves, np.int64)
        edge_counts = np.zeros(num_leaves, np.int64)
        while len(active):
            # Terminate each exhausted suffix with a unique sentinel symbol.
            positions = offsets[active] + depth
            next_symbols = np.where(
                positions < offsets[active + 1],
                symbols.take(positions, mode="clip"),
                vocab_size + active,
            )
            next_edges, _ = factorize(edges * (vocab_size + num_leaves) + next_symbols)
            next_counts = np.bincount(next_edges)[next_edges]
            if (is_branching := next_counts < edge_counts).any():
                leaves = active[is_branching]
                codes, first_indices = factorize(edges[is_branching])
                parents.append(leaf_parent[leaves[first_indices]])
                depths.append(np.full(len(first_indices), depth))
                min_ids.append(ids[leaves[first_indices]])
                leaf_parent[leaves], num_nodes = num_nodes + codes, num_nodes + len(
                    first_indices
                )
            is_shared = next_counts > 1
            active = active[is_shared]
            edges = next_edges[is_shared]
            edge_counts = next_counts[is_shared]
            depth = depth + 1
        return cls(*map(np.concatenate, (parents, depths, min_ids)), leaf_parent)

    def earlier_match(self, ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix that each leaf shares with any leaf that has a smaller id."""
        nodes = self.leaf_parent.copy()
        active = np.arange(len(ids))
        while len(
            active := active[
                (nodes[active] > 0) & (self.earliest[nodes[active]] >= ids[active])
            ]
        ):
            nodes[active] = self.parent[nodes[active]]
        return self.depth[nodes]


class _SuffixSelector(NamedTuple):
    """Per-shard passes that select candidate suffixes and assign them to groups."""

    window: int
    group_suffixes: int
    groups: int

    def anchor_keys(self, shard: Shard) -> ShardKeys:
        words = Words(shard.texts)
        anchors = find_anchors(
            words.hashes(), words.offsets, self.window, self.window // 2
        )
        return ShardKeys(
            anchors.hash, lengths_to_segment_ids(np.diff(words.offsets))[anchors.first]
        )

    def window_keys(self, shard: Shard, shared_anchors: pa.Table) -> ShardKeys:
        """Return keys for the windows whose anchor occurs in multiple documents, tagged with the preceding word."""
        words = Words(shard.texts)
        symbols = words.hashes()
        anchors = find_anchors(symbols, words.offsets, self.window, self.window // 2)
        is_shared = lookup_counts(shared_anchors, anchors.hash)[0] > 0
        positions = concat_ranges(
            anchors.first[is_shared], (anchors.end - anchors.first)[is_shared]
        )
        prev_symbols = np.append(np.uint64(0), symbols)
        prev_symbols[words.offsets] = 0
        doc_indices = lengths_to_segment_ids(np.diff(words.offsets))
        return ShardKeys(
            rolling_hashes(symbols, self.window)[positions],
            doc_indices[positions],
            prev_symbols[positions],
        )

    def prefix_keys(self, shard: Shard, shared_windows: pa.Table) -> ShardKeys:
        _, _, prefix_hashes = self._suffixes(Words(shard.texts), shared_windows)
        return ShardKeys(np.concatenate(prefix_hashes[:-1]))

    def grouped_suffixes(self, shard: Shard, counts: pa.Table) -> Iterator[pa.Table]:
        words = Words(shard.texts)
        is_window = counts["of_windows"].to_numpy()
        starts, ends, prefix_hashes = self._suffixes(words, counts.filter(is_window))
        group_keys = window_hashes = prefix_hashes.pop()
        for hashes in reversed(prefix_hashes):
            group_keys = np.where(
                lookup_counts(counts.filter(~is_window), hashes)[0] > 0,
                group_keys,
                hashes,
            )
        groups = (mix64(group_keys) % self.groups).view(np.int64)
        ids = shard.ids[np.searchsorted(words.offsets, starts, "right") - 1]
        for chunk in np.array_split(
            np.arange(len(starts)), len(starts) // CHUNK_SIZE + 1
        ):
            chunk_starts = starts[chunk]
            chunk_ends = ends[chunk]
            content = extract_substrings(
                words.data, words.starts[chunk_starts], words.ends[chunk_ends - 1]
            )
            columns = {
                "content": content,
                "id": ids[chunk],
                "length": chunk_ends - chunk_starts,
                "group": groups[chunk],
            }
            excerpts = build_excerpt_table(shard.number, chunk_starts, **columns)
            yield from deduplicate_excerpts(
                salt_hot_excerpts(
                    excerpts, group_keys[chunk] == window_hashes[chunk], self.groups
                )
            )

    def _suffixes(
        self, words: Words, shared_windows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the starts and ends of the truncated suffixes, and their prefix hashes up to a full window.

        Whether a shared window starts a suffix depends only on its words, so all occurrences agree. A suffix
        starting at a hot window is truncated to that window, so its copies are equal and can be deduplicated.
        """
        symbols = words.hashes()
        hashes = rolling_hashes(symbols, self.window)
        counts, is_left_diverse = lookup_counts(shared_windows, hashes)
        counts *= window_start_mask(words.offsets, self.window)[: len(hashes)]
        prev_counts = np.append(0, counts)[:-1]
        is_break = (
            is_left_diverse
            | (prev_counts == 0)
            | (prev_counts > self.group_suffixes)
            | (hashes < 2**64 // _RESTART)
        )
        boundaries = np.append(
            np.flatnonzero(np.where(counts > 0, is_break, prev_counts > 0)), len(hashes)
        )
        is_start = counts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_start]
        ends = boundaries[1:][is_start] + self.window - 1
        prefix_lengths = [1 << power for power in range((self.window - 1).bit_length())]
        return (
            starts,
            ends,
            [
                *(rolling_hashes(symbols, length)[starts] for length in prefix_lengths),
                hashes[starts],
            ],
        )


def _repeats(suffixes: pa.Table, window: int) -> pa.Table:
    suffixes = suffixes.sort_by("id")
    words = Words(suffixes["content"].combine_chunks())
    ids = suffixes["id"].to_numpy()
    symbols, _ = factorize(unflatten_bytes(*words.spaced()))
    match_lengths = SuffixTree.build(symbols, words.offsets, ids).earlier_match(ids)
    return collect_repeated_spans(
        suffixes,
        np.zeros_like(match_lengths),
        match_lengths * (match_lengths >= window),
    )


def _remove_spans(shard: Shard, spans: pa.Table) -> pa.Array:
    words = Words(shard.texts)
    removal = RemovalSpans(spans, words.offsets)
    at_start = removal.starts == words.offsets[removal.texts]
    at_end = removal.ends == words.offsets[removal.texts + 1]
    next_word_starts = np.where(
        at_end,
        words.byte_offsets[removal.texts + 1] - 1,
        np.append(words.starts, 0)[removal.ends],
    )
    starts = np.where(
        at_start, words.byte_offsets[removal.texts], words.ends[removal.starts - 1]
    )
    ends = np.where(at_start, next_word_starts, words.ends[removal.ends - 1])
    # Offsets in `words` include a separator space after each text, so shift them back to the original bytes.
    texts = removal.cut(
        *flatten_bytes(shard.texts), starts - removal.texts, ends - removal.texts
    )
    return make_struct_array(
        text=texts.cast(pa.string()),
        n_words=np.diff(words.offsets),
        removed=removal.column(),
    )
