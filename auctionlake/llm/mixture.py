"""Closed-form deficit round-robin scheduling over any number of queues.

Queues are paired by weight, recursively, to form a binary tree. For every token a pair serves, both children
are credited with their share of it, and the child with the larger deficit is served; ties go to the first
child. Deficits are never reset, so a share can be far below one token per sequence. Shares change only when
a queue is exhausted, so the state after any number of tokens can be computed without simulating earlier
steps. The cost depends on the queue's depth in the tree rather than on the number of queues.

Each child stays within half a token of its share of the pair, for a total error of about one token per queue.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from auctionlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


class Schedule(NamedTuple):
    """Binary scheduling tree. The first nodes are the queues; the last is the root, which is its own parent.

    Each row of `stretches` is a segment of a pair's tokens in which one child has a constant share. The columns are
    the pair's start and length, the child's start and length, and the child's initial credit in fractions of a token.
    """

    parents: np.ndarray
    is_second: np.ndarray
    stretches: np.ndarray
    # Each node's token counts are offset by its origin, so one sorted array indexes the segments of all nodes.
    origins: np.ndarray
    by_pair_tokens: np.ndarray
    by_own_tokens: np.ndarray

    @classmethod
    def plan(cls, queue_sizes: Sequence[int], weights: Sequence[float]) -> Schedule:
        """Build a schedule that drains queues of the given positive sizes, redistributing exhausted queues' shares."""
        # Each node's cumulative tokens as a function of virtual time, in which a queue is credited its weight per unit.
        curves = [
            (np.array([0, size / weight]), np.array([0, size]))
            for size, weight in zip(queue_sizes, weights)
        ]
        num_nodes = 2 * len(queue_sizes) - 1
        parents = np.full(num_nodes, num_nodes - 1)
        is_second = np.zeros(num_nodes, bool)
        segments = [None] * num_nodes
        min_heap = sorted(zip(weights, range(num_nodes)))
        while len(min_heap) > 1:
            (first_weight, first), (second_weight, second) = heapq.heappop(
                min_heap
            ), heapq.heappop(min_heap)
            times = np.union1d(curves[first][0], curves[second][0])
            child_tokens = [
                np.interp(times, *curves[child]) for child in (first, second)
            ]
            segments[first], segments[second] = _compute_pair_segments(
                *(np.rint(tokens).astype(np.int64) for tokens in child_tokens)
            )
            parents[[first, second]], is_second[second] = len(curves), True
            heapq.heappush(min_heap, (first_weight + second_weight, len(curves)))
            curves.append((times, child_tokens[0] + child_tokens[1]))
        segments[-1] = np.array([[0, sum(queue_sizes), 0, sum(queue_sizes), 0]])

        origins = lengths_to_offsets(
            np.array([node_segments[:, 1].sum() + 1 for node_segments in segments])
        )
        shifts = origins[lengths_to_segment_ids(np.array(list(map(len, segments))))]
        all_segments = np.concatenate(segments)
        return cls(
            parents,
            is_second,
            all_segments,
            origins,
            shifts + all_segments[:, 0],
            shifts + all_segments[:, 2],
        )

    def served(
        self, queues: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count how many of the first `tokens` overall come from each queue and from those before it in a round."""
        tokens = np.minimum(tokens, self.stretches[-1, 1])
        preceding_tokens = np.zeros_like(tokens)
        for nodes in reversed(self._paths(queues)):
            pair_start, pair_size, node_start, node_size, credit = self._stretch(
                self.by_pair_tokens, nodes, tokens
            )
            node_tokens = node_start + _exact_mul_add_div(
                tokens - pair_start, node_size, credit, pair_size
            )
            preceding_tokens += (tokens - node_tokens) * self.is_second[nodes]
            tokens = node_tokens
        return tokens, preceding_tokens

    def place_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map zero-based token positions within each queue to positions in the global schedule."""
        for nodes in self._paths(queues):
            pair_start, pair_size, node_start, node_size, credit = self._stretch(
                self.by_own_tokens, nodes, positions
            )
            positions = pair_start + _exact_mul_add_div(
                positions + 1 - node_start, pair_size, -credit - 1, node_size
            )
        return positions

    def _paths(self, queues: np.ndarray) -> list[np.ndarray]:
        paths = [queues]
        while (
            (parent_nodes := self.parents[paths[-1]]) != len(self.parents) - 1
        ).any():
            paths.append(parent_nodes)
        return paths

    def _stretch(
        self, keys: np.ndarray, nodes: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        return self.stretches[
            np.searchsorted(keys, self.origins[nodes] + tokens, "right") - 1
        ].T


class SequenceLayout:
    """Maps a schedule onto sequences, serving each queue in turns (quanta) of `turn_tokens` tokens.

    Deficits are counted in turns, so a small queue waits until it has accrued a whole turn. A queue's last turn
    may be partial. Later turns shift left to close the gap, leaving the padding at the end of that sequence.
    """

    def __init__(
        self,
        queue_sizes: Sequence[int],
        weights: Sequence[float],
        sequence_length: int,
        turn_tokens: int,
    ):
        self._tokens = np.array(queue_sizes)
        self._length = sequence_length
        self._turn = turn_tokens
        turn_counts = -(-self._tokens // turn_tokens)
        padding = -self._tokens % turn_tokens
        self._schedule = Schedule.plan(turn_counts.tolist(), weights)

        padded_queues = np.flatnonzero(padding)
        sequence_ids = self._sequence_of(padded_queues, turn_counts[padded_queues] - 1)
        served_before, served_after, offsets = self._before_moving_up(
            padded_queues, sequence_ids
        )
        gap_ends = (
            sequence_ids * sequence_length + offsets + served_after - served_before
        )
        self._gap_ends = np.sort(gap_ends)
        self._unused_before = lengths_to_offsets(
            padding[padded_queues][np.argsort(gap_ends)]
        )

    def spanned(
        self, queues: np.ndarray, doc_starts: np.ndarray, doc_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (document index, sequence id) pairs, given each document's token offset in its queue.

        A document from a tiny source can span far more sequences than it has turns, in which case each turn is looked up.
        """
        first_turn = doc_starts // self._turn
        last_turn = (doc_starts + doc_sizes - 1) // self._turn
        first_seq = self._sequence_of(queues, first_turn)
        last_seq = self._sequence_of(queues, last_turn)
        counts = np.minimum(last_seq - first_seq, last_turn - first_turn) + 1
        doc_idx = lengths_to_segment_ids(counts)
        step = concat_ranges(np.zeros_like(counts), counts)
        sequence_ids = first_seq[doc_idx] + step
        is_sparse = (counts > last_turn - first_turn)[doc_idx]
        sequence_ids[is_sparse] = self._sequence_of(
            queues[doc_idx[is_sparse]], (first_turn[doc_idx] + step)[is_sparse]
        )
        is_distinct = (step == 0) | (np.diff(sequence_ids, prepend=0) > 0)
        return doc_idx[is_distinct], sequence_ids[is_distinct]

    def share(
        self, queues: np.ndarray, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each queue's cumulative token count before and after a sequence, and its offset in that sequence."""
        served_before, served_after, offsets = self._before_moving_up(
            queues, sequence_ids
        )
        starts = sequence_ids * self._length
        queue_sizes = self._tokens[queues]
        padding_at_start, padding_at_offset = self._unused_before[
            np.searchsorted(self._gap_ends, [starts, starts + offsets], "right")
        ]
        return (
            np.minimum(served_before, queue_sizes),
            np.minimum(served_after, queue_sizes),
            offsets - (padding_at_offset - padding_at_start),
        )

    def _before_moving_up(
        self, queues: np.ndarray, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turns_per_sequence = self._length // self._turn
        served_before, preceding_before = self._schedule.served(
            queues, sequence_ids * turns_per_sequence
        )
        served_after, preceding_after = self._schedule.served(
            queues, (sequence_ids + 1) * turns_per_sequence
        )
        return (
            served_before * self._turn,
            served_after * self._turn,
            (preceding_after - preceding_before) * self._turn,
        )

    def _sequence_of(self, queues: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return self._schedule.place_of(queues, turns) // (self._length // self._turn)


def _compute_pair_segments(
    first_tokens: np.ndarray, second_tokens: np.ndarray
) -> list[np.ndarray]:
    """Compute both children's segments from their cumulative token counts at each point where a queue is exhausted."""
    pair_tokens = first_tokens + second_tokens
    sizes = np.diff(first_tokens + second_tokens)
    children = (first_tokens, sizes // 2), (second_tokens, (sizes - 1) // 2)
    return [
        np.column_stack(
            [pair_tokens[:-1], sizes, tokens[:-1], np.diff(tokens), credit]
        )[sizes > 0]
        for tokens, credit in children
    ]


def _exact_mul_add_div(
    values: np.ndarray, factors: np.ndarray, addends: np.ndarray, divisors: np.ndarray
) -> np.ndarray:
    """Compute `(values * factors + addends) // divisors` exactly.

    The product may overflow, but the residual of a floating-point estimate does not.
    """
    estimate = (values * (factors / divisors)).astype(np.int64)
    return estimate + (values * factors - estimate * divisors + addends) // divisors
