"""Fuzzy matching of benchmark items in documents, using pigeonhole filtering and Myers's bit-parallel edit distance.

An item that allows `k` edits is split into `k + 1` pieces. An edit affects at most one piece, so every
match within the limit contains at least one exact piece. A single Aho-Corasick scan finds all pieces of all
items, and only the text around those hits is verified. No match is missed, and the search shuffles no text.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    flatten,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from auctionlake.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_slices
from auctionlake.llm.columns import text_or_empty, unique_column_name
from auctionlake.llm.words import CharacterMap, to_code_points, normalize_whitespace
from auctionlake.operators.execution import (
    broadcast_counted,
    skew_safe_join,
    with_column_no_pushdown,
)
from auctionlake.session import materialize_as_table

Bits = TypeVar("Bits", int, np.ndarray)

_LEAKS_SCHEMA = "array<struct<item_id: bigint, distance: int, length: int>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "distance": pa.int32(), "length": pa.int32()}
)
_PIECES_PER_SECTION = 3
_SECTION_BITS = 63
# Section matching hashes characters into this many classes. A collision can only lower a distance.
_NUM_CHAR_CLASSES = 64
_HIT_BATCH_SIZE = 8192
# With multiple blocks, a task buffers this much text to amortize the cost of rebuilding each block's matcher.
_MAX_BUFFERED_BYTES = 64 << 20
# This many leaks and their text digests make a hash table of about 64 MB. Above it, the texts are shuffled once.
_MAX_BROADCAST_LEAKS = 300_000


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    *,
    min_length: int = 10,
    block_chars: int = 1 << 20,
    blocks_per_pass: int = 64,
) -> DataFrame:
    """Add `leaks`, the `benchmark` items (`item_id`, `text`) found in each document, and a `contaminated` flag.

    Both sides are lowercased, and each run of non-alphanumeric characters is collapsed to a single
    space. An item of normalized length `n` is a leak if some substring of the document is within
    `error_rate * n` insertions, deletions and substitutions of it. Each leak has the `item_id`, the minimum
    `distance` and the normalized `length`, sorted by id. Items are deduplicated. Null or empty documents have no leaks.

    Every item containing a letter or digit is searched for and reported. `min_length` only controls which
    leaks mark a document as `contaminated`, since a short item such as "yes" matches many documents by chance.

    Items are grouped into blocks of about `block_chars` characters, which each task searches for in turn. One
    pass over the documents covers `blocks_per_pass` blocks, which bounds the data sent to the tasks. Larger
    benchmarks need additional passes, which materialize only the leaks they find.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and under 0.5.")
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // block_chars + 1

    def build_pass_column(first_block: int) -> Column:
        num_pass_blocks = min(blocks_per_pass, num_blocks - first_block)
        in_pass = pmod(xxhash64("*"), lit(num_blocks)).between(
            first_block, first_block + num_pass_blocks - 1
        )
        pass_items = [tuple(row) for row in items.filter(in_pass).collect()]
        return _build_leaks_column(
            [pass_items[block::num_pass_blocks] for block in range(num_pass_blocks)],
            error_rate,
        )

    leaks_col = build_pass_column(0)
    if extra_passes := range(blocks_per_pass, num_blocks, blocks_per_pass):
        docs = _join_materialized_leaks(docs, map(build_pass_column, extra_passes))
        leaks_col = concat("leaks", leaks_col)
    docs = with_column_no_pushdown(docs, "leaks", sort_array(array_distinct(leaks_col)))
    return docs.withColumn(
        "contaminated", exists("leaks", lambda leak: leak["length"] >= min_length)
    )


def iter_edit_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield, for each text position, the minimum edit distance from the pattern to a substring ending there.

    A match mask has bit `i` set if the text character equals the pattern's `i`-th (Myers, "A fast bit-vector
    algorithm for approximate string matching based on dynamic programming", 1999). Accepts Python
    integers for one pattern of any length, or unsigned arrays for many patterns of up to 63 characters.
    """
    all_ones, last_bit = (1 << length) - 1, length - 1
    vert_pos, vert_neg, distance = all_ones, 0, length
    for match_mask in match_masks:
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & all_ones
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ all_ones
        horiz_neg = diag_zero & vert_pos
        distance = distance + (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | (diag_zero | horiz_pos) ^ all_ones) & all_ones
        vert_neg = diag_zero & horiz_pos
        yield distance


def plain_character(character: str) -> str:
    """Normalize and lowercase a letter, digit or mark. Drop format characters and map anything else to a space."""
    category = unicodedata.category(character)
    if category[0] not in "LNM":
        return "" if category == "Cf" else " "
    return unicodedata.normalize("NFKC", character).lower()[0]


class ItemMatcher:
    """Search index for one block of benchmark items, each split into pieces.

    Most hits on a short piece are false positives, so they are verified in two stages. Adjacent pieces form
    sections, and by the same pigeonhole argument some section of `g` pieces has fewer than `g` edits. A
    section fits in a machine word, so thousands of hits can be filtered at once before full items are verified.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float
    ) -> None:
        self._characters = CharacterMap(plain_character)
        self._items = [
            (item_id, text, int(len(text) * error_rate + 1e-9))
            for item_id, text in set(_normalize_items(items, self._characters))
            if text
        ]

        # Postings per piece: item index, section index, and the offset of the piece's last character in each.
        pieces: dict[str, list[tuple[int, int, int, int]]] = {}
        sections: list[tuple[str, int]] = []
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            bounds = [
                len(text) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            for section_pieces in np.array_split(
                range(max_edits + 1), max(1, (max_edits + 1) // _PIECES_PER_SECTION)
            ):
                start = bounds[section_pieces[0]]
                end = bounds[section_pieces[-1] + 1]
                for piece in section_pieces:
                    last_pos = bounds[piece + 1] - 1
                    postings = pieces.setdefault(text[bounds[piece] : last_pos + 1], [])
                    postings.append(
                        (item_idx, len(sections), last_pos, last_pos - start)
                    )
                sections.append(
                    (text[start:end][:_SECTION_BITS], len(section_pieces) - 1)
                )

        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(pieces):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._use_offsets = lengths_to_offsets(
            np.array([len(postings) for postings in pieces.values()], np.int64)
        )
        self._uses = np.array(
            [posting for postings in pieces.values() for posting in postings], np.int64
        )
        self._section_lengths = np.array([len(text) for text, _ in sections], np.uint64)
        self._section_budgets = np.array(
            [max_edits for _, max_edits in sections], np.int64
        )
        self._section_columns = np.zeros((len(sections), _NUM_CHAR_CLASSES), np.uint64)
        for masks, (text, _) in zip(self._section_columns, sections):
            np.bitwise_or.at(
                masks,
                to_code_points(text) % _NUM_CHAR_CLASSES,
                1 << np.arange(len(text), dtype=np.uint64),
            )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the matching items and their edit distances for each text."""
        text, offsets = normalize_whitespace(*self._characters.apply(texts))
        leaks_by_doc: list[list[dict]] = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), hits in itertools.groupby(
            sorted(self._candidates(text, offsets)), lambda hit: hit[:2]
        ):
            item_id, pattern, max_edits = self._items[item_idx]
            starts = [start - int(offsets[doc_idx]) for _, _, start in hits]
            distance = _min_edit_distance(
                pattern,
                max_edits,
                text[offsets[doc_idx] : offsets[doc_idx + 1] - 1],
                starts,
            )
            if distance <= max_edits:
                leaks_by_doc[doc_idx].append(
                    {"item_id": item_id, "distance": distance, "length": len(pattern)}
                )
        return leaks_by_doc

    def _candidates(self, text: str, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (document index, item index, estimated start) for each hit whose section is within its edit limit."""
        candidates: set[tuple[int, int, int]] = set()
        char_classes = (to_code_points(text) % _NUM_CHAR_CLASSES).astype(np.uint8)
        flat_hits = itertools.chain.from_iterable(
            self._automaton.iter(text) if self._items else ()
        )
        while len(
            hits := np.fromiter(
                itertools.islice(flat_hits, 2 * _HIT_BATCH_SIZE), np.int64
            )
        ):
            posting_starts = self._use_offsets[hits[1::2]]
            posting_counts = self._use_offsets[hits[1::2] + 1] - posting_starts
            ends = np.repeat(hits[0::2], posting_counts)
            items, sections, pos_in_item, pos_in_section = self._uses[
                concat_ranges(posting_starts, posting_counts)
            ].T
            lengths, max_edits = (
                self._section_lengths[sections],
                self._section_budgets[sections],
            )
            starts, row_offsets = (
                ends - pos_in_section - max_edits,
                sections * _NUM_CHAR_CLASSES,
            )
            match_masks = (
                self._section_columns.take(
                    row_offsets + char_classes.take(starts + step, mode="clip")
                )
                for step in range(int(lengths.max()) + 2 * max_edits.max())
            )
            is_match = (
                reduce(np.minimum, iter_edit_distances(match_masks, lengths))
                <= max_edits
            )
            doc_indices = np.searchsorted(offsets, ends[is_match], "right") - 1
            candidates.update(
                zip(
                    doc_indices.tolist(),
                    items[is_match].tolist(),
                    (ends - pos_in_item)[is_match].tolist(),
                )
            )
        return candidates


def _normalize_items(
    items: Sequence[tuple[int | None, str]], char_map: CharacterMap
) -> list[tuple[int | None, str]]:
    text, offsets = normalize_whitespace(
        *char_map.apply(pa.array([text for _, text in items], pa.string()))
    )
    return [
        (item[0], text[start:end].strip())
        for item, start, end in zip(items, offsets, offsets[1:])
    ]


def _build_leaks_column(
    blocks: list[list[tuple[int | None, str]]], error_rate: float
) -> Column:
    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_matcher = lru_cache(1)(lambda block: ItemMatcher(blocks[block], error_rate))
        for buffer in _lots(batches, _MAX_BUFFERED_BYTES if len(blocks) > 1 else 0):
            leaks_by_doc: list[list[dict]] = [
                [] for texts in buffer for _ in range(len(texts))
            ]
            for block in range(len(blocks)):
                for leaks, new_leaks in zip(
                    leaks_by_doc,
                    itertools.chain.from_iterable(
                        map(get_matcher(block).leaks, buffer)
                    ),
                ):
                    leaks += new_leaks
            yield pa.array(leaks_by_doc, pa.list_(_LEAK_ARROW_TYPE))

    return arrow_udf(find_leaks, _LEAKS_SCHEMA)(text_or_empty())


def _lots(
    batches: Iterator[pa.Array], threshold_bytes: int
) -> Iterator[list[pa.Array]]:
    """Buffer text batches as slices, flushing whenever the buffer exceeds `threshold_bytes` and at the end."""
    buffer: list[pa.Array] = []
    for texts in batches:
        buffer += [texts[rows] for rows in iter_text_slices(texts)]
        if sum(chunk.nbytes for chunk in buffer) > threshold_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _join_materialized_leaks(docs: DataFrame, leak_cols: Iterable[Column]) -> DataFrame:
    """Materialize each pass in turn, then join the combined `leaks` to the documents on a digest of the text."""
    digest = unhex(sha2(text_or_empty(), 256))
    join_key = unique_column_name(docs, "key")
    stored_col = unique_column_name(docs, "stored")

    def materialize_pass(leaks_col: Column) -> DataFrame:
        matched_df = with_column_no_pushdown(
            docs.select("text"), "leaks", leaks_col
        ).filter(size("leaks") > 0)
        return materialize_as_table(
            matched_df.select(
                digest.alias(join_key), sort_array("leaks").alias(stored_col)
            ).distinct()
        )

    leaks_df = reduce(DataFrame.union, map(materialize_pass, leak_cols))
    num_leaks = leaks_df.agg(F.sum(size(stored_col))).first()[0] or 0
    merged_df = leaks_df.groupBy(join_key).agg(
        flatten(collect_list(stored_col)).alias(stored_col)
    )
    merged_df = broadcast_counted(merged_df, num_leaks, _MAX_BROADCAST_LEAKS)
    joined_df = skew_safe_join(
        docs.withColumn(join_key, digest), merged_df, [join_key], "left"
    )
    return joined_df.withColumn("leaks", coalesce(stored_col, array())).drop(
        join_key, stored_col
    )


def _min_edit_distance(
    pattern: str, max_edits: int, text: str, starts: list[int]
) -> int:
    """Return the pattern's minimum edit distance near the sorted candidate `starts`, merging overlapping spans."""
    spans: list[list[int]] = []
    for start in starts:
        if not spans or start - max_edits > spans[-1][1]:
            spans.append([max(0, start - max_edits), 0])
        spans[-1][1] = start + len(pattern) + max_edits
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    span_masks = (
        (char_masks.get(character, 0) for character in text[start:end])
        for start, end in spans
    )
    return min(
        (
            distance
            for masks in span_masks
            for distance in iter_edit_distances(masks, len(pattern))
        ),
        default=len(pattern),
    )
