"""Parse a large delimited file in parallel, even when its fields contain line breaks.

Files are split into chunks at line feeds. A chunk starts either between records or inside a quoted field, so
it is first parsed under both assumptions. Each chunk then either resets the quote state to a fixed value,
preserves it, or toggles it. A prefix scan over these small per-chunk summaries determines each chunk's actual
state and first record number. Only records that span a chunk boundary need a shuffle to be reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    last,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from auctionlake.feeds import FEEDS, Feed
from auctionlake.functions import delimited
from auctionlake.operators.execution import broadcast_if_small, with_column_no_pushdown
from auctionlake.operators.feed_files import (
    by_separator,
    has_unclosed_final_quote,
    field_counts,
    file_status,
    parse_header,
    inspect_files,
    filter_selected_files,
)
from auctionlake.operators.ordering import block_for_number
from auctionlake.session import materialize, materialize_as_table

CHUNK_LINES = 256

_CHUNK_KEY = ("file_id", "chunk_no")


class InspectionResult(NamedTuple):
    """`files` has one row per file with its `status`. `parts` has the records for `file_records` and `explode_file_cells`."""

    files: DataFrame
    parts: DataFrame


def inspect_and_materialize(
    files_df: DataFrame,
    selected_df: DataFrame | None = None,
    chunk_lines: int | None = None,
) -> InspectionResult:
    """Parse feed files, or only those in `selected_df`, and materialize the result for reuse.

    Files are parsed whole unless `chunk_lines` is set. Invalid files keep their full text in `broken_text`.
    """
    if not chunk_lines:
        inspected_df = materialize(inspect_files(files_df, selected_df))
        return InspectionResult(inspected_df, inspected_df)
    input_df = (
        files_df
        if selected_df is None
        else filter_selected_files(files_df, selected_df)
    )
    validated_df, parts = inspect_chunks(split_into_chunks(input_df, chunk_lines))
    invalid_df = filter_selected_files(
        files_df, validated_df.filter(col("status") != "ok")
    )
    invalid_texts_df = invalid_df.select(
        "file_id", col("file_text").alias("broken_text")
    )
    return InspectionResult(
        materialize(
            validated_df.join(invalid_texts_df.hint("merge"), "file_id", "left")
        ),
        parts,
    )


def split_into_chunks(files_df: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Split `file_text` into `chunk` rows of up to `chunk_lines` lines, numbered by `chunk_no`, and repartition them."""
    chunk_texts = regexp_extract_all(
        "file_text", lit(rf"(?:\A\x{{FEFF}})?+((?:[^\n]*+\n?+){{1,{chunk_lines}}}+)"), 1
    )
    chunks_df = files_df.select(
        *files_df.drop("file_text").columns,
        posexplode_outer(chunk_texts).alias("chunk_no", "chunk"),
    )
    # The pattern also matches the empty string at the end of the text. Keep that match only for an empty file.
    filtered_df = chunks_df.filter((col("chunk") != "") | (col("chunk_no") == 0))
    return filtered_df.repartition(
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_CHUNK_KEY
    )


def inspect_chunks(
    chunks_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> InspectionResult:
    """Validate and split feed files given as line-aligned chunks, with the same results as `inspect_files`.

    All columns except `chunk_no` and `chunk` must be constant within a file. The text of invalid files is not kept.
    """
    file_cols = chunks_df.drop("chunk_no", "chunk").columns
    parts = materialize(_reassemble_lines(materialize(chunks_df), file_cols))
    files_df = materialize_as_table(
        _validate_chunked_files(parts, file_cols, tuple(feeds))
    )

    # Replicate each header to every block of its file's lines so that a large file does not skew the join.
    blocks = explode(sequence(lit(0), block_for_number("line_count")))
    headers_df = files_df.select("file_id", "header", "status", blocks.alias("block"))
    header_offset = (col("first_line") == 0).cast("int")
    records_df = parts.filter(array_size("lines") > header_offset).select(
        *file_cols,
        block_for_number("first_line").alias("block"),
        F.slice("lines", header_offset + 1, array_size("lines")).alias("records"),
        (col("first_line") + header_offset).cast("int").alias("first_row_no"),
    )
    return InspectionResult(
        files_df.drop("line_count"),
        records_df.join(headers_df, ["file_id", "block"]).drop("block"),
    )


def compute_chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's `starts_quoted` and `ends_quoted` flags, and the `first_line` it overlaps.

    Line 0 is the header and the rest are records. The window processes four small values per chunk, not its text.
    """
    start_states = {"plain": lit(False), "quoted": lit(True)}
    parsed_df = chunks_df.select(
        *_CHUNK_KEY,
        "feed",
        *(
            _lines_with_state_prefix(is_quoted).alias(state)
            for state, is_quoted in start_states.items()
        ),
    )
    summaries_df = parsed_df.select(
        *_CHUNK_KEY,
        *(
            coalesce(has_unclosed_final_quote(col(state)), lit(False)).alias(
                f"open_if_{state}"
            )
            for state in start_states
        ),
        array_size("plain").alias("begun_if_plain"),
        (array_size("quoted") - 1).alias("begun_if_quoted"),
    )

    def select_by_start_state(prefix: str) -> Column:
        return when(col("starts_quoted"), col(f"{prefix}_if_quoted")).otherwise(
            col(f"{prefix}_if_plain")
        )

    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("chunk_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_if_plain = col("open_if_plain")
    open_if_quoted = col("open_if_quoted")
    toggle_parity = col("turned")
    # A chunk whose end state is independent of its start state resets the scan. Apply the toggles since the last reset.
    base_state = last(
        when(open_if_plain == open_if_quoted, open_if_plain != toggle_parity),
        ignorenulls=True,
    ).over(preceding_window)
    states_df = summaries_df.withColumn(
        "turned",
        count_if(open_if_plain & ~open_if_quoted).over(preceding_window) % 2 == 1,
    )
    states_df = states_df.withColumn(
        "starts_quoted", coalesce(base_state, lit(False)) != toggle_parity
    )
    first_line = zeroifnull(
        F.sum(select_by_start_state("begun")).over(preceding_window)
    ) - col("starts_quoted").cast("int")
    ends_quoted = select_by_start_state("open").alias("ends_quoted")
    return states_df.select(
        *_CHUNK_KEY, "starts_quoted", ends_quoted, first_line.alias("first_line")
    )


def _lines_with_state_prefix(starts_quoted: Column) -> Column:
    """Split a chunk into lines after prepending one character that puts the parser in the chunk's start state."""
    text = concat(when(starts_quoted, '"').otherwise("\n"), "chunk")
    return by_separator(lambda separator: delimited.split_records(text, separator))


def _reassemble_lines(chunks_df: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Return arrays of complete `lines` starting at `first_line`: one per chunk, plus one per line spanning chunks."""
    lines = col("lines")
    first_line = col("first_line")
    line_count = array_size("lines")
    starts_quoted = col("starts_quoted")
    ends_quoted = col("ends_quoted")
    with_states_df = chunks_df.join(
        broadcast_if_small(compute_chunk_states(chunks_df)), list(_CHUNK_KEY)
    )
    lines_df = with_column_no_pushdown(
        with_states_df, "lines", _lines_with_state_prefix(starts_quoted)
    ).drop("chunk")

    head_offset = starts_quoted.cast("int")
    tail_offset = ends_quoted.cast("int")
    complete_lines = F.slice(
        lines, head_offset + 1, greatest(line_count - head_offset - tail_offset, lit(0))
    )
    complete_lines_df = lines_df.select(
        *file_cols,
        (first_line + head_offset).alias("first_line"),
        complete_lines.alias("lines"),
    )

    def build_fragment(line_no: Column, text: Column) -> Column:
        return struct(
            line_no.alias("first_line"),
            struct("chunk_no", text.alias("text")).alias("piece"),
        )

    boundary_fragments = array(
        when(starts_quoted, build_fragment(first_line, substr(get(lines, 0), lit(2)))),
        when(
            ends_quoted & (line_count > head_offset),
            build_fragment(first_line + line_count - 1, get(lines, line_count - 1)),
        ),
    )
    fragments_df = lines_df.filter(starts_quoted | ends_quoted).select(
        *file_cols, inline(array_compact(boundary_fragments))
    )
    reassembled_lines = array(array_join(sort_array(collect_list("piece"))["text"], ""))
    return complete_lines_df.unionByName(
        fragments_df.groupBy(*file_cols, "first_line").agg(
            reassembled_lines.alias("lines")
        )
    )


def _validate_chunked_files(
    parts: DataFrame, file_cols: Sequence[str], feeds: tuple[Feed, ...]
) -> DataFrame:
    """Compute each file's status and counts. In a valid file the header is widest, so any narrower record is short."""
    lines = col("lines")
    widths = col("widths")
    max_width = col("widest")
    widths_df = with_column_no_pushdown(
        parts, "widths", field_counts(lines)
    ).withColumn("widest", array_max(widths))
    width_stats_df = widths_df.groupBy(*file_cols, "widest").agg(
        F.max(when(col("first_line") == 0, parse_header(lines))).alias("header"),
        F.max(has_unclosed_final_quote(lines)).alias("unclosed"),
        F.sum(array_size(lines)).alias("line_count"),
        F.sum(array_size(lines) - array_size(array_remove(widths, max_width))).alias(
            "full_count"
        ),
    )
    file_stats_df = width_stats_df.groupBy(*file_cols).agg(
        *(F.max(name).alias(name) for name in ("header", "unclosed", "widest")),
        F.sum("line_count").alias("line_count"),
        max_by("full_count", "widest").alias("full_count"),
    )
    line_count = col("line_count")
    is_valid = col("status") == "ok"
    return file_stats_df.withColumn(
        "status", file_status(line_count, col("unclosed"), max_width, feeds)
    ).select(
        *file_cols,
        "header",
        "status",
        "line_count",
        when(is_valid, line_count - 1).alias("record_count"),
        when(is_valid, line_count - col("full_count")).alias("short_count"),
    )
