"""Identify, select, validate and parse landed feed files.

Files are selected by name and arrival order only. Only the selected files are parsed, and parsing
runs in the JVM, in the same task that scans the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_size,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract,
    substring_index,
    transform,
    when,
)

from auctionlake.feeds import (
    FEEDS,
    SNAPSHOT_KEY,
    Feed,
    select_by_feed,
    get_field_columns,
    is_feed,
)
from auctionlake.functions import delimited
from auctionlake.functions.dates import parse_compact_date, day, timestamp_in_days
from auctionlake.functions.text import present
from auctionlake.operators.execution import (
    broadcast_counted,
    ensure_min_partitions,
    with_column_no_pushdown,
)
from auctionlake.operators.listings import last_per_key
from auctionlake.operators.unify import align_schema, normalize_records
from auctionlake.session import materialize

ARRIVAL_ORDER = ("arrived_at", "file_id")
ZONE_FEED = ("zone_id", "feed")
_SELECTION_ORDER = ("snapshot_date", *ARRIVAL_ORDER)


def filter_feed_files(landed_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Keep files named `<feed>_auctions_<YYYYMMDD>.<extension>` and derive their `feed` and `snapshot_date`."""
    file_name = col("file_name")
    pattern = "|".join(
        rf"{feed.name}_auctions_\d{{8}}\.{feed.extension}" for feed in feeds
    )
    matched_df = landed_df.filter(file_name.rlike(rf"\A(?:{pattern})\z")).withColumn(
        "feed", substring_index(file_name, "_auctions", 1)
    )
    matched_df = with_column_no_pushdown(
        matched_df,
        "snapshot_date",
        parse_compact_date(regexp_extract(file_name, r"\d{8}", 0)),
    )
    return matched_df.filter(col("snapshot_date").isNotNull())


def latest_by_arrival(files: DataFrame) -> DataFrame:
    """Return the last file to arrive for each zone and feed, regardless of the date in its name."""
    return last_per_key(files, ZONE_FEED, ARRIVAL_ORDER, _SELECTION_ORDER)


def latest_by_date(files: DataFrame, as_of: date) -> DataFrame:
    """Return the file with the latest snapshot date up to `as_of` per zone and feed. Ties go to the last arrival."""
    return last_per_key(
        files.filter(col("snapshot_date") <= day(as_of)),
        ZONE_FEED,
        _SELECTION_ORDER,
        _SELECTION_ORDER,
    )


def latest_per_snapshot(files: DataFrame) -> DataFrame:
    """Return the last file to arrive for each snapshot."""
    return last_per_key(files, SNAPSHOT_KEY, ARRIVAL_ORDER, ARRIVAL_ORDER)


def filter_selected_files(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """Keep the files listed in `chosen`, filtering on their arrival dates to prune the scan of file contents."""
    chosen = materialize(chosen.select(*ARRIVAL_ORDER))
    counts_by_day = dict(
        chosen.groupBy(col("arrived_at").cast("date")).count().collect()
    )
    file_ids_df = broadcast_counted(
        chosen.select("file_id"), sum(counts_by_day.values())
    )
    return files.filter(timestamp_in_days("arrived_at", counts_by_day)).join(
        file_ids_df, "file_id", "semi"
    )


def inspect_files(
    files: DataFrame, chosen: DataFrame | None = None, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Split feed files, or only the `chosen` ones, into `header` and `records`, and validate them.

    `status` is `no_header`, `unclosed_quote`, `wide_record`, `missing_header` or `ok`. Valid files
    get a `record_count` and a `short_count` of records with too few fields. Invalid files keep
    their full text in `broken_text`.
    """
    files = ensure_min_partitions(files)
    if chosen is not None:
        files = filter_selected_files(files, chosen)
    steps = _inspection_steps(tuple(feeds))
    validated_df = with_column_no_pushdown(
        files.withColumns(steps["split"]).withColumns(steps["measure"]),
        "status",
        steps["status"],
    )
    return validated_df.withColumns(steps["summarize"]).drop(
        "file_text", "lines", "widths"
    )


def parse_header(lines: Column) -> Column:
    return by_separator(
        lambda separator: delimited.split_fields(get(lines, 0), separator)
    )


def field_counts(lines: Column) -> Column:
    return by_separator(
        lambda separator: transform(
            lines, lambda line: delimited.count_fields(line, separator)
        )
    )


def has_unclosed_final_quote(lines: Column) -> Column:
    last_line = get(lines, array_size(lines) - 1)
    return by_separator(
        lambda separator: delimited.has_unclosed_quote(last_line, separator)
    )


def file_status(
    line_count: Column,
    has_unclosed_quote: Column,
    max_field_count: Column,
    feeds: Sequence[Feed],
) -> Column:
    """Return a file's first validation error, or `ok`. Requires a `header` column."""
    header = col("header")
    min_required_position = select_by_feed(
        lambda feed: least(
            lit(0), *(feed.position_in(header, name) for name in feed.required_columns)
        ),
        feeds,
    )
    return (
        when(line_count == 0, "no_header")
        .when(has_unclosed_quote, "unclosed_quote")
        .when(max_field_count > array_size(header), "wide_record")
        .when(min_required_position < 0, "missing_header")
        .otherwise("ok")
    )


@cache
def _inspection_steps(feeds: tuple[Feed, ...]) -> dict:
    lines = col("lines")
    header = col("header")
    widths = col("widths")
    is_valid = col("status") == "ok"
    header_width = array_size(header)
    record_count = array_size(lines) - 1
    return {
        "split": {
            "lines": by_separator(
                lambda separator: delimited.split_records(col("file_text"), separator)
            )
        },
        "measure": {"header": parse_header(lines), "widths": field_counts(lines)},
        "status": file_status(
            array_size(lines), has_unclosed_final_quote(lines), array_max(widths), feeds
        ),
        "summarize": {
            "records": F.slice(lines, 2, greatest(record_count, lit(0))),
            "record_count": when(is_valid, record_count).cast("bigint"),
            "short_count": when(
                is_valid, array_size(array_remove(widths, header_width))
            ).cast("bigint"),
            "broken_text": when(~is_valid, col("file_text")),
        },
    }


def parse_file_headers(files: DataFrame) -> DataFrame:
    """Keep files with a complete header and parse it into `names`. The rest of each file is not parsed."""
    header_line = by_separator(
        lambda separator: delimited.first_record(col("file_text"), separator)
    )
    with_header_df = with_column_no_pushdown(files, "line", header_line).filter(
        col("line") != ""
    )
    return with_header_df.withColumn(
        "names", _fill_unnamed_headers(_split_record_fields("line"))
    ).drop("file_text", "line")


def explode_file_cells(inspected_df: DataFrame) -> DataFrame:
    """Explode well-formed files into one row per record and header position, even if required headers are missing."""
    well_formed_df = inspected_df.filter(col("status").isin("ok", "missing_header"))
    records_df = _explode_records(
        well_formed_df,
        "file_id",
        "feed",
        _fill_unnamed_headers(col("header")).alias("names"),
    )
    cells_df = records_df.select(
        "*", posexplode_outer("names").alias("column_no", "column_name")
    )
    value = present(get("fields", col("column_no")))
    return cells_df.select(
        "file_id", "row_no", "column_no", "column_name", value.alias("value")
    )


def file_records(
    inspected_df: DataFrame, feeds: Sequence[Feed] = FEEDS, carried: Sequence[str] = ()
) -> DataFrame:
    """Extract the raw records of valid files. Fields are resolved from each file's own header and kept verbatim."""
    field_cols = get_field_columns(feeds)
    file_cols = ("file_id", *SNAPSHOT_KEY, *carried)
    valid_df = inspected_df.filter(col("status") == "ok")
    records_df = _explode_records(
        valid_df, *file_cols, _field_positions(tuple(feeds)).alias("positions")
    )
    field_exprs = (
        f"get(fields, positions[{index}]) AS {column}"
        for index, column in enumerate(field_cols)
    )
    return records_df.selectExpr(*file_cols, "row_no", *field_exprs)


def unified_file_records(inspected_df: DataFrame) -> DataFrame:
    return normalize_records(align_schema(file_records(inspected_df)))


def compute_feed_statuses(zones_df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return one row per zone and feed, marked `ok`, `failed` or `missing` based on the `status` in `chosen`.

    `reason` holds the cause of a failure. `zone_usable` is true if any feed in the zone is `ok`.
    """
    status = col("status")
    expected_df = (
        zones_df.select("zone_id")
        .distinct()
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
    )
    statuses_df = expected_df.join(chosen, list(ZONE_FEED), "left").withColumns(
        {
            "status": when(status.isNull(), "missing")
            .when(status == "ok", "ok")
            .otherwise("failed"),
            "reason": when(status != "ok", status),
        }
    )
    return statuses_df.withColumn(
        "zone_usable", F.max(status == "ok").over(Window.partitionBy("zone_id"))
    )


@cache
def _field_positions(feeds: tuple[Feed, ...]) -> Column:
    header = col("header")
    field_cols = get_field_columns(feeds)
    return select_by_feed(
        lambda feed: array(
            *(feed.position_in(header, column) for column in field_cols)
        ),
        feeds,
    )


def _explode_records(inspected_df: DataFrame, *carried: str | Column) -> DataFrame:
    # A file parsed in chunks spans several rows, each with its own starting row number.
    first_row_no = (
        col("first_row_no") if "first_row_no" in inspected_df.columns else lit(1)
    )
    projected_df = inspected_df.select(
        *carried, "records", first_row_no.alias("row_no")
    )
    # A non-outer explode would add a size filter that makes Spark split each file again.
    records_df = projected_df.select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    numbered_df = records_df.filter(col("place").isNotNull()).withColumn(
        "row_no", col("row_no") + col("place")
    )
    return with_column_no_pushdown(
        numbered_df, "fields", _split_record_fields("record")
    ).drop("records", "place", "record")


@cache
def _split_record_fields(record: str) -> Column:
    return by_separator(
        lambda separator: delimited.split_fields(col(record), separator)
    )


def _fill_unnamed_headers(header: Column) -> Column:
    return transform(
        header,
        lambda name, index: when(name == "", concat(lit("Unnamed: "), index)).otherwise(
            name
        ),
    )


def by_separator(build_expr: Callable[[str], Column]) -> Column:
    """Build a CASE expression that applies `build_expr` with the separator of each row's `feed`."""
    case_expr = F
    for separator in sorted({feed.separator for feed in FEEDS} - {","}):
        case_expr = case_expr.when(
            is_feed(*(feed for feed in FEEDS if feed.separator == separator)),
            build_expr(separator),
        )
    return case_expr.otherwise(build_expr(","))
