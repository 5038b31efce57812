"""Read raw files from a landing folder using the `landed_files` table schema.

Files are stored in `zone_id=<n>/` subfolders. Without zones, they are stored in the folder itself and
default to zone 1. A file's arrival time is its modification time in UTC, and its id is a hash of its path and that
time. Spark opens files only when their content is selected, so filtering on metadata costs only a file listing.
Spark does not list zero-byte files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substring_index,
    url_decode,
    xxhash64,
)

from auctionlake.functions.dates import utc_timestamp_lit, to_utc_ntz

DEFAULT_ZONE_ID = 1

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing_folder(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Return one row per file with its full text. Files modified before `since` are not opened."""
    files = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    files = _filter_modified_since(
        files.withColumn("path", col("_metadata.file_path")), since
    )
    return files.select(
        *_delivery_metadata_columns(),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def read_landing_chunks(
    spark: SparkSession, folder: str, chunk_lines: int, since: date | None = None
) -> DataFrame:
    """Read candidate feed files as chunks of up to `chunk_lines` lines; `chunk_no` gives their order.

    Each task reads a byte range, so files can be any size. A missing trailing newline is added.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*_auctions_*", lineSep="\n"
    )
    lines = reader.text(folder).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("modificationTime"),
        col("_metadata.file_block_start").alias("range_start"),
        concat("value", lit("\n")).alias("line"),
    )
    numbered = _filter_modified_since(lines, since).withColumn(
        "line_no", monotonically_increasing_id()
    )
    chunk_no = struct(
        "range_start", expr(f"line_no DIV {chunk_lines}").alias("run")
    ).alias("chunk_no")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    chunks = numbered.groupBy("path", "modificationTime", chunk_no).agg(
        sorted_lines.alias("lines")
    )
    return chunks.select(
        *_delivery_metadata_columns(),
        "chunk_no",
        make_valid_utf8(array_join("lines.line", "")).alias("chunk"),
    )


def _filter_modified_since(files: DataFrame, since: date | None) -> DataFrame:
    return (
        files.filter(col("modificationTime") >= utc_timestamp_lit(since))
        if since
        else files
    )


def _delivery_metadata_columns() -> list[Column]:
    zone_id = regexp_extract("path", r".*/zone_id=(-?\d+)/", 1).try_cast("bigint")
    return [
        xxhash64("path", "modificationTime").alias("file_id"),
        coalesce(zone_id, lit(DEFAULT_ZONE_ID)).alias("zone_id"),
        url_decode(
            replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
        ).alias("file_name"),
        to_utc_ntz(col("modificationTime")).alias("arrived_at"),
    ]
