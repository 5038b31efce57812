"""Normalize stored records to the unified schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from auctionlake.feeds import (
    ALBION,
    BANK_E,
    COMBINED_COLUMNS,
    DAYS_LEFT_COLUMN,
    IBBI,
    RECORD_KEY,
    UNIFIED_COLUMNS,
    WEB3,
    Feed,
    feed_rank,
    is_feed,
)
from auctionlake.operators.ordering import BlockOrder, block_for_number, with_position
from auctionlake.operators.unify import normalize_records, with_days_left
from auctionlake.session import resolve_output_folder
from auctionlake.sources.parquet import write_partitioned_table
from auctionlake.sources.tables import Tables


def normalize_ibbi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all stored liquidation notices. The company number is used as the id."""
    return _normalize_feed(spark, data_dir, IBBI)


def normalize_albion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all stored property cards. The category is the first word of the heading."""
    return _normalize_feed(spark, data_dir, ALBION)


def normalize_bank_e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all stored bank lots. The category comes from the unnamed column at position 13."""
    return _normalize_feed(spark, data_dir, BANK_E)


def normalize_web3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all stored government listings. Organisation and state come from the organisation chain."""
    return _normalize_feed(spark, data_dir, WEB3)


def listing_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the records of all feeds to one table partitioned by snapshot date, with the days left as of that date.

    `position` numbers the rows within each zone and date, ordered by feed and then by source row number.
    """
    block = feed_rank() * 65536 + block_for_number("row_no")
    order = BlockOrder(["snapshot_date", "zone_id"], block, ["row_no"], by_range=True)
    numbered = with_position(Tables(spark, data_dir).aligned(), order)
    history = with_days_left(normalize_records(numbered), col("snapshot_date")).select(
        *COMBINED_COLUMNS, "position"
    )
    return write_partitioned_table(
        history,
        f"{resolve_output_folder(spark, out_dir)}/listing_history",
        "snapshot_date",
    )


def filter_capture_scope(
    spark: SparkSession, data_dir: str, *, horizon_days: int = 7
) -> DataFrame:
    """Filter to the requested crawl scope: upcoming cards, and government lots closing within `horizon_days`.

    The sites also return expired and far-future lots. Each record is evaluated as of its own snapshot date.
    """
    records = with_days_left(
        normalize_records(Tables(spark, data_dir).aligned([ALBION, WEB3])),
        col("snapshot_date"),
    )
    days_left = col(DAYS_LEFT_COLUMN)
    return records.filter(
        (days_left >= 0) & (is_feed(ALBION) | (days_left < horizon_days))
    ).select(*COMBINED_COLUMNS)


def deduplicate_web3_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null records and exact duplicates within each government snapshot, counting occurrences in `copies`."""
    records = (
        Tables(spark, data_dir).records(WEB3).dropna(how="all", subset=WEB3.columns)
    )
    deduplicated = records.groupBy("zone_id", "snapshot_date", *WEB3.columns).agg(
        F.min("row_no").alias("row_no"), count("*").alias("copies")
    )
    return deduplicated.select(*RECORD_KEY, *WEB3.columns, "copies")


def _normalize_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return normalize_records(Tables(spark, data_dir).aligned([feed])).select(
        *RECORD_KEY, *UNIFIED_COLUMNS
    )
