"""Parse crawled pages into dated CSV snapshots.

A rerun overwrites only the snapshots for the zones and dates that it collects, so a job can run
incrementally: with `since`, it reads only crawls on or after that date. `crawl_reports/` holds the
outcome of each crawl in the latest run.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from auctionlake.feeds import ALBION, RECORD_KEY, WEB3, Feed
from auctionlake.functions.dates import date_in_days
from auctionlake.operators.crawls import (
    CrawlResult,
    collect_cards,
    collect_details,
    collect_lots,
)
from auctionlake.operators.pages import parse_distinct_pages
from auctionlake.operators.paging import MAX_LOT_PAGES, parse_lot_pages_within_limit
from auctionlake.reporting import warn_on_crawl_issues
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.parquet import write_table
from auctionlake.sources.snapshot_store import CsvSnapshotStore
from auctionlake.sources.tables import Tables


def collect_bank_e_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    max_pages: int = MAX_LOT_PAGES,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the table rows from the bank lot pages, using each crawl's own header. Failed crawls write no snapshot."""
    collected = _lots(Tables(spark, data_dir).dated("list_pages", since), max_pages)
    return store_collected(collected, resolve_output_folder(spark, out_dir))


def collect_albion_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the complete property cards from each crawl. A crawl with none is stored as an empty snapshot."""
    return store_collected(
        _collect_albion(Tables(spark, data_dir).dated("list_pages", since)),
        resolve_output_folder(spark, out_dir),
    )


def collect_web3_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Join each link on the government list pages to its detail page, and store the labelled fields."""
    tables = Tables(spark, data_dir)
    collected = _collect_web3(
        tables.dated("list_pages", since), tables.dated("detail_pages", since)
    )
    return store_collected(collected, resolve_output_folder(spark, out_dir))


def collect_feeds(
    tables: Tables,
    first: date | None,
    last: date | None = None,
    days: Collection[date] | None = None,
) -> list[CrawlResult]:
    """Return the crawl results for all three sites within the optional date bounds, restricted to `days` if given."""
    if days is not None and not days:
        return []
    list_pages, detail_pages = tables.dated("list_pages", first, last), tables.dated(
        "detail_pages", first, last
    )
    if days:
        list_pages, detail_pages = (
            df.filter(date_in_days("snapshot_date", days))
            for df in (list_pages, detail_pages)
        )
    return side_by_side(
        tables.spark,
        lambda: _collect_albion(list_pages),
        lambda: _lots(list_pages),
        lambda: _collect_web3(list_pages, detail_pages),
    )


def get_snapshot_store(
    spark: SparkSession, folder: str, feed: Feed
) -> CsvSnapshotStore:
    """Return the CSV snapshot store for a feed."""
    return CsvSnapshotStore(spark, f"{folder}/snapshots", feed)


def store_collected(collected: CrawlResult, folder: str) -> DataFrame:
    """Write one feed's snapshots and its crawl report, and return the records."""
    spark = collected.records.sparkSession
    feed = collected.feed
    side_by_side(
        spark,
        lambda: get_snapshot_store(spark, folder, feed).replace(
            collected.snapshots, collected.records
        ),
        lambda: report_crawls(collected, folder),
    )
    return collected.records.select(*RECORD_KEY, *feed.columns)


def report_crawls(collected: CrawlResult, folder: str) -> None:
    warn_on_crawl_issues(
        write_table(collected.crawls, f"{folder}/crawl_reports/{collected.feed.name}")
    )


def _lots(list_pages: DataFrame, max_pages: int = MAX_LOT_PAGES) -> CrawlResult:
    return collect_lots(parse_lot_pages_within_limit(list_pages, max_pages), max_pages)


def _collect_albion(list_pages: DataFrame) -> CrawlResult:
    return collect_cards(materialize(parse_distinct_pages(list_pages, [ALBION])))


def _collect_web3(list_pages: DataFrame, detail_pages: DataFrame) -> CrawlResult:
    parsed_pages, detail_page_count = side_by_side(
        list_pages.sparkSession,
        lambda: materialize(parse_distinct_pages(list_pages, [WEB3])),
        detail_pages.count,
    )
    return collect_details(parsed_pages, detail_pages, detail_page_count)
