"""Pagination stop conditions. A capture can include pages past the end of a crawl, which must be ignored.

A crawl stops after its `last_page`, the first page without an enabled Next control. A `bank_e` crawl also
stops before a page with `no_table`, before a `repeated_page`, or at its `page_limit`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, count, lag, lit, row_number, when

from auctionlake.feeds import BANK_E, SNAPSHOT_KEY, is_feed
from auctionlake.operators.execution import broadcast_if_small, skew_safe_join
from auctionlake.operators.listings import first_per_key
from auctionlake.operators.ordering import (
    BlockOrder,
    block_for_number,
    with_exclusive_cumsum,
)
from auctionlake.operators.pages import PAGE_KEY, parse_list_pages

# The bank site can paginate indefinitely, so each crawl is capped at this many pages.
MAX_LOT_PAGES = 200


def page_order() -> BlockOrder:
    """Return a block ordering by page number that scales to crawls of any length."""
    return BlockOrder(SNAPSHOT_KEY, block_for_number("page_no"), ["page_no"])


def crawl_window() -> WindowSpec:
    """Return a per-crawl window ordered by page number. Use only for crawls bounded by a page limit."""
    return Window.partitionBy(*SNAPSHOT_KEY).orderBy("page_no")


def preceding_pages_window() -> WindowSpec:
    return crawl_window().rowsBetween(Window.unboundedPreceding, -1)


def filter_within_page_limit(
    list_pages: DataFrame, max_pages: int = MAX_LOT_PAGES
) -> DataFrame:
    """Drop `bank_e` pages beyond the crawl's page limit, using only page numbers so that they are never parsed."""
    page_no = col("page_no")
    lot_pages = list_pages.filter(is_feed(BANK_E)).select(*PAGE_KEY)
    pages_at_limit = _limit_pages_per_crawl(lot_pages.distinct(), max_pages).filter(
        col("place") == max_pages
    )
    limits = broadcast_if_small(
        pages_at_limit.select(*SNAPSHOT_KEY, page_no.alias("limit"))
    )
    pages_with_limit = list_pages.join(limits, list(SNAPSHOT_KEY), "left")
    return pages_with_limit.filter(page_no <= coalesce("limit", page_no)).drop("limit")


def parse_lot_pages_within_limit(
    list_pages: DataFrame, max_pages: int = MAX_LOT_PAGES
) -> DataFrame:
    """Parse and deduplicate `bank_e` pages within the limit. Deduplication and crawl windows share one shuffle."""
    parsed = parse_list_pages(
        list_pages, [BANK_E], lambda pages: filter_within_page_limit(pages, max_pages)
    )
    return parsed.repartition(*SNAPSHOT_KEY).dropDuplicates(list(PAGE_KEY))


def filter_visited_lot_pages(
    pages: DataFrame, max_pages: int = MAX_LOT_PAGES
) -> DataFrame:
    """Return parsed `bank_e` pages up to and including each crawl's stop page, with `kept` and `stop_reason`."""
    fingerprint = col("fingerprint")
    stop_reason = (
        when(fingerprint.isNull(), "no_table")
        .when(fingerprint == lag(fingerprint).over(crawl_window()), "repeated_page")
        .when(~col("has_next"), "last_page")
        .when(col("place") == max_pages, "page_limit")
    )
    flagged = _limit_pages_per_crawl(
        pages.filter(is_feed(BANK_E)), max_pages
    ).withColumn("stop_reason", stop_reason)
    visited = flagged.withColumn(
        "ends_before", count("stop_reason").over(preceding_pages_window())
    ).filter("ends_before = 0")
    return visited.select(
        *pages.columns, _is_page_kept(col("stop_reason")).alias("kept"), "stop_reason"
    )


def truncate_at_last_page(pages: DataFrame, **totals: Column) -> DataFrame:
    """Truncate crawls without a page limit after their last page, adding exclusive cumulative sums of `totals`."""
    pages_with_totals = with_exclusive_cumsum(
        pages, page_order(), ends_before=(~col("has_next")).cast("int"), **totals
    )
    return pages_with_totals.filter("ends_before = 0").drop("ends_before")


def with_crawl_cutoff(pages: DataFrame, max_pages: int = MAX_LOT_PAGES) -> DataFrame:
    """Add a `kept` flag to every parsed page and a `stop_reason` to each crawl's stop page.

    The stop page is found by aggregation, so no task sorts an entire crawl. `pages` is scanned more than once.
    """
    page_no = col("page_no")
    stop_page = col("stop_page")
    reason = col("reason")
    lot_stops = (
        filter_visited_lot_pages(pages, max_pages)
        .select(*PAGE_KEY, "stop_reason")
        .dropna()
    )
    last_pages = pages.filter(~is_feed(BANK_E) & ~col("has_next")).select(
        *PAGE_KEY, lit("last_page")
    )
    stop_candidates = lot_stops.union(last_pages).toDF(
        *SNAPSHOT_KEY, "stop_page", "reason"
    )
    cutoffs = first_per_key(
        stop_candidates, SNAPSHOT_KEY, ["stop_page"], ["stop_page", "reason"]
    )
    return skew_safe_join(pages, cutoffs, SNAPSHOT_KEY, "left").select(
        *pages.columns,
        (
            stop_page.isNull()
            | (page_no < stop_page)
            | ((page_no == stop_page) & _is_page_kept(reason))
        ).alias("kept"),
        when(page_no == stop_page, reason).alias("stop_reason"),
    )


def _limit_pages_per_crawl(pages: DataFrame, max_pages: int) -> DataFrame:
    # Spark applies a row-number limit both before and after the shuffle.
    return pages.withColumn("place", row_number().over(crawl_window())).filter(
        col("place") <= max_pages
    )


def _is_page_kept(stop_reason: Column) -> Column:
    return stop_reason.isNull() | stop_reason.isin("last_page", "page_limit")
