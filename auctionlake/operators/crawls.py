"""Build snapshots from parsed pages: the ordered records and a summary of each crawl."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_size,
    col,
    first,
    get,
    lit,
    transform,
    when,
    zeroifnull,
)

from auctionlake.feeds import ALBION, BANK_E, SNAPSHOT_KEY, WEB3, Feed, is_feed
from auctionlake.operators.execution import skew_safe_join
from auctionlake.operators.pages import (
    URL_KEY,
    PAGE_KEY,
    explode_with_position,
    is_complete,
    parse_linked_details,
    with_resolved_url,
)
from auctionlake.operators.paging import (
    MAX_LOT_PAGES,
    crawl_window,
    preceding_pages_window,
    truncate_at_last_page,
    filter_visited_lot_pages,
)
from auctionlake.session import materialize


@dataclass(frozen=True)
class CrawlResult:
    """The crawl output for one feed.

    `crawls` has one row per crawl, with its `status`, `record_count` and `dropped_count` of incomplete cards.
    `records` contains the records of the crawls whose status is `ok`.
    """

    feed: Feed
    crawls: DataFrame
    records: DataFrame

    @property
    def snapshots(self) -> DataFrame:
        """The successful crawls. Each produces a snapshot, which may be empty."""
        return self.crawls.filter(col("status") == "ok")


def collect_lots(pages_df: DataFrame, max_pages: int = MAX_LOT_PAGES) -> CrawlResult:
    """Extract records from `bank_e` crawls. A crawl's first row is its header, and repeated headers are dropped.

    A crawl fails as `wide_row` if it reads a row wider than the header, or as `no_rows` if it reads no rows.
    """
    full_crawl_window = crawl_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grid, header = col("grid"), col("header")
    has_wide_row = F.max(array_max(transform(grid, array_size))).over(
        full_crawl_window
    ) > array_size(header)
    visited_pages_df = materialize(
        filter_visited_lot_pages(pages_df, max_pages)
        .select(*PAGE_KEY, when(col("kept"), grid).otherwise(array()).alias("grid"))
        .withColumn(
            "header", first(get(grid, 0), ignorenulls=True).over(full_crawl_window)
        )
        .withColumn("items", array_remove(grid, header))
        .select(
            *SNAPSHOT_KEY,
            "items",
            zeroifnull(F.sum(array_size("items")).over(preceding_pages_window())).alias(
                "items_before"
            ),
            when(header.isNull(), "no_rows")
            .when(has_wide_row, "wide_row")
            .otherwise("ok")
            .alias("status"),
            lit(0).alias("dropped"),
            array(
                *(BANK_E.position_in(header, column) for column in BANK_E.columns)
            ).alias("positions"),
        )
    )
    field_exprs = (
        f"get(item, positions[{index}]) AS {column}"
        for index, column in enumerate(BANK_E.columns)
    )
    return CrawlResult(
        BANK_E,
        _summarize_crawls(visited_pages_df),
        _items(visited_pages_df).selectExpr(*SNAPSHOT_KEY, "row_no", *field_exprs),
    )


def collect_cards(pages_df: DataFrame) -> CrawlResult:
    """Extract records from `albion` crawls. Cards missing the element for any field are dropped and counted."""
    card_pages_df = pages_df.filter(is_feed(ALBION)).withColumn(
        "items", F.filter("cards", is_complete)
    )
    visited_pages_df = _with_item_offsets(
        card_pages_df.withColumn("dropped", array_size("cards") - array_size("items"))
    )
    return CrawlResult(
        ALBION,
        _summarize_crawls(visited_pages_df),
        _items(visited_pages_df).select(*SNAPSHOT_KEY, "row_no", "item.*"),
    )


def collect_details(
    pages_df: DataFrame, detail_pages_df: DataFrame, fetch_count: int
) -> CrawlResult:
    """Extract one record per link from `web3` crawls. Fields are empty if no fetched page matches the link's URL."""
    visited_pages_df = _with_item_offsets(
        pages_df.filter(is_feed(WEB3)).withColumns(
            {"items": col("hrefs"), "dropped": lit(0)}
        )
    )
    links_df = with_resolved_url(
        _items(visited_pages_df).withColumnRenamed("item", "href")
    ).select(*SNAPSHOT_KEY, "row_no", "url")
    details_df = parse_linked_details(detail_pages_df, links_df, fetch_count)
    records_df = skew_safe_join(links_df, details_df, URL_KEY, "left").fillna(
        "", WEB3.columns
    )
    return CrawlResult(
        WEB3,
        _summarize_crawls(visited_pages_df),
        materialize(records_df.select(*SNAPSHOT_KEY, "row_no", *WEB3.columns)),
    )


def _with_item_offsets(pages_df: DataFrame) -> DataFrame:
    """Return the visited pages with their item offsets, for crawls that have no page limit and cannot fail."""
    projected_df = pages_df.select(*PAGE_KEY, "has_next", "url", "items", "dropped")
    return materialize(
        truncate_at_last_page(projected_df, items_before=array_size("items"))
    ).withColumn("status", lit("ok"))


def _items(visited_pages_df: DataFrame) -> DataFrame:
    items_df = explode_with_position(
        visited_pages_df.filter(col("status") == "ok"), "items", "item_no", "item"
    )
    return items_df.withColumn(
        "row_no", (col("items_before") + col("item_no")).cast("int")
    )


def _summarize_crawls(visited_pages_df: DataFrame) -> DataFrame:
    return visited_pages_df.groupBy(*SNAPSHOT_KEY, "status").agg(
        F.sum(when(col("status") == "ok", array_size("items"))).alias("record_count"),
        F.sum("dropped").alias("dropped_count"),
    )
