"""Extract content from captured pages and report on crawl quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    when,
)

from auctionlake.feeds import ALBION, BANK_E, SNAPSHOT_KEY, WEB3
from auctionlake.operators.execution import skew_safe_join
from auctionlake.operators.ordering import with_previous_row
from auctionlake.operators.pages import (
    URL_KEY,
    PAGE_KEY,
    parse_distinct_pages,
    explode_with_position,
    is_complete,
    explode_page_links,
    parse_detail_pages,
    parse_list_pages,
)
from auctionlake.operators.paging import MAX_LOT_PAGES, page_order, with_crawl_cutoff
from auctionlake.session import materialize
from auctionlake.sources.tables import Tables

_PAGE_KEY_COLUMNS = ("zone_id", "snapshot_date", "page_no")


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text of each row in the first table of every bank lot page, including header rows."""
    pages = parse_distinct_pages(Tables(spark, data_dir).read("list_pages"), [BANK_E])
    return explode_with_position(pages, "grid", "row_no", "cells").select(
        *_PAGE_KEY_COLUMNS, "row_no", "cells"
    )


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the property cards from every page. A field is null if its HTML element is missing."""
    pages = parse_distinct_pages(Tables(spark, data_dir).read("list_pages"), [ALBION])
    cards = explode_with_position(pages, "cards", "card_no", "card")
    return cards.select(
        *_PAGE_KEY_COLUMNS,
        "card_no",
        "card.*",
        is_complete(col("card")).alias("complete"),
    )


def extract_detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the absolute URL of every detail link on the government list pages, keeping duplicates."""
    links = explode_page_links(
        parse_distinct_pages(Tables(spark, data_dir).read("list_pages"), [WEB3])
    )
    return links.select(*_PAGE_KEY_COLUMNS, "link_no", col("url").alias("detail_url"))


def extract_labelled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight labelled fields from every detail page fetch. Missing fields are empty strings."""
    fetches = parse_detail_pages(Tables(spark, data_dir).read("detail_pages"))
    return fetches.select(*URL_KEY, "fetched_at", *WEB3.columns).distinct()


def page_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the table on each bank lot page to detect duplicate pages served by the site."""
    pages = parse_list_pages(Tables(spark, data_dir).read("list_pages"), [BANK_E])
    fingerprints = materialize(pages.select(*PAGE_KEY, "fingerprint").distinct())
    first_pages = fingerprints.groupBy(*SNAPSHOT_KEY, "fingerprint").agg(
        F.min("page_no").alias("first_page_no")
    )
    repeats_previous = coalesce(
        col("fingerprint") == col("previous.fingerprint"), lit(False)
    )
    flagged_pages = with_previous_row(
        fingerprints, page_order(), "fingerprint"
    ).withColumn("repeats_previous", repeats_previous)
    joined = skew_safe_join(
        flagged_pages, first_pages, [*SNAPSHOT_KEY, "fingerprint"], "left"
    )
    return joined.select(
        *_PAGE_KEY_COLUMNS, "fingerprint", "first_page_no", "repeats_previous"
    )


def crawl_page_cutoff(
    spark: SparkSession, data_dir: str, *, max_pages: int = MAX_LOT_PAGES
) -> DataFrame:
    """Report whether each captured page is within its crawl's pagination cutoff, and the crawl's stop reason."""
    return _load_pages_with_cutoff(spark, data_dir, max_pages).select(
        *PAGE_KEY, "has_next", "kept", "stop_reason"
    )


def crawl_counts(
    spark: SparkSession, data_dir: str, *, max_pages: int = MAX_LOT_PAGES
) -> DataFrame:
    """Count the pages and items of each crawl, and the items dropped because their page is past the cutoff."""
    is_kept = col("kept")
    item_count = col("items")
    return (
        _load_pages_with_cutoff(spark, data_dir, max_pages)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("pages_captured"),
            count_if(is_kept).alias("pages_kept"),
            F.sum(when(is_kept, item_count).otherwise(0)).alias("items_kept"),
            F.sum(when(~is_kept, item_count).otherwise(0)).alias("items_cut"),
            F.max(when(is_kept, item_count)).cast("bigint").alias("max_page_items"),
        )
    )


def detail_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked detail pages to refetch: those never fetched, or whose latest fetch failed or had no values."""
    tables = Tables(spark, data_dir)
    links = explode_page_links(
        parse_distinct_pages(tables.read("list_pages"), [WEB3])
    ).filter(col("url").isNotNull())
    link_counts = links.groupBy(*URL_KEY).agg(count("*").alias("link_count"))

    outcome = when(col("fetch_failed"), "fetch_failed").when(
        concat(*WEB3.columns) == "", "no_values"
    )
    fetch_summaries = (
        parse_detail_pages(tables.read("detail_pages"))
        .select(*URL_KEY, "fetched_at", outcome.otherwise("ok").alias("outcome"))
        .distinct()
        .groupBy(*URL_KEY)
        .agg(
            max_by("outcome", "fetched_at").alias("reason"),
            count("*").alias("fetch_count"),
        )
    )
    url_statuses = link_counts.join(fetch_summaries, list(URL_KEY), "left").fillna(
        {"reason": "not_fetched", "fetch_count": 0}
    )
    return url_statuses.filter(col("reason") != "ok").select(
        *URL_KEY, "reason", "link_count", "fetch_count"
    )


def unlinked_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched URLs that no captured list page of the same crawl links to, with their fetch counts.

    Many such URLs in one crawl indicate missing list pages, and therefore missing notices. Detail pages are not parsed.
    """
    tables = Tables(spark, data_dir)
    links = (
        explode_page_links(parse_list_pages(tables.read("list_pages"), [WEB3]))
        .select(*URL_KEY)
        .distinct()
    )
    fetch_aggregates = count_distinct("fetched_at").alias("fetch_count"), F.max(
        "fetched_at"
    ).alias("last_fetched_at")
    return (
        tables.read("detail_pages")
        .groupBy(*URL_KEY)
        .agg(*fetch_aggregates)
        .join(links, list(URL_KEY), "anti")
    )


def _load_pages_with_cutoff(
    spark: SparkSession, data_dir: str, max_pages: int
) -> DataFrame:
    """Load each page with its crawl cutoff and its `items` count: cards, links, or table rows after the first."""
    item_count = greatest(
        array_size("cards"), array_size("hrefs"), array_size("grid") - 1, lit(0)
    )
    pages = parse_list_pages(Tables(spark, data_dir).read("list_pages"))
    summaries = pages.select(
        *PAGE_KEY, "has_next", "fingerprint", item_count.alias("items")
    ).distinct()
    return with_crawl_cutoff(materialize(summaries), max_pages)
