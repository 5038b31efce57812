"""Parse captured pages into tables of grid rows, cards, links and labelled fields.

Pages are parsed in the scan task, in size-bounded slices, and identical pages within a slice are parsed once.
Deduplication happens after parsing, so only the extracted data is shuffled, not the HTML.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrow_udf,
    col,
    isnull,
    md5,
    posexplode_outer,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_type

from auctionlake.feeds import ALBION, BANK_E, SNAPSHOT_KEY, WEB3, Feed, is_feed
from auctionlake.functions import markup
from auctionlake.functions.urls import resolve_url
from auctionlake.operators.bloom import bloom_prefilter
from auctionlake.operators.execution import (
    ensure_min_partitions,
    with_column_no_pushdown,
)
from auctionlake.operators.listings import last_per_key

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

CRAWLED_FEEDS = (ALBION, BANK_E, WEB3)
PAGE_KEY = (*SNAPSHOT_KEY, "page_no")
# Identifies a URL within the `web3` crawl for one zone and date.
URL_KEY = ("zone_id", "snapshot_date", "url")
# A transformation that filters out pages that do not need parsing.
PageSelector = Callable[[DataFrame], DataFrame]

_PAGE_PARSERS = {
    ALBION.name: markup.read_card_page,
    BANK_E.name: markup.read_lot_page,
    WEB3.name: markup.read_link_page,
}
_LIST_PAGE_TYPE = pa.struct(
    {
        "has_next": pa.bool_(),
        "grid": pa.list_(pa.list_(pa.string())),
        "cards": pa.list_(pa.struct(dict.fromkeys(ALBION.columns, pa.string()))),
        "hrefs": pa.list_(pa.string()),
    }
)
_DETAIL_PAGE_TYPE = pa.struct(dict.fromkeys(WEB3.columns, pa.string()))
# Bounds memory use: as Python objects, pages and their parsed content are many times larger than the raw HTML.
_HTML_BYTES_PER_SLICE = 1 << 19


def parse_list_pages(
    list_pages: DataFrame,
    feeds: Sequence[Feed] = CRAWLED_FEEDS,
    selector: PageSelector | None = None,
) -> DataFrame:
    """Parse `html` into `has_next` and, depending on the feed, `grid`, `cards` or `hrefs`.

    `fingerprint` is a hash of the grid only, serialized as JSON to preserve row and cell boundaries.
    """
    parsers = _PAGE_PARSERS
    content = _parse_html_column(
        lambda feed_name, html: parsers[feed_name](html),
        _LIST_PAGE_TYPE,
        "feed",
        "html",
    )
    pages = _select_pages(list_pages, selector).where(is_feed(*feeds))
    parsed = pages.withColumn("content", content).select(
        *PAGE_KEY, "url", "fetched_at", "content.*"
    )
    return parsed.withColumn("fingerprint", md5(to_json("grid")))


def parse_distinct_pages(
    list_pages: DataFrame, feeds: Sequence[Feed] = CRAWLED_FEEDS
) -> DataFrame:
    """Parse list pages and deduplicate them by page key."""
    return parse_list_pages(list_pages, feeds).dropDuplicates(list(PAGE_KEY))


def parse_detail_pages(
    detail_pages: DataFrame, selector: PageSelector | None = None
) -> DataFrame:
    """Parse `html` into the eight labelled fields and add `fetch_failed`, which is true when `html` is null."""
    content = _parse_html_column(markup.read_detail_page, _DETAIL_PAGE_TYPE, "html")
    parsed = _select_pages(detail_pages, selector).withColumns(
        {"content": content, "fetch_failed": col("html").isNull()}
    )
    return parsed.select(*URL_KEY, "fetched_at", "fetch_failed", "content.*")


def parse_linked_details(
    detail_pages: DataFrame, links: DataFrame, max_urls: int
) -> DataFrame:
    """Return the labelled fields from the latest fetch of each URL in `links`, even if it was an error page.

    The latest fetches are identified from key columns only and added to a Bloom filter sized for `max_urls`,
    which drops nearly all other pages in the scan task, before parsing. No HTML is shuffled, regardless of the URL
    count. Among the false positives, older fetches are superseded by the latest one; unlinked URLs stay in the result.
    """
    # After the union, link rows are the ones with a null `fetched_at`.
    keys = detail_pages.select(*URL_KEY, "fetched_at").unionByName(
        links.select(*URL_KEY), allowMissingColumns=True
    )
    last_fetched_at = F.max("fetched_at").alias("fetched_at")
    is_linked = F.max(isnull("fetched_at")).alias("linked")
    latest_fetches = (
        keys.groupBy(*URL_KEY)
        .agg(last_fetched_at, is_linked)
        .where("linked AND fetched_at IS NOT NULL")
        .drop("linked")
    )
    parsed = parse_detail_pages(
        detail_pages, lambda pages: bloom_prefilter(pages, latest_fetches, max_urls)
    )
    return last_per_key(parsed, URL_KEY, ["fetched_at"], WEB3.columns)


def _parse_html_column(
    parser: Callable[..., dict], return_type: pa.StructType, *columns: str
) -> Column:
    """Apply `parser` to each row's `columns`, which must include `html`, using an Arrow UDF.

    Each Arrow batch is split into slices of whole pages, and each slice is yielded before the next is parsed.
    """

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            html_sizes = pc.binary_length(batch.field("html")).fill_null(0).to_numpy()
            _, slice_starts = np.unique(
                (np.cumsum(html_sizes) - html_sizes) // _HTML_BYTES_PER_SLICE,
                return_index=True,
            )
            for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
                column_values = (
                    column.to_pylist() for column in batch[start:end].flatten()
                )
                yield pa.array(list(map(cache(parser), *column_values)), return_type)

    return arrow_udf(parse_batches, from_arrow_type(return_type))(struct(*columns))


def _select_pages(pages: DataFrame, selector: PageSelector | None) -> DataFrame:
    # Apply `ensure_min_partitions` directly to the scan: counting a join's partitions would trigger its shuffles.
    return (
        selector(ensure_min_partitions(pages))
        if selector
        else ensure_min_partitions(pages)
    )


def explode_with_position(
    pages: DataFrame, array_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Explode `array_col` into one row per element (`item_col`) with its 1-based position (`position_col`)."""
    # A non-outer explode would add a size filter that makes Spark parse each page twice.
    exploded = pages.select(
        "*", posexplode_outer(array_col).alias(position_col, item_col)
    ).drop(array_col)
    return exploded.where(col(position_col).isNotNull()).withColumn(
        position_col, col(position_col) + 1
    )


def explode_page_links(pages: DataFrame) -> DataFrame:
    """Explode parsed `web3` pages into one row per link, with its `link_no` and the resolved link as `url`."""
    return with_resolved_url(explode_with_position(pages, "hrefs", "link_no", "href"))


def with_resolved_url(links: DataFrame) -> DataFrame:
    """Resolve `href` against the page's `url`, overwrite `url` with the result and drop `href`."""
    return with_column_no_pushdown(links, "url", _resolved_link_url()).drop("href")


@cache
def _resolved_link_url() -> Column:
    return resolve_url(col("url"), col("href"))


def is_complete(card: Column) -> Column:
    """Return whether all fields of a card are non-null, meaning that their HTML elements were found."""
    return array_size(
        array_compact(array(*(card[name] for name in ALBION.columns)))
    ) == len(ALBION.columns)
