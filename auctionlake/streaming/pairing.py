"""Streaming join of list-page links to their detail pages while both are still being crawled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from auctionlake.feeds import WEB3
from auctionlake.functions.dates import epoch_hours
from auctionlake.operators.execution import tiled_join
from auctionlake.operators.pages import (
    URL_KEY,
    explode_page_links,
    parse_detail_pages,
    parse_list_pages,
)
from auctionlake.operators.unify import union_feeds
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.batch_table import BatchTable
from auctionlake.sources.tables import Tables
from auctionlake.streaming.base import IncrementalJob

_FETCH_KEY_SCHEMA = "zone_id bigint, snapshot_date date, url string"
_LINK_SCHEMA = (
    "zone_id bigint, snapshot_date date, page_no int, link_no int, url string"
)
_DETAIL_SCHEMA = (
    "detail_fetched_at timestamp_ntz, auction_id string, submission_end_date string"
)


class LinkDetailJoin(IncrementalJob):
    """Joins each link to the fetches of its URL in the hour after its list page was fetched.

    Either side may arrive arbitrarily late, so Spark's built-in stream-stream join could never evict
    state. The links and details seen so far are stored in tables partitioned by snapshot date instead,
    and each micro-batch reads only the partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, f"{out_dir}/link_pairing")
        self.links = BatchTable(
            spark,
            f"{self.folder}/links",
            f"{_LINK_SCHEMA}, fetched_at timestamp_ntz",
            "snapshot_date",
        )
        self.details = BatchTable(
            spark,
            f"{self.folder}/details",
            f"{_FETCH_KEY_SCHEMA}, {_DETAIL_SCHEMA}",
            "snapshot_date",
        )
        self.pairs = BatchTable(
            spark, f"{self.folder}/pairs", f"{_LINK_SCHEMA}, {_DETAIL_SCHEMA}"
        )

    def transform(self, list_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
        """Union links and details into one stream, in which detail rows have a null `link_no`."""
        links = explode_page_links(parse_list_pages(list_pages, [WEB3])).select(
            *self.links.schema.names
        )
        details = parse_detail_pages(detail_pages).withColumnRenamed(
            "fetched_at", "detail_fetched_at"
        )
        return union_feeds([links, details.select(*self.details.schema.names)])

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        deduplicated = materialize(batch.distinct())
        dates = [
            row.snapshot_date
            for row in deduplicated.select("snapshot_date").distinct().collect()
        ]
        if not dates:
            return

        def get_existing_and_new_rows(
            table: BatchTable, incoming: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            existing = table.read(before=batch_no, only=dates)
            return existing, materialize(
                incoming.select(*existing.columns).subtract(existing)
            )

        is_link = col("link_no").isNotNull()
        existing_links, new_links = get_existing_and_new_rows(
            self.links, deduplicated.filter(is_link)
        )
        existing_details, new_details = get_existing_and_new_rows(
            self.details, deduplicated.filter(~is_link)
        )
        # Join new links to all details, and existing links to new details only.
        pairs = _join_links_to_details(
            _union_with_order(new_links, existing_links),
            _union_with_order(new_details.union(existing_details), new_details),
        )
        side_by_side(
            self.spark,
            lambda: self.links.commit(new_links, batch_no),
            lambda: self.details.commit(new_details, batch_no),
            lambda: self.pairs.commit(pairs, batch_no),
        )

    def read(self) -> DataFrame:
        """Return all matched pairs, plus the links that are still unmatched, with null detail columns."""
        join_keys = ["zone_id", "snapshot_date", "page_no", "link_no"]
        return (
            self.links.read()
            .drop("fetched_at")
            .join(self.pairs.read().drop("url"), join_keys, "left")
        )


def stream_link_detail_join(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Left join links to the detail pages fetched within the following hour, keeping unmatched links."""
    tables = Tables(spark, data_dir)
    job = LinkDetailJoin(spark, resolve_output_folder(spark, out_dir))
    return job.catch_up(
        tables.stream("list_pages", files_per_batch),
        tables.stream("detail_pages", files_per_batch),
    )


def _union_with_order(*dfs: DataFrame) -> DataFrame:
    return union_feeds(
        df.withColumn("turn", lit(index)) for index, df in enumerate(dfs)
    )


def _join_links_to_details(links: DataFrame, details: DataFrame) -> DataFrame:
    """Range join with the hour in the join key, so a frequently fetched URL is compared within only two hourly buckets."""
    listed_at = col("fetched_at")
    fetched_at = col("detail_fetched_at")
    links_by_hour = links.withColumn(
        "hour", explode(array(epoch_hours(listed_at), epoch_hours(listed_at) + 1))
    )
    candidates = tiled_join(
        links_by_hour,
        details.withColumn("hour", epoch_hours(fetched_at)),
        [*URL_KEY, "hour", "turn"],
    )
    return candidates.filter(
        fetched_at.between(listed_at, listed_at + expr("INTERVAL 60 MINUTES"))
    )
