"""Entity resolution for re-auctions, cross-posted lots and spelling variants of bank names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when, zeroifnull

from auctionlake.feeds import ALBION, BANK_E, is_feed
from auctionlake.functions.quantities import safe_divide
from auctionlake.functions.text import folded, is_present
from auctionlake.operators.execution import skew_safe_join
from auctionlake.operators.graph import (
    find_roots,
    assign_node_ids,
    with_connected_component,
)
from auctionlake.operators.listings import first_records, with_reserve_amount
from auctionlake.operators.matching import (
    build_cross_feed_edges,
    build_citation_edges,
    extract_cited_lot_id,
    listings_with_lot_key,
    match_all_lots_to_cards,
    build_spelling_edges,
)
from auctionlake.operators.unify import align_schema, union_feeds
from auctionlake.session import materialize
from auctionlake.sources.tables import Tables


def cross_feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bank lots to property cards with the same bank, city and price, and deadlines within days of each other."""
    pairs = match_all_lots_to_cards(
        listings_with_lot_key(Tables(spark, data_dir).aligned([BANK_E, ALBION])),
        "auction_id",
    )
    matches = pairs.withColumnsRenamed({"lot": "bank_e_id", "card": "albion_id"})
    return matches.select(
        "bank_e_id", "albion_id", "organisation", "city", "reserve_amount", "days_apart"
    )


def reauction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each bank lot to the root of its re-auction chain, with its round number and price ratio to the root.

    A lot whose citations lead into a cycle has no root.
    """
    lots = with_reserve_amount(
        first_records(
            _records_with_cited_id(Tables(spark, data_dir)), "cited", "reserve_price"
        )
    )
    lots = assign_node_ids(lots.select("auction_id", "cited", "reserve_amount"))
    edges = materialize(build_citation_edges(lots))
    lots_with_root = (
        lots.join(edges, "node", "left")
        .join(find_roots(edges), "node", "left")
        .withColumn(
            "root", when(col("parent").isNull(), col("node")).otherwise(col("root"))
        )
    )
    roots = lots.select("node", "auction_id", "reserve_amount").toDF(
        "root", "root_id", "root_amount"
    )
    return lots_with_root.join(roots, "root", "left").select(
        "auction_id",
        when(col("parent").isNotNull(), col("cited")).alias("parent_id"),
        "root_id",
        when(col("root").isNotNull(), zeroifnull("steps") + 1)
        .cast("int")
        .alias("round_no"),
        safe_divide(col("reserve_amount"), col("root_amount")).alias("price_ratio"),
    )


def same_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same property across re-auctions and both bank sites, so buyers see no duplicates."""
    tables = Tables(spark, data_dir)
    records = union_feeds(
        [
            align_schema(_records_with_cited_id(tables), [BANK_E]),
            tables.aligned([ALBION]),
        ]
    )
    listings = assign_node_ids(listings_with_lot_key(records, "cited"))
    edges = build_cross_feed_edges(listings).union(
        build_citation_edges(listings.filter(is_feed(BANK_E)))
    )

    members = with_connected_component(
        listings.select("node", "source", "auction_id"), edges
    )
    min_listing_key = F.min(
        struct(
            col("source").alias("group_source"),
            col("auction_id").alias("group_auction_id"),
        )
    )
    groups = members.groupBy("component").agg(
        min_listing_key.alias("least"), count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, ["component"]).select(
        "source", "auction_id", "least.*", "group_size"
    )


def organisation_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bank name spellings connected by single typos, using the most frequent as the canonical name."""
    spelling_counts = (
        Tables(spark, data_dir)
        .aligned([BANK_E, ALBION])
        .groupBy("organisation")
        .count()
    )
    names = assign_node_ids(
        spelling_counts.filter(is_present(col("organisation")))
        .groupBy(folded(col("organisation")).alias("name"))
        .agg(F.sum("count").alias("record_count"))
        .filter(col("name") != "")
    )
    members = with_connected_component(names, build_spelling_edges(names))
    groups = members.groupBy("component").agg(
        min_by("name", struct(-col("record_count"), "name")).alias("standard_name"),
        count("*").alias("group_size"),
    )
    return skew_safe_join(members, groups, ["component"]).select(
        "name", "record_count", "standard_name", "group_size"
    )


def _records_with_cited_id(tables: Tables) -> DataFrame:
    """Return bank records with the lot id they cite, extracted early to avoid shuffling the descriptions."""
    return tables.records(BANK_E).withColumn(
        "cited", extract_cited_lot_id(col("asset"))
    )
