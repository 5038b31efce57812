"""Match listings and name variants using only equi-joins.

When many rows match each other, the `build_*_edges` operators link each row to one representative.
This gives the same connected components as all pairs would, with an edge count linear in the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    length,
    lit,
    nullif,
    overlay,
    regexp_extract,
    sequence,
    sha2,
    struct,
    substring_index,
    unhex,
)

from auctionlake.feeds import ALBION, BANK_E, is_feed
from auctionlake.functions.quantities import amount
from auctionlake.functions.text import folded
from auctionlake.operators.execution import tiled_join, with_column_no_pushdown
from auctionlake.operators.listings import LISTING_KEY, first_records
from auctionlake.operators.unify import normalize_records
from auctionlake.session import materialize

# A card carries the auction date, which is up to this many days after the bank's submission deadline.
MAX_DAYS_APART = 3
# Fuzzy matching on shorter names produces too many false positives at edit distance 1.
MIN_NAME_LENGTH = 8

LOT_KEY = ("organisation", "city", "reserve_amount", "closing_date")


def extract_cited_lot_id(asset: Column) -> Column:
    """Extract the ID after the first `Re-auction of lot ` in a description, or an empty string if absent."""
    return regexp_extract(asset, r"Re-auction of lot (\d*)", 1)


def listings_with_lot_key(aligned_df: DataFrame, *columns: str) -> DataFrame:
    """Return each listing's first record with `columns` and the join key that identifies a lot on both bank sites.

    An empty organisation or city becomes null, so it never matches in a join.
    """
    listings = first_records(
        aligned_df, "organisation", "location", "deadline", "reserve_price", *columns
    )
    lot_key = struct(
        nullif(folded(col("organisation")), lit("")).alias("organisation"),
        nullif(folded(substring_index("location", ",", 1)), lit("")).alias("city"),
        amount(col("reserve_price")).alias("reserve_amount"),
        col("deadline").cast("date").alias("closing_date"),
    )
    return with_column_no_pushdown(normalize_records(listings), "key", lot_key).select(
        *LISTING_KEY, "source", *columns, "key.*"
    )


def match_unique_lots_to_cards(listings: DataFrame, id_col: str) -> DataFrame:
    """Join `bank_e` rows (`lot`) to `albion` rows (`card`) on the lot key, allowing a date offset of `days_apart`.

    The lot key must be unique within each feed. Otherwise, use `match_all_lots_to_cards`.
    """
    lots, cards = _split_lots_and_cards(listings, id_col)
    return lots.join(cards, list(LOT_KEY))


def match_all_lots_to_cards(listings: DataFrame, id_col: str) -> DataFrame:
    """Return all matching lot-card pairs, supporting many-to-many matches on the lot key."""
    return tiled_join(*_split_lots_and_cards(materialize(listings), id_col), LOT_KEY)


def _split_lots_and_cards(
    listings: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    lots = (
        listings.filter(is_feed(BANK_E))
        .select(col(id_col).alias("lot"), *LOT_KEY)
        .withColumn("days_apart", explode(sequence(lit(0), lit(MAX_DAYS_APART))))
        .withColumn("closing_date", date_add("closing_date", "days_apart"))
    )
    return lots, listings.filter(is_feed(ALBION)).select(
        col(id_col).alias("card"), *LOT_KEY
    )


def build_cross_feed_edges(listings: DataFrame) -> DataFrame:
    """Build edges between listing nodes that give the same connected components as `match_all_lots_to_cards`.

    Listings with the same feed and lot key have the same matches. Only the one with the lowest node ID
    is joined, and the rest are linked to that representative if it has a match.
    """
    group_cols = ["feed", *LOT_KEY]
    representatives = listings.groupBy(*group_cols).agg(F.min("node").alias("head"))
    representative_edges = match_unique_lots_to_cards(representatives, "head").select(
        "lot", "card"
    )
    matched = representatives.join(
        representative_edges.select(explode(array("lot", "card")).alias("head")),
        "head",
        "semi",
    )
    return (
        listings.join(matched, group_cols)
        .select("node", "head")
        .union(representative_edges)
    )


def build_citation_edges(lots: DataFrame) -> DataFrame:
    """Build (`node`, `parent`) edges from each bank lot to the lot referenced by its `cited` ID."""
    parents = lots.select(col("auction_id").alias("cited"), col("node").alias("parent"))
    return (
        lots.filter(col("cited") != "").join(parents, "cited").select("node", "parent")
    )


def build_spelling_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect name nodes at edit distance 1 (one insertion, deletion or substitution).

    Names that are equal after deleting the character at the same position differ by a substitution. A name
    that equals a deletion variant of another differs by a deletion. Matching is therefore exact and needs
    no verification step. Variants are shuffled as SHA-256 digests, which keeps the shuffle size linear
    in the name length.
    """
    long_names = names.filter(length("name") >= MIN_NAME_LENGTH)
    positions = long_names.select(
        "node", "name", explode(sequence(lit(1), length("name"))).alias("place")
    )
    variants = positions.select(
        "node", "place", _digest(overlay("name", lit(""), "place", 1)).alias("rest")
    )

    variant_groups = variants.groupBy("rest", "place").agg(
        F.min("node").alias("head"), count("*").alias("names")
    )
    substitutions = variants.join(
        variant_groups.filter(col("names") > 1), ["rest", "place"]
    )
    name_digests = long_names.select(
        _digest(col("name")).alias("rest"), col("node").alias("head")
    )
    return substitutions.select("node", "head").union(
        variants.join(name_digests, "rest").select("node", "head")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))
