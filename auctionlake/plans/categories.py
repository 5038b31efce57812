"""Infer a shared category taxonomy for all feeds from the listing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    nullif,
    split,
)

from auctionlake.feeds import ALBION, BANK_E, LISTING_FEEDS, is_feed
from auctionlake.functions.text import present, words
from auctionlake.operators.listings import first_records, last_per_key
from auctionlake.operators.matching import (
    LOT_KEY,
    listings_with_lot_key,
    match_unique_lots_to_cards,
)
from auctionlake.operators.unify import normalize_records, union_feeds
from auctionlake.session import materialize, side_by_side
from auctionlake.sources.tables import Tables

# Smoothing prior added to the vote total. A category needs more than half of the smoothed total,
# so one or two spurious matches cannot establish a mapping.
_PRIOR_VOTES = 2


def align_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed's category labels to a shared category, so that one filter works across sources.

    The result joins to unified rows on `source` and `category`. The bank site has the most descriptive
    categories, so the others are mapped onto them using the first matching rule, recorded in `evidence`:

    - `same_name`: a bank category has the same name, ignoring case and punctuation.
    - `same_lots`: most bank lots matched to cards of this category have the same bank category.
    - `same_words`: most bank lots whose description contains a word of this category have the same bank category.
    - `none`: the category has no match and is added to the shared taxonomy under its own name.

    Bank categories that map to the same card category are merged under that name, since a filter
    could not distinguish their cards. A label with no words, such as a dash, has a null shared category.
    `feed_share` is the category's fraction of its feed's records, which a UI can use to hide rare categories.
    """
    tables = Tables(spark, data_dir)
    counts = (
        normalize_records(tables.aligned(LISTING_FEEDS).drop("deadline"))
        .groupBy("feed", "source", "category")
        .count()
    )
    categories, lot_votes, word_votes = side_by_side(
        spark,
        lambda: materialize(
            counts.withColumn("name", _normalize_category_name(col("category")))
        ),
        lambda: materialize(_count_lot_votes(tables)),
        lambda: materialize(_count_word_votes(tables)),
    )
    names = categories.select("feed", "name").distinct()
    merged_categories = _find_merged_categories(lot_votes)
    name_tokens = names.withColumn("word", explode(split("name", " ")))

    candidates_by_ascending_priority = {
        "same_words": name_tokens.join(
            _majority_vote(word_votes, "word", "shared"), "word"
        ).drop("word"),
        "same_lots": _majority_vote(lot_votes, "name", "shared")
        .unionByName(merged_categories)
        .withColumn("feed", lit(ALBION.name)),
        "same_name": _match_by_name(names),
    }
    candidates = union_feeds(
        df.withColumns({"evidence": lit(evidence), "strength": lit(priority)})
        for priority, (evidence, df) in enumerate(
            candidates_by_ascending_priority.items()
        )
    )
    order_columns = ["strength", "confidence", "shared"]
    best_matches = last_per_key(
        candidates,
        ["feed", "name"],
        order_columns,
        ["shared", "evidence", "confidence"],
    )
    aligned = (
        categories.join(best_matches, ["feed", "name"], "left")
        .join(
            merged_categories.select("shared", col("name").alias("broader")),
            "shared",
            "left",
        )
        .withColumn("shared", coalesce("broader", "shared", "name"))
    )
    feed_sizes = categories.groupBy("feed").agg(F.sum("count").alias("feed_size"))
    return aligned.join(feed_sizes, "feed").select(
        "source",
        "category",
        col("shared").alias("shared_category"),
        coalesce("evidence", lit("none")).alias("evidence"),
        "confidence",
        col("count").alias("record_count"),
        (col("count") / col("feed_size")).alias("feed_share"),
    )


def _match_by_name(names: DataFrame) -> DataFrame:
    matches = names.join(names.filter(is_feed(BANK_E)).select("name"), "name")
    return matches.withColumns({"shared": col("name"), "confidence": lit(1.0)})


def _count_lot_votes(tables: Tables) -> DataFrame:
    """Count card-to-lot matches for each pair of card category (`name`) and bank category (`shared`).

    Each lot key counts once, so a key shared by many listings cannot dominate the vote or cause join fan-out.
    """
    listings = listings_with_lot_key(tables.aligned([BANK_E, ALBION]), "category")
    category_per_key = listings.groupBy("feed", *LOT_KEY).agg(
        F.min(_normalize_category_name(col("category"))).alias("name")
    )
    votes = match_unique_lots_to_cards(category_per_key, "name").select(
        col("card").alias("name"), col("lot").alias("shared")
    )
    return votes.dropna().groupBy("name", "shared").count()


def _count_word_votes(tables: Tables) -> DataFrame:
    """Count the lots in each bank category (`shared`) whose description contains each `word`."""
    lots = first_records(tables.records(BANK_E), "asset", "unnamed_13")
    descriptions = lots.select(
        "asset", _normalize_category_name(present(col("unnamed_13"))).alias("shared")
    )
    votes = descriptions.select(
        explode(array_distinct(words(col("asset")))).alias("word"), "shared"
    )
    return votes.dropna().groupBy("word", "shared").count()


def _majority_vote(
    vote_counts: DataFrame, key_column: str, candidate_column: str
) -> DataFrame:
    top_candidates = vote_counts.groupBy(key_column).agg(
        max_by(candidate_column, "count").alias(candidate_column),
        (F.max("count") / (F.sum("count") + _PRIOR_VOTES)).alias("confidence"),
    )
    return top_candidates.filter(col("confidence") > 0.5)


def _find_merged_categories(lot_votes: DataFrame) -> DataFrame:
    """Return the bank categories (`shared`) that map to the same card category (`name`) as another bank category."""
    bank_to_card = _majority_vote(lot_votes, "shared", "name")
    return bank_to_card.join(
        bank_to_card.groupBy("name").count().filter("count > 1"), "name", "semi"
    )


def _normalize_category_name(category: Column) -> Column:
    return nullif(array_join(words(category), " "), lit(""))
