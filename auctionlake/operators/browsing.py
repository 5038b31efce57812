"""Queries on the combined dataset that back the filter page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from auctionlake.feeds import (
    DAYS_LEFT_COLUMN,
    FEEDS,
    SNAPSHOT_KEY,
    feed_rank,
    source_label,
)
from auctionlake.functions.dates import days_left
from auctionlake.operators.execution import skew_safe_join
from auctionlake.operators.snapshots import with_snapshot_sequence
from auctionlake.operators.unify import normalize_records

ALL_SOURCES = "All"


def filter_by_source(combined_df: DataFrame, source: str) -> DataFrame:
    """Filter to one source, letting Catalyst prune the scans of the other feeds. `All` applies no filter."""
    return (
        combined_df
        if source == ALL_SOURCES
        else combined_df.filter(col("source") == source)
    )


def filter_by_day_range(
    combined_df: DataFrame, day_range: tuple[int, int] | None
) -> DataFrame:
    """Filter by an inclusive range of days left. If the range is None, keep all rows, including undated ones."""
    return (
        combined_df
        if day_range is None
        else combined_df.filter(col(DAYS_LEFT_COLUMN).between(*day_range))
    )


def preview_per_zone(combined_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows per zone by feed and `row_no`, with their `position`; limited before the shuffle."""
    ranked_df = combined_df.withColumn("feed_rank", feed_rank())
    position = row_number().over(
        Window.partitionBy("zone_id").orderBy("feed_rank", "row_no")
    )
    return (
        ranked_df.withColumn("position", position)
        .filter(col("position") <= limit)
        .drop("feed_rank")
    )


def build_filter_options(combined_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Build each zone's source options (`All`, then each non-empty source) with the bounds of the days slider.

    The slider never starts below 0 and spans at least one day. Its bounds are null if no row has a deadline.
    """
    source_stats_df = combined_df.groupBy("zone_id", "source").agg(
        count("*").alias("row_count"),
        F.min(DAYS_LEFT_COLUMN).alias("least"),
        F.max(DAYS_LEFT_COLUMN).alias("greatest"),
    )
    options_df = (
        source_stats_df.unionByName(
            zones_df.withColumn("row_count", lit(0)), allowMissingColumns=True
        )
        .withColumn("source_choice", explode(array(lit(ALL_SOURCES), "source")))
        .filter(col("source_choice").isNotNull())
        .groupBy("zone_id", "source_choice")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    option_window = Window.partitionBy("zone_id").orderBy(
        col("source_choice") != ALL_SOURCES, "source_choice"
    )
    has_deadline = col("least").isNotNull()
    min_days = greatest("least", lit(0))
    return options_df.select(
        "zone_id",
        "source_choice",
        row_number().over(option_window).alias("position"),
        "row_count",
        when(has_deadline, min_days).alias("min_days"),
        when(has_deadline, greatest("greatest", min_days + 1)).alias("max_days"),
    )


def count_request_matches(
    requests_df: DataFrame, snapshots_df: DataFrame, aligned_df: DataFrame
) -> DataFrame:
    """Count the rows matching each request's filter as of the request date, and find their earliest deadline.

    Requests are never joined directly to records. Records are pre-aggregated by snapshot and closing date, and
    requests are deduplicated by their filter parameters, so a high-traffic zone adds little extra cost.
    """
    query_key = struct(
        "zone_id",
        col("requested_at").cast("date").alias("as_of"),
        coalesce("source_choice", lit(ALL_SOURCES)).alias("source_choice"),
        "min_days",
        "max_days",
    )
    request_queries_df = requests_df.select(
        "request_id", query_key.alias("question")
    ).distinct()

    as_of = col("question.as_of")
    min_days = col("question.min_days")
    max_days = col("question.max_days")
    query_feeds_df = (
        requests_df.select("zone_id", query_key.alias("question"))
        .distinct()
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
        .filter(col("question.source_choice").isin(lit(ALL_SOURCES), source_label()))
    )
    is_latest = (col("snapshot_date") <= as_of) & (
        col("next_date").isNull() | (as_of < col("next_date"))
    )
    query_snapshots_df = skew_safe_join(
        query_feeds_df,
        with_snapshot_sequence(snapshots_df),
        ["zone_id", "feed"],
        condition=is_latest,
    )
    closing_counts_df = (
        normalize_records(aligned_df.select(*SNAPSHOT_KEY, "deadline"))
        .groupBy(*SNAPSHOT_KEY, col("deadline").cast("date").alias("closing_date"))
        .agg(count("*").alias("row_count"), F.min("deadline").alias("deadline"))
    )
    in_range = days_left(col("closing_date"), as_of).between(min_days, max_days)
    query_results_df = (
        query_snapshots_df.join(closing_counts_df, list(SNAPSHOT_KEY))
        .filter(min_days.isNull() | max_days.isNull() | in_range)
        .groupBy("question")
        .agg(
            F.sum("row_count").alias("match_count"),
            F.min("deadline").alias("earliest_deadline"),
        )
    )
    return skew_safe_join(
        request_queries_df, query_results_df, ["question"], "left"
    ).select(
        "request_id",
        "question.zone_id",
        "question.as_of",
        zeroifnull("match_count").alias("match_count"),
        "earliest_deadline",
    )
