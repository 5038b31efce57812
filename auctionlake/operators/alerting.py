"""Subscription validation, matching and digest messages.

A subscription matches the rows in its zone whose deadline is within its threshold. These are always
a prefix of the zone's rows sorted by urgency, so counting and ranking happen once per zone, and
subscriptions are joined to individual rows only when the pairs themselves are the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    format_string,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from auctionlake.feeds import DAYS_LEFT_COLUMN
from auctionlake.functions.text import split_trimmed
from auctionlake.operators.execution import (
    TILE_SIZE,
    estimate_join_partitions,
    skew_safe_join,
    with_column_no_pushdown,
)
from auctionlake.operators.ordering import BlockOrder, with_position
from auctionlake.session import materialize

DEFAULT_THRESHOLD_DAYS = 7

# Digest templates. Recipients' mail rules depend on this wording.
SUBJECT = "Auction Alerts - Upcoming Deadlines (%s)"
BODY_WITHOUT_MATCHES = (
    "No auctions with submission deadlines between 0 and %d days. No CSV file attached."
)
BODY_WITH_MATCHES = "Found %d auctions with submission deadlines between 0 and %d days.\n\nFull details are attached in the CSV file."

OUTBOX_COLUMNS = (
    "subscription_id",
    "zone_id",
    "sender",
    "recipients",
    "match_count",
    "subject",
    "body",
    "has_attachment",
)

# Rows with the same deadline day are salted into this many blocks for ranking.
_BLOCKS_PER_DAY = 1024
_TILE_KEY = ("zone_id", "stretch", "lane")


def check_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Parse recipients into `addresses`, apply the default threshold, and add `valid` and a rejection `reason`."""
    addresses = col("addresses")
    reason = (
        when(coalesce("sender", lit("")) == "", "no_sender")
        .when(array_size(addresses) == 0, "no_recipients")
        .when(exists(addresses, lambda address: ~address.contains("@")), "bad_address")
    )
    parsed = subscriptions.withColumns(
        {
            "addresses": split_trimmed(coalesce("recipients", lit("")), ","),
            "days_threshold": coalesce("days_threshold", lit(DEFAULT_THRESHOLD_DAYS)),
        }
    )
    return with_column_no_pushdown(parsed, "reason", reason).withColumn(
        "valid", col("reason").isNull()
    )


def filter_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return check_subscriptions(subscriptions).filter("valid")


def filter_upcoming(
    combined: DataFrame, threshold: int = DEFAULT_THRESHOLD_DAYS
) -> DataFrame:
    """Return the rows with 0 to `threshold` days left, inclusive; the default spans eight calendar days."""
    return combined.filter(col(DAYS_LEFT_COLUMN).between(0, threshold))


def rank_by_urgency(upcoming: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `position` in ascending order of days left, per group or globally.

    Rows of the same day are salted into blocks by a hash, so their order is arbitrary but deterministic.
    Without `group_cols`, the output is also sorted by position.
    """
    salt = pmod(
        xxhash64("zone_id", "source", shiftright("row_no", 12)), lit(_BLOCKS_PER_DAY)
    )
    block = col(DAYS_LEFT_COLUMN).cast("bigint") * _BLOCKS_PER_DAY + salt
    ranked = with_position(
        upcoming,
        BlockOrder(
            group_cols, block, ["zone_id", "source", "row_no"], by_range=not group_cols
        ),
    )
    return ranked if group_cols else ranked.sortWithinPartitions("position")


def with_match_counts(
    subscriptions: DataFrame, combined: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add `match_count` and `next_deadline` to rows that have a `zone_id` and a `days_threshold`.

    `zones` lists the zones that have data, including those with zero rows. The count is null for any other zone.
    """
    daily_counts = (
        combined.filter(col(DAYS_LEFT_COLUMN) >= 0)
        .groupBy("zone_id", DAYS_LEFT_COLUMN)
        .agg(count("*").alias("closing"), F.min("deadline").alias("deadline"))
    )
    return with_match_counts_from_daily(subscriptions, daily_counts, zones)


def with_match_counts_from_daily(
    subscriptions: DataFrame, daily_counts: DataFrame, zones: DataFrame
) -> DataFrame:
    """Like `with_match_counts`, but from `closing` counts per zone and days left, with an optional earliest `deadline`."""
    daily_counts = daily_counts.withColumnRenamed(DAYS_LEFT_COLUMN, "from_day")
    zones = zones.select(
        "zone_id",
        lit(0).alias("closing"),
        lit(None).cast("timestamp_ntz").alias("deadline"),
    )
    # The range with a null `from_day` sorts first and covers thresholds below the zone's earliest deadline.
    zone_window = Window.partitionBy("zone_id").orderBy("from_day")
    day_ranges = daily_counts.unionByName(zones, allowMissingColumns=True).select(
        "zone_id",
        "from_day",
        lead("from_day").over(zone_window).alias("until_day"),
        F.sum("closing").over(zone_window).alias("match_count"),
        F.min("deadline").over(zone_window).alias("next_deadline"),
    )
    threshold = col("days_threshold")
    from_day = col("from_day")
    until_day = col("until_day")
    in_range = (from_day.isNull() | (from_day <= threshold)) & (
        until_day.isNull() | (threshold < until_day)
    )
    return skew_safe_join(
        subscriptions, day_ranges, ["zone_id"], "left", in_range
    ).drop("from_day", "until_day")


def with_message(matched: DataFrame, as_of: date) -> DataFrame:
    """Add `subject`, `body` and `has_attachment` based on `match_count` and `days_threshold`."""
    has_matches = col("match_count") > 0
    body = when(
        has_matches, format_string(BODY_WITH_MATCHES, "match_count", "days_threshold")
    ).otherwise(format_string(BODY_WITHOUT_MATCHES, "days_threshold"))
    return matched.withColumns(
        {
            "subject": lit(SUBJECT % as_of.isoformat()),
            "body": body,
            "has_attachment": has_matches,
        }
    )


def compose_digests(
    subscriptions: DataFrame, combined: DataFrame, zones: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per subscription with its message, or the `reason` it is skipped, such as `no_data`."""
    return build_digests_from_matches(
        with_match_counts(check_subscriptions(subscriptions), combined, zones), as_of
    )


def build_digests_from_matches(matched: DataFrame, as_of: date) -> DataFrame:
    """Like `compose_digests`, but for checked subscriptions that already have a `match_count`."""
    digests = with_message(matched, as_of)
    reason = coalesce("reason", when(col("match_count").isNull(), "no_data"))
    with_recipients = digests.withColumn("recipients", array_join("addresses", ","))
    return with_recipients.select(
        *OUTBOX_COLUMNS, "days_threshold", reason.alias("reason")
    )


@dataclass(frozen=True)
class TileAssignment:
    """The partitioning of the subscription-to-row join into tiles.

    `subscribers` has one row per subscription and tile it belongs to. Tiles are distributed over
    `parts` partitions, and the `part` column holds the partition id.
    """

    subscribers: DataFrame
    parts: int
    size: int


def assign_tiles(matched: DataFrame, size: int = TILE_SIZE) -> TileAssignment:
    """Bucket each zone's subscriptions by hash (`lane`) and its rows by position (`stretch`), about `size` per bucket.

    Joining on the zone alone would send a zone that is large on both sides to a single task. The partition
    count scales with the number of output pairs, which is known in advance from `match_count`.
    """
    with_matches = materialize(
        matched.filter(col("match_count") > 0).select(
            "subscription_id", "zone_id", "match_count"
        )
    )
    pair_count = with_matches.select(zeroifnull(F.sum("match_count"))).first()[0]
    num_partitions = estimate_join_partitions(matched.sparkSession, pair_count)

    bucket_counts = with_matches.groupBy("zone_id").agg(
        ceil(count("*") / size).alias("lanes")
    )
    subscribers = skew_safe_join(with_matches, bucket_counts, ["zone_id"]).select(
        *with_matches.columns,
        pmod(xxhash64("subscription_id"), "lanes").alias("lane"),
        explode(sequence(lit(0), _row_bucket("match_count", size))).alias("stretch"),
    )
    return TileAssignment(
        subscribers.withColumn("part", pmod(F.hash(*_TILE_KEY), lit(num_partitions))),
        num_partitions,
        size,
    )


def join_subscriptions_to_matches(
    tiles: TileAssignment, ranked: DataFrame
) -> DataFrame:
    """Join each subscription to the first `match_count` rows of its zone, by `position` in `ranked`.

    Each side is replicated once per tile it belongs to, and nothing else is shuffled. The explicit partition
    count stops adaptive query execution from coalescing tiles because their input is small.
    """
    subscribers = tiles.subscribers
    join_key = list(_TILE_KEY)
    bucketed_rows = ranked.withColumn("stretch", _row_bucket("position", tiles.size))
    replicated_rows = bucketed_rows.join(
        subscribers.select(*join_key).distinct(), ["zone_id", "stretch"]
    )
    pairs = subscribers.repartition(tiles.parts, *join_key).join(
        replicated_rows.repartition(tiles.parts, *join_key).hint("merge"), join_key
    )
    return pairs.filter(col("position") <= col("match_count")).select(
        "subscription_id", "part", *ranked.columns
    )


def _row_bucket(position_col: str, size: int) -> Column:
    return expr(f"({position_col} - 1) DIV {size}")
