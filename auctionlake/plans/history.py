"""Day-over-day change history for listings.

Each job first aggregates to one row per listing and day. Subsequent window partitions are therefore
bounded by the number of days, however many duplicates a listing has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    inline,
    lag,
    lead,
    lit,
    row_number,
    session_window,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from auctionlake.feeds import (
    LISTING_FEEDS,
    LISTING_VALUE_COLUMNS,
    SNAPSHOT_KEY,
    is_feed,
    source_label,
)
from auctionlake.functions.dates import days_left
from auctionlake.functions.quantities import safe_divide
from auctionlake.operators.execution import broadcast_if_small
from auctionlake.operators.listings import (
    LISTING_KEY,
    last_per_key,
    filter_with_listing_id,
    with_reserve_amount,
)
from auctionlake.operators.snapshots import with_snapshot_sequence
from auctionlake.operators.unify import dated, normalize_records, union_feeds
from auctionlake.session import resolve_output_folder
from auctionlake.sources.parquet import write_table
from auctionlake.sources.tables import Tables

# Keys of unlisted snapshots that have records (e.g. after an interrupted publish) are broadcast up to about 10 MB.
_MAX_BROADCAST_UNLISTED = 100_000
# Epoch day used for null dates; sorts before every valid date.
_NULL_DATE_SENTINEL = -(2**32)


def listing_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table with one row per listing version, valid from its first day until the next version."""
    records = filter_with_listing_id(Tables(spark, data_dir).aligned(LISTING_FEEDS))
    daily_records = _latest_per_day(
        normalize_records(records), LISTING_KEY, ["zone_id", "row_no"]
    )
    values = struct(*LISTING_VALUE_COLUMNS)
    window = _date_window(*LISTING_KEY, date="day")
    version_starts = daily_records.withColumn(
        "unchanged", values.eqNullSafe(lag(values).over(window))
    ).filter("NOT unchanged")
    versions = version_starts.select(
        source_label(),
        "auction_id",
        row_number().over(window).alias("version_no"),
        *LISTING_VALUE_COLUMNS,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
    )
    return write_table(
        versions, f"{resolve_output_folder(spark, out_dir)}/listing_versions"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the listings that appeared, changed or vanished since a zone's previous snapshot.

    A vanished listing is not necessarily closed, since a snapshot may be partial.
    """
    tables = Tables(spark, data_dir)
    records = tables.aligned(LISTING_FEEDS)
    snapshots = tables.read("feed_snapshots")
    key = (*LISTING_KEY, "zone_id")
    daily_records = _latest_per_day(
        normalize_records(
            filter_with_listing_id(_drop_orphan_records(records, snapshots))
        ),
        key,
        ["row_no"],
    )
    window = _date_window(*key, date="day")
    previous_seen_date = lag("snapshot_date").over(window)
    changed_names = (
        when(~col(name).eqNullSafe(lag(name).over(window)), name)
        for name in LISTING_VALUE_COLUMNS
    )
    observations = daily_records.select(
        *key,
        "snapshot_date",
        previous_seen_date.alias("seen_before"),
        lead("snapshot_date").over(window).alias("seen_next"),
        when(previous_seen_date.isNotNull(), concat_ws(",", *changed_names)).alias(
            "differing"
        ),
    )
    # A listing unchanged since the previous day and present the next day emits no change, so drop it before the join.
    is_stable = datediff("seen_next", "seen_before").eqNullSafe(2) & (
        col("differing") == ""
    )
    candidates = (
        observations.filter(~is_stable)
        .join(with_snapshot_sequence(snapshots), list(SNAPSHOT_KEY))
        .withColumns(
            {
                "appeared": ~col("previous_date").eqNullSafe(col("seen_before")),
                "vanishes": ~col("next_date").eqNullSafe(col("seen_next")),
            }
        )
    )

    def build_change(
        change_type: str,
        old_date_col: str,
        new_date_col: str,
        diff_col: str | None = None,
    ) -> Column:
        return struct(
            col(new_date_col).alias("snapshot_date"),
            "auction_id",
            col(old_date_col).alias("previous_date"),
            lit(change_type).alias("change"),
            (col(diff_col) if diff_col else lit(None).cast("string")).alias(
                "changed_columns"
            ),
        )

    is_changed = col("previous_date").isNotNull() & (col("differing") != "")
    upsert_event = when(
        col("appeared"), build_change("appeared", "previous_date", "snapshot_date")
    ).when(
        is_changed,
        build_change("changed", "previous_date", "snapshot_date", "differing"),
    )
    delete_event = when(
        col("vanishes"), build_change("vanished", "snapshot_date", "next_date")
    )
    changes = candidates.select(
        "zone_id", source_label(), inline(array(upsert_event, delete_event))
    )
    return changes.filter(col("change").isNotNull())


def deadline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row each time a listing's deadline was extended or brought forward, with the days of notice."""
    old = col("old_deadline")
    new = col("new_deadline")
    return (
        dated(
            normalize_records(
                filter_with_listing_id(Tables(spark, data_dir).aligned(LISTING_FEEDS))
            )
        )
        .groupBy(*LISTING_KEY, "snapshot_date")
        .agg(F.max("deadline").alias("new_deadline"))
        .withColumn("old_deadline", lag(new).over(_date_window(*LISTING_KEY)))
        .filter(old != new)
        .select(
            source_label(),
            "auction_id",
            "snapshot_date",
            old,
            new,
            when(new > old, "extended").otherwise("advanced").alias("direction"),
            days_left(new, old).alias("shift_days"),
            days_left(old, col("snapshot_date")).alias("notice_days"),
        )
    )


def reserve_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change in a listing's reserve price, using each day's minimum positive price."""
    old = col("old_amount")
    new = col("new_amount")
    return (
        with_reserve_amount(
            filter_with_listing_id(Tables(spark, data_dir).aligned(LISTING_FEEDS))
        )
        .filter(col("reserve_amount") > 0)
        .groupBy(*LISTING_KEY, "snapshot_date")
        .agg(F.min("reserve_amount").alias("new_amount"))
        .withColumn("old_amount", lag(new).over(_date_window(*LISTING_KEY)))
        .filter(old != new)
        .select(
            source_label(),
            "auction_id",
            "snapshot_date",
            old,
            new,
            safe_divide(new, old).alias("price_ratio"),
        )
    )


def listing_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive zone snapshots that contain a listing. A day with no snapshot is not a gap."""
    tables = Tables(spark, data_dir)
    observations = (
        filter_with_listing_id(tables.aligned(LISTING_FEEDS))
        .select(*SNAPSHOT_KEY, "auction_id")
        .distinct()
    )
    # Gaps and islands: the number of snapshots the listing has missed so far is constant within a run.
    missed_count = col("snapshot_no") - row_number().over(
        _date_window(*LISTING_KEY, "zone_id")
    )
    spells = (
        observations.join(
            with_snapshot_sequence(tables.read("feed_snapshots")), list(SNAPSHOT_KEY)
        )
        .withColumn("missed", missed_count)
        .groupBy(*LISTING_KEY, "zone_id", "missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshot_count"),
            F.max(col("next_date").isNull()).alias("still_shown"),
        )
    )
    spell_no = (
        row_number()
        .over(Window.partitionBy(*LISTING_KEY, "zone_id").orderBy("missed"))
        .alias("spell_no")
    )
    return spells.select(
        "zone_id",
        source_label(),
        "auction_id",
        spell_no,
        "first_date",
        "last_date",
        "snapshot_count",
        "still_shown",
    )


def _drop_orphan_records(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Drop records whose snapshot is missing from `snapshots`. Comparing only keys avoids shuffling the records."""
    known_keys = snapshots.filter(is_feed(*LISTING_FEEDS)).select(
        *SNAPSHOT_KEY, lit(True).alias("known")
    )
    all_keys = (
        union_feeds([records.select(*SNAPSHOT_KEY), known_keys])
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("known").alias("known"))
    )
    orphan_keys = all_keys.filter(col("known").isNull()).select(*SNAPSHOT_KEY)
    return records.join(
        broadcast_if_small(orphan_keys, _MAX_BROADCAST_UNLISTED),
        list(SNAPSHOT_KEY),
        "anti",
    )


def _latest_per_day(
    records: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last record's values by `order_by` per `key` and `snapshot_date`, adding a `day` that sorts by date.

    Each date gets its own session window. Spark still deduplicates each day before the shuffle, but
    partitions by `key` alone, so a later window over `key` ordered by `day` needs no extra shuffle or sort.
    """
    # Dates map to timestamps one second apart, which exceeds the session gap. Session windows drop null timestamps.
    event_time = timestamp_seconds(
        coalesce(unix_date("snapshot_date"), lit(_NULL_DATE_SENTINEL))
    )
    sessionized = records.withColumn("day", session_window(event_time, "1 millisecond"))
    return last_per_key(
        sessionized, [*key, "day"], order_by, ["snapshot_date", *LISTING_VALUE_COLUMNS]
    )


def _date_window(*key: str, date: str = "snapshot_date") -> WindowSpec:
    return Window.partitionBy(*key).orderBy(date)
