"""Replay a changelog of signed records to get the store's point-in-time state and the changes since then.

`aligned_df` is the store before its first delivery, ready for `normalize_records`. `changelog` holds unified records
with a `sign` and their delivery's `file_id` and `arrived_at`. Any state is a signed sum of the two, so files are
never reparsed, deliveries can be applied in any order, and no task has to hold an entire snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from auctionlake.feeds import (
    DAYS_LEFT_COLUMN,
    IBBI,
    SNAPSHOT_KEY,
    UNIFIED_COLUMNS,
    is_feed,
)
from auctionlake.functions.dates import day, timestamp_ntz_lit
from auctionlake.operators.alerting import filter_upcoming
from auctionlake.operators.changes import SIGN, added, net_changes, negate_changes
from auctionlake.operators.execution import broadcast_if_small, semi_join_on_keys
from auctionlake.operators.listings import has_listing_id
from auctionlake.operators.snapshots import join_snapshots, latest_snapshots
from auctionlake.operators.unify import normalize_records, union_feeds, with_days_left

CHANGE_COUNT_COLUMNS = (
    "added_count",
    "withdrawn_count",
    "amended_count",
    "moved_count",
)

_RECORD_COLUMNS = (*SNAPSHOT_KEY, "row_no", *UNIFIED_COLUMNS)


def replay_records_before(
    aligned_df: DataFrame, changelog: DataFrame, cutoff: date
) -> DataFrame:
    """Return unified records with all deliveries before `cutoff` applied. Only changed snapshots are aggregated."""
    changelog = changelog.filter(_arrived_before(cutoff)).select(*_RECORD_COLUMNS, SIGN)
    changed_snapshots = changelog.select(*SNAPSHOT_KEY).distinct()
    unchanged = normalize_records(
        aligned_df.join(
            broadcast_if_small(changed_snapshots), list(SNAPSHOT_KEY), "anti"
        )
    ).select(*_RECORD_COLUMNS)
    baseline = normalize_records(
        join_snapshots(aligned_df, changed_snapshots, "semi")
    ).select(*_RECORD_COLUMNS)
    return unchanged.unionByName(net_changes(added(baseline), changelog).drop(SIGN))


def upcoming_count_deltas(
    aligned_df: DataFrame,
    changelog: DataFrame,
    versions: DataFrame,
    sent_at: date,
    as_of: date,
    threshold: int,
) -> DataFrame:
    """Diff each zone's upcoming rows for a run date against the state before `sent_at`, as signed counts.

    `versions` has one row per stored snapshot (null `arrived_at`) and one per applied delivery. The diff ignores a
    record's snapshot and row number. Feeds without new deliveries are skipped, and only upcoming rows are shuffled.
    """
    was_known = col("arrived_at").isNull() | _arrived_before(sent_at)
    side = col("side")
    versions = semi_join_on_keys(
        versions, versions.filter(~was_known).select("zone_id", "feed").distinct()
    )
    previous, current = (
        added(latest_snapshots(df, as_of))
        for df in (versions.filter(was_known), versions)
    )
    signed_snapshots = (
        negate_changes(previous).union(current).withColumnRenamed(SIGN, "side")
    )

    baseline = added(normalize_records(join_snapshots(aligned_df, signed_snapshots)))
    changes = join_snapshots(changelog, signed_snapshots).filter((side > 0) | was_known)
    upcoming = filter_upcoming(
        with_days_left(union_feeds([baseline, changes]), day(as_of)), threshold
    )
    return net_changes(
        upcoming.select(
            "zone_id",
            *UNIFIED_COLUMNS,
            DAYS_LEFT_COLUMN,
            (col(SIGN) * side).cast("bigint").alias(SIGN),
        )
    )


def count_changes_by_file(changelog: DataFrame) -> DataFrame:
    """Compute the `CHANGE_COUNT_COLUMNS` for each `file_id` in the changelog.

    An added and a withdrawn record count as one move if they differ only in position. Of the remaining records,
    such a pair for the same listing counts as one amendment. Pairs are counted without being materialized.
    """
    added_count = col("added_count")
    withdrawn_count = col("withdrawn_count")

    def reclassify_pairs(
        counts: DataFrame, output_col: str, pair_count: Column
    ) -> DataFrame:
        return counts.withColumns(
            {
                output_col: pair_count,
                "added_count": added_count - pair_count,
                "withdrawn_count": withdrawn_count - pair_count,
            }
        )

    def sum_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
        return counts.groupBy(*group_cols).agg(
            *(
                F.sum(name).alias(name)
                for name in CHANGE_COUNT_COLUMNS
                if name in counts.columns
            )
        )

    counts_by_content = changelog.groupBy("file_id", "feed", *UNIFIED_COLUMNS).agg(
        count_if(col(SIGN) > 0).alias("added_count"),
        count_if(col(SIGN) < 0).alias("withdrawn_count"),
    )
    counts_by_id = sum_counts(
        reclassify_pairs(
            counts_by_content, "moved_count", least(added_count, withdrawn_count)
        ),
        "file_id",
        "feed",
        "auction_id",
    )
    amended_count = when(
        has_listing_id() & ~is_feed(IBBI), least(added_count, withdrawn_count)
    ).otherwise(0)
    return sum_counts(
        reclassify_pairs(counts_by_id, "amended_count", amended_count), "file_id"
    )


def _arrived_before(cutoff: date) -> Column:
    return col("arrived_at") < timestamp_ntz_lit(cutoff)
