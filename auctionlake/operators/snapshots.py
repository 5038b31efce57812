"""Select the effective snapshot for each zone, feed and run date, and build the combined rows from it.

Selection uses the snapshot list rather than the records, because the latest snapshot may be empty
and must not fall back to an older one. Each zone and feed has at most one snapshot per day,
so window partitions are bounded by the number of days, regardless of zone size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    row_number,
    sequence,
)

from auctionlake.feeds import SNAPSHOT_KEY
from auctionlake.functions.dates import day, date_in_days
from auctionlake.operators.execution import broadcast_counted
from auctionlake.operators.unify import normalize_records, with_days_left
from auctionlake.session import materialize


def feed_window() -> WindowSpec:
    """Return a window partitioned by zone and feed, ordered by ascending snapshot date."""
    return Window.partitionBy("zone_id", "feed").orderBy("snapshot_date")


def latest_snapshots(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the latest snapshot per zone and feed dated on or before `as_of`, regardless of arrival time."""
    eligible = snapshots.filter(col("snapshot_date") <= day(as_of))
    return eligible.groupBy("zone_id", "feed").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def join_snapshots(
    records: DataFrame,
    snapshots: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join records to a snapshot table whose non-key columns are all numbers or dates.

    Snapshots are first counted per date. The dates are used to prune the scan of `records`, and the total
    count determines whether to broadcast the snapshots, which avoids shuffling the records.
    """
    snapshots = materialize(snapshots)
    counts_by_date = dict(snapshots.groupBy("snapshot_date").count().collect())
    pruned_records = records.filter(date_in_days("snapshot_date", counts_by_date))
    return pruned_records.join(
        broadcast_counted(snapshots, sum(counts_by_date.values())),
        [*SNAPSHOT_KEY, *also_on],
        how,
    )


def build_combined_rows(
    aligned_df: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    """Return the unified records of the given `snapshots`, with the days left as of the run date."""
    return with_days_left(
        normalize_records(join_snapshots(aligned_df, snapshots, "semi")), day(as_of)
    )


def with_snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """Return distinct snapshots with `snapshot_no`, `previous_date` and `next_date` within each zone and feed."""
    return (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "snapshot_no": row_number().over(feed_window()),
                "previous_date": lag("snapshot_date").over(feed_window()),
                "next_date": lead("snapshot_date").over(feed_window()),
            }
        )
    )


def compute_validity_periods(
    snapshots: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the run date range, `serves_from` to `serves_to`, in which each snapshot was the latest available."""
    known_from = greatest("snapshot_date", F.min("arrived_at").cast("date"))
    later_snapshots_window = (
        Window.partitionBy("zone_id", "feed")
        .orderBy(desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_on = F.min("known_from").over(later_snapshots_window)
    return (
        snapshots.filter(col("snapshot_date") <= day(end_date))
        .groupBy(*SNAPSHOT_KEY)
        .agg(known_from.alias("known_from"))
        .select(
            *SNAPSHOT_KEY,
            greatest("known_from", day(start_date)).alias("serves_from"),
            least(date_sub(superseded_on, 1), day(end_date)).alias("serves_to"),
        )
        .filter(col("serves_from") <= col("serves_to"))
    )


def build_combined_rows_by_day(aligned_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Build the combined rows for each run date (`as_of`) in `periods`, joining and parsing each record only once."""
    records = normalize_records(join_snapshots(aligned_df, periods))
    daily_records = records.withColumn(
        "as_of", explode(sequence("serves_from", "serves_to"))
    )
    return with_days_left(daily_records, col("as_of"))
