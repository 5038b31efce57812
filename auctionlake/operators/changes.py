"""Signed change rows, and snapshot digests for change detection.

A row with `sign` 1 is an insert and one with -1 is a retraction. Change rows are only ever summed, so their
order does not matter and a snapshot of any size can be distributed across tasks.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    zeroifnull,
)

from auctionlake.feeds import SNAPSHOT_KEY, Feed, select_by_feed
from auctionlake.operators.execution import with_column_no_pushdown
from auctionlake.operators.unify import union_feeds

SIGN = "sign"


def added(df: DataFrame) -> DataFrame:
    return df.withColumn(SIGN, lit(1))


def negate_changes(changes_df: DataFrame, amount: str = SIGN) -> DataFrame:
    """Negate the `amount` column to produce the retractions of these changes."""
    return changes_df.withColumn(amount, -col(amount))


def net_changes(*change_dfs: DataFrame, amount: str = SIGN) -> DataFrame:
    """Sum `amount` grouped by all other columns and drop rows that net to zero. Nulls compare as equal."""
    changes_df = union_feeds(change_dfs)
    total = F.sum(amount).cast(changes_df.schema[amount].dataType).alias(amount)
    return (
        changes_df.groupBy(*(name for name in changes_df.columns if name != amount))
        .agg(total)
        .filter(col(amount) != 0)
    )


def with_snapshot_digests(
    snapshots_df: DataFrame, records_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each snapshot's `record_count` and a `digest` of the row numbers and source fields of its raw records.

    Records are hashed individually and 120 bits of each hash are summed, so no task needs a whole snapshot.
    """
    hashed_df = with_column_no_pushdown(records_df, "hash", _record_hash())
    high_sum, low_sum = (
        F.sum(conv(substring("hash", start, 15), 16, 10).cast("decimal(28, 0)"))
        for start in (1, 16)
    )
    hash_sums_df = hashed_df.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("record_count"), high_sum.alias("high"), low_sum.alias("low")
    )
    joined_df = snapshots_df.join(hash_sums_df, list(SNAPSHOT_KEY), how).withColumn(
        "record_count", zeroifnull("record_count")
    )
    digest = sha2(concat_ws(":", "record_count", "high", "low"), 256)
    return joined_df.withColumn("digest", digest).drop("high", "low")


@cache
def _record_hash() -> Column:
    def serialize_record(feed: Feed) -> Column:
        # Length-prefix each field to keep boundaries unambiguous and distinguish null from any string.
        fields = (
            coalesce(concat(octet_length(name), lit(":"), name), lit("-"))
            for name in feed.columns
        )
        return concat_ws(",", "row_no", *fields)

    return sha2(select_by_feed(serialize_record), 256)
