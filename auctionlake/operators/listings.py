"""Operators on listings. A listing is all records with the same `auction_id` and feed, across zones and days.

Deduplication uses an aggregate rather than a ranking window, so partial aggregation reduces a listing's
records before the shuffle, no matter how many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from auctionlake.functions.quantities import amount
from auctionlake.functions.text import PLACEHOLDER, is_present
from auctionlake.operators.execution import with_column_no_pushdown

# The ID comes first because Spark sorts by a prefix of the first key.
LISTING_KEY = ("auction_id", "feed")
RECORD_ORDER = ("snapshot_date", "zone_id", "row_no")


def has_listing_id() -> Column:
    auction_id = col("auction_id")
    return auction_id.isNotNull() & is_present(auction_id) & (auction_id != PLACEHOLDER)


def filter_with_listing_id(records_df: DataFrame) -> DataFrame:
    """Keep the records whose `auction_id` is present and not a placeholder."""
    return records_df.filter(has_listing_id())


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return `columns` from the first row for each key, ordered by `order_cols`."""
    return _select_row_per_key(min_by, df, key_cols, order_cols, columns)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return `columns` from the last row for each key, ordered by `order_cols`."""
    return _select_row_per_key(max_by, df, key_cols, order_cols, columns)


def first_records(records_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the earliest record of each listing."""
    return first_per_key(
        filter_with_listing_id(records_df), LISTING_KEY, RECORD_ORDER, columns
    )


def latest_listing_records(records_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest record of each listing."""
    return last_per_key(
        filter_with_listing_id(records_df), LISTING_KEY, RECORD_ORDER, columns
    )


def with_reserve_amount(df: DataFrame) -> DataFrame:
    """Add `reserve_amount`, the numeric value parsed from `reserve_price`."""
    return with_column_no_pushdown(df, "reserve_amount", amount(col("reserve_price")))


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(struct(*columns), struct(*order_cols)).alias("picked")
    )
    return deduplicated_df.select(*key_cols, "picked.*")
