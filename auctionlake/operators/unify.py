"""Map feed-specific fields to the unified schema in two shuffle-free steps.

`align_schema` only renames columns, and `normalize_records` parses the values. Jobs that need a small
subset of the records filter between the two steps to avoid parsing the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from auctionlake.feeds import (
    DAYS_LEFT_COLUMN,
    FEEDS,
    LISTING_VALUE_COLUMNS,
    Feed,
    select_by_feed,
    get_field_columns,
    is_feed,
    source_label,
)
from auctionlake.functions.dates import days_left, parse_date
from auctionlake.functions.text import PLACEHOLDER, is_present, present
from auctionlake.operators.execution import with_column_no_pushdown

_ALIGNED_COLUMNS = ("auction_id", *LISTING_VALUE_COLUMNS)


def align_schema(records: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Rename each record's raw fields to the unified column names and drop unmapped fields.

    Columns missing from a feed are filled with a dash. `feed` and all other non-field columns pass through.
    """
    field_cols = get_field_columns(feeds)
    passthrough_cols = [
        f"`{name}`" for name in records.columns if name not in field_cols
    ]

    def build_case_expr(name: str) -> str:
        branches = (
            f"WHEN '{feed.name}' THEN {feed.mapping.get(name, repr(PLACEHOLDER))}"
            for feed in feeds
        )
        return f"CASE feed {' '.join(branches)} END AS {name}"

    return records.selectExpr(
        *passthrough_cols, *map(build_case_expr, _ALIGNED_COLUMNS)
    )


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def normalize_records(aligned_df: DataFrame) -> DataFrame:
    """Apply each feed's normalization rules to the unified columns present in `aligned_df`, and add `source`.

    `deadline` is parsed once even if nothing downstream uses it, so drop it first when it is not needed.
    """
    if "deadline" in aligned_df.columns:
        aligned_df = with_column_no_pushdown(aligned_df, "deadline", _parse_deadline())
    text_exprs = {
        name: _normalize_text(name)
        for name in aligned_df.columns
        if name in _ALIGNED_COLUMNS and name != "deadline"
    }
    return aligned_df.withColumns({**text_exprs, "source": source_label()})


@cache
def _parse_deadline() -> Column:
    return select_by_feed(lambda feed: parse_date(col("deadline"), feed.date_shape))


@cache
def _normalize_text(name: str) -> Column:
    raw = col(name)
    fill_value = when(
        is_feed(*(feed for feed in FEEDS if feed.fills_missing)), PLACEHOLDER
    )
    value = raw
    if feeds_with_derivation := [feed for feed in FEEDS if name in feed.derived]:
        value = coalesce(
            select_by_feed(
                lambda feed: feed.derived[name](raw), feeds_with_derivation
            ).otherwise(raw),
            fill_value,
        )
    return when(is_present(raw), value).otherwise(fill_value)


def with_missing_as_null(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    return records.withColumns({name: present(col(name)) for name in columns})


def with_days_left(unified_df: DataFrame, as_of: Column) -> DataFrame:
    """Add the number of calendar days from `as_of` to the deadline, or null if there is no deadline."""
    return unified_df.withColumn(DAYS_LEFT_COLUMN, days_left(col("deadline"), as_of))


def dated(unified_df: DataFrame) -> DataFrame:
    """Return the records whose deadline was parsed successfully."""
    return unified_df.filter(col("deadline").isNotNull())
