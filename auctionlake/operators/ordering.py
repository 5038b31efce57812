"""Cumulative sums, row numbers and lag values over arbitrarily large groups.

A regular window sorts an entire group in one task. These operators split each group into ordered blocks
and apply the window per block. The aggregate of all preceding blocks is prepended to each block as a
carry-in row, so the data is shuffled once and needs no join. The input is scanned twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64


@dataclass(frozen=True)
class BlockOrder:
    """Sort order within each `group`: by `block`, then by `within`. All three must be non-null.

    With `by_range`, blocks are range-partitioned so that each task gets contiguous blocks. This costs
    a sampling pass but avoids another shuffle when the result must be written in this order.
    """

    group: Sequence[str]
    block: Column
    within: Sequence[str]
    by_range: bool = False


def block_for_number(number_col: str) -> Column:
    """Return the block ID for an `int` column that is unique per group: at most 65,536 blocks of 65,536 rows."""
    return shiftright(number_col, 16)


def with_exclusive_cumsum(
    df: DataFrame, order: BlockOrder, **values: Column
) -> DataFrame:
    """Add one column per keyword argument with the sum of its expression over the group's preceding rows."""
    return _aggregate_preceding_rows(df, order, values, F.sum).fillna(0, list(values))


def with_position(df: DataFrame, order: BlockOrder) -> DataFrame:
    """Add `position`, the 1-based row number within each group."""
    return with_exclusive_cumsum(df, order, position=lit(1)).withColumn(
        "position", col("position") + 1
    )


def with_previous_row(df: DataFrame, order: BlockOrder, *columns: str) -> DataFrame:
    """Add `previous`, a struct of `order.within` and `columns` from the preceding row (null for the first row).

    `order.within` alone must define the sort order of the entire group.
    """
    return _aggregate_preceding_rows(
        df, order, {"previous": struct(*order.within, *columns)}, F.max
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    order: BlockOrder,
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    block_key = [*order.group, "_block"]
    row_window = _preceding_rows_frame(
        Window.partitionBy("_hash", *block_key).orderBy(*order.within)
    )
    block_window = _preceding_rows_frame(
        Window.partitionBy(*order.group).orderBy("_block")
    )

    blocked_df = df.withColumns({"_block": order.block, "_is_row": lit(True), **values})
    carry_in_df = (
        blocked_df.groupBy(*block_key)
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns({name: agg_func(name).over(block_window) for name in values})
        .dropna(how="all", subset=list(values))
    )
    # Carry-in rows have null `within` columns, so they sort first in their block.
    combined_df = blocked_df.unionByName(carry_in_df, allowMissingColumns=True)
    if order.by_range:
        combined_df = combined_df.repartitionByRange(*block_key)
    # Spark sorts on a prefix of the first sort key, so lead with a hash that distinguishes the blocks.
    hashed_df = combined_df.withColumn("_hash", xxhash64(*block_key))
    aggregated_df = hashed_df.withColumns(
        {name: agg_func(name).over(row_window) for name in values}
    )
    return aggregated_df.filter("_is_row").drop("_hash", "_block", "_is_row")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
