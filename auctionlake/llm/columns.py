"""Shared helpers for reading input columns and adding output columns in corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
)

from auctionlake.llm.arrays import iter_text_slices
from auctionlake.operators.execution import (
    broadcast_if_small,
    skew_safe_join,
    with_column_no_pushdown,
)

MAX_DOC_ID = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a non-null numeric sort key that orders null IDs last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and add its fields as columns, overwriting any with the same name."""
    temp_column = unique_column_name(df, "fields")
    struct_df = with_column_no_pushdown(df, temp_column, struct)
    fields = {
        field: col(temp_column)[field]
        for field in struct_df.schema[temp_column].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_column)


def make_text_udf(
    schema: str, init_fn: Callable[[], Callable[[pa.Array], pa.Array]]
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes texts in small slices to bound per-task memory usage.

    Each task calls `init_fn` once to build the function that maps a slice of texts to one value per text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init_fn()
        for texts in batches:
            yield pa.concat_arrays(
                [compute(texts[text_slice]) for text_slice in iter_text_slices(texts)]
            )

    return arrow_udf(process_batches, schema)


def join_labels(
    df: DataFrame, labels_df: DataFrame, label_col: str, how: str = "inner"
) -> DataFrame:
    """Join a binary `label` column, derived from `label_col` in `labels_df`, on `doc_id`.

    Multiple labels for a document are resolved by majority vote. Ties and nulls count as unlabelled.
    """
    votes_df = labels_df.groupBy("doc_id").agg(
        avg((col(label_col).cast("int") > 0).cast("int")).alias("vote")
    )
    majority_df = votes_df.filter(col("vote") != 0.5).select(
        "doc_id", (col("vote") > 0.5).cast("int").alias("label")
    )
    return skew_safe_join(df, broadcast_if_small(majority_df), ["doc_id"], how)
