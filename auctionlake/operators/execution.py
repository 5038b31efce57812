"""Performance helpers that change the execution plan without changing query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from auctionlake.session import materialize

# For rows of a few numbers, dates and feed names, this is a hash table of about 200 MB.
MAX_BROADCAST_KEYS = 2_000_000
# Sizing for many-to-many joins: approximate rows per side in a tile, and target output pairs per task.
TILE_SIZE = 256
_PAIRS_PER_TASK = 1_000_000


def broadcast_counted(
    keys_df: DataFrame, row_count: int, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a table of short, fixed-size keys if `row_count` is at most `limit`.

    Adaptive query execution (AQE) would only switch to a broadcast after starting to shuffle the large
    side. Above the limit, the join is a regular shuffle join and AQE splits its skewed keys.
    """
    return broadcast(keys_df) if row_count <= limit else keys_df


def broadcast_if_small(
    keys_df: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize and count the keys, then add a broadcast hint if there are at most `limit`."""
    keys_df = materialize(keys_df)
    return broadcast_counted(keys_df, keys_df.count(), limit)


def skew_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left or semi join on `join_keys` and an optional `condition`, where `left_df` may be skewed.

    AQE splits a skewed key only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. Joining a DataFrame to its own aggregate violates the first
    requirement, and grouping the result by the same key violates the second. Passing a key column
    through a generator hides its partitioning, which satisfies both. Broadcast joins are unaffected.
    """
    key_aliases = {name: f"_other_{name}" for name in join_keys}
    right_df = with_column_no_pushdown(
        right_df, join_keys[0], col(join_keys[0])
    ).withColumnsRenamed(key_aliases)
    key_conditions = [
        col(name) == col(right_name) for name, right_name in key_aliases.items()
    ]
    joined_df = left_df.join(
        right_df,
        key_conditions if condition is None else [*key_conditions, condition],
        how,
    )
    return with_column_no_pushdown(
        joined_df.drop(*key_aliases.values()), join_keys[0], col(join_keys[0])
    )


def estimate_join_partitions(spark: SparkSession, pair_count: int) -> int:
    """Size a join by its output pairs. Below the shuffle partition count, Spark would repartition it by input size."""
    return max(
        pair_count // _PAIRS_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    size: int = TILE_SIZE,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides. Both inputs are read twice.

    AQE detects skew by input bytes, so it leaves a key with a small input but a huge output in one task.
    This join splits each key's pairs into tiles and scales the partition count with the number of pairs.
    """
    left_counts_df = left_df.groupBy(*join_keys).agg(count("*").alias("_left"))
    key_counts_df = materialize(
        left_counts_df.join(
            right_df.groupBy(*join_keys).agg(count("*").alias("_right")),
            list(join_keys),
        )
    )
    pair_count = (
        key_counts_df.select(
            F.sum(col("_left").cast("double") * col("_right"))
        ).first()[0]
        or 0
    )
    num_partitions = estimate_join_partitions(left_df.sparkSession, int(pair_count))
    tile_keys = [*join_keys, "_left", "_right"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts_df = skew_safe_join(df, key_counts_df, join_keys)
        salted_df = with_counts_df.withColumn(
            salt_col, pmod(xxhash64(*df.columns), ceil(col(salt_col) / size))
        )
        replicated_df = salted_df.withColumn(
            replica_col, explode(sequence(lit(0), ceil(col(replica_col) / size) - 1))
        )
        return replicated_df.repartition(num_partitions, *tile_keys)

    joined_df = salt_and_replicate(left_df, "_left", "_right").join(
        salt_and_replicate(right_df, "_right", "_left").hint("merge"), tile_keys
    )
    return joined_df.drop("_left", "_right")


def semi_join_on_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join on all columns of `keys_df`. Its values must be short, since it may be broadcast."""
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "semi")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a batch scan to the default parallelism if it has fewer splits than there are cores.

    Intended for input that is expensive to parse. A large table already has enough splits and is never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but block predicate pushdown for an expensive expression used in a filter or join.

    Catalyst pushes a filter down by inlining the expression into each of its comparisons, and moves
    it below joins that would have dropped most rows first. A generator acts as a barrier to this.
    It also starts a new codegen method, which helps because the JVM does not JIT-compile oversized methods.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
