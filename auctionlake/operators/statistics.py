"""Exact statistics over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    log,
    struct,
    transform,
    try_divide,
)

from auctionlake.operators.execution import skew_safe_join
from auctionlake.operators.ordering import BlockOrder, with_exclusive_cumsum


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's `size` and the exact `median` of `value_col`, which must be positive.

    Spark's built-in `median` collects all values of a group in one buffer. This counts each distinct value
    first, then takes a cumulative sum of the counts over log-scale blocks that are each about 0.1% wide.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    order = BlockOrder(group_cols, floor(log(value_col) * 1000), [value_col])
    group_sizes = value_counts.groupBy(*group_cols).agg(F.sum("copies").alias("size"))
    ranked = skew_safe_join(
        with_exclusive_cumsum(value_counts, order, below=col("copies")),
        group_sizes,
        group_cols,
    )
    count_below = col("below")
    group_size = col("size")
    middle_values = ranked.filter(
        (2 * count_below <= group_size)
        & (2 * (count_below + col("copies")) >= group_size)
    )
    return middle_values.groupBy(*group_cols, "size").agg(
        avg(value_col).alias("median")
    )


def nearest_centroid(x: Column, centroids: Sequence[float]) -> Column:
    """Return the 1-based index of the centroid nearest to `x`. Ties go to the lower index.

    The centroids are a single array value rather than inlined in the generated code, so every iteration reuses it.
    """
    centroid_array = expr(
        f"array({', '.join(f'{centroid!r}D' for centroid in centroids)})"
    )
    distances = transform(
        centroid_array,
        lambda centroid, index: struct(
            F.abs(x - centroid), (index + 1).alias("number")
        ),
    )
    return array_min(distances)["number"]


def fit_kmeans_centroids(
    points: DataFrame, centroids: Sequence[float], max_iterations: int
) -> list[float]:
    """Run k-means on materialized points (`x`, `weight`), starting from `centroids` in ascending order.

    Each iteration is one aggregation that returns a row per cluster; an empty cluster keeps its centroid.
    Stops early on convergence, since further iterations would not change the result.
    """
    centroids, sizes = list(centroids), None
    x, weight = col("x"), col("weight")
    aggregations = (
        (F.sum(x * weight) / F.sum(weight)).alias("mean"),
        F.sum(weight).alias("size"),
    )
    for _ in range(max_iterations):
        clusters = (
            points.groupBy(nearest_centroid(x, centroids).alias("number"))
            .agg(*aggregations)
            .collect()
        )
        for cluster in clusters:
            centroids[cluster.number - 1] = cluster.mean
        # One-dimensional clusters are intervals, so unchanged sizes imply unchanged assignments.
        previous_sizes = sizes
        sizes = {cluster.number: cluster.size for cluster in clusters}
        if sizes == previous_sizes:
            break
    return centroids


def area_under_curve(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the exact ROC AUC, counting ties as half. The AUC is null unless both classes occur."""
    label_counts = predictions.filter(col(probability_col).isNotNull()).groupBy(
        probability_col
    )
    label_counts = label_counts.agg(
        count_if(col(label_col)).alias("hits"),
        count_if(~col(label_col)).alias("misses"),
    )
    order = BlockOrder([], floor(col(probability_col) * 65536), [probability_col])
    ranked = with_exclusive_cumsum(label_counts, order, misses_below=col("misses"))
    u_statistic = F.sum(col("hits") * (col("misses_below") + col("misses") / 2))
    return ranked.select(
        try_divide(u_statistic, F.sum("hits").cast("double") * F.sum("misses")).alias(
            "area_under_curve"
        )
    )
