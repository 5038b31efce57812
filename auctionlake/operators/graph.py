"""Graph algorithms that traverse paths of any length in a logarithmic number of Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from auctionlake.operators.execution import skew_safe_join
from auctionlake.session import materialize, materialize_as_table, create_scratch_folder


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Find each node's `root` and its distance in `steps`, given one materialized (`node`, `parent`) edge per node.

    A root is a parent with no outgoing edge. Nodes on or leading into a cycle are omitted. Pointer jumping
    doubles the distance covered in each iteration, so once an iteration resolves no nodes, no later one can.
    """
    non_roots_df = edges_df.select(
        col("node").alias("parent"), lit(False).alias("arrived")
    )
    one_hop_df = edges_df.withColumn("steps", lit(1).cast("bigint"))
    paths_df = materialize(
        one_hop_df.join(non_roots_df, "parent", "left").select(
            "node",
            col("parent").alias("root"),
            "steps",
            col("arrived").isNull().alias("arrived"),
        )
    )
    resolved_df = paths_df.filter("arrived")
    while paths_df.select(F.max("arrived") & ~F.min("arrived")).first()[0]:
        unresolved_df = paths_df.filter("NOT arrived")
        next_hops_df = resolved_df.unionByName(unresolved_df).withColumnsRenamed(
            {"node": "via", "steps": "further"}
        )
        paths_df = materialize_as_table(
            unresolved_df.select("node", col("root").alias("via"), "steps")
            .join(next_hops_df, "via")
            .select(
                "node",
                "root",
                (col("steps") + col("further")).alias("steps"),
                "arrived",
            )
        )
        resolved_df = resolved_df.unionByName(paths_df.filter("arrived"))
    return resolved_df.drop("arrived")


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Assign each row a unique `node` ID. The result is materialized so that IDs are stable across task retries."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def with_connected_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component`, the minimum `node` ID in each row's connected component. `edges_df` has two node ID columns.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). It uses only aggregates and joins, so the neighbours
    of a high-degree node never have to fit in a single task.
    """
    scratch_dir = create_scratch_folder(nodes_df.sparkSession)
    stars_df = materialize_as_table(
        _canonicalize_edges(edges_df.toDF("high", "low")), scratch_dir
    )
    while not _is_star_forest(stars_df):
        previous_dir = scratch_dir
        scratch_dir = create_scratch_folder(nodes_df.sparkSession)
        stars_df = materialize_as_table(_small_star(_large_star(stars_df)), scratch_dir)
        previous_dir.remove()
    labels_df = stars_df.toDF("node", "component")
    return nodes_df.join(labels_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(col("high") != col("low"))
    return no_self_loops_df.select(
        greatest("high", "low").alias("high"), least("high", "low").alias("low")
    ).distinct()


def _min_neighbours(edges_df: DataFrame, key_col: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_safe_join(
        edges_df, _min_neighbours(edges_df, "low"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_safe_join(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("high", "low")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees_df.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
