"""Tests that the skew-resistant operators match naive reference implementations."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from auctionlake.operators.alerting import assign_tiles, join_subscriptions_to_matches
from auctionlake.operators.graph import find_roots, with_connected_component
from auctionlake.operators.matching import build_cross_feed_edges, build_spelling_edges
from auctionlake.operators.ordering import (
    BlockOrder,
    with_position,
    with_previous_row,
    with_exclusive_cumsum,
)
from auctionlake.operators.statistics import area_under_curve, exact_medians
from tests.brute_force import grouped, select_fields
from tests.support import assert_same_rows, june, collect_rows


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("group", [["kind"], []], ids=["per group", "over all rows"])
def test_cumsum_position_and_previous_row_span_block_boundaries(spark, group):
    rng = random.Random(3)
    rows = [
        {
            "kind": rng.choice("aaab"),
            "at": sort_key,
            "value": rng.choice([None, 0, 1, 7]),
        }
        for sort_key in sorted(rng.sample(range(-300, 900), 400))
    ]
    expected = [
        {
            **row,
            "total": total,
            "position": position,
            "previous": previous and select_fields(previous, "at", "value"),
        }
        for group_rows in grouped(rows, *group)
        for position, (row, previous, total) in enumerate(
            zip(
                group_rows,
                [None, *group_rows],
                accumulate((row["value"] or 0 for row in group_rows), initial=0),
            ),
            1,
        )
    ]
    order = BlockOrder(group, floor(col("at") / 7), ["at"])
    df = spark.createDataFrame(rows, "kind string, at int, value int").repartition(5)
    result_df = with_previous_row(
        with_position(with_exclusive_cumsum(df, order, total=col("value")), order),
        order,
        "value",
    )
    assert_same_rows(result_df, expected)


def test_medians_are_exact(spark):
    rng = random.Random(4)
    rows = [
        {
            "kind": size,
            "value": Decimal(rng.choice([1, 5, rng.randint(1, 10**9)])) / 100,
        }
        for size in [*range(1, 30), 2000, 2001]
        for _ in range(size)
    ]
    expected = [
        {
            "kind": group[0]["kind"],
            "size": len(group),
            "median": statistics.median(row["value"] for row in group),
        }
        for group in grouped(rows, "kind")
    ]
    df = spark.createDataFrame(rows, "kind int, value decimal(18,2)")
    assert_same_rows(exact_medians(df, ["kind"], "value"), expected)


def test_area_under_curve_counts_ties_as_half(spark):
    scores = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (True, None)]
    scored_df = spark.createDataFrame(scores, "hit boolean, p double")
    assert area_under_curve(scored_df, "hit", "p").first()[0] == 3.5 / 4
    assert area_under_curve(scored_df.filter("hit"), "hit", "p").first()[0] is None


def test_connected_components_on_paths_hubs_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((spoke, 599) for spoke in range(300, 600)),
        *((rng.randrange(600, 1000), rng.randrange(600, 1000)) for _ in range(220)),
    ]
    expected = [
        {"node": node, "component": min_node}
        for node, min_node in connected_components(range(1000), edges).items()
    ]
    edges_df = spark.createDataFrame(edges * 2, "one bigint, other bigint")
    assert_same_rows(
        with_connected_component(spark.range(1000).toDF("node"), edges_df), expected
    )


def test_long_path_converges_to_single_component(spark):
    nodes_df = spark.range(2**14).toDF("node")
    edges_df = nodes_df.filter("node > 0").select("node", col("node") - 1)
    component_sizes_df = (
        with_connected_component(nodes_df, edges_df).groupBy("component").count()
    )
    assert component_sizes_df.collect() == [(0, 2**14)]


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    cycles = [(400, 400), (401, 402), (402, 403), (403, 401), (404, 403), (405, 404)]
    expected = [{"node": node, "root": 0, "steps": node} for node, _ in chain]
    shuffled_edges = random.Random(7).sample(chain + cycles, len(chain + cycles))
    assert_same_rows(
        find_roots(spark.createDataFrame(shuffled_edges, "node bigint, parent bigint")),
        expected,
    )


def test_spelling_edges_match_all_pairs_components(spark):
    def is_one_edit_apart(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(6)
    names = sorted(
        {
            "".join(rng.choices("aé🔑", [6, 3, 1], k=rng.randint(7, 10)))
            for _ in range(350)
        }
    )
    pairs = [
        (src, dst)
        for (src, src_name), (dst, dst_name) in combinations(enumerate(names), 2)
        if min(len(src_name), len(dst_name)) >= 8
        and is_one_edit_apart(src_name, dst_name)
    ]
    edges = build_spelling_edges(
        spark.createDataFrame(list(enumerate(names)), "node bigint, name string")
    ).collect()
    assert len(pairs) > 100
    assert connected_components(range(len(names)), edges) == connected_components(
        range(len(names)), pairs
    )


def test_cross_feed_edges_match_all_pairs_components_with_fewer_edges(spark):
    rng = random.Random(8)
    days_by_feed = {"bank_e": [1, 2, 6, 9, 10, 20, 28], "albion": [1, 5, 9, 14, 19, 23]}
    listings = [
        (node, feed, rng.choice(days_by_feed[feed]))
        for node, feed in enumerate(rng.choices(list(days_by_feed), k=600))
    ]
    pairs = [
        (lot[0], card[0])
        for lot, card in product(listings, repeat=2)
        if (lot[1], card[1]) == ("bank_e", "albion") and 0 <= card[2] - lot[2] <= 3
    ]
    listings_df = spark.createDataFrame(
        [(node, feed, "orvel", "tor", 5, june(day)) for node, feed, day in listings],
        "node bigint, feed string, organisation string, city string, reserve_amount int, closing_date date",
    )
    edges = build_cross_feed_edges(listings_df).collect()
    assert connected_components(range(600), edges) == connected_components(
        range(600), pairs
    )
    assert len(edges) < 2 * len(listings) < len(pairs) / 5


def test_tiled_join_emits_each_subscription_match_once(spark):
    match_counts = [
        (subscription_id, 1, subscription_id % 24) for subscription_id in range(60)
    ] + [(60, 2, 2), (61, 3, None)]
    subscriptions_df = spark.createDataFrame(
        match_counts, "subscription_id bigint, zone_id bigint, match_count bigint"
    )
    ranked_df = spark.createDataFrame(
        list(product((1, 2), range(1, 31))), "zone_id bigint, position bigint"
    )
    expected = [
        {
            "subscription_id": subscription_id,
            "zone_id": zone_id,
            "position": position + 1,
        }
        for subscription_id, zone_id, count in match_counts
        for position in range(count or 0)
    ]
    joined_df = join_subscriptions_to_matches(
        assign_tiles(subscriptions_df, size=4), ranked_df
    )
    assert_same_rows(joined_df.drop("part"), expected)
    assert all(
        part == partition_id
        for part, partition_id in joined_df.select(
            "part", spark_partition_id()
        ).collect()
    )
    assert (
        max(
            row["count"]
            for row in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < len(expected) / 3
    )
