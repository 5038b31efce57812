"""Test SimHash grouping against an all-pairs comparison and verify the recall guarantee of the covering masks."""

import itertools
import random

import numpy as np
import pytest

from auctionlake.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_near_duplicate_rows():
    """Return unrelated texts, a large group of duplicates, and a chain of texts that each differ by one word."""
    rows = [(i, generate_text(i, 5 + 7 * i)) for i in range(30)]
    rows += [
        (
            100 + i,
            generate_text("copy", 50).upper() if i % 2 else generate_text("copy", 50),
        )
        for i in range(40)
    ]
    words = generate_text("chain", 600).split()
    for step in range(40):
        words[step * 15] = f"edit{step}"
        rows.append((300 - step, " ".join(words)))
    return [*rows, (400, "two words"), (401, "Two\n\nWORDS"), *make_edge_case_rows()]


def expected_groups(rows):
    fingerprints = [brute_force.simhash(row[1]) for row in rows]
    return fingerprints, [
        [row for row, fingerprint in zip(rows, fingerprints) if fingerprint in group]
        for group in brute_force.cluster_by_hamming_distance(fingerprints, 4)
    ]


def min_doc_id(group):
    return min((row[0] for row in group if row[0] is not None), default=None)


def test_groups_match_all_pairs_comparison(spark):
    rows = make_near_duplicate_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    actual = assert_preserves_columns(
        docs, near_duplicate_groups(docs), "fingerprint", "component_id"
    )
    fingerprints, groups = expected_groups(rows)
    component_id_by_row = {row: min_doc_id(group) for group in groups for row in group}
    expected = [
        (row[0], fingerprint, component_id_by_row[row])
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert sorted(
        ((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual), key=repr
    ) == sorted(expected, key=repr)
    assert any(len({row[1] for row in group}) > 10 for group in groups)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, make_near_duplicate_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        min_doc_id(group) for group in expected_groups(make_near_duplicate_rows())[1]
    ]
    assert sorted((row.doc_id for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_masks_cover_every_four_bit_difference():
    differences = np.array(
        [
            sum(bits)
            for bits in itertools.combinations([1 << bit for bit in range(64)], 4)
        ],
        np.uint64,
    )
    masks = build_covering_masks(0, 4)
    assert len(masks) == 31
    assert min(mask.bit_count() for mask in masks) >= 32
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()

    covered_differences = differences[differences & masks[6] == 0]
    refined_masks = build_covering_masks(masks[6], 4)
    assert min(mask.bit_count() for mask in refined_masks) >= 46
    assert np.any(
        [covered_differences & mask == 0 for mask in refined_masks], axis=0
    ).all()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(3)
    fingerprints = {
        -7 ^ sum(1 << bit for bit in rng.sample(range(0, 60, 3), rng.randint(0, 7)))
        for _ in range(250)
    }
    edges_df = link_fingerprints(
        spark.createDataFrame([(v,) for v in fingerprints], "fingerprint bigint"),
        2,
        bucket_limit=12,
    )
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for src, dst in edges_df.collect():
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert set(components.values()) == brute_force.cluster_by_hamming_distance(
        fingerprints, 2
    )
    assert "Union" in edges_df._jdf.queryExecution().logical().toString()
