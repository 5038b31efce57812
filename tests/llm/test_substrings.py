"""Test both substring deduplication operators against brute force, and unit test the suffix array and suffix tree."""

import os
import random
import re
import sys

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auctionlake.llm.arrays import lengths_to_offsets
from auctionlake.llm.suffix_array import remove_repeated_bytes, build_suffix_array
from auctionlake.llm.suffix_trees import SuffixTree, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_overlapping_rows(seed, count=120):
    """Build (doc_id, text) rows from overlapping slices of a few passages.

    The rows include periodic text, exact and near duplicates, and one line shared by a third of the documents.
    """
    rng = random.Random(seed)
    passages = [
        generate_text(i, 90, language).split()
        for i, language in enumerate(("aa", "aa", "bb", "cc"))
    ]
    texts = []
    for i in range(count):
        parts = [generate_text("hot", 22)] if i % 3 == 0 else []
        for part_index in range(rng.randint(0, 4)):
            start = rng.randrange(80)
            parts.append(
                " ".join(rng.choice(passages)[start : start + rng.randint(5, 45)])
            )
            parts.append(generate_text((i, part_index), rng.randint(0, 6)))
        if i % 17 == 0:
            parts.append(rng.choice(["la ", "la li ", "é"]) * rng.randint(10, 90))
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
        if i % 10 == 9:
            texts[-1] = rng.choice(texts).replace("he", "HE", i % 20 // 10)
    return list(zip(rng.sample(range(-50, 1000), count), texts))


def spans(row):
    return [tuple(span) for span in row.removed]


def sort_rows(rows):
    return sorted(rows, key=repr)


def normalize_byte_results(rows):
    return sort_rows(
        (row.doc_id, row.n_bytes, spans(row), bytes(row.kept)) for row in rows
    )


def normalize_word_results(rows):
    return sort_rows(
        (row.doc_id, row.n_words, spans(row), brute_force.split_words(row.text))
        for row in rows
    )


@pytest.mark.parametrize(
    "window, sizes",
    [(100, {}), (100, {"shard_bytes": 2000, "group_suffixes": 3}), (9, {})],
)
def test_remove_repeated_bytes_matches_brute_force(spark, window, sizes):
    rows = make_overlapping_rows(window)
    actual = remove_repeated_bytes(documents(spark, rows), window, **sizes).collect()
    assert normalize_byte_results(actual) == sort_rows(
        brute_force.repeated_bytes(rows, window)
    )


@pytest.mark.parametrize(
    "window, sizes",
    [(13, {}), (13, {"shard_bytes": 4000, "group_suffixes": 3}), (2, {})],
)
def test_remove_repeated_passages_matches_brute_force(spark, window, sizes):
    rows = make_overlapping_rows(window)
    actual = remove_repeated_passages(documents(spark, rows), window, **sizes).collect()
    assert normalize_word_results(actual) == sort_rows(
        brute_force.remove_repeated_words(rows, window)
    )


def test_remove_repeated_bytes_handles_edge_cases(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    actual = assert_preserves_columns(
        docs, remove_repeated_bytes(docs), "n_bytes", "removed", "kept"
    )
    assert normalize_byte_results(actual) == sort_rows(
        brute_force.repeated_bytes(make_edge_case_rows(), 100)
    )
    assert sum(row.text is None for row in actual) == 2


def test_remove_repeated_passages_handles_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (20_000, generate_text("long", 30_000)),
        (5, generate_text("no id", 20)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = assert_preserves_columns(
        docs, remove_repeated_passages(docs), "n_words", "removed"
    )
    assert normalize_word_results(actual) == sort_rows(
        brute_force.remove_repeated_words(rows, 13)
    )
    assert sum(row.text is None for row in actual) == 2


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_empty_result(spark, operator):
    result = operator(documents(spark, []))
    assert "removed" in result.columns
    assert result.collect() == []


def test_partial_utf8_character_is_dropped_from_text(spark):
    rows = [(1, "é-abcdefgh"), (2, "x ũ-abcdefgh y"), (3, "abcdefg")]
    actual = {
        row.doc_id: (row.text, bytes(row.kept))
        for row in remove_repeated_bytes(documents(spark, rows), 8).collect()
    }
    assert actual == {
        1: ("é-abcdefgh", "é-abcdefgh".encode()),
        2: ("x  y", b"x \xc5 y"),
        3: ("abcdefg", b"abcdefg"),
    }


def test_passage_removal_preserves_original_whitespace(spark):
    texts = [
        "a b c",
        " one\n a\tb  c\ntwo ",
        "a b c\nrest",
        "lead a b c\n",
        " a b c ",
        "x y z x y z",
    ]
    actual = (
        remove_repeated_passages(documents(spark, enumerate(texts)), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "a b c",
        " one\ntwo ",
        "rest",
        "lead\n",
        "",
        "x y z x y z",
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_all_passes_reuse_one_text_scan_and_shuffle(spark, sample_dir, operator):
    result = operator(spark.read.parquet(f"{sample_dir}/documents.parquet")).select(
        "removed"
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_shuffle_partitions_scale_with_corpus_size(spark, capsys, operator):
    partition_counts = []
    for num_docs in (100, 400):
        operator(
            documents(spark, enumerate(["word " * 200] * num_docs)), shard_bytes=100
        ).explain()
        (num_partitions,) = set(
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
            )
        )
        partition_counts.append(int(num_partitions))
    assert partition_counts == [33, 133]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_group_size_stays_bounded_when_all_documents_share_a_passage(
    spark, monkeypatch, operator
):
    module = sys.modules[operator.__module__]
    passage = generate_text("footer", 24)
    original_repeats = module._repeats

    def repeats_with_size_limit(excerpts, *args):
        if len(pc.list_flatten(excerpts["starts"])) > 1000:
            raise MemoryError("A group is larger than it may be")
        return original_repeats(excerpts, *args)

    monkeypatch.setattr(module, "_repeats", repeats_with_size_limit)
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", f"concat('{passage} ', id % 3) AS text"
    )
    deduplicated_df = operator(docs, shard_bytes=1 << 20, group_suffixes=1000)
    remaining_texts = {
        row.doc_id: row.text.strip()
        for row in deduplicated_df.filter("text != ''").collect()
    }
    assert remaining_texts == {0: f"{passage} 0", 1: "1", 2: "2"}


def pad_sequences(strings):
    rows = np.array([list(string.ljust(12, b"?")) for string in strings], np.uint8)
    return rows, np.array([len(string) for string in strings])


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.text("ab\0", max_size=12).map(str.encode)),
        min_size=1,
        max_size=40,
    )
)
def test_hash_based_mergesort_matches_lexicographic_order(entries):
    buckets, strings = zip(*entries)
    order, lcp = build_suffix_array(*pad_sequences(strings), np.array(buckets))
    assert list(order) == sorted(range(len(entries)), key=entries.__getitem__)
    adjacent_pairs = zip(sorted(entries), sorted(entries)[1:])
    assert list(lcp[1:]) == [
        len(os.path.commonprefix([a[1], b[1]])) * (a[0] == b[0])
        for a, b in adjacent_pairs
    ]


def test_hash_collision_is_detected_and_retried_with_next_base():
    # With base 1 a hash is the sum of the bytes, so "ab" and "ba" collide.
    suffixes = (*pad_sequences([b"bac", b"abd", b"abc"]), np.zeros(3, int))
    with pytest.raises(ArithmeticError):
        build_suffix_array(*suffixes, bases=[1])
    order, lcp = build_suffix_array(*suffixes, bases=[1, 1_000_003])
    assert (list(order), list(lcp)) == ([2, 1, 0], [0, 2, 0])


def test_suffix_tree_internal_nodes_are_branching_repeats():
    suffixes = [b"banana"[start:] for start in range(6)]
    symbols = np.frombuffer(b"".join(suffixes), np.uint8)
    offsets = lengths_to_offsets(np.array([len(s) for s in suffixes]))
    tree = SuffixTree.build(symbols.astype(int), offsets, np.arange(6))
    path_labels = {
        suffixes[leaf][: tree.depth[node]] for leaf, node in enumerate(tree.leaf_parent)
    }
    assert path_labels == {b"", b"a", b"ana", b"na"}
    assert len(tree.depth) == 4


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4), st.lists(st.integers(0, 2), min_size=1, max_size=8)
        ),
        min_size=1,
        max_size=30,
    )
)
def test_suffix_tree_finds_longest_match_in_earlier_document(leaves):
    doc_ids, suffixes = zip(*sorted(leaves))
    tree = SuffixTree.build(
        np.concatenate(suffixes),
        lengths_to_offsets(np.array([len(s) for s in suffixes])),
        np.array(doc_ids),
    )
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other_id, other in leaves
                if other_id < doc_id
            ),
            default=0,
        )
        for doc_id, suffix in zip(doc_ids, suffixes)
    ]
    assert list(tree.earlier_match(np.array(doc_ids))) == expected
