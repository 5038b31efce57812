"""Test importance resampling and its CRC32 checksums against pure-Python reference implementations."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from auctionlake.llm import jobs
from auctionlake.llm.crc import PositionTable
from auctionlake.llm.resampling import (
    HashedNgramFeatures,
    sample_by_weight,
    fit_log_ratios,
    compute_importance_weights,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

POSITION_TABLES = [PositionTable(4), PositionTable(7), PositionTable()]
RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def gumbel_noise(doc_id):
    hash_prefix = hashlib.sha256(
        f"2024:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()[:8]
    return math.floor(-1000 * math.log(-math.log((int(hash_prefix, 16) + 0.5) / 2**32)))


def reference_resample(
    docs, target_texts, max_ngram_size=1, num_buckets=10_000, percent=10
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[start : start + size]
            for size in range(1, max_ngram_size + 1)
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    ratios = (
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(num_buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    eligible = []
    for doc_id, text in docs:
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_ngrams(text)]
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        rows.append(
            dict(
                zip(
                    RESULT_COLUMNS,
                    (
                        doc_id,
                        len(doc_log_ratios),
                        weight,
                        weight + gumbel_noise(doc_id),
                        None,
                    ),
                )
            )
        )
        eligible += rows[-1:] * (len(tokenize(text)) >= 20)
    eligible.sort(
        key=lambda row: (
            -row["score"],
            row["doc_id"] is None,
            row["doc_id"],
            row["n_features"],
        )
    )
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row["rank"] = rank
    return rows


@given(
    st.binary(min_size=1, max_size=700),
    st.lists(st.tuples(st.integers(0), st.integers(0)), max_size=8),
)
def test_checksums_of_overlapping_spans_match_zlib(data, index_pairs):
    spans = [sorted((i % len(data), j % len(data))) for i, j in index_pairs]
    starts, inclusive_ends = np.array(spans, np.int64).reshape(-1, 2).T
    for table in POSITION_TABLES:
        actual = table.checksums(
            np.frombuffer(data, np.uint8), starts, inclusive_ends + 1
        )
        assert actual.tolist() == [
            zlib.crc32(data[start : last + 1]) for start, last in spans
        ]


def test_checksums_match_zlib_across_block_boundaries():
    data = np.random.default_rng(1).integers(0, 256, 1100, np.uint8)
    ends = np.arange(1, 1101)
    actual = PositionTable().checksums(data, np.zeros_like(ends), ends)
    assert actual.tolist() == [zlib.crc32(data[:end]) for end in ends]


def test_importance_sample_matches_reference_on_sample_corpus(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = reference_resample(
        docs, [row["text"] for row in read_rows(sample_dir, "benchmark")]
    )
    assert_same_rows(jobs.importance_sample(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "target",
    [[generate_text(1, 300, "bb"), None, "A-b_C"], []],
    ids=["target", "empty target"],
)
def test_ngram_features_match_reference_on_edge_case_rows(spark, target):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 10 + doc_id, "bb")) for doc_id in range(30)),
    ]
    docs = (
        with_conflicting_columns(documents(spark, rows))
        .drop("score")
        .selectExpr("*", "'x' AS rank", "'x' AS before")
    )
    log_ratios = fit_log_ratios(
        docs, documents(spark, list(enumerate(target))), HashedNgramFeatures(3, 97)
    )
    sampled_df = sample_by_weight(compute_importance_weights(docs, log_ratios), 90)
    assert_same_rows(
        sampled_df.select(*RESULT_COLUMNS),
        reference_resample([row[:2] for row in rows], target, 3, 97, 90),
    )
    assert sampled_df.columns == [
        *docs.columns,
        "n_words",
        "n_features",
        "weight",
        "score",
    ]
    assert sampled_df.select("`a.b`", "before").distinct().collect() == [("kept", "x")]


def test_sampling_breaks_ties_by_doc_id_and_respects_quota(spark):
    rows = [(doc_id, 20, 20, -gumbel_noise(doc_id)) for doc_id in (None, 9, 4, 7, 4)]
    weighted_df = spark.createDataFrame(
        rows, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    )
    sampled_df = sample_by_weight(weighted_df, 79).dropna(subset="rank")
    assert sorted(sampled_df.select("rank", "doc_id").collect()) == [
        (1, 4),
        (2, 4),
        (3, 7),
    ]


def test_sampling_favors_target_distribution_and_handles_empty_corpus(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, "aa" if doc_id % 5 else "cc"))
        for doc_id in range(500)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    log_ratios = fit_log_ratios(
        docs, documents(spark, [(1, generate_text("target", 50_000, "cc"))])
    )
    weighted_df = compute_importance_weights(docs, log_ratios)
    assert_preserves_columns(docs, weighted_df, "n_words", "n_features", "weight")
    sampled_ids = [
        row.doc_id
        for row in sample_by_weight(weighted_df).dropna(subset="rank").collect()
    ]
    assert (
        len(sampled_ids) == 50 and sum(doc_id % 5 == 0 for doc_id in sampled_ids) >= 35
    )
    assert sample_by_weight(
        compute_importance_weights(docs.limit(0), fit_log_ratios(docs.limit(0), docs))
    ).isEmpty()
