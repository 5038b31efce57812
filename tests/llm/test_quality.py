"""Evaluate co-training on documents with held-out labels. The low-quality texts are synthetic."""

from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, pmod, xxhash64

from auctionlake.llm import logistic, quality
from auctionlake.llm.quality import co_train, co_train_and_score, score_quality
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_uppercase_text(seed):
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def make_repetitive_text(seed):
    return " ".join([generate_text(seed, 11)] * 6)


def test_co_training_learns_patterns_missing_from_labeled_data(spark):
    # All labeled negatives are uppercase texts from "farm". The repetitive "farm" texts are unlabeled, so only the
    # metadata view can detect them. The uppercase "mill" texts are also unlabeled and need the content view.
    rows = [
        (n, generate_text(n, 40 + n % 50), "aa", f"press{n % 3}") for n in range(900)
    ]
    rows += [(n, make_uppercase_text(n), "aa", "farm") for n in range(1000, 1300)]
    rows += [(n, make_repetitive_text(n), "aa", "farm") for n in range(2000, 2200)]
    rows += [(n, make_uppercase_text(n), "aa", "mill") for n in range(3000, 3200)]
    labels_df = labels(
        spark,
        "quality",
        [*((n, 1) for n in range(500)), *((n, 0) for n in range(1000, 1300))],
    )
    docs = documents(spark, rows)
    eval_docs = documents(
        spark,
        [
            (1, make_repetitive_text(1), "aa", "new"),
            (2, generate_text(2, 60), "aa", "mill"),
            (3, generate_text("x", 60), "aa", "press1"),
        ],
    )

    baseline, co_trained = (
        co_train(docs, labels_df, numbers=(), rounds=rounds) for rounds in (0, 2)
    )
    before, after = (
        score_quality(eval_docs, model).collect() for model in (baseline, co_trained)
    )
    assert after[0].content_score < 0.1 < 0.5 < before[0].content_score
    assert after[1].metadata_score < 0.1 < 0.5 < before[1].metadata_score
    assert after[2].keep
    assert len(co_trained.exchanged) == 2 and min(co_trained.exchanged[0]) >= 200
    assert all(
        row.keep == (row.doc_id < 1000)
        for row in score_quality(docs, co_trained).collect()
    )


def test_co_training_round_matches_in_memory_reference(spark):
    rows = [(n, generate_text(n, 40 + n % 50), "aa", "press") for n in range(600)]
    rows += [
        (n, make_repetitive_text(n) if n % 2 else make_uppercase_text(n), "aa", "farm")
        for n in range(1000, 1400)
    ]
    true_labels = {n: int(n < 1000) for n, *_ in rows if n % 2 == 0}
    docs = documents(spark, rows)
    baseline, co_trained = (
        co_train(docs, labels(spark, "quality", true_labels.items()), rounds=rounds)
        for rounds in (0, 1)
    )

    table = docs.select(
        "doc_id", "text", quality._metadata(baseline), pmod(xxhash64("doc_id"), lit(5))
    ).toArrow()
    view_inputs = (
        quality._extract_content_features(table["text"].combine_chunks()),
        table[2].combine_chunks(),
    )
    for view in (0, 1):
        examples = []
        other_view_logits = baseline.logits(1 - view, view_inputs[1 - view])
        for row, (doc_id, fold) in enumerate(
            zip(table["doc_id"].to_pylist(), table[3].to_pylist())
        ):
            if doc_id in true_labels and fold:
                examples.append((row, true_labels[doc_id], 1.0))
            elif (
                doc_id not in true_labels
                and logistic.sigmoid(abs(other_view_logits[row])) >= 0.95
            ):
                examples.append((row, int(other_view_logits[row] > 0), 0.25))
        train_indices, targets, weights = map(np.array, zip(*examples))
        assert co_trained.exchanged[0][1 - view] == (weights < 1).sum() > 0

        features = baseline.features(view, view_inputs[view])
        expected_coefficients = logistic.fit(
            (features[train_indices], targets, weights),
            np.zeros(features.shape[1]),
            0.1,
        )
        probabilities = logistic.sigmoid(
            features @ expected_coefficients
        ), logistic.sigmoid(features @ co_trained.coefficients[view])
        assert np.allclose(*probabilities, atol=0.02)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, make_uppercase_text(n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(120)
    ]
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(80)),
        (None, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (100, None),
        (10_000, 0),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *make_edge_case_rows()]))
    model, corpus_scores = co_train_and_score(
        docs, labels(spark, "quality", label_rows), rounds=1
    )
    scored_df = score_quality(docs, model)
    scored_rows = assert_preserves_columns(
        docs, scored_df, "content_score", "metadata_score", "quality_score", "keep"
    )
    assert [row.keep for row in scored_rows[80:120]] == [
        n % 4 > 0 for n in range(80, 120)
    ]
    assert all(0 <= row.quality_score <= 1 for row in scored_rows)
    assert all(
        row.quality_score == 0 for row in scored_rows if not (row.text or "").strip()
    )
    assert all(row.keep for row in scored_rows if row.doc_id in (10_003, 10_004))

    def count_predictions(rows):
        return Counter(
            (row.doc_id, round(row.quality_score, 9), row.keep) for row in rows
        )

    assert corpus_scores.columns == [
        "doc_id",
        "content_score",
        "metadata_score",
        "quality_score",
        "keep",
    ]
    assert count_predictions(corpus_scores.collect()) == count_predictions(scored_rows)


def test_scores_held_out_sample_documents_without_rescanning_input(spark, sample_dir):
    docs, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    _, scored_df = co_train_and_score(docs, labels_df.filter("doc_id % 3 != 0"))
    assert not set(scored_df.inputFiles()) & set(docs.inputFiles())
    held_out_rows = scored_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert fmean(row.keep for row in held_out_rows if row.quality == 1) >= 0.98
    assert fmean(row.keep for row in held_out_rows if row.quality == 0) <= 0.1


def test_handles_empty_tables(spark):
    model, corpus_scores = co_train_and_score(
        documents(spark, []), labels(spark, "quality", []), rounds=1
    )
    assert (
        corpus_scores.collect()
        == score_quality(documents(spark, []), model).collect()
        == []
    )
    assert score_quality(documents(spark, [(1, "word")]), model).select(
        "quality_score", "keep"
    ).first() == (0.5, True)


def test_distributed_fit_matches_in_memory_fit(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=4000)
    y = (rng.random(4000) < logistic.sigmoid(1 - 2 * x)).astype(float)

    def build_examples(batch):
        return (
            np.column_stack([np.ones(len(batch)), batch["x"]]),
            np.asarray(batch["y"]),
            np.ones(len(batch)),
        )

    table = pa.table({"x": x, "y": y})
    local_coefficients = logistic.fit(build_examples(table), np.zeros(2), 0.1)
    assert np.allclose(local_coefficients, [1, -2], atol=0.15)
    assert np.allclose(
        logistic.fit_table(
            spark.createDataFrame(table), build_examples, np.zeros(2), 0.1
        ),
        local_coefficients,
        atol=0.05,
    )
