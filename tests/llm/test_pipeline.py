"""Test the pipeline on a synthetic corpus that includes a target case for each stage."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)


def run_stages(spark, data_dir, docs, label_rows):
    """Run the pipeline and return each stage's rows, asserting that all but the last preserve the input schema."""
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    for name, df in {
        "documents": docs,
        "labels": labels(spark, "quality", label_rows),
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(data_dir), out_dir=f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    return [stage_df.collect() for stage_df in (*stage_dfs, pieces)]


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 20 + doc_id).upper().replace(" ", "!! "))
        for doc_id in range(100, 130)
    ]
    rows = [
        *((doc_id, generate_text(doc_id, 25 + 4 * doc_id)) for doc_id in range(70)),
        *low_quality_rows,
        (200, generate_text(60, 265)),
        (201, f"{generate_text('long', 30_000)} and a few more words"),
        (300, f"{generate_text(300, 200)}\n{PASSAGE}"),
        (301, f"{generate_text(301, 200)}\n{PASSAGE}\nThe end."),
        (302, PASSAGE),
        (400, f"{generate_text(400, 150)} {ITEM.replace('e', 'é', 3)}"),
        *make_edge_case_rows()[:-3],
        (10_005, generate_text("long", 30_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS keep", "2 AS removed", "3 AS leaks"
    )
    label_rows = [
        *((doc_id, 1) for doc_id in range(0, 70, 2)),
        *((doc_id, 0) for doc_id, _ in low_quality_rows[::2]),
        (201, 1),
    ]
    quality_filtered, doc_deduped, passage_deduped, decontaminated, pieces = run_stages(
        spark, tmp_path, docs, label_rows
    )

    assert ids(docs.collect()) - ids(quality_filtered) == Counter(
        [*range(100, 130), 10_000, 10_001, 10_002, None]
    )
    assert {
        doc_id: count
        for doc_id, count in (ids(quality_filtered) - ids(doc_deduped)).items()
        if doc_id
    } == {200: 1, 10_003: 1, 10_005: 1}
    assert ids(doc_deduped) - ids(passage_deduped) == {302: 1}
    (changed,) = set(passage_deduped) - set(doc_deduped)
    assert (changed.doc_id, changed.text, changed.n_chars) == (
        301,
        f"{generate_text(301, 200)}\nThe end.",
        len(changed.text),
    )
    assert [row.doc_id for row in set(passage_deduped) ^ set(decontaminated)] == [400]
    assert all(
        row[5:] == (*["kept"] * len(CONFLICTING_COLUMNS), 1, 2, 3)
        for row in decontaminated
    )
    assert ids(piece for piece in pieces if piece.start == 0) == ids(decontaminated)


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert run_stages(spark, tmp_path, documents(spark, []), []) == [[]] * 5


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls, out_dir = [], f"{tmp_path}/out"

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    documents(spark, enumerate("abcde")).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_drop_stage(0)])
    corpus_pipeline.run(spark, str(tmp_path), out_dir=out_dir)
    # Simulate the partial output of a run interrupted during the second stage.
    partial_file = tmp_path / "out" / "without_1" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    for _ in range(2):
        assert ids(
            corpus_pipeline.run(
                spark, str(tmp_path), out_dir=out_dir, resume=True
            ).collect()
        ) == {3: 1, 4: 1}
    assert calls == [0, 1, 2] and partial_file.exists()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, str(tmp_path), out_dir=out_dir)


def test_null_and_empty_texts_pass_downstream_filters_unchanged(spark, sample_dir):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.drop_contaminated_documents,
    ):
        assert Counter(stage(spark, docs, sample_dir).collect()) == Counter(
            docs.collect()
        )
