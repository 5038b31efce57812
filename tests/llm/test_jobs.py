"""Test the corpus jobs on the sample tables against SQL, naive searches and held-out documents."""

import html
import re
import zlib
from pathlib import Path
from statistics import fmean

import pytest

from auctionlake.llm import jobs
from auctionlake.llm.statements import get_job_sql, expand_crc32_calls
from tests.support import assert_same_rows, read_rows, collect_rows, run_sql


def read_column_by_doc_id(sample_dir, table, column):
    return {row["doc_id"]: row[column] for row in read_rows(sample_dir, table)}


@pytest.mark.parametrize(
    "job", [jobs.repeated_bytes, jobs.repeated_passages], ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    smallest_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    expected = run_sql(smallest_sample_dir, get_job_sql(job.__name__), ["documents"])
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(job(spark, smallest_sample_dir), expected)


@pytest.mark.parametrize(
    ("job", "column"),
    [(jobs.spelling_groups, "n_near"), (jobs.importance_sample, "rank")],
)
def test_word_level_job_matches_reference_sql(spark, sample_dir, job, column):
    expected = run_sql(
        sample_dir, get_job_sql(job.__name__), ["documents", "benchmark"]
    )
    assert any(row[column] for row in expected)
    assert_same_rows(job(spark, sample_dir), expected)


def test_sql_crc32_matches_zlib():
    query = expand_crc32_calls(
        "SELECT text, crc32(text) AS found FROM unnest(['', 'a', 'Ünï 🙂']) AS texts(text)"
    )
    assert all(
        row["found"] == zlib.crc32(row["text"].encode())
        for row in run_sql("", query, [])
    )


def test_toxicity_predictions_on_held_out_documents(spark, sample_dir):
    toxic_labels = read_column_by_doc_id(sample_dir, "labels", "toxic")
    rows = collect_rows(jobs.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    eval_pairs = [
        (toxic_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in toxic_labels
    ]
    assert fmean(predicted for label, predicted in eval_pairs if label) >= 0.75
    assert fmean(predicted for label, predicted in eval_pairs if not label) <= 0.03


def test_language_predictions_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_doc_id(sample_dir, "documents", "lang")
    rows = collect_rows(jobs.predicted_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        fmean(
            row["lang_pred"] == languages[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        >= 0.97
    )


def test_benchmark_leaks_flags_all_verbatim_matches_and_few_others(spark, sample_dir):
    benchmark_texts = [item["text"] for item in read_rows(sample_dir, "benchmark")]
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(jobs.benchmark_leaks(spark, sample_dir))
        if row["contaminated"]
    }
    assert verbatim_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.1 * len(verbatim_ids)


def test_page_texts_extracts_article_elements(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_same_rows(jobs.page_texts(spark, sample_dir), expected)
