"""Test closed syncmers against a reference implementation and check the properties required of anchors."""

import pytest
import xxhash
from pyspark.sql.functions import col

from auctionlake.llm.syncmers import (
    closed_syncmers,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def chained_hash(words):
    """Reproduce Spark's `xxhash64` over several strings: each hash seeds the next, and the result is signed."""
    digest = 42
    for word in words:
        digest = xxhash.xxh64_intdigest(word.encode(), digest)
    return digest - (digest >> 63 << 64)


def reference_syncmer_positions(words, k, s):
    for start in range(len(words) - k + 1):
        s_mers = [words[pos : pos + s] for pos in range(start, start + k - s + 1)]
        s_mer_hashes = [
            chained_hash(s_mer) if any(s_mer) else -(2**63) for s_mer in s_mers
        ]
        if min(s_mer_hashes) in (s_mer_hashes[0], s_mer_hashes[-1]):
            yield start


@pytest.mark.parametrize("k, s", [(5, 2), (9, 3), (3, 2)])
def test_anchors_are_k_mers_with_minimum_s_mer_at_either_end(spark, k, s):
    rows = [
        (1, generate_text(1, 400)),
        (2, generate_text(2, 90, "cc").replace(" ", "\n ")),
        (3, "la " * 30 + "li la " * 20),
    ]
    rows += [(4, generate_text(4, length)) for length in range(1, 9)]
    for row in fingerprint_documents(documents(spark, rows), k, s).collect():
        words, positions = [""] * (k - 1) + row.text.split(), [
            anchor.position + k - 1 for anchor in row.anchors
        ]
        assert positions == list(reference_syncmer_positions(words, k, s))
        assert all(
            next_pos - pos <= k - s for pos, next_pos in zip(positions, positions[1:])
        )
        k_mer_hashes = {
            (tuple(words[pos : pos + k]), anchor.hash)
            for pos, anchor in zip(positions, row.anchors)
        }
        assert (
            len(k_mer_hashes)
            == len({k_mer for k_mer, _ in k_mer_hashes})
            == len({digest for _, digest in k_mer_hashes})
        )
        assert row.fingerprint == " ".join(f"{anchor.hash:x}" for anchor in row.anchors)


def test_passage_anchors_are_independent_of_context(spark):
    passage = generate_text("shared", 60)
    pair_df = spark.createDataFrame(
        [
            (
                f"{generate_text(1, 25)} {passage}",
                f"{generate_text(2, 7)} {passage} {generate_text(3, 18)}",
            )
        ],
        "a string, b string",
    )
    anchors_a = closed_syncmers(col("a"))
    anchors_b = closed_syncmers(col("b"))
    result = pair_df.select(
        matching_positions(anchors_a, anchors_b),
        jaccard_similarity(anchors_a["hash"], anchors_b["hash"]),
    ).first()
    assert [tuple(match) for match in result[0]] == [
        (25 + p, 7 + p) for p in reference_syncmer_positions(passage.split(), 5, 2)
    ]
    assert 0.35 < result[1] < 0.7


def test_jaccard_similarity_of_short_unspaced_and_empty_texts(spark):
    unspaced_text = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(90))
    pairs = [
        ("", " "),
        ("", "a"),
        ("ab", "ab"),
        (unspaced_text, unspaced_text[:60] + " x"),
    ]
    pairs += [
        (generate_text(seed, length), generate_text(seed, length + 1))
        for seed in range(5)
        for length in range(2, 12)
    ]
    hashes = [closed_syncmers(col(name))["hash"] for name in "ab"]
    similarities = [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(jaccard_similarity(*hashes))
        .collect()
    ]
    assert similarities[:3] == [1.0, 0.0, 1.0]
    assert all(0.5 < similarity <= 1 for similarity in similarities[3:])


def test_fingerprint_documents_handles_edge_cases(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    actual = assert_preserves_columns(
        docs, fingerprint_documents(docs), "anchors", "fingerprint"
    )
    assert all(
        bool(row.fingerprint) == bool(row.anchors) == bool((row.text or "").strip())
        for row in actual
    )
    assert len({row.fingerprint for row in actual}) == len(
        {(row.text or "").strip() for row in actual}
    )
    assert (
        max(
            anchor.position
            for row in actual
            if row.doc_id == 10_005
            for anchor in row.anchors
        )
        > 29_990
    )


def test_plan_has_no_python_udf_or_shuffle(spark):
    result = fingerprint_documents(documents(spark, []))
    assert result.collect() == []
    plan = (
        fingerprint_documents(spark.range(1).selectExpr("string(id) AS text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
