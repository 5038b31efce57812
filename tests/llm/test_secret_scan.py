"""Test secret detection and redaction. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from auctionlake.llm import jobs
from auctionlake.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    Policy,
    Scanner,
    find_secrets,
    redact_secrets,
    rolling_entropies,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"
ALPHABETS = dict(
    zip(
        (char_class.kind for char_class in CHARACTER_CLASSES),
        ("0123456789ABCDEF", string.ascii_uppercase + "234567", BASE64_ALPHABET),
    )
)
SAMPLE_SECRET = "q7Zp0Lw9XcV3nB8mK2sD5fG1hJ6tR4yU"
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
LABELS = ["token", "API_KEY", "to\N{KELVIN SIGN}en", "ſecret", "=", ":", " ", '"']
TEXT_FRAGMENTS = st.sampled_from(
    [*LABELS, "AKIA", "QW34ER56", "0f3a9c7e1b5d2846", "é🙂", "a" * 28, SAMPLE_SECRET]
)


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def find_known_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in KNOWN_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_high_entropy_positions(text):
    """Return the character positions in high-entropy spans, computing each window's entropy from scratch."""
    positions = set()
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(f"{char_class.characters}+", text):
            starts = range(run.start(), run.end() - char_class.window + 1)
            high_entropy_starts = [
                start
                for start in starts
                if entropy(text[start : start + char_class.window])
                >= char_class.min_entropy
            ]
            for start in (
                high_entropy_starts
                if all(
                    re.search(required_pattern, run[0])
                    for required_pattern in char_class.needs
                )
                else ()
            ):
                span_start = (
                    run.start() if start - run.start() < char_class.window else start
                )
                positions.update(
                    range(
                        span_start,
                        (
                            run.end()
                            if run.end() - start < 2 * char_class.window
                            else start + char_class.window
                        ),
                    )
                )
    return positions


def scan_secrets(text, policy=Policy()):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in Scanner(policy).scan([text])[0]
    ]


@given(st.lists(st.integers(0, 6), max_size=60), st.integers(1, 12))
def test_rolling_entropies_match_per_window_computation(symbols, window_size):
    expected = [
        entropy(symbols[start : start + window_size])
        for start in range(len(symbols) - window_size + 1)
    ]
    assert rolling_entropies(
        np.array(symbols, np.uint32), window_size
    ).tolist() == pytest.approx(expected, abs=1e-8)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=14).map("".join), min_size=1, max_size=4)
)
def test_batch_scan_matches_naive_search(texts):
    for text, secrets in zip(
        texts, Scanner(Policy(allowed=AllowList(patterns=(), contexts=()))).scan(texts)
    ):
        assert [
            secret[:3] for secret in secrets if secret.entropy is None
        ] == find_known_secret_spans(text)
        flagged_positions = {
            position
            for secret in secrets
            if secret.entropy
            for position in range(secret.start, secret.end)
        }
        assert flagged_positions == find_high_entropy_positions(text)


@pytest.mark.parametrize("kind", ALPHABETS)
def test_detects_full_span_of_unlabeled_random_keys(kind):
    rng = random.Random(kind)
    keys = [
        "".join(rng.choices(ALPHABETS[kind], k=rng.randint(32, 64))) for _ in range(300)
    ]
    assert sum(scan_secrets(f"use {key} here") == [(kind, key)] for key in keys) >= 294


def test_sliding_window_detects_key_in_low_entropy_padding():
    text = "A" * 200 + SAMPLE_SECRET + "A" * 200
    ((_, matched_text),) = scan_secrets(text)
    assert (
        entropy(text) < 1
        and SAMPLE_SECRET in matched_text
        and len(matched_text) < len(SAMPLE_SECRET) + 24
    )


@pytest.mark.parametrize(
    "harmless",
    [
        f"<img src='data:image/png;base64,{SAMPLE_SECRET}'>",
        f"integrity=sha384-{SAMPLE_SECRET}",
        "SHA256: 9F86D081884C7D659A2FEAA0C55AD015",
        f"{SAMPLE_SECRET}EXAMPLE",
        BASE64_ALPHABET,
        "docs/v2/QuickBrownFox_jumps-Over4LazyDogs",
    ],
)
def test_allow_list_suppresses_entropy_false_positives(harmless):
    assert scan_secrets(harmless, Policy(allowed=AllowList(patterns=(), contexts=())))
    assert not scan_secrets(harmless)


def test_allow_list_does_not_suppress_rule_matches():
    policy = Policy(allowed=AllowList(frozenset([SAMPLE_SECRET])))
    assert (
        scan_secrets(SAMPLE_SECRET, policy),
        scan_secrets(f"secret: {SAMPLE_SECRET}", policy),
    ) == ([], [("assign", f"secret: {SAMPLE_SECRET}")])


def test_detection_and_redaction_handle_edge_cases(spark):
    prefix = "🙂 " + generate_text("before", 40_000)
    secret_row = (1, f"{prefix} passwd='hunter2hunter2' and token={SAMPLE_SECRET}.")
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), secret_row, secret_row])
    ).selectExpr("*", "1 AS secrets")
    rows = assert_preserves_columns(docs, find_secrets(docs), "secrets")
    spans = [
        [(secret.kind, secret.start - len(prefix)) for secret in row.secrets]
        for row in rows
        if row.secrets
    ]
    assert spans == [[("assign", 1), ("assign", 29), ("entropy_base64", 35)]] * 2

    redacted_texts = Counter(
        row.text
        for row in assert_preserves_columns(docs, redact_secrets(docs, mask="#"))
    )
    assert redacted_texts == Counter(
        [
            *(row[1] or "" for row in make_edge_case_rows()),
            *[f"{prefix} passwd='#' and token=#"] * 2,
        ]
    )
    assert find_secrets(docs.limit(0)).isEmpty()


def test_assignment_span_starts_at_label_and_min_length_applies_to_value(
    spark, tmp_path
):
    cases = [
        ("🙂 Password : 'abcdefgh'", (1, 0, 0), "assign:2:22"),
        ("password = abcdefg", (0, 0, 0), ""),
        (f'my_token = "{"a" * 32}"', (1, 0, 1), "assign:3:44,hex:12:44"),
        (f"apikey=AKIA{'Z' * 12}", (1, 1, 0), "assign:0:23,access:7:23"),
        (None, (0, 0, 0), ""),
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, jobs.secret_spans(spark, str(tmp_path)).collect())) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_secret_spans_match_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = find_known_secret_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in KNOWN_SECRET_PATTERNS
        }
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "base_sha256": digest,
                "random": bool(spans),
            }
        )
    actual_df = jobs.secret_spans(spark, sample_dir)
    assert any(row["random"] for row in expected)
    assert_same_rows(
        actual_df.withColumn("random", actual_df.spans.contains("entropy")).drop(
            "spans"
        ),
        expected,
    )
