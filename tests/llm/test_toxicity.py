"""Test lexicon matching on known examples and lexicon learning on held-out documents. All insults are synthetic."""

import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auctionlake.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "loser": 0.5, "stupid*": 0.25, "stupidest": 2.0, "get lost": 4.0},
    ["idiot proof*", "the idiot"],
)


def weight(text, lexicon=LEXICON):
    return LexiconMatcher(lexicon).measure(pa.array([text]))[0][0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("What an IDIOT!!", 1.0),
        ("1d10t, id!ot and @idiot", 3.0),
        ("іdіоt ｉｄｉｏｔ ΙDΙΟΤ id\u200biot", 4.0),
        ("1o$3r", 0.5),
        ("idiots closer", 0.0),
        ("$tupidly stupid", 0.5),
        ("stupidest", 2.0),
        ("get\n lost", 4.0),
        ("an idiot-proofed lid, as in The Idiot", 0.0),
        ("1diot pr00f? idiot", 1.0),
    ],
)
def test_matcher_handles_obfuscation_stems_phrases_and_exceptions(text, expected):
    assert weight(text) == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(["ab", "abc", "b", "cab"]), max_size=12))
def test_automaton_matches_naive_word_search(words):
    exempt_positions = {
        pos for pos in range(1, len(words)) if words[pos - 1 : pos + 1] == ["cab", "b"]
    }
    expected = sum(
        {"ab": 2, "abc": 1, "b": 4}.get(word, 0)
        for pos, word in enumerate(words)
        if pos not in exempt_positions
    )
    assert (
        weight(" ".join(words), Lexicon({"ab*": 1, "ab": 2, "b": 4}, ["cab b"]))
        == expected
    )


def test_score_decreases_with_length_and_handles_edge_cases(spark):
    rows = [
        (length, f"{generate_text(1, length)} idiot loser")
        for length in (10, 300, 30_000)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *make_edge_case_rows(50_000)])
    )
    actual = assert_preserves_columns(
        docs, score_toxicity(docs, LEXICON), "toxicity", "toxic_terms"
    )
    short_score, medium_score, long_score, *edge_case_scores = (
        row.toxicity for row in actual
    )
    assert 1 > short_score > 0.5 > medium_score > long_score > edge_case_scores[0] > 0
    assert set(edge_case_scores) == {edge_case_scores[0]}
    assert actual[2].toxic_terms == ["idiot", "loser"]


def test_learned_lexicon_matches_unseen_suffixes_and_ignores_benign_phrases(spark):
    rng, rows, is_toxic = random.Random(2), [], {}
    for doc_id in range(500):
        words, is_toxic[doc_id] = (
            generate_text(doc_id, rng.randint(20, 200)).split(),
            doc_id % 7 == 0,
        )
        insults = [
            rng.choice(["zwomp", "quazz" + generate_text((doc_id, n), 1)])
            for n in range(2 + len(words) // 50)
        ]
        for phrase in (
            insults if is_toxic[doc_id] else ["zwomp berry"] * (doc_id % 25 == 1)
        ):
            words.insert(rng.randrange(len(words)), phrase)
        rows.append((doc_id, " ".join(words)))
    docs = with_conflicting_columns(documents(spark, [*rows, *make_edge_case_rows()]))
    train_labels = [(doc_id, int(is_toxic[doc_id])) for doc_id in range(350)]
    edge_case_labels = [
        (None, 1),
        (10_000, 0),
        (10_003, None),
        (10_004, 0),
        (10_004, 1),
        (10_005, 0),
        (0, 1),
    ]
    lexicon = learn_lexicon(
        docs, labels(spark, "toxic", train_labels + edge_case_labels)
    )

    assert "zwomp berry" in lexicon.exceptions
    held_out = score_toxicity(
        docs.filter("doc_id BETWEEN 350 AND 499"), lexicon
    ).collect()
    assert {row.doc_id: row.toxicity >= 0.5 for row in held_out} == {
        doc_id: is_toxic[doc_id] for doc_id in range(350, 500)
    }


def test_returns_initial_lexicon_without_toxic_labels_or_documents(spark):
    docs = documents(spark, [(1, "idiot")])
    assert (
        learn_lexicon(docs, labels(spark, "toxic", [(1, 0)]), start=LEXICON) == LEXICON
    )
    empty_lexicon = learn_lexicon(documents(spark, []), labels(spark, "toxic", []))
    assert score_toxicity(documents(spark, []), empty_lexicon).collect() == []
    assert score_toxicity(docs, empty_lexicon).first().toxicity < 0.5


def test_folding_strips_accents_and_preserves_other_scripts():
    # Synthetic obfuscated spellings.
    texts = ["ídïôt", "i\u0301di\u0308o\u0302t", "ÍDÏÖT", "한국어 がっこう"]
    assert LexiconMatcher(Lexicon({})).fold(pa.array(texts)) == [" idiot "] * 3 + [
        " 한국어 がっこう "
    ]


def test_terms_and_exceptions_match_in_unspaced_scripts():
    lexicon = Lexicon({"笨蛋": 1.0}, ["小笨蛋糕"])
    assert [
        weight(text, lexicon)
        for text in ("笨蛋", "你这个笨蛋笨蛋啊", "我买了小笨蛋糕和笨蛋")
    ] == [1, 2, 1]


def test_scores_match_reference_implementation(spark):
    def reference_score(text):
        folded = text.lower().translate(str.maketrans("l1іí0оé357", "iiiiooeest"))
        normalized = re.sub(
            r"(?<=[a-z])!(?=[a-z])|\$(?=[a-z])",
            lambda match: {"!": "i", "$": "s"}[match[0]],
            folded,
        )
        words = re.findall("[a-z]+", normalized)
        scored_words = [
            word
            for prev_word, word in zip(["", *words], words)
            if (prev_word, word) != ("the", "idiot")
        ]
        total_weight = sum(
            {"idiot": 1, "ioser": 0.5}.get(word, 0.25 * word.startswith("stupid"))
            for word in scored_words
        )
        return 1 / (
            1
            + math.exp(
                4
                - 1.5 * math.log1p(1000 * total_weight / (len(words) + 20))
                - math.log1p(total_weight)
            )
        )

    fragments = "1d10t іdíоt ID!OT L0$3R lo5ér $7upid the ly ! $ ,".split() + [" "] * 9
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=i % 30)) for i in range(600)]
    for row in score_toxicity(documents(spark, enumerate(texts)), LEXICON).collect():
        assert row.toxicity == pytest.approx(reference_score(row.text)), row.text
