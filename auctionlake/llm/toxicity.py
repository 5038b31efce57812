"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation.

The lexicon can be written by hand or learned from labelled documents, in any language.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    col,
    explode,
    expm1,
    get,
    lit,
    log,
    log1p,
    pmod,
    size,
    when,
    xxhash64,
)

from auctionlake.llm import logistic
from auctionlake.llm.arrays import factorize, make_struct_array, iter_text_slices
from auctionlake.llm.columns import (
    make_text_udf,
    text_or_empty,
    expand_struct,
    join_labels,
)
from auctionlake.llm.words import (
    SPACE_BYTE,
    UNSPACED_SCRIPTS,
    CharacterMap,
    normalize_whitespace,
)
from auctionlake.session import materialize_as_table

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits.
# The letters i and l are merged because the digit 1 can replace either.
_HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "ВΒь8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "іІιΙıӏlL1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ2",
}
_HOMOGLYPH_TO_LATIN = {
    character: letter
    for letter, characters in _HOMOGLYPHS.items()
    for character in characters
}
# Leetspeak symbols. They are replaced only between letters, and `$` also at the start of a word.
_SYMBOL_TO_LETTER = {"@": "a", "!": "i", "|": "i", "$": "s"}
_ACCENTS = re.compile(r"[\u0300-\u036f]")
_UNSPACED_SCRIPT_RE = re.compile(f"[{UNSPACED_SCRIPTS}]")

_STEM_LENGTHS = (4, 6)
# Cap on the occurrences of a term that one document contributes to the term's evidence.
_MAX_HITS_PER_DOCUMENT = 3
# Added to each word count so that very short texts do not get extreme densities.
_SMOOTHING_WORDS = 20
_MATCH_STATS_SCHEMA = "weight double, n_words bigint, matches array<struct<term: string, before: string, after: string>>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted `terms`, plus `exceptions`: allowlisted phrases within which a term is ignored.

    Both match whole words; a trailing `*` matches any suffix of the last word. In scripts written without
    spaces they match anywhere. `curve` holds the logistic regression coefficients of the score: the intercept
    and the slopes for log density and log total weight.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    curve: tuple[float, float, float] = (-4.0, 1.5, 1.0)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the distinct matched `toxic_terms`, in order of appearance.

    The score increases with both match weight per word and total match weight, so a long text cannot dilute
    an arbitrary number of matches. If several terms start at the same word, only the highest-weighted counts.
    Null and empty texts score the same as any text without matches, and duplicate rows get equal scores.
    """

    def make_scorer():
        matcher = LexiconMatcher(lexicon)

        def score(texts: pa.Array) -> pa.Array:
            weights, word_counts, matches = matcher.measure(texts)
            terms = [
                list(dict.fromkeys(term for term, _, _ in doc_matches))
                for doc_matches in matches
            ]
            scores = logistic.sigmoid(
                _build_curve_features(weights, word_counts) @ lexicon.curve
            )
            return make_struct_array(
                toxicity=scores, toxic_terms=pa.array(terms, pa.list_(pa.string()))
            )

        return score

    return expand_struct(
        docs,
        make_text_udf("toxicity double, toxic_terms array<string>", make_scorer)(
            text_or_empty()
        ),
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    start: Lexicon | None = None,
    min_evidence: float = 12.0,
    sample_rows: int = 1_000_000,
) -> Lexicon:
    """Learn terms, exceptions and the score curve from documents labelled 0 or 1 in `labels.toxic`.

    A word or stem becomes a term if most documents containing it are toxic and its log-likelihood ratio
    against the base rate reaches `min_evidence`. Its weight is the toxic rate among the documents that no
    stronger term explains, which suppresses words that merely co-occur with toxic terms. A term plus an
    adjacent word becomes an exception if that phrase occurs in several documents, nearly all of them clean.
    All qualifying terms and exceptions are kept, along with the entries of `start`, which is returned as is
    when there are no labels. Labelled documents are downsampled to about `sample_rows` by a hash of the id.
    """
    start = start or Lexicon({})
    labels = labels.filter(col("toxic").isNotNull())
    labels = labels.filter(
        pmod(xxhash64("doc_id"), lit(max(labels.count(), 1))) < sample_rows
    )
    labelled = join_labels(
        docs.select("doc_id", text_or_empty().alias("text")), labels, "toxic"
    ).select("label", "text")
    counts = labelled.mapInArrow(
        _count_terms, "term string, label int, docs bigint, uses bigint"
    )
    counts = counts.groupBy("term").agg(*_by_label("docs"), *_by_label("uses"))
    # The row with a null term holds the corpus totals.
    is_candidate_or_total = col("term").isNull() | (
        (col("toxic_docs") >= 2) & (col("toxic_docs") >= col("clean_docs"))
    )
    counts = materialize_as_table(counts.filter(is_candidate_or_total))
    totals = counts.filter(col("term").isNull()).first()
    if not totals or not totals.toxic_uses or not totals.clean_uses:
        return start

    evidence = _log_likelihood_ratio(
        totals.toxic_uses / (totals.toxic_uses + totals.clean_uses)
    )
    precision = col("toxic_docs") / (col("toxic_docs") + col("clean_docs"))
    ranked_terms = (
        counts.filter(evidence >= min_evidence)
        .dropna()
        .orderBy(evidence.desc(), "term")
    )
    candidates = ranked_terms.select(
        "term", evidence.alias("evidence"), precision.alias("precision")
    ).collect()

    lexicon = replace(
        start, terms={**start.terms, **{row.term: row.evidence for row in candidates}}
    )
    matched = materialize_as_table(
        _with_match_stats(labelled, lexicon).filter(size("matches") > 0)
    )
    lexicon = replace(
        lexicon, exceptions=(*start.exceptions, *_learn_exceptions(matched))
    )
    toxic_rates = _estimate_term_toxic_rates(
        _with_match_stats(matched, lexicon),
        {row.term: row.precision for row in candidates},
    )
    lexicon = replace(lexicon, terms={**toxic_rates, **start.terms})
    return replace(
        lexicon,
        curve=_fit_curve(
            _with_match_stats(matched, lexicon),
            totals.clean_docs,
            totals.toxic_docs,
            start,
        ),
    )


class LexiconMatcher:
    """Matches a lexicon against normalized text with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._characters = CharacterMap(_normalize_character)
        self._automaton = ahocorasick.Automaton()
        # If entries normalize to the same pattern, the last one wins: an exception, or else the highest-weighted term.
        entries = sorted(lexicon.terms.items(), key=lambda item: item[1])
        entries += [(entry, None) for entry in lexicon.exceptions]
        for (entry, weight), normalized in zip(
            entries, self.fold(pa.array([entry for entry, _ in entries], pa.string()))
        ):
            if normalized.strip():
                open_start, open_end = (
                    bool(_UNSPACED_SCRIPT_RE.match(normalized[index]))
                    for index in (1, -2)
                )
                pattern = (
                    normalized[:-1] if open_end or entry.endswith("*") else normalized
                )
                self._automaton.add_word(
                    pattern[open_start:], (len(pattern), open_end, entry, weight)
                )
        self._automaton.make_automaton()

    def fold(self, texts: pa.Array) -> list[str]:
        """Lowercase each text, replace homoglyphs and leetspeak, and delimit every word with single spaces."""
        code_points, offsets = self._characters.apply(texts)
        is_symbol = np.isin(
            code_points, [ord(symbol) for symbol in _SYMBOL_TO_LETTER], kind="sort"
        )
        is_letter = ~is_symbol & (code_points != SPACE_BYTE)
        symbol_indices = np.flatnonzero(is_symbol)
        symbols = code_points[symbol_indices]
        in_word = is_letter[symbol_indices + 1] & (
            is_letter[symbol_indices - 1] | (symbols == ord("$"))
        )
        code_points[symbol_indices] = SPACE_BYTE
        for symbol, letter in _SYMBOL_TO_LETTER.items():
            code_points[symbol_indices[in_word & (symbols == ord(symbol))]] = ord(
                letter
            )
        text, offsets = normalize_whitespace(code_points, offsets)
        return [
            " " + text[start:end]
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def measure(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, list[list[tuple[str, str, str]]]]:
        """Return each text's total match weight, word count, and matches as (term, left phrase, right phrase)."""
        weights = np.zeros(len(texts))
        word_counts = np.zeros(len(texts), np.int64)
        matches = []
        for row, text in enumerate(self.fold(texts)):
            doc_matches = self._matches(text)
            weights[row], word_counts[row] = (
                sum(weight for _, _, _, weight in doc_matches),
                text.count(" ") - 1,
            )
            matches.append(
                [
                    (term, *_extract_context_phrases(text, start, end))
                    for start, end, term, _ in doc_matches
                ]
            )
        return weights, word_counts, matches

    def _matches(self, text: str) -> list[tuple[int, int, str, float]]:
        """Return (start, end, term, weight) per match, where start and end are the indices just outside it."""
        hits = [
            (
                last_index - length + 1,
                last_index + 1 if open_end else text.index(" ", last_index),
                entry,
                weight,
            )
            for last_index, (length, open_end, entry, weight) in (
                self._automaton.iter(text) if len(self._automaton) else ()
            )
        ]
        matches, exception_end = [], -1
        for start, end, entry, weight in sorted(
            hits, key=lambda hit: (hit[0], hit[3] is not None, -(hit[3] or 0))
        ):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end and not (matches and matches[-1][0] == start):
                matches.append((start, end, entry, weight))
        return matches


def _normalize_character(character: str) -> str:
    """Strip precomposed or combining accents, then map the character to its Latin homoglyph if it has one."""
    base = unicodedata.normalize(
        "NFC", _ACCENTS.sub("", unicodedata.normalize("NFKD", character))
    )[:1]
    if not base or (category := unicodedata.category(base)) == "Cf":
        return ""
    lower = base.lower()[0]
    if category[0] not in "LNM":
        return base if base in _SYMBOL_TO_LETTER else " "
    return (
        _HOMOGLYPH_TO_LATIN.get(character)
        or _HOMOGLYPH_TO_LATIN.get(base)
        or _HOMOGLYPH_TO_LATIN.get(base.upper())
        or _HOMOGLYPH_TO_LATIN.get(lower, lower)
    )


def _extract_context_phrases(
    text: str, start: int, end: int
) -> tuple[str | None, str | None]:
    prev_space = text.rfind(" ", 0, start)
    next_space = text.find(" ", end + 1)
    return text[prev_space + 1 : end] if prev_space >= 0 else None, (
        text[start + 1 : next_space] if next_space >= 0 else None
    )


def _build_curve_features(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    weights = np.maximum(weights, 0)
    per_thousand_words = 1000 * weights / (word_counts + _SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(per_thousand_words), np.log1p(weights)]
    )


def _with_match_stats(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    match_type = pa.struct(
        {"term": pa.string(), "before": pa.string(), "after": pa.string()}
    )

    def make_stats_fn():
        matcher = LexiconMatcher(lexicon)

        def compute_stats(texts: pa.Array) -> pa.Array:
            weights, word_counts, matches = matcher.measure(texts)
            sorted_matches = [
                sorted(doc_matches, key=lambda match: -lexicon.terms[match[0]])
                for doc_matches in matches
            ]
            return make_struct_array(
                weight=weights,
                n_words=word_counts,
                matches=pa.array(sorted_matches, pa.list_(match_type)),
            )

        return compute_stats

    return expand_struct(
        df, make_text_udf(_MATCH_STATS_SCHEMA, make_stats_fn)(col("text"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and capped occurrence count of each word and stem, per chunk and label."""
    matcher = LexiconMatcher(Lexicon({}))
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in (
                texts[row_slice] for row_slice in iter_text_slices(texts, 4 << 20)
            ):
                normalized = [
                    text.strip()
                    for row_slice in iter_text_slices(chunk)
                    for text in matcher.fold(chunk[row_slice])
                ]
                for terms, doc_freqs, term_freqs in _iter_term_counts(
                    pc.split_pattern(pa.array(normalized, pa.string()), " ")
                ):
                    labels = np.full(len(terms), label, np.int32)
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "label": labels,
                            "docs": doc_freqs,
                            "uses": term_freqs,
                        }
                    )


def _iter_term_counts(
    tokenized_docs: pa.ListArray,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    words = tokenized_docs.flatten()
    doc_indices = pc.list_parent_indices(tokenized_docs).to_numpy()
    word_ids, first_indices = factorize(words)
    vocabulary = words.take(first_indices)
    prefixes = (
        pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS
    )
    stems = [pc.binary_join_element_wise(prefix, "*", "") for prefix in prefixes]
    for min_length, terms in zip((1, *_STEM_LENGTHS), (vocabulary, *stems)):
        term_ids, first_indices = factorize(terms)
        is_long_enough = (pc.utf8_length(vocabulary).to_numpy() >= min_length)[word_ids]
        term_doc_pairs, pair_counts = np.unique(
            term_ids[word_ids[is_long_enough]] << 32 | doc_indices[is_long_enough],
            return_counts=True,
        )
        doc_freqs = np.bincount(term_doc_pairs >> 32)
        term_freqs = np.bincount(
            term_doc_pairs >> 32, np.minimum(pair_counts, _MAX_HITS_PER_DOCUMENT)
        )
        present_ids = np.flatnonzero(doc_freqs)
        yield terms.take(first_indices[present_ids]), doc_freqs[
            present_ids
        ], term_freqs[present_ids].astype(np.int64)
        if terms is vocabulary:
            yield pa.nulls(1, pa.string()), np.array([len(tokenized_docs)]), np.array(
                [term_freqs.sum()], np.int64
            )


def _by_label(name: str) -> list[Column]:
    value, label = col(name), col("label")
    return [
        F.sum(value * label).alias(f"toxic_{name}"),
        F.sum(value * (1 - label)).alias(f"clean_{name}"),
    ]


def _log_likelihood_ratio(toxic_base_rate: float) -> Column:
    """Return a term's log-likelihood ratio against the base rate, or 0 if it is underrepresented in toxic documents."""
    total_uses = col("toxic_uses") + col("clean_uses")
    toxic_llr, clean_llr = (
        when(col(name) > 0, col(name) * log(col(name) / (total_uses * rate))).otherwise(
            0.0
        )
        for name, rate in (
            ("toxic_uses", toxic_base_rate),
            ("clean_uses", 1 - toxic_base_rate),
        )
    )
    return when(toxic_llr > 0, toxic_llr + clean_llr).otherwise(0.0)


def _learn_exceptions(matched: DataFrame) -> list[str]:
    phrases = array_compact(array_union("matches.before", "matches.after"))
    counts = matched.select(
        "label", lit(1).alias("docs"), explode(phrases).alias("phrase")
    )
    counts = counts.groupBy("phrase").agg(*_by_label("docs"))
    clean_phrases = counts.filter(
        (col("clean_docs") >= 3) & (col("clean_docs") >= 4 * col("toxic_docs"))
    )
    return sorted(row.phrase for row in clean_phrases.collect())


def _estimate_term_toxic_rates(
    match_stats: DataFrame, precisions: dict[str, float]
) -> dict[str, float]:
    """Estimate each term's toxic rate over the documents in which it is the highest-weighted match.

    The rate is smoothed with one pseudo-document whose label is half the term's precision.
    """
    top_terms = match_stats.select(
        "label", lit(1).alias("docs"), get("matches.term", 0).alias("term")
    )
    counts = {
        row.term: row[1:]
        for row in top_terms.groupBy("term").agg(*_by_label("docs")).collect()
    }
    toxic_rates = {}
    for term, precision in precisions.items():
        toxic_docs, clean_docs = counts.get(term, (0, 0))
        if toxic_docs >= clean_docs:
            toxic_rates[term] = (toxic_docs + precision / 2) / (
                toxic_docs + clean_docs + 1
            )
    return toxic_rates


def _fit_curve(
    match_stats: DataFrame, clean_docs: int, toxic_docs: int, start: Lexicon
) -> tuple[float, float, float]:
    """Fit the score curve to a histogram of all labelled documents, with bins 5% wide in weight and word count."""
    bins = [expm1(F.round(20 * log1p(name)) / 20) for name in ("weight", "n_words")]
    histogram = np.array(
        match_stats.filter(col("weight") > 0).groupBy(*bins, "label").count().collect()
    ).reshape(-1, 4)
    matched_clean, matched_toxic = (
        histogram[histogram[:, 2] == label, 3].sum() for label in (0, 1)
    )
    unmatched = [
        [0, 0, 0, clean_docs - matched_clean],
        [0, 0, 1, toxic_docs - matched_toxic],
    ]
    weights, word_counts, labels, doc_counts = np.array(
        sorted([*histogram.tolist(), *unmatched])
    ).T
    return tuple(
        logistic.fit(
            (_build_curve_features(weights, word_counts), labels, doc_counts),
            np.array(start.curve),
            1.0,
        ).tolist()
    )
