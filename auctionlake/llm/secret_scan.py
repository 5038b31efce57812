"""Detect credentials in text using regex rules for known formats and entropy analysis for unknown ones.

A candidate is a run of characters from one character class, such as hexadecimal digits. It is flagged as a
secret where the Shannon entropy of a sliding window approaches that of random characters of the class,
unless it matches the allow list. Each text is scanned in full within its input partition, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auctionlake.llm.arrays import merge_spans, lengths_to_offsets, concat_ranges
from auctionlake.llm.columns import make_text_udf, text_or_empty
from auctionlake.llm.words import to_code_points
from auctionlake.operators.execution import with_column_no_pushdown

_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, entropy: double>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "entropy": pa.float64(),
    }
)
# Sums of c * log2(c) use fixed-point arithmetic, so rounding errors do not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 32
_CONTEXT_CHARS = 32


class Secret(NamedTuple):
    """A half-open span in code points. `entropy` is the peak in bits per character, or None for a rule match."""

    kind: str
    start: int
    end: int
    entropy: float | None = None


class Rule(NamedTuple):
    """A regex for a known secret format.

    The value (the last capture group, or the whole match if there is none) must have at least `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """Entropy detection settings for runs of `characters` that contain a match for every pattern in `needs`.

    A `window` is flagged if its entropy is at least `min_entropy`.
    """

    kind: str
    characters: str
    needs: Sequence[str]
    window: int
    min_entropy: float


@dataclass(frozen=True)
class AllowList:
    """High-entropy false positives to ignore: exact `values`, candidates that contain a match for one of `patterns`,
    and candidates immediately preceded by one of `contexts`."""

    values: frozenset[str] = frozenset()
    # Placeholders, alphabet or digit sequences, UUIDs, integrity digests, and names or paths made of words.
    patterns: Sequence[str] = (
        r"(?i:example|placeholder|changeme|redacted)",
        r"(?i:abcdefgh|01234567|12345678)",
        r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})\Z",
        r"\Asha(?:256|384|512)-",
        r"\A(?:[A-Z]?[a-z]{2,}(?![a-z])|v?[0-9]{1,4}(?![0-9])|[/_-])+\Z",
    )
    # Labels of public digests, and the prefix of a base64-embedded file.
    contexts: Sequence[str] = (
        r"(?i:\b(?:commit|checksum|digest|etag|md5|sha-?(?:1|256|512)))\W{1,4}",
        ";base64,",
    )


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", "[0-9a-f]{32,}", 32),
)
# Narrower classes come first. About 99% of random windows of each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9a-fA-F]", ("[0-9]", "[a-fA-F]"), 24, 2.9),
    CharacterClass("entropy_base32", "[A-Z2-7]", ("[2-7]", "[A-Z]"), 24, 3.45),
    CharacterClass(
        "entropy_base64", "[A-Za-z0-9+/_-]", ("[0-9+]", "[a-z]", "[A-Z]"), 24, 3.85
    ),
)


@dataclass(frozen=True)
class Policy:
    """Secret detection settings. The allow list applies only to the character classes, never to rule matches."""

    rules: Sequence[Rule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: AllowList = AllowList()


def find_secrets(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add `secrets`: structs of `kind`, `start`, `end` and `entropy`, sorted by start and then by policy order.

    Each rule reports its leftmost non-overlapping matches in full, so an assignment starts at its label. Each
    character class adds the spans covered by high-entropy windows, except those contained in an earlier class's
    spans. Spans of different kinds may overlap. Null or empty text yields no secrets, and duplicate rows yield
    identical results.
    """

    def make_scan_fn():
        scanner = Scanner(policy)
        return lambda texts: pa.array(
            scanner.scan(texts.to_pylist()), pa.list_(_SECRET_ARROW_TYPE)
        )

    return with_column_no_pushdown(
        docs, "secrets", make_text_udf(_SECRETS_SCHEMA, make_scan_fn)(text_or_empty())
    )


def redact_secrets(
    docs: DataFrame, policy: Policy = Policy(), mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each span of `text` detected by `find_secrets` with `mask`. Null text becomes an empty string.

    For rule matches only the value is masked, so an assignment keeps its label.
    """

    def apply_mask(text: str, secrets: list[Secret]) -> str:
        if not secrets:
            return text
        starts, ends = merge_spans(
            *np.array([(secret.start, secret.end) for secret in secrets]).T
        )
        return mask.join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )

    def make_redact_fn():
        scanner = Scanner(policy, values_only=True)

        def redact(texts: pa.Array) -> pa.Array:
            text_list = texts.to_pylist()
            return pa.array(
                map(apply_mask, text_list, scanner.scan(text_list)), pa.string()
            )

        return redact

    return with_column_no_pushdown(
        docs, "text", make_text_udf("string", make_redact_fn)(text_or_empty())
    )


def rolling_entropies(symbols: np.ndarray, window: int) -> np.ndarray:
    """Return the Shannon entropy, in bits, of each sliding window of `window` symbols.

    For symbol counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Each step changes only the counts
    of the outgoing and incoming symbols, so the sums are computed as a cumulative sum of those two deltas.
    """
    num_steps = len(symbols) - window
    if num_steps < 0:
        return np.zeros(0)
    counts = np.arange(1, window + 1)
    delta_by_count = np.diff(
        np.rint(counts * np.log2(counts) * _FIXED_POINT_SCALE).astype(np.int64),
        prepend=0,
    )

    # Sorting by (symbol, position) makes the occurrences of a symbol within a window contiguous.
    order = np.argsort(symbols, kind="stable")
    ranks = np.arange(len(symbols))
    keys = symbols[order].astype(np.int64) * (len(symbols) + window) + order
    count_before_entry = np.empty_like(order)
    count_after_exit = np.empty_like(order)
    count_before_entry[order] = ranks - np.searchsorted(keys, keys - window + 1)
    count_after_exit[order] = np.searchsorted(keys, keys + window) - ranks - 1

    deltas = delta_by_count[count_before_entry]
    deltas[window:] -= delta_by_count[count_after_exit[:num_steps]]
    return np.log2(window) - np.cumsum(deltas)[window - 1 :] / (
        window * _FIXED_POINT_SCALE
    )


class Scanner:
    """Scans texts with a policy's compiled patterns. With `values_only`, a rule's span covers only the value."""

    def __init__(self, policy: Policy, values_only: bool = False) -> None:
        self._policy = policy
        self._values_only = values_only
        self._rules = [
            (rule, re.compile(rule.pattern, re.ASCII)) for rule in policy.rules
        ]
        self._runs = [
            (charset, re.compile(f"{charset.characters}{{{charset.window},}}"))
            for charset in policy.classes
        ]
        self._patterns = [
            re.compile(pattern, re.ASCII) for pattern in policy.allowed.patterns
        ]
        self._contexts = [
            re.compile(rf"(?:{context})\Z", re.ASCII)
            for context in policy.allowed.contexts
        ]

    def scan(self, texts: list[str]) -> list[list[Secret]]:
        """Return the secrets found in each text, sorted by start offset."""
        secrets_by_row = [list(self._known_forms(text)) for text in texts]
        covered: dict[int, np.ndarray] = {}
        for charset, run_pattern in self._runs:
            for row, secret in self._random_stretches(texts, charset, run_pattern):
                if row not in covered:
                    covered[row] = np.zeros(len(texts[row]), bool)
                if not covered[row][secret.start : secret.end].all():
                    covered[row][secret.start : secret.end] = True
                    secrets_by_row[row].append(secret)
        return [
            sorted(secrets, key=lambda secret: secret.start)
            for secrets in secrets_by_row
        ]

    def _known_forms(self, text: str) -> Iterator[Secret]:
        for rule, pattern in self._rules:
            matches = (
                match
                for match in pattern.finditer(text)
                if len(match[pattern.groups] or "") >= rule.min_length
            )
            yield from (
                Secret(
                    rule.kind, *match.span(pattern.groups if self._values_only else 0)
                )
                for match in matches
            )

    def _random_stretches(
        self, texts: list[str], charset: CharacterClass, run_pattern: re.Pattern
    ) -> Iterator[tuple[int, Secret]]:
        """Yield (row index, secret) for each high-entropy span.

        Candidates from all texts are concatenated and scored together; windows that cross a boundary are ignored.
        """
        all_runs = (
            (row, run)
            for row, text in enumerate(texts)
            for run in run_pattern.finditer(text)
        )
        candidates = [
            (row, run) for row, run in all_runs if self._is_candidate(run, charset)
        ]
        lengths = np.array([len(run[0]) for _, run in candidates], np.int64)
        offsets = lengths_to_offsets(lengths + 1)
        entropies = rolling_entropies(
            to_code_points("".join(f"{run[0]} " for _, run in candidates)),
            charset.window,
        )
        window_starts = concat_ranges(offsets[:-1], lengths - charset.window + 1)
        flagged_starts = window_starts[entropies[window_starts] >= charset.min_entropy]

        # A remainder shorter than a window cannot be scored on its own, so it is merged into the adjacent span.
        run_indices = np.searchsorted(offsets, flagged_starts, "right") - 1
        run_starts = offsets[run_indices]
        run_ends = offsets[run_indices + 1] - 1
        starts = np.where(
            flagged_starts - run_starts < charset.window, run_starts, flagged_starts
        )
        ends = np.where(
            run_ends - flagged_starts < 2 * charset.window,
            run_ends,
            flagged_starts + charset.window,
        )
        for start, end in zip(
            *(bounds.tolist() for bounds in merge_spans(starts, ends))
        ):
            run_idx = np.searchsorted(offsets, start, "right") - 1
            row, run = candidates[run_idx]
            shift = run.start() - int(offsets[run_idx])
            peak = float(entropies[start : end - charset.window + 1].max())
            yield row, Secret(charset.kind, start + shift, end + shift, peak)

    def _is_candidate(self, run: re.Match, charset: CharacterClass) -> bool:
        value, start = run[0], run.start()
        return all(
            re.search(required_pattern, value) for required_pattern in charset.needs
        ) and not (
            value in self._policy.allowed.values
            or any(pattern.search(value) for pattern in self._patterns)
            or any(
                context.search(run.string, max(0, start - _CONTEXT_CHARS), start)
                for context in self._contexts
            )
        )
