"""Brute-force reference implementations of the corpus operators, over rows of (doc_id, text, ...)."""

import itertools
import re

import xxhash

NULL_ID_SORT_KEY = 2**63 - 1


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def _doc_id_sort_key(doc_id):
    return NULL_ID_SORT_KEY if doc_id is None else doc_id


def _find_duplicate_spans(sequences, window, sort_key):
    """Yield, for each sequence, the maximal spans covered by windows that also occur with a smaller `sort_key`."""
    first_occurrence = {}
    for doc_id, tokens in sequences:
        for start in range(len(tokens) - window + 1):
            ngram = tokens[start : start + window]
            occurrence = sort_key(_doc_id_sort_key(doc_id), start)
            first_occurrence[ngram] = min(
                first_occurrence.get(ngram, occurrence), occurrence
            )
    for doc_id, tokens in sequences:
        spans = []
        for start in range(len(tokens) - window + 1):
            if first_occurrence[tokens[start : start + window]] < sort_key(
                _doc_id_sort_key(doc_id), start
            ):
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
        yield spans


def _remove_spans(tokens, spans):
    boundaries = [0, *itertools.chain.from_iterable(spans), len(tokens)]
    return [
        token
        for start, end in zip(boundaries[::2], boundaries[1::2])
        for token in tokens[start:end]
    ]


def repeated_bytes(rows, window):
    """Return the id, byte length, removed spans and remaining bytes of each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    removed_spans = _find_duplicate_spans(
        texts, window, lambda rank, start: (rank, start)
    )
    return [
        (doc_id, len(data), spans, bytes(_remove_spans(data, spans)))
        for (doc_id, data), spans in zip(texts, removed_spans)
    ]


def remove_repeated_words(rows, window):
    """Return the id, word count, removed spans and remaining words of each row."""
    texts = [(row[0], tuple(split_words(row[1]))) for row in rows]
    removed_spans = _find_duplicate_spans(texts, window, lambda rank, start: rank)
    return [
        (doc_id, len(words), spans, _remove_spans(words, spans))
        for (doc_id, words), spans in zip(texts, removed_spans)
    ]


def simhash(text, shingle_size=4):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, column in enumerate(zip(*bit_strings))
        if 2 * column.count("1") > len(bit_strings)
    )


def cluster_by_hamming_distance(fingerprints, max_distance):
    """Return the connected components formed by linking fingerprints that differ in at most `max_distance` bits."""
    unvisited, clusters = set(fingerprints), []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) & 2**64 - 1).bit_count() <= max_distance
            }
            unvisited -= neighbours
            cluster.extend(neighbours)
        clusters.append(frozenset(cluster))
    return set(clusters)


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, by full dynamic programming."""
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        previous, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_char != text_char),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def group_spelling_variants(counts, min_frequency_ratio=10):
    """Group spelling variants by looking up every string within edit distance 1 of each word."""
    alphabet, rows = set("".join(counts)), {}
    for word, count in counts.items():
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + inserted + tail[skip:]
            for head, tail in splits
            for inserted in ("", *alphabet)
            for skip in (0, 1)
        }
        neighbours = sorted(
            (edits - {word}) & counts.keys(), key=lambda other: (-counts[other], other)
        )
        correction = (
            neighbours[0]
            if neighbours and counts[neighbours[0]] >= min_frequency_ratio * count
            else None
        )
        rows[word] = {
            "word": word,
            "form": correction,
            "root": word,
            "n": count,
            "n_near": len(neighbours),
            "form_n": counts.get(correction),
        }
    for row in rows.values():
        while rows[row["root"]]["form"]:
            row["root"] = rows[row["root"]]["form"]
    return list(rows.values())
