"""Test that sequence packing is lossless and that each sequence has the expected source mixture."""

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auctionlake.llm.mixture import SequenceLayout, Schedule
from auctionlake.llm.packing import assemble_sequences, pack_by_mixture
from auctionlake.llm.tokens import (
    DEFAULT_VOCABULARY,
    Encoder,
    make_worker_encoder_getter,
    read_vocabulary,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary(), 1)


def make_mixed_source_rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "news", "code"], [6, 3, 1], k=150)
    return [
        (doc_id, generate_text(doc_id, rng.randint(1, 120)), "aa", source)
        for doc_id, source in enumerate(sources)
    ]


def unpack_token_ids(piece):
    return np.frombuffer(piece.ids, "<u4").tolist()


def get_source_mix_per_sequence(pieces):
    by_sequence = defaultdict(Counter)
    for piece in pieces:
        by_sequence[piece.sequence_id][piece.source] += piece.length
    return [by_sequence[sequence_id] for sequence_id in range(len(by_sequence))]


TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\u3000",
    "\x85",
    "\x1c",
    "é",
    "à",
    "日",
    "🙂",
    "a",
    "'s",
    "7",
    "!",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    actual = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for chunk in encoder.encode(pa.array(texts))
        for ids in chunk.to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts))
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for chunk in chunks
        for ids in chunk.to_pylist()
    ]


def test_encoder_caches_words_across_batches(tokenizer, monkeypatch):
    encoder = Encoder(read_vocabulary(), 1)
    cache_misses = []
    encode_texts(encoder, ["the quick brown fox"])
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: cache_misses.extend(words.to_pylist()) or encode_words(words),
    )
    text = "the brown hare quick fox hare"
    assert encode_texts(encoder, [text]) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    ]
    assert cache_misses == [b" hare"]


@pytest.mark.parametrize("slot_bits, end_id", [(1, 1), (7, 1), (7, 1 << 20), (20, 1)])
def test_slot_collisions_similar_words_and_full_cache_do_not_change_token_ids(
    tokenizer, slot_bits, end_id
):
    encoder = Encoder(read_vocabulary(), end_id, slot_bits)
    rng = random.Random(slot_bits)
    words = [
        letter * length + suffix
        for letter in "a\0é"
        for length in range(19)
        for suffix in ("", "\0", "b")
    ]
    for _ in range(300):
        texts = [" ".join(rng.choices(words, k=rng.randint(0, 8))) for _ in range(4)]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
            for text in texts
        ]
        assert encode_texts(encoder, texts) == expected


def test_splitting_matches_tokenizer_for_all_whitespace_pairs(tokenizer, encoder):
    spaces = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    texts = [
        f"a{first}{second}{suffix}"
        for first in spaces
        for second in spaces
        for suffix in ("", "b", "<|endoftext|>")
    ]
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_worker_reuses_encoder_across_tasks(spark):
    get_encoder = make_worker_encoder_getter(spark, read_vocabulary(), 1)

    def record_encoder_use(_):
        encoder = get_encoder()
        encoder.tasks = getattr(encoder, "tasks", 0) + 1
        return os.getpid(), encoder.tasks

    num_tasks = 6 * spark.sparkContext.defaultParallelism
    uses = (
        spark.sparkContext.parallelize(range(num_tasks), num_tasks)
        .map(record_encoder_use)
        .collect()
    )
    assert len(set(uses)) == num_tasks and max(count for _, count in uses) > 1


def test_packs_each_token_exactly_once_and_fills_sequences(spark, tokenizer):
    rows = [*make_mixed_source_rows(), *make_edge_case_rows()]
    pieces = pack_by_mixture(
        with_conflicting_columns(documents(spark, rows)), 256
    ).collect()

    packed = Counter(
        (p.doc_id, p.doc_tokens, p.start + n, token)
        for p in pieces
        for n, token in enumerate(unpack_token_ids(p))
    )
    encoded = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in rows
    ]
    assert packed == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )

    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, 256)
        assert 0 < piece.length == len(unpack_token_ids(piece)) <= 256 - piece.offset
        position += piece.length


def test_tasks_consume_all_input_before_yielding_output(spark, monkeypatch):
    docs = documents(spark, make_mixed_source_rows()).coalesce(1)
    expected = sorted(pack_by_mixture(docs, 256).collect())
    map_in_arrow = type(docs).mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def wrapper(batches):
            remaining_batches = iter(
                [batch[row : row + 1] for batch in batches for row in range(len(batch))]
            )
            for result in func(remaining_batches):
                if next(remaining_batches, None) is not None:
                    raise RuntimeError("A result came before the end of the input.")
                yield result

        return map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", checked_map_in_arrow)
    assert sorted(pack_by_mixture(docs, 256).collect()) == expected


def test_deficit_carryover_prevents_mixture_drift(spark):
    docs = documents(spark, make_mixed_source_rows())
    weights = {"hot": 1, "news": 1, "code": 1}
    pieces = pack_by_mixture(docs, 100, weights).collect()
    sequences, served = get_source_mix_per_sequence(pieces), Counter()
    last_code_index = sum("code" in sequence for sequence in sequences) - 1
    for num_sequences, sequence in enumerate(sequences[:last_code_index], 1):
        served += sequence
        assert all(
            abs(served[source] - num_sequences * 100 / 3) < 1 for source in weights
        )
    assert last_code_index > 20
    assert all(
        abs(tokens - 50) <= 1 for tokens in sequences[last_code_index + 2].values()
    )
    assert sequences[-2] == {"hot": 100}
    assert sorted(
        pack_by_mixture(docs.repartition(5), 100, weights).collect()
    ) == sorted(pieces)


def test_default_mixture_matches_corpus_proportions(spark):
    sequences = get_source_mix_per_sequence(
        pack_by_mixture(documents(spark, make_mixed_source_rows()), 128).collect()
    )
    corpus_mix = sum(sequences, Counter())
    assert set(corpus_mix) == {"hot", "news", "code"}
    assert all(
        abs(sequence["hot"] - 128 * corpus_mix["hot"] / corpus_mix.total()) < 2
        for sequence in sequences[:-1]
    )


def test_small_sources_keep_their_proportions(spark, tokenizer):
    doc_counts = (
        {f"large {n}": 41 for n in range(64)}
        | {f"small {n}": 40 for n in range(8)}
        | {None: 40}
    )
    doc_counts |= {f"single {n}": 1 for n in range(100)}
    text = generate_text("same", 8)
    tokens_per_doc = len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    docs = documents(
        spark,
        [
            (n, text, "aa", source)
            for n, source in enumerate(Counter(doc_counts).elements())
        ],
    )
    pieces = pack_by_mixture(docs).collect()
    sequences, served = get_source_mix_per_sequence(pieces), Counter()
    for num_sequences, sequence in enumerate(sequences, 1):
        served += sequence
        small_source_tokens = [
            served[source] for source, count in doc_counts.items() if count == 40
        ]
        single_doc_source_tokens = sum(
            served[source] for source, count in doc_counts.items() if count == 1
        )
        assert max(small_source_tokens) - min(small_source_tokens) <= tokens_per_doc
        assert (
            abs(
                single_doc_source_tokens / (100 * tokens_per_doc)
                - num_sequences / len(sequences)
            )
            < 0.2
        )
        quota_per_doc = served.total() / sum(doc_counts.values())
        assert all(
            abs(served[source] - count * quota_per_doc) < 1
            for source, count in doc_counts.items()
        )
    assert served == {
        source: count * tokens_per_doc for source, count in doc_counts.items()
    }
    assert all(sequence.total() == 2048 for sequence in sequences[:-1])
    assert sorted(pack_by_mixture(docs.repartition(5)).collect()) == sorted(pieces)


@pytest.mark.parametrize("turn", [32, 256])
def test_large_turn_tokens_produces_long_pieces_without_token_loss(
    spark, tokenizer, turn
):
    rows = [
        *(
            (n, generate_text(n, 20 + 7 * n), "aa", f"source {n % 20}")
            for n in range(60)
        ),
        *make_edge_case_rows(),
    ]
    pieces = pack_by_mixture(documents(spark, rows), 256, turn_tokens=turn).collect()

    packed = Counter(
        (p.doc_id, p.start + n, token)
        for p in pieces
        for n, token in enumerate(unpack_token_ids(p))
    )
    encoded = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in rows
    ]
    assert packed == Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate(ids)
    )
    assert (
        min(p.length for p in pieces if 0 < p.start < p.doc_tokens - p.length) >= turn
    )

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] <= 256 - piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(
        256 - sequence_lengths[sequence_id]
        for sequence_id in range(max(sequence_lengths))
    ) < turn * len({p.source for p in pieces})


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 200), st.integers(1, 9)), min_size=1, max_size=7),
    st.sampled_from([1, 4, 24]),
)
def test_sequence_layout_matches_turn_by_turn_simulation(queues, turn_tokens):
    tokens, weights = zip(*queues)
    turn_counts = [-(-size // turn_tokens) for size in tokens]
    served_per_turn = np.diff(
        compute_served_counts(
            Schedule.plan(turn_counts, weights),
            len(turn_counts),
            np.arange(sum(turn_counts) + 1),
        ),
        axis=0,
    )
    expected = defaultdict(Counter)
    remaining = list(tokens)
    for turn_index, queue in enumerate(served_per_turn.argmax(axis=1).tolist()):
        expected[turn_index * turn_tokens // 24][queue] += min(
            turn_tokens, remaining[queue]
        )
        remaining[queue] -= turn_tokens

    layout = SequenceLayout(tokens, weights, 24, turn_tokens)
    queue_ids = np.arange(len(tokens))
    spanned = set(
        zip(*layout.spanned(queue_ids, np.zeros_like(queue_ids), np.array(tokens)))
    )
    for sequence_id, shares in expected.items():
        starts, ends, offsets = layout.share(
            queue_ids, np.full_like(queue_ids, sequence_id)
        )
        assert Counter(dict(enumerate(ends - starts))) == shares
        sorted_queues = sorted(shares, key=lambda queue: offsets[queue])
        assert offsets[sorted_queues].tolist() == [
            sum(map(shares.get, sorted_queues[:n])) for n in range(len(shares))
        ]
        assert {(queue, sequence_id) for queue in shares} <= spanned


@pytest.mark.parametrize("turn", [0, 100])
def test_turn_tokens_must_divide_sequence_length(spark, turn):
    with pytest.raises(ValueError, match="divisor"):
        pack_by_mixture(documents(spark, []), 256, turn_tokens=turn)


def test_assembled_sequences_are_padded(spark, tokenizer):
    pieces = pack_by_mixture(documents(spark, [(1, "one two three four five")]), 4)
    ids = tokenizer.encode("one two three four five").ids
    assert sorted(map(tuple, assemble_sequences(pieces, 4).collect())) == [
        (0, ids[:4], [4]),
        (1, [ids[4], 1, 0, 0], [2]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_by_mixture(documents(spark, [])).collect() == []


def compute_served_counts(schedule, num_queues, totals):
    """Return cumulative served counts, with one row per total and one column per queue."""
    served, _ = schedule.served(
        np.tile(np.arange(num_queues), len(totals)), np.repeat(totals, num_queues)
    )
    return served.reshape(-1, num_queues)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 400), st.floats(0.001, 100)), min_size=1, max_size=8
    ),
    st.integers(1, 50),
)
def test_schedule_fills_every_sequence_and_drains_every_queue(queues, sequence_length):
    tokens, weights = zip(*queues)
    num_sequences = -(-sum(tokens) // sequence_length)
    schedule = Schedule.plan(tokens, weights)
    served = compute_served_counts(
        schedule, len(tokens), np.arange(num_sequences + 2) * sequence_length
    )
    assert (np.diff(served, axis=0) >= 0).all()
    assert served.sum(axis=1).tolist() == [
        min(i * sequence_length, sum(tokens)) for i in range(num_sequences + 2)
    ]
    assert served[-1].tolist() == list(tokens)

    queue_ids, token_indices = np.array(
        [(queue, i) for queue, size in enumerate(tokens) for i in range(size)]
    ).T
    positions = schedule.place_of(queue_ids, token_indices)
    assert sorted(positions) == list(range(sum(tokens)))
    assert (schedule.served(queue_ids, positions)[0] == token_indices).all()
    assert (schedule.served(queue_ids, positions + 1)[0] == token_indices + 1).all()


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_closed_form_schedule_matches_iterative_deficit_simulation(tokens):
    schedule = Schedule.plan(tokens, tokens)
    sizes = Counter(dict(enumerate(tokens)))
    children = defaultdict(list)
    for node, parent in enumerate(schedule.parents[:-1].tolist()):
        sizes[parent] += sizes[node]
        children[parent].insert(int(schedule.is_second[node]), node)
    deficits, served = Counter(), [[0] * len(tokens)]
    for _ in range(sum(tokens)):
        node = len(schedule.parents) - 1
        while children[node]:
            for child in children[node]:
                deficits[child] += Fraction(sizes[child], sizes[node])
            node = max(children[node], key=deficits.get)
            deficits[node] -= 1
        served.append(
            [count + (queue == node) for queue, count in enumerate(served[-1])]
        )
    assert (
        compute_served_counts(
            schedule, len(tokens), np.arange(sum(tokens) + 1)
        ).tolist()
        == served
    )


@pytest.mark.parametrize("largest", [10**6, 10**13])
def test_many_sources_with_sub_token_quanta_stay_within_one_token_of_quota(largest):
    tokens = [largest // rank**2 for rank in range(1, 201)]
    totals = np.arange(0, 400 * 2048, 2048) + sum(tokens) // 2
    served = compute_served_counts(Schedule.plan(tokens, tokens), 200, totals)
    assert (served.sum(axis=1) == totals).all() and (np.diff(served, axis=0) >= 0).all()
    assert np.abs(served - totals[:, None] * (np.array(tokens) / sum(tokens))).max() < 1
