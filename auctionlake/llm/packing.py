"""Pack documents into training sequences, mixing sources by deficit round-robin.

Each source has a token queue. A round fills one sequence: each queue is credited with its share of the
sequence and served a whole number of tokens. The remaining credit is its deficit, which carries over to
the next round. `mixture` computes the state of any round in closed form, so each task starts from the
exact deficits left by all earlier rounds, regardless of how the documents are partitioned.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from auctionlake.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    iter_text_slices,
)
from auctionlake.llm.columns import text_or_empty
from auctionlake.llm.mixture import SequenceLayout
from auctionlake.llm.tokens import (
    Vocabulary,
    make_worker_encoder_getter,
    read_vocabulary,
)
from auctionlake.operators.ordering import BlockOrder, with_exclusive_cumsum
from auctionlake.session import materialize_as_table

_TOKENS_PER_BLOCK = 1 << 24
# Token ids for this many bytes of text are buffered in memory before being emitted.
_MAX_BATCH_BYTES = 12 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_by_mixture(
    docs: DataFrame,
    sequence_length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    *,
    turn_tokens: int = 1,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill sequences with the target share of tokens from each `source`.

    `weights` sets the sources' relative shares and defaults to their shares of the corpus. Unlisted sources,
    including null, split the weight under the `None` key in proportion to their sizes; without that key, they
    keep their share of the corpus. An exhausted queue's share is redistributed to the others, so every token is
    packed exactly once and every sequence but the last is full. Deficit ties go to the side with the lower
    weight, and weight ties are broken by a hash of the source. Documents are shuffled within each source using
    `seed`. The schedule takes about 200 bytes per source, and every task holds a copy.

    A large number of sources produces short pieces. To avoid this, set `turn_tokens` to a divisor of
    `sequence_length`: sources are then served in turns of that size, so only a document's first and last piece
    can be shorter. The tradeoff is that each source only stays within about one turn of its share and may add
    up to one turn of padding.

    Returns one row per piece: `doc_id`, `source`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id`, `offset` within that sequence, and `ids` as little-endian uint32 values. Every document
    ends with `end_id`, which is the only token of a null or empty text. Duplicate rows are packed separately,
    null ids are preserved, and other columns are dropped.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError(
            "Weights must be positive; filter out a source that should not be packed."
        )
    if turn_tokens < 1 or sequence_length % turn_tokens:
        raise ValueError("turn_tokens must be a positive divisor of sequence_length.")
    tokenized_df = materialize_as_table(
        _tokenize_documents(docs, read_vocabulary(tokenizer_path), end_id, seed)
    )
    # Key each queue by a hash of its source to keep the queue table narrow.
    tokenized_df = tokenized_df.withColumn("queue", xxhash64("source"))
    source = col("source")
    listed_source = F.max(
        when(source.isin([name for name in weights or () if name is not None]), source)
    )
    queues_df = tokenized_df.groupBy("queue").agg(
        F.sum("doc_tokens").alias("tokens"), listed_source.alias("name")
    )
    queue_keys, queue_sizes, source_names = (
        queues_df.toArrow().sort_by("queue").to_pydict().values()
    )
    if not queue_keys:
        return docs.sparkSession.createDataFrame([], _PIECES_SCHEMA).limit(0)
    layout, queue_keys = SequenceLayout(
        queue_sizes,
        _compute_queue_weights(weights, source_names, queue_sizes),
        sequence_length,
        turn_tokens,
    ), np.array(queue_keys)

    order = BlockOrder(["queue"], _block(max(queue_sizes)), ["turn", "doc_id"])
    queued_df = with_exclusive_cumsum(tokenized_df, order, ahead=col("doc_tokens"))
    return queued_df.mapInArrow(
        lambda batches: _split_into_pieces(_spool_to_disk(batches), queue_keys, layout),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, padded `input_ids`, and `piece_lengths` for an attention mask."""

    @arrow_udf("array<int>")
    def pad_sequences(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        ids = np.full((len(packed_ids), sequence_length), pad_id, np.int32)
        ids[np.arange(sequence_length) < np.diff(offsets)[:, None] // 4] = data.view(
            "<u4"
        )
        return lists(ids.ravel(), np.arange(len(packed_ids) + 1) * sequence_length)

    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            pad_sequences(concatenated_ids).alias("input_ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _compute_queue_weights(
    weights: Mapping[str | None, float] | None,
    source_names: list[str | None],
    queue_sizes: list[int],
) -> list[float]:
    listed_sizes = {
        name: size for name, size in zip(source_names, queue_sizes) if name is not None
    }
    if not listed_sizes:
        return queue_sizes
    unlisted_tokens, weight_per_token = sum(queue_sizes) - sum(
        listed_sizes.values()
    ), sum(map(weights.get, listed_sizes)) / sum(listed_sizes.values())
    if None in weights and unlisted_tokens:
        weight_per_token = weights[None] / unlisted_tokens
    return [
        size * weight_per_token if name is None else weights[name]
        for name, size in zip(source_names, queue_sizes)
    ]


def _block(max_queue_tokens: int) -> Column:
    """Return enough high bits of the `turn` hash to split the longest queue into blocks that one task can sort."""
    return shiftright(
        "turn", 64 - max(10, (max_queue_tokens // _TOKENS_PER_BLOCK).bit_length())
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, seed: int
) -> DataFrame:
    get_encoder = make_worker_encoder_getter(docs.sparkSession, vocabulary, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in iter_text_slices(input_batch["text"], _MAX_BATCH_BYTES)
        ):
            for rows, ids in zip(
                iter_text_slices(batch["text"]), encoder.encode(batch["text"])
            ):
                token_counts = (
                    pc.binary_length(ids).to_numpy().astype(np.int64)
                    // encoder.dtype.itemsize
                )
                yield batch[rows].drop_columns("text").append_column(
                    "doc_tokens", token_counts
                ).append_column("ids", ids)

    texts_df = docs.select(
        col("doc_id").cast("bigint"), col("source").cast("string"), text_or_empty()
    )
    keyed_df = texts_df.toDF("doc_id", "source", "text").withColumn(
        "turn", xxhash64(lit(seed), "*")
    )
    schema = "doc_id bigint, source string, turn bigint, doc_tokens bigint, ids binary"
    return keyed_df.mapInArrow(
        lambda batches: _spool_to_disk(tokenize_batches(batches)), schema
    )


def _spool_to_disk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all of a task's batches in a temporary file on the executor's disk before yielding any.

    A Python worker reads and writes through a single socket. If it writes megabytes of token ids while input
    is still pending, the buffers fill up in both directions and the task can deadlock.
    """
    if (first_batch := next(batches, None)) is None:
        return
    with tempfile.TemporaryFile() as spool:
        with pa.ipc.new_stream(spool, first_batch.schema) as writer:
            for batch in itertools.chain([first_batch], batches):
                writer.write_batch(batch)
        spool.seek(0)
        yield from pa.ipc.open_stream(spool)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], queue_keys: np.ndarray, layout: SequenceLayout
) -> Iterator[pa.RecordBatch]:
    """Split documents where their queue's share of a sequence ends. `ahead` is a document's token offset in its queue."""
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["ids"], 1 << 19)
    ):
        source_hashes, doc_starts, doc_sizes = (
            docs[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
        )
        queues = np.searchsorted(queue_keys, source_hashes)
        doc_idx, sequence_ids = layout.spanned(queues, doc_starts, doc_sizes)
        share_starts, share_ends, share_offsets = layout.share(
            queues[doc_idx], sequence_ids
        )
        starts = np.maximum(share_starts, doc_starts[doc_idx])
        ends = np.minimum(share_ends, (doc_starts + doc_sizes)[doc_idx])
        offsets = share_offsets + starts - share_starts
        non_empty = ends > starts

        doc_idx = doc_idx[non_empty]
        lengths = (ends - starts)[non_empty]
        data = flatten_bytes(docs["ids"])[0]
        ids = data.view(f"<u{len(data) // doc_sizes.sum()}").astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "source": docs["source"].take(doc_idx),
                "start": starts[non_empty] - doc_starts[doc_idx],
                "length": lengths,
                "doc_tokens": doc_sizes[doc_idx],
                "sequence_id": sequence_ids[non_empty],
                "offset": offsets[non_empty],
                "ids": unflatten_bytes(
                    ids.view(np.uint8), lengths_to_offsets(lengths) * 4
                ),
            }
        )
