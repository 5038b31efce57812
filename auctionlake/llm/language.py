"""Language identification with a small convolutional network over fixed-length byte windows.

The network embeds the bytes, applies convolution filters of several widths, max-pools each filter, and
predicts the language with a softmax layer. A document's prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, octet_length, xxhash64

from auctionlake.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    make_struct_array,
    iter_text_slices,
)
from auctionlake.llm.columns import make_text_udf, text_or_empty, expand_struct

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PAD_ID = 256
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_DECAY, _SQUARE_DECAY = 0.9, 0.99


class ByteNetwork(NamedTuple):
    """Network parameters. `filters` has one column per filter, padded to the widest; `reach` masks out the padding."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_size: int,
        seed: int,
    ) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        filter_mask = (
            np.arange(max(widths) * embedding_size)[:, None]
            < np.repeat(widths, filters_per_width) * embedding_size
        )
        num_filters = filter_mask.shape[1]
        parameters = (
            rng.normal(0, 0.5, (_PAD_ID + 1, embedding_size)),
            rng.normal(size=filter_mask.shape)
            * filter_mask
            / np.sqrt(filter_mask.sum(axis=0)),
            np.zeros(num_filters),
            rng.normal(0, num_filters**-0.5, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in parameters), filter_mask)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss for each trainable parameter, in field order."""
        spans, inputs, activations = self._convolve(windows)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        # Max pooling propagates the gradient only to each filter's argmax position.
        max_indices = activations.argmax(axis=0), rows[:, None]
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        pooled_bytes = spans[max_indices].ravel()
        grad_embedding = np.column_stack(
            [np.bincount(pooled_bytes, column, _PAD_ID + 1) for column in grad_inputs.T]
        )
        grad_filters = (
            np.einsum("wfi,wf->if", inputs[max_indices], grad_pooled) * self.reach
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte spans, their embeddings and the filter activations, indexed by position and window."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.full((windows.shape[1] + width - 1, len(windows)), _PAD_ID)
        padded[: windows.shape[1]] = windows.T
        spans = sliding_window_view(padded, width, axis=0)
        inputs = self.embedding.take(spans, axis=0).reshape(*spans.shape[:2], -1)
        return (
            spans,
            inputs,
            (inputs.reshape(-1, len(self.filters)) @ self.filters).reshape(
                *spans.shape[:2], -1
            ),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


class LanguageModel(NamedTuple):
    languages: Sequence[str]
    window: int
    network: ByteNetwork


def train_language_model(
    docs: DataFrame,
    *,
    sample_windows: int = 64_000,
    window: int = 64,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most `sample_windows` windows, sampled by hash from anywhere in the texts labelled with a `lang`.

    Both the sample and the training batches are balanced across languages, regardless of their frequency.
    Rows with a null `lang` or no letters are skipped. If no rows remain, the model predicts
    only `und`. Training is deterministic and independent of row order.
    """
    labelled_df = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    window_counts = dict(
        labelled_df.groupBy("lang")
        .agg(F.sum(ceil(octet_length("text") / window)))
        .collect()
    )
    languages = sorted(window_counts)
    network = ByteNetwork.random(
        max(len(languages), 1), widths, filters_per_width, embedding_size, seed
    )
    if languages:
        sample_rates = np.array(
            [
                sample_windows / len(languages) / window_counts[language]
                for language in languages
            ]
        )
        sampled_df = labelled_df.withColumn(
            "key", xxhash64(lit(seed), "text")
        ).mapInArrow(
            lambda batches: _sample_windows(batches, languages, sample_rates, window),
            "lot double, class int, bytes binary",
        )
        sample = sampled_df.orderBy(*sampled_df.columns).limit(sample_windows).toArrow()
        windows, _, _ = _split_into_windows(sample["bytes"].combine_chunks(), window)
        _train_network(network, windows, sample["class"].to_numpy(), steps, seed)
    return LanguageModel(languages or [UNDETERMINED], window, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `lang_score`, its mean probability over the text's windows, weighted by byte length.

    Only the lowercased text is used. A text that is null or has no letters gets `und` and a score of 0.
    Ties go to the first language in `model.languages`. Duplicate rows get identical predictions.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        windows, lengths, offsets = _split_into_windows(
            pc.utf8_lower(texts), model.window
        )
        probs = np.empty((len(windows), len(model.languages)))
        for start in range(0, len(windows), _BATCH_SIZE):
            probs[start : start + _BATCH_SIZE] = model.network.probabilities(
                windows[start : start + _BATCH_SIZE]
            )
        totals = sum_segments(probs * lengths[:, None], offsets, np.float64)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        return make_struct_array(
            lang_pred=language_codes.take(
                np.where(has_letter, totals.argmax(axis=1), len(model.languages))
            ),
            lang_score=has_letter
            * totals.max(axis=1)
            / np.maximum(totals.sum(axis=1), 1e-9),
        )

    return expand_struct(
        docs,
        make_text_udf("lang_pred string, lang_score double", lambda: predict)(
            text_or_empty()
        ),
    )


def _split_into_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return consecutive byte windows (padding each text's last), their unpadded lengths, and per-text window offsets."""
    data, byte_offsets = flatten_bytes(texts)
    sizes = np.diff(byte_offsets)
    counts = -(-sizes // window)
    lengths = np.minimum(
        np.repeat(sizes, counts)
        - window * concat_ranges(np.zeros_like(counts), counts),
        window,
    )
    windows = np.full((len(lengths), window), _PAD_ID, np.int16)
    windows[np.arange(window) < lengths[:, None]] = data
    return windows, lengths, lengths_to_offsets(counts)


def _sample_windows(
    batches: Iterator[pa.RecordBatch],
    languages: list[str],
    sample_rates: np.ndarray,
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Sample windows at each language's rate. `lot` is a uniform hash divided by that rate; values under 1 are kept."""
    for docs in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        data, offsets = flatten_bytes(pc.utf8_lower(docs["text"]))
        counts = -(-np.diff(offsets) // window)
        doc_indices = lengths_to_segment_ids(counts)
        window_indices = concat_ranges(np.zeros_like(counts), counts)
        labels = pc.index_in(docs["lang"], pa.array(languages)).to_numpy()[doc_indices]
        sample_keys = (
            mix64(
                (docs["key"].to_numpy()[doc_indices] + window_indices).view(np.uint64)
            )
            / 2.0**64
            / sample_rates[labels]
        )
        window_bytes = unflatten_bytes(
            data, np.append(offsets[doc_indices] + window * window_indices, len(data))
        )
        yield pa.record_batch(
            {"lot": sample_keys, "class": labels, "bytes": window_bytes}
        ).filter(sample_keys < 1)


def _train_network(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> None:
    """Train in place with Adam on class-balanced batches, truncating about half the windows to simulate short texts."""
    if not len(labels):
        return
    rng = np.random.default_rng(seed)
    sample_weights = 1 / np.bincount(labels)[labels]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in network] for _ in range(2)
    )
    for step, rows in enumerate(
        rng.choice(
            len(labels), (steps, _BATCH_SIZE), p=sample_weights / sample_weights.sum()
        ),
        1,
    ):
        keep_mask = np.arange(windows.shape[1]) < rng.integers(
            2, 2 * windows.shape[1] + 1, (_BATCH_SIZE, 1)
        )
        gradients = network.gradients(
            np.where(keep_mask, windows[rows], _PAD_ID), labels[rows]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _DECAY**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
