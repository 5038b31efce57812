"""Document quality classifier co-trained on two views: text content and metadata.

Each view has its own logistic regression model (Blum and Mitchell, "Combining labeled and unlabeled data
with co-training", 1998). In every round, each model pseudo-labels the unlabelled documents it is confident
about, and the other is refitted on those and the true labels over the whole corpus. Held-out labels are
used to calibrate both models and to fit their weights in the final score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    log1p,
    nanvl,
    pmod,
    xxhash64,
)

from auctionlake.llm import logistic
from auctionlake.llm.arrays import (
    flatten_lists,
    lists,
    lengths_to_segment_ids,
    find_run_offsets,
    sum_segments,
    make_struct_array,
    iter_text_slices,
    rolling_hashes,
)
from auctionlake.llm.columns import (
    make_text_udf,
    text_or_empty,
    expand_struct,
    join_labels,
)
from auctionlake.llm.words import Words
from auctionlake.session import materialize_as_table, side_by_side

VIEWS = ("content", "metadata")

_SCORES_SCHEMA = "content_score double, metadata_score double, quality_score double"
_NUM_CONTENT_FEATURES = 14
# Numeric features are scaled to [0, 1] and modelled as piecewise linear with this many knots.
_NUM_KNOTS = 9
# Upper bounds of the log scales for sizes and mean word lengths.
_LARGEST_SIZE, _LONGEST_WORD = 1_000_000, 50
_TAG_BUCKETS = 64
_CALIBRATION_FOLDS = 5
_PENALTY = 0.1
# Calibration uses a histogram of logits, rounded to this step and clipped to this bound.
_LOGIT_STEP, _LOGIT_BOUND = 0.125, 16.0


@dataclass(frozen=True)
class QualityModel:
    """Per-view `coefficients` and `calibration` (intercept and slope), plus the `blend` weights that combine them.

    `exchanged` records how many pseudo-labels each view gave the other in each round.
    """

    tags: Sequence[str]
    numbers: Sequence[str]
    coefficients: Sequence[np.ndarray]
    calibration: np.ndarray
    blend: np.ndarray
    base_logit: float = 0.0
    exchanged: tuple[tuple[int, int], ...] = ()

    def features(self, view: int, values: pa.Array) -> np.ndarray:
        """Build a view's design matrix: an intercept, hat basis functions of numeric features, and hashed tags."""
        num_numeric, num_tags = (
            (len(self.numbers), len(self.tags)) if view else (_NUM_CONTENT_FEATURES, 0)
        )
        raw_features = flatten_lists(values)[0].reshape(
            len(values), num_numeric + num_tags
        )
        features = np.zeros(
            (len(values), 1 + num_numeric * _NUM_KNOTS + view * _TAG_BUCKETS)
        )
        rows = np.arange(len(values))[:, None]
        positions = np.clip(raw_features[:, :num_numeric], 0, 1 - 1e-6) * (
            _NUM_KNOTS - 1
        )
        knots = 1 + _NUM_KNOTS * np.arange(num_numeric) + positions.astype(int)
        fractions = positions % 1
        # Missing values are encoded as negative and leave all their basis functions at zero.
        is_present = raw_features[:, :num_numeric] >= 0
        features[:, 0], features[rows, knots], features[rows, knots + 1] = (
            1,
            is_present * (1 - fractions),
            is_present * fractions,
        )
        features[
            rows,
            1 + num_numeric * _NUM_KNOTS + raw_features[:, num_numeric:].astype(int),
        ] = 1
        return features

    def logits(self, view: int, values: pa.Array) -> np.ndarray:
        intercept, slope = self.calibration[view]
        return intercept + slope * (
            self.features(view, values) @ self.coefficients[view]
        )

    def scores(self, content: pa.Array, metadata: pa.Array) -> pa.Array:
        """Return each view's calibrated probability of good quality and their blend, which is 0 for texts without words."""
        logits = [
            self.logits(view, values) for view, values in enumerate((content, metadata))
        ]
        has_words = flatten_lists(content)[0][::_NUM_CONTENT_FEATURES] > 0
        return make_struct_array(
            content_score=logistic.sigmoid(logits[0]) * has_words,
            metadata_score=logistic.sigmoid(logits[1]),
            quality_score=logistic.sigmoid(self.blend[0] + self.blend[1:] @ logits)
            * has_words,
        )

    def confident(self, logits: np.ndarray, confidence: float) -> np.ndarray:
        """Flag predictions that reach `confidence` and have at least twice the predicted class's base-rate odds."""
        exceeds_base_rate = np.abs(logits) >= np.sign(
            logits
        ) * self.base_logit + np.log(2)
        return exceeds_base_rate & (logistic.sigmoid(np.abs(logits)) >= confidence)


def co_train(docs: DataFrame, labels: DataFrame, **options) -> QualityModel:
    """Run `co_train_and_score` with the same options and return only the model, for use with `score_quality`."""
    return co_train_and_score(docs, labels, **options)[0]


def co_train_and_score(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    *,
    tags: Sequence[str] = ("source", "lang"),
    numbers: Sequence[str] = ("n_chars",),
    rounds: int = 2,
    confidence: float = 0.95,
    pseudo_weight: float = 0.25,
    first_sample: int = 20_000,
) -> tuple[QualityModel, DataFrame]:
    """Fit both views to `labels.quality` (1 for good) and to each other's pseudo-labels, then score the corpus.

    The metadata view treats the `tags` columns as categorical, with null as its own category, and the `numbers`
    columns as sizes. Both views are initialized on a hash-based sample of at most `first_sample` labelled
    documents; every round then uses all documents. A pseudo-label requires a calibrated probability of at least
    `confidence` and has sample weight `pseudo_weight`. With no labels, every text containing a word scores 0.5.

    Returns the model and a DataFrame with `doc_id` and the `score_quality` columns for every row, including
    duplicates and null ids. Scoring reuses the features materialized for training, so each text is read only once.
    """
    model = QualityModel(
        tuple(tags),
        tuple(numbers),
        (),
        np.array([[0.0, 1.0]] * 2),
        np.array([0.0, 1.0, 1.0]),
    )
    content_features = make_text_udf("array<float>", lambda: _extract_content_features)(
        text_or_empty()
    )
    features_df = docs.select("doc_id", content_features, _metadata(model)).toDF(
        "doc_id", *VIEWS
    )
    features_df = join_labels(features_df, labels, "quality", "left")
    is_holdout = col("label").isNotNull() & (
        pmod(xxhash64("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    )
    features_df = materialize_as_table(features_df.withColumn("calibrates", is_holdout))
    train_df = features_df.filter("NOT calibrates")

    sample = _sample_by_hash(train_df.dropna(subset="label"), first_sample)
    sample_labels = sample["label"].to_numpy()
    initial_coefficients = []
    for view, name in enumerate(VIEWS):
        features = model.features(view, sample[name])
        initial_coefficients.append(
            logistic.fit(
                (features, sample_labels, np.ones(len(sample_labels))),
                np.zeros(features.shape[1]),
                _PENALTY,
            )
        )
    model, pseudo_label_counts = _calibrate_model(
        replace(model, coefficients=initial_coefficients), features_df, confidence
    )

    for _ in range(rounds):
        refit_jobs = []
        for view, warm_start in enumerate(model.coefficients):
            build_examples = partial(
                _build_training_examples, model, view, confidence, pseudo_weight
            )
            refit_jobs.append(
                partial(
                    logistic.fit_table, train_df, build_examples, warm_start, _PENALTY
                )
            )
        coefficients = side_by_side(docs.sparkSession, *refit_jobs)
        model = replace(
            model,
            coefficients=coefficients,
            exchanged=(*model.exchanged, pseudo_label_counts),
        )
        model, pseudo_label_counts = _calibrate_model(model, features_df, confidence)

    @arrow_udf(_SCORES_SCHEMA)
    def score_features(content: pa.Array, metadata: pa.Array) -> pa.Array:
        return model.scores(content, metadata)

    return model, _with_scores_and_keep_flag(
        features_df, score_features(*VIEWS), threshold
    ).drop(*VIEWS, "label", "calibrates")


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the calibrated `content_score` and `metadata_score`, the blended `quality_score`, and a `keep` flag.

    `keep` is true if the score is at least `threshold`. Null or blank texts score 0. Null metadata is
    allowed, and duplicate rows get identical scores.
    """

    # Extract features and score in a single UDF so that each task needs one Python worker instead of two.
    @arrow_udf(_SCORES_SCHEMA)
    def score_texts(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts)
        return pa.concat_arrays(
            [
                model.scores(_extract_content_features(texts[rows]), metadata[rows])
                for rows in slices
            ]
        )

    return _with_scores_and_keep_flag(
        docs, score_texts(text_or_empty(), _metadata(model)), threshold
    )


def _with_scores_and_keep_flag(
    df: DataFrame, scores: Column, threshold: float
) -> DataFrame:
    return expand_struct(df, scores).withColumn(
        "keep", col("quality_score") >= threshold
    )


def _metadata(model: QualityModel) -> Column:
    """Build the metadata feature array: log-scaled sizes followed by the tags' hash buckets."""
    log_sizes = (
        nanvl(log1p(col(name).try_cast("double")), lit(None)) for name in model.numbers
    )
    scaled_sizes = [
        coalesce(log_size / math.log(_LARGEST_SIZE), lit(-1)) for log_size in log_sizes
    ]
    buckets = [
        pmod(xxhash64(lit(name), col(name).cast("string")), lit(_TAG_BUCKETS))
        for name in model.tags
    ]
    return array(*scaled_sizes, *buckets).cast("array<float>")


def _sample_by_hash(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most `max_rows` rows by hash. Partitions are filtered first, so only about that many rows are moved."""
    row_hash = xxhash64("doc_id", *VIEWS)
    return (
        df.filter(pmod(row_hash, lit(max(df.count(), 1))) < max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
        .toArrow()
    )


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Extract length, repetition, word shape and character features in [0, 1]. The first is 0 if a text has no words."""
    words = Words(texts)
    data = words.data
    lengths = words.ends - words.starts
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    byte_counts = np.diff(words.byte_offsets)
    text_ids = lengths_to_segment_ids(word_counts)
    safe_word_counts = np.maximum(word_counts, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.offsets) / safe_word_counts

    def mean_per_byte(flags: np.ndarray) -> np.ndarray:
        return sum_segments(flags, words.byte_offsets, np.int32) / byte_counts

    def compute_repetition_rates(
        keys: np.ndarray, key_text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's duplicate count over all keys and for its most frequent key, divided by its word count."""
        composite_keys = np.sort(key_text_ids << 40 | (keys >> 24).view(np.int64))
        run_offsets = find_run_offsets(composite_keys)
        repeats = np.diff(run_offsets) - 1
        run_text_ids = composite_keys[run_offsets[:-1]] >> 40
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, run_text_ids, repeats)
        return (
            np.bincount(run_text_ids, repeats, len(texts)) / safe_word_counts,
            max_repeats / safe_word_counts,
        )

    is_letter = ((data | 32) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    is_digit = data - np.uint8(ord("0")) < 10
    is_sentence_end = (data == ord(".")) | (data == ord("?"))
    is_symbol = words.in_word & ~(
        is_letter | is_digit | is_sentence_end | (data == ord(","))
    )
    is_valid_trigram = text_ids[2:] == text_ids[:-2]
    ratios = [
        *compute_repetition_rates(hashes, text_ids),
        *compute_repetition_rates(
            rolling_hashes(hashes, 3)[is_valid_trigram], text_ids[2:][is_valid_trigram]
        ),
        mean_per_word((lengths <= 3) & is_letter[words.starts]),
        mean_per_word(~is_letter[words.starts]),
        mean_per_word(is_sentence_end[words.ends - 1]),
        mean_per_word(is_symbol[words.ends - 1]),
        mean_per_word(data[words.ends] != ord(" ")),
        mean_per_byte(data - np.uint8(ord("A")) < 26),
        mean_per_byte(is_digit),
        mean_per_byte(is_symbol),
    ]
    scaled_sizes = [
        np.log1p(word_counts) / math.log(_LARGEST_SIZE),
        np.log1p(mean_per_word(lengths)) / math.log(_LONGEST_WORD),
    ]
    features = np.column_stack([*scaled_sizes, *np.sqrt(ratios)])
    return lists(
        features.astype(np.float32).ravel(),
        np.arange(len(texts) + 1) * _NUM_CONTENT_FEATURES,
    )


def _build_training_examples(
    model: QualityModel,
    view: int,
    confidence: float,
    pseudo_weight: float,
    batch: pa.RecordBatch,
) -> logistic.Examples:
    """Build one view's training examples from true labels and the other view's confident pseudo-labels."""
    true_labels = batch["label"].fill_null(-1).to_numpy()
    other_view_logits = model.logits(1 - view, batch[VIEWS[1 - view]])
    weights = np.where(
        true_labels >= 0,
        1.0,
        pseudo_weight * model.confident(other_view_logits, confidence),
    )
    has_weight = weights > 0
    labels = np.where(true_labels >= 0, true_labels, other_view_logits > 0)
    return (
        model.features(view, batch[VIEWS[view]].filter(has_weight)),
        labels[has_weight],
        weights[has_weight],
    )


def _calibrate_model(
    model: QualityModel, features_df: DataFrame, confidence: float
) -> tuple[QualityModel, tuple[int, int]]:
    """Platt-scale each view and fit the blend on held-out labels. Also returns each view's pseudo-label count."""
    uncalibrated = replace(model, calibration=np.array([[0.0, 1.0]] * 2))

    @arrow_udf("array<double>")
    def compute_binned_logits(content: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = np.column_stack(
            [uncalibrated.logits(0, content), uncalibrated.logits(1, metadata)]
        ).clip(-_LOGIT_BOUND, _LOGIT_BOUND)
        return lists(
            (np.round(logits / _LOGIT_STEP) * _LOGIT_STEP).ravel(),
            np.arange(len(content) + 1) * 2,
        )

    holdout_or_unlabelled_df = features_df.filter(
        col("calibrates") | col("label").isNull()
    )
    bins_df = holdout_or_unlabelled_df.select(
        compute_binned_logits(*VIEWS).alias("logits"),
        coalesce("label", lit(-1)).alias("label"),
    )
    bins_df = bins_df.groupBy(col("logits")[0], col("logits")[1], "label").count()
    *logits, labels, counts = np.array(sorted(bins_df.collect())).reshape(-1, 4).T
    ones = np.ones(len(labels))
    weights = counts * (labels >= 0)

    def fit_logistic(
        columns: Sequence[np.ndarray], prior: Sequence[float]
    ) -> np.ndarray:
        return logistic.fit(
            (np.column_stack([ones, *columns]), labels, weights), np.array(prior), 1.0
        )

    base_logit = np.log(
        (counts[labels == 1].sum() + 1) / (counts[labels == 0].sum() + 1)
    )
    calibration = np.array(
        [fit_logistic([view_logits], [0.0, 1.0]) for view_logits in logits]
    )
    logits = [
        intercept + slope * view_logits
        for (intercept, slope), view_logits in zip(calibration, logits)
    ]
    # The prior treats the views as independent evidence.
    blend = fit_logistic(logits, [-base_logit, 1.0, 1.0])
    model = replace(model, calibration=calibration, blend=blend, base_logit=base_logit)
    return model, tuple(
        int(counts[(labels < 0) & model.confident(view_logits, confidence)].sum())
        for view_logits in logits
    )
