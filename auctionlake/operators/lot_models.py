"""Spark ML models that predict a bank lot's category, price and probability of a deadline extension.

Each model represents a lot as a bag of terms hashed into a fixed number of features, so model size
does not grow with the number of cities, banks or words. Every `score_*` function takes raw bank
records and a model from the matching `fit_*` function or from `PipelineModel.load`. The model is
None if there was no training data, in which case the scores are null.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract,
)

from auctionlake.feeds import BANK_E
from auctionlake.functions.dates import days_left, parse_date
from auctionlake.functions.text import folded, present, words
from auctionlake.session import materialize

NUM_FEATURES = 2**15

_LEAST_AMOUNT, _GREATEST_AMOUNT = 0.01, 1e15
_QUANTITY_PATTERN = r"(?i)(\d{1,9}+)(?:\.\d++)?\s(?:sq\s)?(ft|m|kg|g)\b"


def fit_category_model(lots: DataFrame, classes: list[str]) -> PipelineModel | None:
    """Fit a single-pass Naive Bayes classifier that predicts `category` from the words of the description.

    `classes` lists every category in `lots`. The model has one weight per feature and class.
    """
    if not classes:
        return None
    hashing_tf = _build_hashing_tf()
    label = array_position(lit(classes), col("category")) - 1
    labelled_df = lots.select(
        _description_terms().alias("terms"), label.alias("label")
    ).filter("label >= 0")
    nb_model = NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol="").fit(
        hashing_tf.transform(labelled_df)
    )
    return PipelineModel(
        [
            hashing_tf,
            nb_model,
            IndexToString(inputCol="prediction", outputCol="answer", labels=classes),
        ]
    )


def score_category(lots: DataFrame, model: PipelineModel | None) -> DataFrame:
    return _score(
        lots, model, _description_terms(), "predicted_category", col("answer"), "string"
    )


def fit_price_model(lots: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on the log of `reserve_amount`, since prices vary multiplicatively."""
    regression = LinearRegression(
        solver="l-bfgs", regParam=0.001, standardization=False, maxIter=20
    )
    return _fit_pipeline(lots, _price_terms(), log("reserve_amount"), regression)


def score_price(lots: DataFrame, model: PipelineModel | None) -> DataFrame:
    clipped_log_price = least(
        greatest("prediction", lit(math.log(_LEAST_AMOUNT))),
        lit(math.log(_GREATEST_AMOUNT)),
    )
    return _score(
        lots,
        model,
        _price_terms(),
        "estimated_amount",
        exp(clipped_log_price),
        "double",
    )


def fit_extension_model(lots: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression that predicts `extended` from the seller, sale type and notice period."""
    regression = LogisticRegression(
        family="binomial",
        regParam=0.002,
        standardization=False,
        maxIter=15,
        probabilityCol="chances",
    )
    return _fit_pipeline(
        lots, _extension_terms(), col("extended").cast("int"), regression
    )


def score_extension(lots: DataFrame, model: PipelineModel | None) -> DataFrame:
    return _score(
        lots,
        model,
        _extension_terms(),
        "probability",
        vector_to_array(col("chances"))[1],
        "double",
    )


def _description_terms() -> Column:
    return words(coalesce(present(col("asset")), lit("")))


def _field_terms(*fields: str) -> list[Column]:
    return [concat_ws("=", lit(field), folded(present(col(field)))) for field in fields]


def _price_terms() -> Column:
    """Build the price model's terms. The deposit is excluded to avoid target leakage: it is a share of the price."""
    log_size = log1p(regexp_extract("asset", _QUANTITY_PATTERN, 1).try_cast("int"))
    unit = regexp_extract("asset", _QUANTITY_PATTERN, 2)
    size_terms = (
        concat_ws(
            "=", lit(f"size/{bin_width}"), lower(unit), floor(log_size / bin_width)
        )
        for bin_width in (1, 0.3)
    )
    field_terms = _field_terms("city", "event_type", "unnamed_12", "unnamed_13")
    return concat(array(*field_terms, *size_terms), _description_terms())


def _extension_terms() -> Column:
    notice_days = days_left(
        parse_date(col("last_date"), BANK_E.date_shape), col("snapshot_date")
    )
    notice_term = concat_ws("=", lit("notice"), floor(log2(notice_days)))
    return array(*_field_terms("organisation", "event_type"), notice_term)


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )


def _fit_pipeline(
    lots: DataFrame,
    terms: Column,
    label: Column,
    estimator: LinearRegression | LogisticRegression,
) -> PipelineModel | None:
    hashing_tf = _build_hashing_tf()
    labelled_df = lots.select(terms.alias("terms"), label.alias("label"))
    training_df = materialize(hashing_tf.transform(labelled_df).drop("terms"))
    return (
        None
        if training_df.isEmpty()
        else PipelineModel([hashing_tf, estimator.fit(training_df)])
    )


def _score(
    lots: DataFrame,
    model: PipelineModel | None,
    terms: Column,
    output_col: str,
    prediction: Column,
    output_type: str,
) -> DataFrame:
    if model is None:
        return lots.withColumn(output_col, lit(None).cast(output_type))
    return model.transform(lots.withColumn("terms", terms)).select(
        *lots.columns, prediction.alias(output_col)
    )
