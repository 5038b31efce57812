"""Train the lot models, save them under `models/`, and evaluate them on a time-based holdout set.

Features come from each lot's first record. Holdout metrics are logged and written to `model_reports/`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from auctionlake.defaults import (
    HOLDOUT_START_DEADLINE,
    HOLDOUT_START_SNAPSHOT,
    RUN_DATE,
)
from auctionlake.feeds import BANK_E, RECORD_KEY
from auctionlake.functions.dates import day, parse_date
from auctionlake.functions.text import present
from auctionlake.operators import lot_models
from auctionlake.operators.execution import with_column_no_pushdown
from auctionlake.operators.listings import (
    RECORD_ORDER,
    first_records,
    filter_with_listing_id,
    with_reserve_amount,
)
from auctionlake.operators.snapshots import join_snapshots
from auctionlake.operators.statistics import area_under_curve
from auctionlake.reporting import log
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources import folders
from auctionlake.sources.parquet import write_run_date, write_table
from auctionlake.sources.tables import Tables

_SCORERS = {
    "asset_category": lot_models.score_category,
    "reserve_price": lot_models.score_price,
    "deadline_extension": lot_models.score_extension,
}


def predict_asset_category(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HOLDOUT_START_SNAPSHOT,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each bank lot's category from its description alone, to impute missing categories."""
    lots = _load_first_seen_lots(spark, data_dir, held_out_from, "asset", "unnamed_13")
    lots = materialize(lots.withColumn("category", present(col("unnamed_13"))))
    category = col("category")
    training = lots.filter(~col("held_out") & category.isNotNull())
    category_counts = sorted(
        training.groupBy(category).count().collect(), key=lambda row: (-row[1], row[0])
    )
    classes = [row.category for row in category_counts]

    model = lot_models.fit_category_model(training, classes)
    scored = lot_models.score_category(lots, model).select(
        "auction_id", "held_out", category, "predicted_category"
    )

    def evaluate() -> DataFrame:
        return scored.filter(col("held_out") & category.isNotNull()).select(
            count("*").alias("held_out_lots"),
            avg((category == col("predicted_category")).cast("double")).alias(
                "accuracy"
            ),
            avg((category == classes[0]).cast("double")).alias("baseline_accuracy"),
        )

    _publish_model(spark, "asset_category", model, evaluate, out_dir)
    return scored


def estimate_reserve_price(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HOLDOUT_START_SNAPSHOT,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate each bank lot's reserve price from its attributes and location, to impute or sanity-check prices."""
    feature_columns = ("asset", "city", "event_type", "unnamed_12", "unnamed_13")
    lots = materialize(
        with_reserve_amount(
            _load_first_seen_lots(
                spark, data_dir, held_out_from, "reserve_price", *feature_columns
            )
        )
    )
    reserve = col("reserve_amount")
    training = lots.filter(~col("held_out") & (reserve > 0))

    model = lot_models.fit_price_model(training)
    scored = lot_models.score_price(lots, model).select(
        "auction_id", "held_out", reserve, "estimated_amount"
    )

    def median_log_error(estimate: Column) -> Column:
        return percentile_approx(F.abs(F.log(estimate) - F.log(reserve)), 0.5)

    def evaluate() -> DataFrame:
        training_median = training.select(
            percentile_approx(reserve.cast("double"), 0.5)
        ).first()[0]
        return scored.filter(col("held_out") & (reserve > 0)).select(
            count("*").alias("held_out_lots"),
            median_log_error(col("estimated_amount")).alias("median_log_error"),
            median_log_error(lit(training_median)).alias("baseline_median_log_error"),
        )

    _publish_model(spark, "reserve_price", model, evaluate, out_dir)
    return scored


def predict_deadline_extension(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HOLDOUT_START_DEADLINE,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a new bank lot's deadline is extended, so alerts can flag likely extensions.

    Lots due after the run date may still be extended, so they are excluded from evaluation.
    """
    records = filter_with_listing_id(Tables(spark, data_dir).records(BANK_E))
    records = with_column_no_pushdown(
        records, "deadline", parse_date(col("last_date"), BANK_E.date_shape)
    )
    features = struct(
        "deadline", "snapshot_date", "last_date", "organisation", "event_type"
    )
    first_deadline = col("first_deadline")
    lots = materialize(
        records.groupBy("auction_id")
        .agg(
            min_by(features, struct(*RECORD_ORDER)).alias("first"),
            F.max("deadline").alias("latest_deadline"),
        )
        .select("auction_id", "first.*", "latest_deadline")
        .withColumnRenamed("deadline", "first_deadline")
        .filter(first_deadline.isNotNull())
        .withColumn("held_out", first_deadline.cast("date") >= day(held_out_from))
        .withColumn("extended", col("latest_deadline") > first_deadline)
    )

    model = lot_models.fit_extension_model(lots.filter("NOT held_out"))
    scored = lot_models.score_extension(lots, model)
    evaluation_lots = scored.filter(
        col("held_out") & (first_deadline.cast("date") <= day(as_of))
    )
    _publish_model(
        spark,
        "deadline_extension",
        model,
        lambda: area_under_curve(evaluation_lots, "extended", "probability"),
        out_dir,
    )
    return scored.select(
        "auction_id", "first_deadline", "held_out", "extended", "probability"
    )


def score_open_lots(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    models_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the category, price and extension probability of every bank lot listed on the run date.

    `models_dir` is the `models/` folder of an earlier run; if omitted, the three models are trained and saved
    first. Each record is scored independently, including expired and duplicate ones. A score is null if its model
    had no training data, and the extension probability is also null if the lot has no deadline. The result
    overwrites the run date's partition in `lot_scores/`.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    if models_dir is None:
        trainers = (
            predict_asset_category,
            estimate_reserve_price,
            predict_deadline_extension,
        )
        side_by_side(
            spark,
            *(partial(train, spark, data_dir, out_dir=folder) for train in trainers),
        )
        models_dir = f"{folder}/models"
    elif not set(_SCORERS) & set(folders.list_entries(spark, models_dir)):
        raise FileNotFoundError(f"There is no saved model in {models_dir}")

    lots = with_reserve_amount(
        join_snapshots(tables.records(BANK_E), tables.latest_snapshots(as_of), "semi")
    )
    lots = with_column_no_pushdown(
        lots, "deadline", parse_date(col("last_date"), BANK_E.date_shape)
    )
    for name, scorer in _SCORERS.items():
        path = f"{models_dir}/{name}"
        lots = scorer(
            lots, PipelineModel.load(path) if folders.exists(spark, path) else None
        )
    scores = lots.select(
        *RECORD_KEY,
        present(col("auction_id")).alias("auction_id"),
        "deadline",
        present(col("unnamed_13")).alias("category"),
        "reserve_amount",
        "predicted_category",
        "estimated_amount",
        when(col("deadline").isNotNull(), col("probability")).alias(
            "extension_probability"
        ),
    )
    return write_run_date(scores, f"{folder}/lot_scores", as_of)


def _load_first_seen_lots(
    spark: SparkSession, data_dir: str, held_out_from: date, *fields: str
) -> DataFrame:
    lots = first_records(
        Tables(spark, data_dir).records(BANK_E), "snapshot_date", *fields
    )
    return lots.withColumn("held_out", col("snapshot_date") >= day(held_out_from))


def _publish_model(
    spark: SparkSession,
    name: str,
    model: PipelineModel | None,
    evaluate: Callable[[], DataFrame],
    out_dir: str | None,
) -> None:
    if model is None:
        log.warning("%s: there are no lots to train on", name)
        return
    folder = resolve_output_folder(spark, out_dir)
    _, metrics = side_by_side(
        spark,
        lambda: model.write().overwrite().save(f"{folder}/models/{name}"),
        lambda: write_table(evaluate(), f"{folder}/model_reports/{name}").first(),
    )
    log.info("%s on held-out lots: %s", name, metrics.asDict())
