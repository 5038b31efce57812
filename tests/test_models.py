"""Tests that the models beat their baselines on held-out lots, with no label leakage into training."""

import math
from itertools import islice, product
from statistics import fmean, median, mode
from string import ascii_lowercase

import pytest
from pyspark.ml import PipelineModel

from auctionlake.feeds import BANK_E
from auctionlake.operators import lot_models
from auctionlake.operators.listings import first_records
from auctionlake.plans import models
from auctionlake.plans.categories import align_feed_categories
from auctionlake.sources.tables import Tables
from tests.support import (
    run_with_shared_sql,
    assert_same_rows,
    make_feed_snapshots,
    june,
    collect_rows,
    make_snapshot_rows,
    write_tables,
)

FIRST_SEEN_SQL = """
    SELECT auction_id, snapshot_date >= DATE '2025-06-09' AS held_out, {} FROM first_records WHERE feed = 'bank_e'
"""
CATEGORIES = FIRST_SEEN_SQL.format("category")
PRICES = FIRST_SEEN_SQL.format("reserve_amount")
OUTCOMES_SQL = """
    SELECT auction_id, f.deadline AS first_deadline, f.deadline >= DATE '2025-06-06' AS held_out,
           max(r.deadline) > f.deadline AS extended
    FROM first_records f JOIN listing_records r USING (feed, auction_id)
    WHERE feed = 'bank_e' AND f.deadline IS NOT NULL GROUP BY auction_id, f.deadline
"""
# Maps each job to (prediction column, reference SQL for the other columns, model name, scoring function).
JOBS = {
    models.predict_asset_category: (
        "predicted_category",
        CATEGORIES,
        "asset_category",
        lot_models.score_category,
    ),
    models.estimate_reserve_price: (
        "estimated_amount",
        PRICES,
        "reserve_price",
        lot_models.score_price,
    ),
    models.predict_deadline_extension: (
        "probability",
        OUTCOMES_SQL,
        "deadline_extension",
        lot_models.score_extension,
    ),
}
parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


def read_model_report(spark, out_dir, model_name):
    return spark.read.parquet(f"{out_dir}/model_reports/{model_name}").first()


def lot(
    auction_id, asset="flat", category="Flat", price="1,000", deadline="05 Jun 2025"
):
    return dict(
        auction_id=auction_id,
        asset=asset,
        unnamed_13=category,
        reserve_price=price,
        last_date=deadline,
    )


@parametrize_jobs
def test_returns_one_row_per_lot(spark, data_dir, job):
    prediction_col, reference_sql, *_ = JOBS[job]
    assert_same_rows(
        job(spark, data_dir).drop(prediction_col),
        run_with_shared_sql(data_dir, reference_sql),
    )


def test_category_accuracy_beats_majority_class_baseline(spark, sample_dir, out_dir):
    rows = collect_rows(
        models.predict_asset_category(spark, sample_dir, out_dir=out_dir).filter(
            "category IS NOT NULL"
        )
    )
    majority_class = mode(row["category"] for row in rows if not row["held_out"])
    accuracy = fmean(
        row["category"] == row["predicted_category"] for row in rows if row["held_out"]
    )
    baseline = fmean(
        row["category"] == majority_class for row in rows if row["held_out"]
    )
    assert accuracy >= baseline + 0.3
    assert read_model_report(spark, out_dir, "asset_category")[1:] == pytest.approx(
        (accuracy, baseline)
    )


def test_price_error_beats_median_baseline(spark, sample_dir, out_dir):
    rows = collect_rows(
        models.estimate_reserve_price(spark, sample_dir, out_dir=out_dir).filter(
            "reserve_amount > 0"
        )
    )
    train_median = median(
        float(row["reserve_amount"]) for row in rows if not row["held_out"]
    )
    held_out = [
        (float(row["reserve_amount"]), row["estimated_amount"])
        for row in rows
        if row["held_out"]
    ]
    error = median(abs(math.log(estimate / amount)) for amount, estimate in held_out)
    baseline = median(abs(math.log(train_median / amount)) for amount, _ in held_out)
    assert error <= 0.75 * baseline
    assert read_model_report(spark, out_dir, "reserve_price")[1:] == pytest.approx(
        (error, baseline), rel=0.03
    )


def test_extension_auc_meets_threshold(spark, sample_dir, out_dir):
    rows = collect_rows(
        models.predict_deadline_extension(spark, sample_dir, out_dir=out_dir)
    )
    eval_rows = [
        row
        for row in rows
        if row["held_out"] and row["first_deadline"].date() <= june(17)
    ]
    pos_scores, neg_scores = (
        [row["probability"] for row in eval_rows if row["extended"] == label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc >= 0.6
    assert read_model_report(
        spark, out_dir, "deadline_extension"
    ).area_under_curve == pytest.approx(auc)


@pytest.mark.parametrize(
    ("job", "first_seen", "seen_again"),
    [
        (models.predict_asset_category, {"category": "Ship"}, {}),
        (models.estimate_reserve_price, {"price": "9,00,00,000"}, {}),
        (models.predict_deadline_extension, {}, {"deadline": "30 Jun 2025"}),
    ],
    ids=["category", "price", "extension"],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, tmp_path, job, first_seen, seen_again
):
    def get_predictions(subdir, first_seen, seen_again):
        records = [
            *make_snapshot_rows(1, lot("1"), lot("2", "open land", "Land", "90,000")),
            *make_snapshot_rows(2, lot("1", deadline="20 Jun 2025")),
            *make_snapshot_rows(10, lot("3", deadline="12 Jun 2025", **first_seen)),
            *make_snapshot_rows(11, lot("3", **seen_again)),
        ]
        return job(
            spark, write_tables(tmp_path / subdir, bank_e_records=records)
        ).select("auction_id", JOBS[job][0])

    assert_same_rows(
        get_predictions("changed", first_seen, seen_again),
        collect_rows(get_predictions("plain", {}, {})),
    )


@parametrize_jobs
@pytest.mark.parametrize("training_lots", [0, 1, 3])
def test_predictions_are_null_only_without_training_data(
    spark, tmp_path, job, training_lots
):
    prediction_col, *_ = JOBS[job]
    training = make_snapshot_rows(
        1, *(lot(str(i), asset=None) for i in range(training_lots))
    )
    unseen_lot = lot("a", "never seen, 999999999 sq m", deadline="12 Jun 2025")
    held_out = make_snapshot_rows(
        10, unseen_lot, lot("b", None, None, None, "1 Jul 2025")
    )
    predictions = [
        row[prediction_col]
        for row in collect_rows(
            job(spark, write_tables(tmp_path, bank_e_records=training + held_out))
        )
    ]
    expected = {
        "predicted_category": "Flat",
        "estimated_amount": 1000.0,
        "probability": 0.0,
    }[prediction_col]
    assert predictions == pytest.approx(
        [expected if training_lots else None] * (training_lots + 2)
    )


@parametrize_jobs
def test_saved_model_reproduces_job_predictions(spark, sample_dir, out_dir, job):
    prediction_col, _, model_name, score_fn = JOBS[job]
    scored_df = job(spark, sample_dir, out_dir=out_dir).select(
        "auction_id", prediction_col
    )
    input_cols = [column for column in BANK_E.columns if column != "auction_id"]
    lots_df = first_records(
        Tables(spark, sample_dir).records(BANK_E), "snapshot_date", *input_cols
    )
    rescored_df = score_fn(
        lots_df.join(scored_df, "auction_id", "semi"),
        PipelineModel.load(f"{out_dir}/models/{model_name}"),
    )
    assert_same_rows(
        rescored_df.select("auction_id", prediction_col), collect_rows(scored_df)
    )


def test_saved_models_score_open_lots_from_later_snapshot(spark, tmp_path, out_dir):
    training_dir = write_tables(
        tmp_path / "past",
        bank_e_records=make_snapshot_rows(
            1, lot("1"), lot("2", "land", "Land", "90,000")
        ),
    )
    for job in JOBS:
        job(spark, training_dir, out_dir=out_dir)
    current_lots = [
        lot("open", "land", None, None, "21 Jun 2025"),
        lot("undated", deadline=None),
        lot("expired"),
    ]
    scoring_dir = write_tables(
        tmp_path / "later",
        feed_snapshots=make_feed_snapshots((1, "bank_e", 19), (1, "bank_e", 20)),
        bank_e_records=make_snapshot_rows(19, lot("gone", deadline="21 Jun 2025"))
        + make_snapshot_rows(20, *current_lots),
    )
    scored_df = models.score_open_lots(
        spark,
        scoring_dir,
        as_of=june(20),
        models_dir=f"{out_dir}/models",
        out_dir=out_dir,
    )
    land, flat, _ = rows = scored_df.orderBy("row_no").collect()
    assert [
        (row.auction_id, row.predicted_category, row.extension_probability)
        for row in rows
    ] == [
        ("open", "Land", 0.0),
        ("undated", "Flat", None),
        ("expired", "Flat", 0.0),
    ]
    assert land.estimated_amount > flat.estimated_amount
    assert spark.read.parquet(f"{out_dir}/lot_scores/as_of=2025-06-20").count() == 3
    with pytest.raises(FileNotFoundError, match="no saved model"):
        models.score_open_lots(spark, scoring_dir, models_dir=out_dir)


def test_open_lot_scores_meet_quality_thresholds(spark, sample_dir, empty_dir):
    scored_df = models.score_open_lots(spark, sample_dir)
    input_cols = scored_df.columns[:7]
    assert_same_rows(
        scored_df.select(input_cols),
        run_with_shared_sql(
            sample_dir,
            f"SELECT {', '.join(input_cols)} FROM combined WHERE feed = 'bank_e'",
        ),
    )
    rows = collect_rows(scored_df)

    def get_label_prediction_pairs(query, label_col, prediction_col):
        labels = {
            row["auction_id"]: row[label_col]
            for row in run_with_shared_sql(sample_dir, f"FROM ({query}) WHERE held_out")
        }
        pairs = [(labels.get(row["auction_id"]), row[prediction_col]) for row in rows]
        return [pair for pair in pairs if None not in pair]

    assert (
        fmean(
            label == prediction
            for label, prediction in get_label_prediction_pairs(
                CATEGORIES, "category", "predicted_category"
            )
        )
        > 0.7
    )
    prices = get_label_prediction_pairs(PRICES, "reserve_amount", "estimated_amount")
    assert (
        median(
            abs(math.log(prediction / float(label)))
            for label, prediction in prices
            if label
        )
        < 0.5
    )
    outcomes = get_label_prediction_pairs(
        f"FROM ({OUTCOMES_SQL}) WHERE first_deadline <= DATE '2025-06-17'",
        "extended",
        "extension_probability",
    )
    assert (
        fmean(
            score_a > score_b
            for label_a, score_a in outcomes
            if label_a
            for label_b, score_b in outcomes
            if not label_b
        )
        > 0.6
    )
    assert models.score_open_lots(spark, empty_dir).isEmpty()


def test_classifier_handles_high_cardinality_categories(spark, tmp_path):
    names = [
        "".join(letters) for letters in islice(product(ascii_lowercase, repeat=2), 300)
    ]
    lots = [lot(name, f"a {name}one and a {name}two", name) for name in names]
    scored_df = models.predict_asset_category(
        spark, write_tables(tmp_path, bank_e_records=make_snapshot_rows(1, *lots))
    )
    assert sorted(row["predicted_category"] for row in collect_rows(scored_df)) == names


def test_alignment_returns_one_row_per_source_category(spark, data_dir):
    query = "SELECT source, category, count(*) AS record_count FROM unified WHERE feed <> 'ibbi' GROUP BY ALL"
    expected = run_with_shared_sql(data_dir, query)
    assert_same_rows(
        align_feed_categories(spark, data_dir).select(
            "source", "category", "record_count"
        ),
        expected,
    )


def test_aligns_categories_by_each_evidence_type(spark, tmp_path):
    base_fields = {
        "organisation": "Orvel",
        "bank_name": "ORVEL",
        "city": "Tor",
        "property_location": "Tor, Vel",
    }
    houses = [
        {**base_fields, **lot(f"h{price}", "row house", "Row House", price)}
        for price in "123"
    ]
    trucks = [lot(f"t{i}", "old truck", "Motor Stock") for i in range(3)]
    cards = [
        {
            **base_fields,
            "auction_id": price,
            "heading": "Cottage, small",
            "reserve_price": price,
            "auction_date": "6/6/2025",
        }
        for price in "123"
    ]
    disposals = [
        {"product_category": category}
        for category in ("ROW-HOUSE", "Truck/Spares", "River Sand", None)
    ]
    data_dir = write_tables(
        tmp_path,
        bank_e_records=make_snapshot_rows(1, *houses, *trucks),
        albion_records=make_snapshot_rows(1, *cards),
        web3_records=make_snapshot_rows(1, *disposals),
    )
    aligned_rows = align_feed_categories(spark, data_dir).collect()
    assert {
        row.category: (row.shared_category, row.evidence) for row in aligned_rows
    } == {
        "Row House": ("row house", "same_name"),
        "Motor Stock": ("motor stock", "same_name"),
        "ROW-HOUSE": ("row house", "same_name"),
        "Cottage,": ("row house", "same_lots"),
        "Truck/Spares": ("motor stock", "same_words"),
        "River Sand": ("river sand", "none"),
        "-": (None, "none"),
    }


def test_merges_categories_sharing_a_card_category_and_preserves_rare_ones(
    spark, tmp_path
):
    base_fields = {
        "organisation": "Orvel",
        "bank_name": "Orvel",
        "city": "Tor",
        "property_location": "Tor",
    }
    prices = [str(price) for price in range(1, 301)]
    lots = [
        {
            **base_fields,
            **lot(price, "unit", "Shop" if int(price) % 2 else "Office", price),
        }
        for price in prices
    ]
    base_card = {**base_fields, "heading": "Business unit", "auction_date": "6/6/2025"}
    cards = [
        {**base_card, "auction_id": price, "reserve_price": price} for price in prices
    ]
    data_dir = write_tables(
        tmp_path,
        bank_e_records=make_snapshot_rows(
            1, *lots, lot("g", "coins", "Gold"), lot("s", "barge", "Ship")
        ),
        albion_records=make_snapshot_rows(
            1, *cards, *({"heading": heading} for heading in ("GOLD coins", "Ship"))
        ),
        web3_records=make_snapshot_rows(1, {"product_category": "SHOP"}),
    )
    aligned_rows = align_feed_categories(spark, data_dir).collect()
    assert {row.category: row.shared_category for row in aligned_rows} == {
        **dict.fromkeys(["Shop", "Office", "Business", "SHOP"], "business"),
        **{"Gold": "gold", "GOLD": "gold", "Ship": "ship"},
    }
    assert [row.feed_share for row in aligned_rows if row.category == "Ship"] == [
        1 / 302
    ] * 2
