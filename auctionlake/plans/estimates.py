"""Approximate aggregates computed from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from auctionlake.feeds import LISTING_FEEDS, source_label
from auctionlake.functions.quantities import AMOUNT_TYPE
from auctionlake.functions.text import PLACEHOLDER, folded
from auctionlake.operators.listings import (
    latest_listing_records,
    filter_with_listing_id,
    with_reserve_amount,
)
from auctionlake.operators.unify import normalize_records
from auctionlake.session import resolve_output_folder
from auctionlake.sources.parquet import write_table
from auctionlake.sources.tables import Tables

# A theta sketch of 2^15 entries is exact up to that many ids and has a standard error of 0.55% beyond.
# Unlike HyperLogLog's running estimate, it does not depend on input order.
THETA_LOG_ENTRIES = 15
# A KLL sketch of this size has a rank error below 0.1%.
KLL_SIZE = 8192
# A frequent-items sketch that tracks this many names has a count error below 0.1% of all records.
MAX_TRACKED_NAMES = 4096
# Halfway between the 1% share that must be found and the 0.5% share that must not be reported.
DOMINANT_SHARE = 0.0075


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate each source's distinct listings by day, by week and overall, from stored daily sketches."""
    sketch = theta_sketch_agg("auction_id", THETA_LOG_ENTRIES).alias("sketch")
    daily_sketches = (
        filter_with_listing_id(Tables(spark, data_dir).aligned(LISTING_FEEDS))
        .groupBy(source_label(), "snapshot_date")
        .agg(count("*").alias("record_count"), sketch)
    )
    return merge_daily_sketches(
        write_table(
            daily_sketches, f"{resolve_output_folder(spark, out_dir)}/listing_sketches"
        )
    )


def merge_daily_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Compute daily, weekly and overall estimates using only the `listing_sketches` table."""
    grain = col("grain")
    period = when(grain == "day", col("snapshot_date")).when(
        grain == "week", trunc("snapshot_date", "week")
    )
    return (
        daily_sketches.withColumn("grain", explode(lit(["day", "week", "all"])))
        .withColumn("period", period)
        .groupBy("source", "grain", "period")
        .agg(
            coalesce("period", F.min("snapshot_date")).alias("period_start"),
            F.sum("record_count").alias("record_count"),
            theta_sketch_estimate(theta_union_agg("sketch", THETA_LOG_ENTRIES)).alias(
                "listing_estimate"
            ),
        )
        .drop("period")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 listing reserve price per source and category.

    The sketch stores integer hundredths rather than doubles, so each estimate exactly matches a listing's price.
    """
    listings = normalize_records(
        latest_listing_records(
            Tables(spark, data_dir).aligned(LISTING_FEEDS), "reserve_price", "category"
        )
    )
    sketch = kll_sketch_agg_bigint(
        (col("reserve_amount") * 100).cast("bigint"), KLL_SIZE
    )
    category_stats = (
        with_reserve_amount(listings)
        .filter(col("reserve_amount").isNotNull())
        .groupBy("source", folded(col("category")).alias("category"))
        .agg(
            count("*").alias("listing_count"),
            kll_sketch_get_quantile_bigint(sketch, lit([0.1, 0.5, 0.9])).alias(
                "hundredths"
            ),
        )
    )
    quantiles = {
        name: (col("hundredths")[index].cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)
        for index, name in enumerate(["p10", "p50", "p90"])
    }
    return category_stats.withColumns(quantiles).drop("hundredths")


def approx_frequent_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the organisations with about 1% or more of a source's records, and estimate their record counts."""
    records = normalize_records(
        Tables(spark, data_dir).aligned().drop("deadline")
    ).filter(col("organisation") != PLACEHOLDER)
    top_k = int(2 / DOMINANT_SHARE)
    source_stats = (
        records.withColumn("organisation", folded(col("organisation")))
        .groupBy("source")
        .agg(
            expr(f"approx_top_k(organisation, {top_k}, {MAX_TRACKED_NAMES})").alias(
                "top"
            ),
            count("*").alias("source_records"),
        )
    )
    candidates = source_stats.select(
        "source",
        inline("top").alias("organisation", "record_estimate"),
        "source_records",
    )
    return candidates.filter(
        col("record_estimate") >= DOMINANT_SHARE * col("source_records")
    )
