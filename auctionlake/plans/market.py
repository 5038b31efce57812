"""Market analytics: auction inventory, selling organisations and reserve prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    element_at,
    explode,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    log10,
    posexplode,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from auctionlake.defaults import RUN_DATE
from auctionlake.feeds import (
    BANK_E,
    DAYS_LEFT_COLUMN,
    LISTING_FEEDS,
    UNIFIED_COLUMNS,
    WEB3,
)
from auctionlake.functions.quantities import (
    amount,
    extract_area_phrase,
    safe_divide,
    parse_square_metres,
)
from auctionlake.functions.text import folded, is_present, present, split_trimmed
from auctionlake.operators.execution import skew_safe_join, with_column_no_pushdown
from auctionlake.operators.listings import (
    latest_listing_records,
    filter_with_listing_id,
    with_reserve_amount,
)
from auctionlake.operators.statistics import (
    exact_medians,
    fit_kmeans_centroids,
    nearest_centroid,
)
from auctionlake.session import materialize
from auctionlake.sources.tables import Tables

TOTAL_TYPE = "decimal(28,2)"

# Initial centroids in log10 space: the powers of ten from ten thousand to a hundred million.
INITIAL_BAND_CENTROIDS = (4.0, 5.0, 6.0, 7.0, 8.0)


def open_value_rollup(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Roll up the count and reserve value of open notices by source, category and location, with all subtotals.

    Notices are deduplicated within and across zones. `level` is the number of grouping columns.
    """
    notices = (
        Tables(spark, data_dir)
        .combined(as_of)
        .filter(col(DAYS_LEFT_COLUMN) >= 0)
        .select(*UNIFIED_COLUMNS)
        .distinct()
    )
    group_totals = (
        with_reserve_amount(notices)
        .groupBy(
            "source",
            folded(col("category")).alias("category"),
            folded(col("location")).alias("location"),
        )
        .agg(
            count("*").alias("notices"),
            count("reserve_amount").alias("priced"),
            F.sum("reserve_amount").alias("reserve"),
        )
    )
    # A rollup of empty input has no grand total, so add a row of zeros and filter out its subtotals afterwards.
    zero_row = spark.sql("SELECT 0L AS notices, 0L AS priced")
    totals = (
        group_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup("source", "category", "location")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            F.sum("notices").alias("notice_count"),
            F.sum("priced").alias("priced_count"),
            F.sum("reserve").cast(TOTAL_TYPE).alias("total_reserve"),
        )
    )
    return totals.filter((col("notice_count") > 0) | (col("level") == 0)).select(
        "level",
        "source",
        "category",
        "location",
        "notice_count",
        "priced_count",
        "total_reserve",
    )


def top_lots_per_organisation(
    spark: SparkSession, data_dir: str, *, size: int = 3
) -> DataFrame:
    """Return each bank's top `size` lots by reserve price, with each lot's share of the bank's total reserve value."""
    lots = _load_priced_lots(spark, data_dir, organisation="organisation")
    totals = lots.groupBy("organisation").agg(F.sum("reserve_amount").alias("total"))
    # Spark also applies the row number limit before the shuffle, so a dominant bank does not cause skew.
    price_rank = row_number().over(
        Window.partitionBy("organisation").orderBy(desc("reserve_amount"), "auction_id")
    )
    top_lots = (
        lots.withColumn("place", price_rank)
        .filter(col("place") <= size)
        .join(totals, "organisation")
    )
    value_share = safe_divide(col("reserve_amount"), col("total")).alias("value_share")
    return top_lots.select(
        "organisation", "place", "auction_id", "reserve_amount", value_share
    )


def underpriced_lots(
    spark: SparkSession, data_dir: str, *, min_peers: int = 5
) -> DataFrame:
    """Return bank lots priced below half the median for their city and category: bargains or data entry errors."""
    lots = _load_priced_lots(spark, data_dir, city="city", category="unnamed_13")
    peer_medians = exact_medians(lots, ["city", "category"], "reserve_amount").filter(
        col("size") >= min_peers
    )
    reserve = col("reserve_amount")
    median = col("median")
    return (
        skew_safe_join(lots, peer_medians, ["city", "category"])
        .filter(2 * reserve < median)
        .select(
            "auction_id",
            "city",
            "category",
            reserve,
            col("size").alias("peer_count"),
            median.cast("double").alias("peer_median"),
            safe_divide(reserve, median).alias("price_ratio"),
        )
    )


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the area from each bank lot's description and compute its reserve price per square metre."""
    # Extract the area phrase first to avoid shuffling the full description.
    records = (
        Tables(spark, data_dir)
        .records(BANK_E)
        .withColumn("phrase", extract_area_phrase(col("asset")))
    )
    lots = with_reserve_amount(
        latest_listing_records(records, "phrase", "unnamed_13", "reserve_price")
    )
    lots_with_area = with_column_no_pushdown(
        lots, "area_sq_m", parse_square_metres(col("phrase"))
    ).filter(col("area_sq_m") > 0)
    return lots_with_area.select(
        "auction_id",
        present(col("unnamed_13")).alias("category"),
        "area_sq_m",
        "reserve_amount",
        safe_divide(col("reserve_amount"), col("area_sq_m")).alias("price_per_sq_m"),
    )


def organisation_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts, per bank and day, of lots listed that day, in the trailing week, and for the first time.

    Each observation is valid for seven days or until the lot's next observation, whichever comes first. A lot
    therefore has at most one row per day, which reduces the sliding-window distinct count to a plain count.
    """
    records = filter_with_listing_id(Tables(spark, data_dir).records(BANK_E)).filter(
        is_present(col("organisation"))
    )
    observations = records.select(
        folded(col("organisation")).alias("organisation"),
        "auction_id",
        col("snapshot_date").alias("seen"),
    ).distinct()
    lot_window = Window.partitionBy("organisation", "auction_id").orderBy("seen")
    intervals = observations.withColumns(
        {
            "is_new": lag("seen").over(lot_window).isNull(),
            "counts_until": least(
                date_add("seen", 6), date_sub(lead("seen").over(lot_window), 1)
            ),
        }
    )
    is_listed = col("seen") == col("snapshot_date")
    return (
        intervals.withColumn("snapshot_date", explode(sequence("seen", "counts_until")))
        .groupBy("organisation", "snapshot_date")
        .agg(
            count_if(is_listed).alias("day_listings"),
            count("*").alias("week_listings"),
            count_if(is_listed & col("is_new")).alias("new_listings"),
        )
        .filter(col("day_listings") > 0)
    )


def organisation_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate government listing counts and starting prices at every level of the organisation hierarchy."""
    listings = latest_listing_records(
        Tables(spark, data_dir).records(WEB3), "organisation_chain", "starting_price"
    )
    chain_totals = (
        listings.filter(is_present(col("organisation_chain")))
        .groupBy("organisation_chain")
        .agg(
            count("*").alias("listings"),
            F.sum(amount(col("starting_price"))).alias("price"),
        )
    )
    chains_with_levels = with_column_no_pushdown(
        chain_totals, "levels", split_trimmed(col("organisation_chain"), r"\|\|")
    )
    parent_depth = col("above")
    depth = col("above") + 1
    return (
        chains_with_levels.select("*", posexplode("levels").alias("above", "level"))
        .groupBy(
            array_join(F.slice("levels", 1, depth), "||").alias("path"),
            depth.alias("depth"),
            when(
                parent_depth > 0, array_join(F.slice("levels", 1, parent_depth), "||")
            ).alias("parent_path"),
        )
        .agg(
            F.sum("listings").alias("listing_count"),
            F.sum(
                when(depth == array_size("levels"), col("listings")).otherwise(0)
            ).alias("direct_count"),
            F.sum("price").cast(TOTAL_TYPE).alias("total_price"),
        )
    )


def price_bands(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Cluster listings into five price bands for the filter page, using k-means on the log10 reserve price."""
    listings = with_reserve_amount(
        latest_listing_records(
            Tables(spark, data_dir).aligned(LISTING_FEEDS), "reserve_price"
        )
    )
    price_counts = (
        listings.filter(col("reserve_amount") > 0)
        .groupBy("reserve_amount")
        .agg(count("*").alias("weight"))
    )
    points = materialize(price_counts.withColumn("x", log10("reserve_amount")))

    centroids = fit_kmeans_centroids(points, INITIAL_BAND_CENTROIDS, iterations - 1)
    last_iteration = points.groupBy(
        nearest_centroid(col("x"), centroids).alias("band")
    ).agg(
        (F.sum(col("x") * col("weight")) / F.sum("weight")).alias("mean"),
        F.sum("weight").alias("listing_count"),
        F.min("reserve_amount").alias("min_amount"),
        F.max("reserve_amount").alias("max_amount"),
    )
    bands = spark.range(1, len(centroids) + 1, numPartitions=1).select(
        col("id").cast("int").alias("band")
    )
    return bands.join(last_iteration, "band", "left").select(
        "band",
        coalesce("mean", element_at(lit(centroids), col("band"))).alias("centre"),
        zeroifnull("listing_count").alias("listing_count"),
        "min_amount",
        "max_amount",
    )


def _load_priced_lots(
    spark: SparkSession, data_dir: str, **group_fields: str
) -> DataFrame:
    """Load bank lots whose latest record has a positive price and a value for every grouping field.

    `group_fields` maps output column names to source fields, whose values are normalized.
    """
    lots = with_reserve_amount(
        latest_listing_records(
            Tables(spark, data_dir).records(BANK_E),
            "reserve_price",
            *group_fields.values(),
        )
    )
    group_columns = (
        folded(present(col(field))).alias(name) for name, field in group_fields.items()
    )
    return materialize(
        lots.filter(col("reserve_amount") > 0)
        .select("auction_id", "reserve_amount", *group_columns)
        .dropna()
    )
