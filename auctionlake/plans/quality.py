"""Data quality audits that detect problems with a source site or with data collection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lag,
    length,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from auctionlake.defaults import RUN_DATE
from auctionlake.feeds import (
    FEEDS,
    LISTING_FEEDS,
    RECORD_KEY,
    SNAPSHOT_KEY,
    WEB3,
    feed_rank,
)
from auctionlake.functions.dates import day, minutes_between, parse_date
from auctionlake.functions.quantities import amount, safe_divide
from auctionlake.functions.text import PLACEHOLDER, present, trimmed
from auctionlake.operators.execution import semi_join_on_keys
from auctionlake.operators.listings import (
    latest_listing_records,
    filter_with_listing_id,
)
from auctionlake.operators.ordering import BlockOrder, block_for_number, with_position
from auctionlake.operators.snapshots import (
    feed_window,
    join_snapshots,
    with_snapshot_sequence,
)
from auctionlake.operators.unify import normalize_records, union_feeds
from auctionlake.session import materialize
from auctionlake.sources.tables import Tables


def unparsed_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable deadlines per snapshot, with a sample unparseable value."""
    records = normalize_records(
        Tables(spark, data_dir).aligned().withColumn("stated", present(col("deadline")))
    )
    flagged = records.withColumn(
        "unreadable", when(col("deadline").isNull(), col("stated"))
    )
    missing_count = count_if(col("stated").isNull())
    unparseable_count = F.count("unreadable")
    return flagged.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("record_count"),
        missing_count.alias("missing_count"),
        unparseable_count.alias("unreadable_count"),
        (missing_count + unparseable_count > 0).alias("warning"),
        F.min("unreadable").alias("least_unreadable"),
    )


def amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's reserve price and deposit as numbers and assign a validation status."""
    price = col("reserve_price")
    reserve = col("reserve_amount")
    deposit = col("emd_amount")
    status = (
        when(price.isNull() | (price == PLACEHOLDER), "no_price")
        .when(reserve.isNull(), "unreadable_price")
        .when(reserve == 0, "zero_price")
        .when(deposit >= reserve, "deposit_not_below_price")
        .otherwise("ok")
    )
    return (
        normalize_records(Tables(spark, data_dir).aligned().drop("deadline"))
        .withColumns(
            {"reserve_amount": amount(price), "emd_amount": amount(col("emd"))}
        )
        .withColumns({"emd_share": safe_divide(deposit, reserve), "status": status})
        .select(
            *RECORD_KEY,
            "source",
            "auction_id",
            "reserve_amount",
            "emd_amount",
            "emd_share",
            "status",
        )
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every published field per feed and day, to reveal when a site stops populating one."""
    tables = Tables(spark, data_dir)
    # Key each cell by feed and field index, since integers are far cheaper to hash than names.
    cells = union_feeds(
        tables.records(feed).select(
            feed_rank().alias("feed_no"),
            "snapshot_date",
            posexplode(array(*feed.columns)).alias("place", "value"),
        )
        for feed in FEEDS
    )
    feed_name = lit([feed.name for feed in FEEDS])[col("feed_no")]
    field_name = lit([feed.columns for feed in FEEDS])[col("feed_no")][col("place")]
    # Pre-aggregate by value, so each is checked once and the distinct count needs no extra aggregation.
    value, count = col("value"), col("count")
    value_counts = (
        cells.groupBy(*cells.columns).count().withColumn("value", present(value))
    )
    metrics = {
        "record_count": F.sum(count),
        "missing_count": F.sum(when(value.isNull(), count).otherwise(0)),
        "placeholder_count": F.sum(
            when(trimmed(value).isin("", "-", "--"), count).otherwise(0)
        ),
        "distinct_count": F.count(value),
        "max_length": F.max(length(value)),
    }
    by_field = value_counts.groupBy("feed_no", "snapshot_date", "place")
    profiles = by_field.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return profiles.select(
        feed_name.alias("feed"),
        "snapshot_date",
        field_name.alias("field_name"),
        *metrics,
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that are duplicated within a snapshot and report whether the duplicates match.

    Duplicates are detected by id alone. Only their records are then compared field by field.
    """
    tables = Tables(spark, data_dir)
    key = [*SNAPSHOT_KEY, "auction_id"]
    records = union_feeds(
        filter_with_listing_id(tables.records(feed)).select(
            *key,
            "row_no",
            col(feed.mapping["deadline"]).alias("deadline"),
            array(*feed.columns).alias("fields"),
        )
        for feed in LISTING_FEEDS
    ).withColumn("key_hash", xxhash64(*key))
    # Hash collisions pass this filter, but the final `copies > 1` filter removes them.
    duplicate_hashes = (
        records.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    variants = (
        semi_join_on_keys(records, duplicate_hashes)
        .groupBy(*key, "deadline", "fields")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )
    return (
        normalize_records(variants)
        .groupBy(*key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("first_row_no").alias("first_row_no"),
            F.max("last_row_no").alias("last_row_no"),
            (~F.min("deadline").eqNullSafe(F.max("deadline"))).alias(
                "deadline_conflict"
            ),
        )
        .filter(col("copies") > 1)
    )


def snapshot_gaps(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Find date ranges with no snapshot per zone and feed; `ongoing` marks a feed that is still down."""
    snapshots = (
        Tables(spark, data_dir)
        .read("feed_snapshots")
        .filter(col("snapshot_date") <= day(as_of))
    )
    gap_end = coalesce(date_sub("next_date", 1), day(as_of))
    gaps = with_snapshot_sequence(snapshots).select(
        "zone_id",
        "feed",
        date_add("snapshot_date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "snapshot_date").alias("gap_days"),
        (gap_end == day(as_of)).alias("ongoing"),
    )
    return gaps.filter(col("gap_days") > 0)


def partial_snapshot_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots with under half the median record count of the previous seven (at least three required)."""
    tables = Tables(spark, data_dir)
    record_counts = _summarize_snapshots(
        tables,
        tables.aligned().groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("record_count")),
    )
    recent_counts = col("recent")
    sample_size = array_size("recent")
    median = (
        get(recent_counts, shiftright(sample_size - 1, 1))
        + get(recent_counts, shiftright(sample_size, 1))
    ) / 2
    return (
        record_counts.withColumn(
            "recent",
            sort_array(
                collect_list("record_count").over(feed_window().rowsBetween(-7, -1))
            ),
        )
        .select(
            *SNAPSHOT_KEY,
            "record_count",
            when(sample_size >= 3, median).alias("usual_count"),
        )
        .withColumn(
            "suspect",
            coalesce(2 * col("record_count") < col("usual_count"), lit(False)),
        )
    )


def unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots identical to the previous one, such as a stale download delivered under a new date.

    A checksum rules out nearly all snapshots without shuffling the records. Only the
    remaining candidates are compared, field by field and in row order.
    """
    tables = Tables(spark, data_dir)
    records = union_feeds(
        tables.records(feed).select(
            *SNAPSHOT_KEY, "row_no", array(*feed.columns).alias("fields")
        )
        for feed in FEEDS
    )
    summaries = records.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("record_count"), F.sum(F.hash("fields")).alias("checksum")
    )
    summary = struct("record_count", "checksum")
    candidates = materialize(
        _summarize_snapshots(tables, summaries)
        .withColumn("previous_date", lag("snapshot_date").over(feed_window()))
        .withColumn("alike", summary == lag(summary).over(feed_window()))
        .filter(col("alike") & (col("record_count") > 0))
    )
    unchanged = candidates.join(
        _find_changed_snapshots(records, candidates), list(SNAPSHOT_KEY), "anti"
    )
    is_run_start = ~col("previous_date").eqNullSafe(
        lag("snapshot_date").over(feed_window())
    )
    return (
        unchanged.withColumn("run_start", when(is_run_start, col("previous_date")))
        .withColumn("same_since", F.max("run_start").over(feed_window()))
        .select(*SNAPSHOT_KEY, "previous_date", "same_since", "record_count")
    )


def web3_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each government listing opens, closes and is auctioned in order, and report the intervals in minutes."""
    fields = {
        "opens_at": "submission_start_date",
        "closes_at": "submission_end_date",
        "auction_at": "auction_start_date",
    }
    timestamps = (
        parse_date(col(field), WEB3.date_shape).alias(name)
        for name, field in fields.items()
    )
    window_minutes = col("window_minutes")
    wait_minutes = col("wait_minutes")
    status = (
        when(window_minutes.isNull() | wait_minutes.isNull(), "unreadable")
        .when(window_minutes < 0, "closes_before_opening")
        .when(wait_minutes < 0, "auction_before_closing")
        .otherwise("ok")
    )
    return (
        latest_listing_records(Tables(spark, data_dir).records(WEB3), *fields.values())
        .select("auction_id", *timestamps)
        .withColumn(
            "window_minutes", minutes_between(col("opens_at"), col("closes_at"))
        )
        .withColumn(
            "wait_minutes", minutes_between(col("closes_at"), col("auction_at"))
        )
        .withColumn("status", status)
    )


def _summarize_snapshots(tables: Tables, summaries: DataFrame) -> DataFrame:
    """Left join every snapshot in `feed_snapshots` to its summary; `record_count` is 0 for empty snapshots."""
    snapshots = tables.read("feed_snapshots").select(*SNAPSHOT_KEY).distinct()
    return snapshots.join(summaries, list(SNAPSHOT_KEY), "left").fillna(
        {"record_count": 0}
    )


def _find_changed_snapshots(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that differ from their previous snapshot at any row position."""
    snapshot_pairs = candidates.select(
        "zone_id",
        "feed",
        col("snapshot_date").alias("suspect_date"),
        explode(array("previous_date", "snapshot_date")).alias("snapshot_date"),
    )
    pair_records = materialize(join_snapshots(records, snapshot_pairs))
    numbered = with_position(
        pair_records,
        BlockOrder(
            [*SNAPSHOT_KEY, "suspect_date"], block_for_number("row_no"), ["row_no"]
        ),
    )
    unmatched = (
        numbered.groupBy("zone_id", "feed", "suspect_date", "position", "fields")
        .count()
        .filter("count = 1")
    )
    return unmatched.select(
        "zone_id", "feed", col("suspect_date").alias("snapshot_date")
    ).distinct()
