"""Deadline alert jobs. They write the outbox table; a separate mailer sends the messages."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    lower,
    min_by,
    sequence,
    transform,
    when,
    zeroifnull,
)

from auctionlake.defaults import RUN_DATE
from auctionlake.feeds import (
    COMBINED_COLUMNS,
    DAYS_LEFT_COLUMN,
    FEEDS,
    LISTING_FEEDS,
    RECORD_KEY,
    is_feed,
)
from auctionlake.functions.dates import DASHED_DATE, day, days_left, parse_date
from auctionlake.operators.alerting import (
    DEFAULT_THRESHOLD_DAYS,
    OUTBOX_COLUMNS,
    assign_tiles,
    check_subscriptions,
    compose_digests,
    filter_upcoming,
    join_subscriptions_to_matches,
    rank_by_urgency,
    filter_valid_subscriptions,
    with_match_counts,
    with_message,
)
from auctionlake.operators.listings import filter_with_listing_id
from auctionlake.operators.snapshots import join_snapshots
from auctionlake.operators.unify import normalize_records, with_days_left
from auctionlake.plans.combine import write_combined
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.attachments import write_attachments
from auctionlake.sources.csv_export import (
    EXPORT_HEADERS,
    format_export_date,
    find_latest_export,
    read_export_values,
    write_export,
)
from auctionlake.sources.parquet import run_date_path
from auctionlake.sources.refreshed_alerts import AlertStateStore
from auctionlake.sources.tables import Tables
from auctionlake.sources.takes import OutputTransaction, resolve_current_path


def upcoming_auctions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    threshold: int = DEFAULT_THRESHOLD_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the auctions from all feeds that close within `threshold` days, ranked by urgency.

    The rows are written in that order to the `upcoming_auctions` export. An empty result is not written.
    """
    upcoming = materialize(
        filter_upcoming(Tables(spark, data_dir).combined(as_of), threshold).select(
            *COMBINED_COLUMNS
        )
    )
    ranked = materialize(
        rank_by_urgency(upcoming).select("position", *COMBINED_COLUMNS)
    )
    with OutputTransaction(spark, resolve_output_folder(spark, out_dir)) as txn:
        txn.write(
            "upcoming_auctions",
            lambda path: write_export(ranked, path, skip_empty=True),
        )
    return ranked


def validate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each subscription's recipients into addresses, and flag invalid subscriptions with a reason."""
    validated = check_subscriptions(Tables(spark, data_dir).read("subscriptions"))
    return validated.select(
        "subscription_id", "addresses", "days_threshold", "valid", "reason"
    )


def alert_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    threshold: int = DEFAULT_THRESHOLD_DAYS,
) -> DataFrame:
    """Build the digest message for one threshold for each zone with data, regardless of subscriptions."""
    tables = Tables(spark, data_dir)
    counts = (
        filter_upcoming(tables.combined(as_of), threshold).groupBy("zone_id").count()
    )
    zone_counts = tables.zones(as_of).join(counts, "zone_id", "left")
    zone_counts = zone_counts.withColumns(
        {"match_count": zeroifnull("count"), "days_threshold": lit(threshold)}
    )
    return with_message(zone_counts, as_of).select(
        "zone_id", "match_count", "subject", "body", "has_attachment"
    )


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Compose one digest per valid subscription, even if it has no matches, and write the digests to the outbox.

    Afterwards, use `attachments_from_outbox` to write all attachments, or `digest_matches` to get one digest's rows.
    """
    tables = Tables(spark, data_dir)
    with OutputTransaction(spark, resolve_output_folder(spark, out_dir)) as txn:
        combined = write_combined(tables.combined(as_of), txn, as_of)
        write_outbox(
            compose_digests(
                tables.read("subscriptions"), combined, tables.zones(as_of), as_of
            ),
            txn,
            as_of,
        )
    return txn.table(run_date_path("outbox", as_of)).select(*OUTBOX_COLUMNS)


def write_outbox(digests: DataFrame, txn: OutputTransaction, as_of: date) -> None:
    """Replace a run date's `outbox` and its `unserved_subscriptions`."""
    digests, is_served = materialize(digests), col("reason").isNull()
    unserved = digests.filter(~is_served).select("subscription_id", "zone_id", "reason")
    side_by_side(
        digests.sparkSession,
        lambda: txn.write_table(
            run_date_path("outbox", as_of), digests.filter(is_served).drop("reason")
        ),
        lambda: txn.write_table(
            run_date_path("unserved_subscriptions", as_of), unserved
        ),
    )


def read_outbox(spark: SparkSession, out_dir: str, as_of: date) -> DataFrame:
    """Read a run date's current outbox for a mailer, from a batch job's output folder or `alert_refresh/`.

    The result is complete even after an interrupted rerun, and is consistent with `read_combined`.
    """
    state_store = AlertStateStore.find(spark, out_dir, as_of)
    return (
        state_store.outbox()
        if state_store
        else _read_run_date(spark, out_dir, "outbox", as_of)
    )


def read_combined(spark: SparkSession, out_dir: str, as_of: date) -> DataFrame:
    """Read a run date's current combined rows from a batch job's output folder or `alert_refresh/`."""
    state_store = AlertStateStore.find(spark, out_dir, as_of)
    return (
        state_store.combined()
        if state_store
        else _read_run_date(spark, out_dir, "combined", as_of)
    )


def digest_matches(
    spark: SparkSession, out_dir: str, as_of: date, subscription_id: int
) -> DataFrame:
    """Return the combined rows that match one digest in a stored outbox, most urgent first."""
    digest = (
        read_outbox(spark, out_dir, as_of)
        .filter(col("subscription_id") == subscription_id)
        .first()
    )
    if digest is None:
        raise LookupError(
            f"The outbox of {as_of} has no digest for subscription {subscription_id}"
        )
    combined = read_combined(spark, out_dir, as_of)
    matches = filter_upcoming(
        combined.filter(col("zone_id") == digest.zone_id), digest.days_threshold
    )
    return matches.orderBy(DAYS_LEFT_COLUMN, "source", "row_no")


def alert_attachments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each subscription's CSV attachment and return the attachment rows, ranked by urgency."""
    tables = Tables(spark, data_dir)
    open_auctions = materialize(
        tables.combined(as_of)
        .filter(col(DAYS_LEFT_COLUMN) >= 0)
        .select(*COMBINED_COLUMNS)
    )
    subscriptions = with_match_counts(
        filter_valid_subscriptions(tables.read("subscriptions")),
        open_auctions,
        tables.zones(as_of),
    )
    rows = _export_attachments(
        subscriptions, open_auctions, resolve_output_folder(spark, out_dir), as_of
    )
    return rows.select("subscription_id", "position", "row_no", *EXPORT_HEADERS)


def attachments_from_outbox(
    spark: SparkSession, out_dir: str, as_of: date
) -> DataFrame:
    """Write the CSV attachment for each message in a stored `outbox`, using the corresponding `combined` table.

    Each attachment has exactly `match_count` rows, most urgent first. A rerun overwrites all attachments for the date.
    """
    outbox = read_outbox(spark, out_dir, as_of)
    combined = read_combined(spark, out_dir, as_of)
    rows = _export_attachments(
        outbox,
        combined.filter(col(DAYS_LEFT_COLUMN) >= 0).select(*COMBINED_COLUMNS),
        out_dir,
        as_of,
    )
    return rows.select("subscription_id", "position", *RECORD_KEY, *EXPORT_HEADERS)


def _read_run_date(
    spark: SparkSession, out_dir: str, table: str, as_of: date
) -> DataFrame:
    return spark.read.parquet(
        resolve_current_path(spark, out_dir, run_date_path(table, as_of))
    )


def _export_attachments(
    subscriptions: DataFrame, open_auctions: DataFrame, folder: str, as_of: date
) -> DataFrame:
    formatted = open_auctions.withColumn(
        "last_date_of_submission", format_export_date(col("deadline"))
    )
    tiles, ranked = side_by_side(
        subscriptions.sparkSession,
        lambda: assign_tiles(subscriptions),
        lambda: materialize(rank_by_urgency(formatted, ["zone_id"])),
    )
    rows = join_subscriptions_to_matches(tiles, ranked)
    write_attachments(rows, tiles.subscribers, folder, as_of)
    return rows


def recipient_digest(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Aggregate each address's subscriptions into one digest, counting each matching row once.

    Only the largest threshold per zone is counted, because its matches include those of all smaller thresholds.
    """
    tables = Tables(spark, data_dir)
    addresses = array_distinct(transform("addresses", lower))
    per_zone = (
        filter_valid_subscriptions(tables.read("subscriptions"))
        .withColumn("address", explode(addresses))
        .groupBy("address", "zone_id")
        .agg(
            count("*").alias("subscriptions"),
            F.max("days_threshold").alias("days_threshold"),
        )
    )
    return (
        with_match_counts(per_zone, tables.combined(as_of), tables.zones(as_of))
        .groupBy("address")
        .agg(
            F.sum("subscriptions").alias("subscription_count"),
            count("*").alias("zone_count"),
            zeroifnull(F.sum("match_count")).alias("match_count"),
            F.min("next_deadline").alias("next_deadline"),
        )
    )


def newly_due_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    threshold: int = DEFAULT_THRESHOLD_DAYS,
) -> DataFrame:
    """Return the listings that entered a zone's alert window since the previous day, labelled `new` or `came_due`."""
    tables = Tables(spark, data_dir)
    today_snapshots, yesterday_snapshots = (
        tables.latest_snapshots(run_date).withColumn("as_of", day(run_date))
        for run_date in (as_of, as_of - timedelta(days=1))
    )
    records = normalize_records(
        join_snapshots(
            filter_with_listing_id(tables.aligned(LISTING_FEEDS)),
            today_snapshots.union(yesterday_snapshots),
        )
    )
    is_today = col("as_of") == day(as_of)
    is_due = col(DAYS_LEFT_COLUMN).between(0, threshold)
    listings = (
        with_days_left(records, col("as_of"))
        .groupBy("zone_id", "source", "auction_id")
        .agg(
            F.min(when(is_today & is_due, col("deadline"))).alias("deadline"),
            count_if(~is_today & is_due).alias("due_yesterday"),
            count_if(~is_today).alias("shown_yesterday"),
        )
    )
    return listings.filter(
        col("deadline").isNotNull() & (col("due_yesterday") == 0)
    ).select(
        "zone_id",
        "source",
        "auction_id",
        "deadline",
        days_left(col("deadline"), day(as_of)).alias(DAYS_LEFT_COLUMN),
        when(col("shown_yesterday") > 0, "came_due").otherwise("new").alias("reason"),
    )


def alert_lead_time(
    spark: SparkSession, data_dir: str, *, threshold: int = DEFAULT_THRESHOLD_DAYS
) -> DataFrame:
    """Compute each listing's alert lead time from its records' arrival dates, or the reason no alert was possible."""
    days_remaining = col(DAYS_LEFT_COLUMN)
    in_alert_window = days_remaining.between(0, threshold)
    per_day = (
        with_days_left(
            normalize_records(
                filter_with_listing_id(Tables(spark, data_dir).aligned(LISTING_FEEDS))
            ),
            col("arrived_at"),
        )
        .groupBy(
            "source",
            "auction_id",
            when(in_alert_window, col("arrived_at").cast("date")).alias("alert_date"),
        )
        .agg(
            F.min(days_remaining).alias("least"),
            F.max(days_remaining).alias("greatest"),
        )
    )
    outcome = (
        when(count("alert_date") > 0, "alerted")
        .when(F.max("greatest").isNull(), "undated")
        .when(F.max("greatest") < 0, "too_late")
        .otherwise("too_early")
    )
    return per_day.groupBy("source", "auction_id").agg(
        F.min("alert_date").alias("first_alert_date"),
        min_by("least", "alert_date").alias("lead_days"),
        count("alert_date").alias("alert_days"),
        outcome.alias("outcome"),
    )


def deadline_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    threshold: int = DEFAULT_THRESHOLD_DAYS,
) -> DataFrame:
    """Count each feed's closing notices per zone and day of the alert window, with a running total."""
    tables = Tables(spark, data_dir)
    count_exprs = {f"{feed.name}_count": count_if(is_feed(feed)) for feed in FEEDS}
    daily_counts = (
        filter_upcoming(tables.combined(as_of), threshold)
        .groupBy("zone_id", DAYS_LEFT_COLUMN)
        .agg(
            count("*").alias("total"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    window_days = explode(sequence(lit(0), lit(threshold)))
    calendar = filter_upcoming(
        tables.zones(as_of).withColumn(DAYS_LEFT_COLUMN, window_days), threshold
    )
    return (
        calendar.join(daily_counts, ["zone_id", DAYS_LEFT_COLUMN], "left")
        .fillna(0)
        .select(
            "zone_id",
            date_add(day(as_of), DAYS_LEFT_COLUMN).alias("closing_date"),
            *count_exprs,
            F.sum("total")
            .over(Window.partitionBy("zone_id").orderBy(DAYS_LEFT_COLUMN))
            .alias("running_total"),
        )
    )


def alerts_from_newest_export(
    spark: SparkSession, out_dir: str, *, threshold: int = DEFAULT_THRESHOLD_DAYS
) -> DataFrame:
    """Return the alert rows from the latest combined export in a folder, based on its stored days-left values.

    These values are relative to the export date and are not recomputed. An export without the days-left column
    is rejected; any other missing column is filled with nulls.
    """
    path, _ = find_latest_export(spark, out_dir)
    export = read_export_values(spark, path, [DAYS_LEFT_COLUMN])
    columns = (
        name if name in export.columns else lit(None).cast("string").alias(name)
        for name in EXPORT_HEADERS
    )
    upcoming = filter_upcoming(export.select("zone_id", *columns), threshold)
    renamed = upcoming.withColumnRenamed("last_date_of_submission", "deadline_date")
    return renamed.withColumn(
        "deadline_date", parse_date(col("deadline_date"), DASHED_DATE).cast("date")
    )
