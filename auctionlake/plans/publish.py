"""Publish captured pages and landed files to the snapshot and record tables that all downstream jobs read."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from auctionlake.feeds import FEEDS, LISTING_VALUE_COLUMNS, SNAPSHOT_KEY, Feed, is_feed
from auctionlake.functions.dates import date_in_days
from auctionlake.operators.changes import SIGN, net_changes, with_snapshot_digests
from auctionlake.operators.feed_files import file_records
from auctionlake.operators.ordering import BlockOrder, with_position
from auctionlake.operators.snapshots import join_snapshots
from auctionlake.operators.unify import normalize_records, union_feeds
from auctionlake.plans.collect import collect_feeds, report_crawls
from auctionlake.plans.files import inspect_landed_files
from auctionlake.reporting import warn_on_failures
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.ledger import backlog
from auctionlake.sources.quarantine import quarantine
from auctionlake.sources.rewrites import DatePartitionedTable, LoggedTable
from auctionlake.sources.tables import SCHEMAS, Tables

# Snapshot origins in ascending order of precedence.
ORIGINS = ("stored", "file", "crawl")

_CATALOG_SCHEMA = f"{SCHEMAS['feed_snapshots']}, origin string, file_id bigint, record_count bigint, digest string"
# A snapshot version that matches the catalog entry on all of these columns is unchanged.
_VERSION_COLUMNS = ("origin", "file_id", "arrived_at", "digest")
_ID_BLOCKS = 4096


class _SnapshotCandidates(NamedTuple):
    """The candidate snapshots from one origin with their `arrived_at`, and the rows that contain their records."""

    origin: str
    snapshots: DataFrame
    content: DataFrame


def publish_snapshot_store(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish crawls and landed files to `feed_snapshots` and the four record tables for downstream jobs.

    The store is seeded from the tables of the same names in `data_dir`, if any. For each zone, feed and date,
    the crawl takes precedence, then the latest valid file, then the stored snapshot; this also holds across runs.
    Invalid files are quarantined and failed crawls are reported; neither modifies the store.

    Runs are incremental: only dates whose input changed since the last completed run into `out_dir` are parsed.
    With `since`, all crawls and deliveries from that date onward are parsed instead. With `chunk_lines`, each
    file is split across several tasks.

    A version whose digest and arrival time match the catalog is skipped. For the others, inserted and deleted
    records are also appended to `<feed>_changes`, which the record streams consume. `out_dir` may be `data_dir`
    if its tables are partitioned by date; any other layout is rejected before anything is written.

    Records are written before their catalog entry, so an interrupted run is recovered by rerunning it.
    Returns the store in the unified schema; an empty snapshot appears as one row with a null `row_no`.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    published = Tables(spark, folder)
    catalog = DatePartitionedTable(
        spark, published.path("feed_snapshots"), _CATALOG_SCHEMA
    )
    record_tables = {feed: _record_table(published, feed) for feed in FEEDS}
    for table in (catalog, *record_tables.values()):
        table.check_layout()

    with backlog(tables, out_dir, "publish_snapshot_store", since) as pending:
        file_candidates, crawl_candidates = side_by_side(
            spark,
            lambda: _file_candidates(
                tables, pending.deliveries_since, chunk_lines, folder
            ),
            lambda: _crawl_candidates(tables, since, pending.crawl_days, folder),
        )
        candidates = (
            [file_candidates, crawl_candidates]
            if crawl_candidates
            else [file_candidates]
        )
        if tables.has("feed_snapshots") and not tables.is_same_folder(published):
            stored_records = union_feeds(
                tables.records(feed).drop("arrived_at") for feed in FEEDS
            )
            candidates.append(
                _SnapshotCandidates(
                    "stored", tables.read("feed_snapshots"), stored_records
                )
            )
        existing_dates = [
            snapshot_date
            for (snapshot_date,) in catalog.read()
            .select("snapshot_date")
            .distinct()
            .collect()
        ]
        _publish_snapshots(candidates, catalog, record_tables)

    catalog_df = catalog.read()
    aligned_records = published.aligned().drop("arrived_at")
    records = normalize_records(
        join_snapshots(aligned_records, catalog_df.select(*SNAPSHOT_KEY, "arrived_at"))
    )
    store = union_feeds(
        [records, _find_empty_snapshots(catalog_df, aligned_records, existing_dates)]
    )
    return store.select(
        *SNAPSHOT_KEY, "arrived_at", "row_no", "auction_id", *LISTING_VALUE_COLUMNS
    )


def audit_snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every snapshot's record count and digest, and verify the digest against the published one.

    `status` is `intact` if the digest matches `feed_snapshots`, `altered` if it differs, `unsealed` if none was
    recorded, and `unlisted` for records without a catalog entry, for example after an interrupted publish.
    """
    tables = Tables(spark, data_dir)
    catalog_df = spark.read.schema(_CATALOG_SCHEMA).parquet(
        tables.path("feed_snapshots")
    )
    expected_digests = catalog_df.groupBy(*SNAPSHOT_KEY).agg(
        F.min("snapshot_id").alias("snapshot_id"), F.max("digest").alias("seal")
    )
    status = (
        when(col("snapshot_id").isNull(), "unlisted")
        .when(col("seal").isNull(), "unsealed")
        .when(col("seal") == col("digest"), "intact")
        .otherwise("altered")
    )
    snapshot_digests = with_snapshot_digests(
        expected_digests, union_feeds(map(tables.records, FEEDS)), "full"
    )
    return snapshot_digests.select(
        *SNAPSHOT_KEY, "snapshot_id", "record_count", "digest", status.alias("status")
    )


def repair_snapshot_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """Restore lost or modified records of published snapshots by replaying the change logs.

    Returns each snapshot that `audit_snapshot_store` reports as altered. It is `restored` if the replayed records
    match the published digest. Otherwise it is `unrestorable` and left unchanged: either its log is also corrupt,
    or an interrupted publish needs to be rerun. Only the date partitions of restored snapshots are rewritten, and
    nothing is appended to the logs, so streams are unaffected. Unreadable part files must be moved out first.
    """
    store = Tables(spark, out_dir)
    audit_failures = (
        audit_snapshot_store(spark, out_dir)
        .filter(col("status") == "altered")
        .select(*SNAPSHOT_KEY, "snapshot_id")
    )
    expected_digests = (
        spark.read.schema(_CATALOG_SCHEMA)
        .parquet(store.path("feed_snapshots"))
        .select("snapshot_id", "digest")
    )
    altered = materialize(
        audit_failures.join(
            expected_digests.withColumnRenamed("digest", "seal"), "snapshot_id"
        )
    )

    change_logs = union_feeds(
        store.change_log(feed).read().withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    copies = explode(array_repeat(lit(1), col(SIGN)))
    replayed_records = materialize(
        net_changes(
            join_snapshots(change_logs, altered.select(*SNAPSHOT_KEY), "semi")
        ).withColumn(SIGN, copies)
    )
    status = when(col("digest") == col("seal"), "restored").otherwise("unrestorable")
    repair_statuses = materialize(
        with_snapshot_digests(altered, replayed_records).select(
            *SNAPSHOT_KEY, "snapshot_id", status.alias("status")
        )
    )

    def restore_feed(feed: Feed) -> None:
        restorable = repair_statuses.filter(
            is_feed(feed) & (col("status") == "restored")
        ).select(*SNAPSHOT_KEY)
        if not restorable.isEmpty():
            table_name = f"{feed.name}_records"
            unlogged_table = DatePartitionedTable(
                spark, store.path(table_name), SCHEMAS[table_name]
            )
            unlogged_table.replace(
                restorable.drop("feed"),
                join_snapshots(replayed_records, restorable, "semi"),
            )

    side_by_side(spark, *(partial(restore_feed, feed) for feed in FEEDS))
    return repair_statuses


def _publish_snapshots(
    candidates: list[_SnapshotCandidates],
    catalog: DatePartitionedTable,
    record_tables: dict[Feed, LoggedTable],
) -> None:
    """Write the records of the winning versions that differ from the catalog, then update the catalog."""
    spark = catalog.spark
    catalog_df = catalog.read().fillna({"origin": "stored"})
    winners = materialize(_select_winning_versions(candidates, catalog_df))
    records_per_origin = side_by_side(
        spark, *(partial(_records, candidate, winners) for candidate in candidates)
    )
    is_unchanged = struct(*_VERSION_COLUMNS).eqNullSafe(col("listed_take"))
    changes = materialize(
        with_snapshot_digests(winners, union_feeds(records_per_origin)).filter(
            ~is_unchanged
        )
    )
    changes_with_ids = _assign_snapshot_ids(changes, catalog_df)
    # Only a crawl can win and still be unchanged. All other winners are changes, so their records can be reused.
    records = union_feeds(
        _records(candidate, changes) if candidate.origin == "crawl" else origin_records
        for candidate, origin_records in zip(candidates, records_per_origin)
    )

    def publish_records(feed: Feed) -> None:
        changed_keys = changes.filter(is_feed(feed)).select("zone_id", "snapshot_date")
        record_tables[feed].replace(changed_keys, records.filter(is_feed(feed)))

    side_by_side(spark, *(partial(publish_records, feed) for feed in FEEDS))
    catalog.replace(changes.select(*SNAPSHOT_KEY), changes_with_ids)


def _find_empty_snapshots(
    catalog_df: DataFrame, records: DataFrame, existing_dates: Collection[date]
) -> DataFrame:
    """Return the catalog snapshots that have no records. New dates use the `record_count` computed at publish time.

    On `existing_dates` the count may be missing or stale, so those snapshots are checked against the records.
    """
    is_existing_date = date_in_days("snapshot_date", existing_dates)
    new_empty_snapshots = catalog_df.filter(
        ~is_existing_date & (col("record_count") == 0)
    )
    non_empty_keys = records.filter(is_existing_date).select(*SNAPSHOT_KEY).distinct()
    return union_feeds(
        [
            new_empty_snapshots,
            catalog_df.filter(is_existing_date).join(
                non_empty_keys, list(SNAPSHOT_KEY), "anti"
            ),
        ]
    )


def _record_table(published: Tables, feed: Feed) -> LoggedTable:
    table_name = f"{feed.name}_records"
    return LoggedTable(
        published.spark,
        published.path(table_name),
        SCHEMAS[table_name],
        published.change_log(feed),
    )


def _file_candidates(
    tables: Tables, since: date | None, chunk_lines: int | None, folder: str
) -> _SnapshotCandidates:
    file_statuses, file_parts = inspect_landed_files(tables, since, chunk_lines)
    side_by_side(
        tables.spark,
        lambda: quarantine(file_statuses, folder),
        lambda: warn_on_failures(file_statuses, "files"),
    )
    valid_files = file_statuses.filter(col("status") == "ok")
    return _SnapshotCandidates(
        "file",
        valid_files.select(*SNAPSHOT_KEY, "arrived_at", "file_id"),
        file_parts.drop("arrived_at"),
    )


def _crawl_candidates(
    tables: Tables, since: date | None, days: Collection[date] | None, folder: str
) -> _SnapshotCandidates | None:
    if not (crawl_results := collect_feeds(tables, since, days=days)):
        return None
    side_by_side(
        tables.spark,
        *(partial(report_crawls, result, folder) for result in crawl_results),
    )
    pages = tables.dated("list_pages", since)
    if days:
        pages = pages.filter(date_in_days("snapshot_date", days))
    arrival_times = pages.groupBy(*SNAPSHOT_KEY).agg(
        F.max("fetched_at").alias("arrived_at")
    )
    snapshots = arrival_times.join(
        union_feeds(result.snapshots for result in crawl_results),
        list(SNAPSHOT_KEY),
        "semi",
    )
    return _SnapshotCandidates(
        "crawl", snapshots, union_feeds(result.records for result in crawl_results)
    )


def _select_winning_versions(
    candidates: list[_SnapshotCandidates], catalog_df: DataFrame
) -> DataFrame:
    """Return the candidates that outrank all other versions of their snapshot, with its current catalog version and id.

    A crawl also wins a tie with its own catalog entry, because its detail pages may have arrived since.
    """
    origin = col("origin")
    in_catalog = col("is_listed").isNotNull()
    candidate_versions = (
        candidate.snapshots.withColumn("origin", lit(candidate.origin))
        for candidate in candidates
    )
    versions = union_feeds(
        [catalog_df.withColumn("is_listed", lit(True)), *candidate_versions]
    )
    wins_tie = in_catalog != (origin == "crawl")
    precedence = struct(
        array_position(lit(list(ORIGINS)), origin), "arrived_at", "file_id", wins_tie
    )
    winners = versions.groupBy(*SNAPSHOT_KEY).agg(
        max_by(
            struct("arrived_at", "origin", "file_id", "is_listed"), precedence
        ).alias("best"),
        F.max(when(in_catalog, struct(*_VERSION_COLUMNS))).alias("listed_take"),
        F.min(when(in_catalog, col("snapshot_id"))).alias("listed_id"),
        F.min(when(~in_catalog, col("snapshot_id"))).alias("stored_id"),
    )
    return winners.select("*", "best.*").filter(~in_catalog).drop("best", "is_listed")


def _assign_snapshot_ids(changes: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Assign each snapshot its catalog id, else its stored id if unused in the catalog, else the next sequential id."""
    has_id = col("snapshot_id").isNotNull()
    stored_id = col("stored_id")
    used_ids = catalog_df.select(
        col("snapshot_id").alias("stored_id"), lit(True).alias("in_use")
    )
    changes_with_stored_id = changes.filter(stored_id.isNotNull()).join(
        used_ids, "stored_id", "left"
    )
    reused_id = coalesce("listed_id", when(col("in_use").isNull(), stored_id))
    changes = materialize(
        union_feeds(
            [changes_with_stored_id, changes.filter(stored_id.isNull())]
        ).withColumn("snapshot_id", reused_id)
    )

    max_id = (
        union_feeds([catalog_df, changes]).agg(F.max("snapshot_id")).first()[0] or 0
    )
    block = pmod(xxhash64(*SNAPSHOT_KEY), lit(_ID_BLOCKS))
    new_snapshots = with_position(
        changes.filter(~has_id), BlockOrder([], block, SNAPSHOT_KEY)
    )
    return union_feeds(
        [
            changes.filter(has_id),
            new_snapshots.withColumn("snapshot_id", col("position") + max_id),
        ]
    )


def _records(offer: _SnapshotCandidates, winners: DataFrame) -> DataFrame:
    """Return the raw records of the candidates in `offer` that are among `winners`, with their snapshot's `arrived_at`."""
    origin_winners = winners.filter(col("origin") == offer.origin)
    if offer.origin != "file":
        return join_snapshots(
            offer.content, origin_winners.select(*SNAPSHOT_KEY, "arrived_at")
        )
    files = join_snapshots(
        offer.content,
        origin_winners.select(*SNAPSHOT_KEY, "file_id", "arrived_at"),
        also_on=["file_id"],
    )
    return file_records(files, carried=["arrived_at"])
