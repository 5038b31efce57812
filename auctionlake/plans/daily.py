"""The end-to-end daily pipeline and its backlog of unprocessed input."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from auctionlake.defaults import CDC_RUN_DATE
from auctionlake.feeds import SNAPSHOT_KEY, is_feed
from auctionlake.functions.dates import day, date_in_days
from auctionlake.operators.alerting import OUTBOX_COLUMNS, compose_digests
from auctionlake.operators.crawls import CrawlResult
from auctionlake.operators.execution import broadcast_if_small, semi_join_on_keys
from auctionlake.operators.feed_files import (
    ZONE_FEED,
    filter_feed_files,
    compute_feed_statuses,
    file_records,
    inspect_files,
    latest_by_date,
)
from auctionlake.operators.file_chunks import InspectionResult
from auctionlake.operators.listings import last_per_key
from auctionlake.operators.pages import CRAWLED_FEEDS
from auctionlake.operators.snapshots import join_snapshots
from auctionlake.operators.unify import (
    align_schema,
    normalize_records,
    union_feeds,
    with_days_left,
)
from auctionlake.plans.alerts import attachments_from_outbox, write_outbox
from auctionlake.plans.collect import collect_feeds, get_snapshot_store, store_collected
from auctionlake.plans.combine import report_feed_statuses, write_combined
from auctionlake.plans.files import inspect_landed_files
from auctionlake.reporting import warn_on_unparseable_deadlines
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.csv_export import export_name, write_export
from auctionlake.sources.ledger import backlog, get_day_states
from auctionlake.sources.parquet import replace_partitions, run_date_path
from auctionlake.sources.quarantine import quarantine
from auctionlake.sources.tables import Tables
from auctionlake.sources.takes import OutputTransaction

_OUTCOME_COLUMNS = (*SNAPSHOT_KEY, "file_id", "status", "record_count")
_CRAWL_OUTCOMES_TABLE = "crawl_outcomes"
_CRAWL_SCHEMA = "zone_id bigint, feed string, status string, record_count bigint, snapshot_date date"


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CDC_RUN_DATE,
    since: date | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the snapshots, combined table, export and outbox from captured pages and landed files.

    Each zone and feed uses its latest-dated crawl or file up to the run date; crawls take precedence on
    ties. Invalid files are quarantined, and a failed feed is reported without blocking the others. Every step
    is idempotent, so an interrupted run is recovered by rerunning it. A rerun replaces the combined
    table, the export and the outbox together, and only once all three are written. Returns the outbox.

    The run is incremental: only days whose pages or deliveries changed since the last completed run into `out_dir`
    are collected and validated, and the other crawls are read from its snapshots. The result matches a full refresh.
    With `since`, all days from that date on are read instead, and no earlier ones. With `chunk_lines`, each file
    is parsed by multiple tasks.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    with backlog(tables, out_dir, "daily_run", since, as_of) as pending:
        crawled, files = side_by_side(
            spark,
            lambda: collect_feeds(tables, since, as_of, pending.crawl_days),
            lambda: _validate_deliveries(
                tables, pending.deliveries_since, chunk_lines, as_of, folder
            ),
        )
        if since:
            previous_crawls = _read_crawls_up_to(
                spark, folder, min(since - timedelta(days=1), as_of)
            )
        else:
            previous_crawls = _read_processed_crawls(
                spark, folder, pending.settled_days
            )
        write_tasks = [partial(store_collected, result, folder) for result in crawled]
        if pending.open_days:
            write_tasks.append(
                partial(_write_crawl_outcomes, crawled, folder, pending.open_days)
            )
        alert_task = partial(
            _combine_and_alert, tables, crawled + previous_crawls, files, folder, as_of
        )
        return side_by_side(spark, alert_task, *write_tasks)[0]


def daily_run_attachments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CDC_RUN_DATE,
    since: date | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline, then build each message's CSV attachment from its output tables, ready for mailing."""
    folder = resolve_output_folder(spark, out_dir)
    daily_run(
        spark,
        data_dir,
        as_of=as_of,
        since=since,
        chunk_lines=chunk_lines,
        out_dir=folder,
    )
    return attachments_from_outbox(spark, folder, as_of)


def input_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    of_job: str = "daily_run",
    out_dir: str | None = None,
) -> DataFrame:
    """Show which days the next `daily_run` or `publish_snapshot_store` into `out_dir` has to parse, and why.

    Returns one row per day of `crawls` and of `deliveries`, with its page or file count. `state` is `new`, `changed`
    since the last run, `unfinished` after an interrupted rerun, or `settled` (already processed). Nothing is written.
    """
    if of_job not in ("daily_run", "publish_snapshot_store"):
        raise ValueError(f"{of_job} keeps no ledger of its input.")
    return get_day_states(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir), of_job
    )


def _validate_deliveries(
    tables: Tables,
    since: date | None,
    chunk_lines: int | None,
    as_of: date,
    folder: str,
) -> InspectionResult:
    """Quarantine invalid deliveries and return each feed's latest-dated file, inspected. No file is parsed twice."""
    latest = inspect_landed_files(
        tables,
        None,
        chunk_lines,
        latest_by_date(filter_feed_files(tables.landed()), as_of),
    )
    latest_ids = broadcast_if_small(latest.files.select("file_id"))
    other_files = filter_feed_files(tables.landed(since)).join(
        latest_ids, "file_id", "anti"
    )
    inspected = (
        inspect_landed_files(tables, since, chunk_lines, other_files).files
        if chunk_lines
        else inspect_files(other_files)
    )
    quarantine(latest.files.unionByName(inspected), folder)
    return latest


def _write_crawl_outcomes(
    crawled: list[CrawlResult], folder: str, days: Collection[date]
) -> None:
    """Write the crawl outcomes for `days`, so later runs can select crawls without reading their records."""
    crawls = union_feeds(result.crawls for result in crawled)
    replace_partitions(
        crawls, f"{folder}/{_CRAWL_OUTCOMES_TABLE}", "snapshot_date", days
    )


def _read_processed_crawls(
    spark: SparkSession, folder: str, days: Collection[date]
) -> list[CrawlResult]:
    """Read the crawls that completed runs stored for `days`, including failures. This run writes only other dates."""
    if not days:
        return []
    date_filter = date_in_days("snapshot_date", days)
    crawls = (
        spark.read.schema(_CRAWL_SCHEMA)
        .parquet(f"{folder}/{_CRAWL_OUTCOMES_TABLE}")
        .filter(date_filter)
    )
    records = {
        feed: get_snapshot_store(spark, folder, feed).records()
        for feed in CRAWLED_FEEDS
    }
    return [
        CrawlResult(feed, crawls.filter(is_feed(feed)), df.filter(date_filter))
        for feed, df in records.items()
    ]


def _read_crawls_up_to(
    spark: SparkSession, folder: str, last: date
) -> list[CrawlResult]:
    """Read the stored crawls through `last`. This run writes only later dates, so these partitions do not change."""
    results = []
    date_filter = col("snapshot_date") <= day(last)
    for feed in CRAWLED_FEEDS:
        store = get_snapshot_store(spark, folder, feed)
        if store.exists():
            crawls = materialize(
                store.snapshots().filter(date_filter).withColumn("status", lit("ok"))
            )
            results.append(
                CrawlResult(feed, crawls, store.records().filter(date_filter))
            )
    return results


def _combine_and_alert(
    tables: Tables,
    crawled: list[CrawlResult],
    files: InspectionResult,
    folder: str,
    as_of: date,
) -> DataFrame:
    crawls = union_feeds(result.crawls for result in crawled)
    selected_crawls, selected_files = _select_feed_outcomes(crawls, files.files)

    crawled_records = union_feeds(
        align_schema(result.records, [result.feed]) for result in crawled
    )
    # A crawl that failed because of a late-arriving page may still have stale records in the store.
    is_valid = col("status") == "ok"
    selected_crawl_records, parts = side_by_side(
        tables.spark,
        lambda: join_snapshots(
            crawled_records,
            selected_crawls.filter(is_valid).select(*SNAPSHOT_KEY),
            "semi",
        ),
        lambda: semi_join_on_keys(files.parts, selected_files.select("file_id")),
    )
    records = union_feeds([selected_crawl_records, align_schema(file_records(parts))])
    outcomes = selected_crawls.select(*_OUTCOME_COLUMNS).union(
        selected_files.select(*_OUTCOME_COLUMNS)
    )
    zones_with_data = outcomes.filter(is_valid).select("zone_id").distinct()
    statuses = compute_feed_statuses(
        tables.landed().select("zone_id").union(crawls.select("zone_id")), outcomes
    )

    with OutputTransaction(tables.spark, folder) as txn:
        combined = write_combined(
            with_days_left(normalize_records(records), day(as_of)), txn, as_of
        )
        digests = compose_digests(
            tables.read("subscriptions"), combined, zones_with_data, as_of
        )
        side_by_side(
            tables.spark,
            lambda: write_outbox(digests, txn, as_of),
            lambda: txn.write(
                export_name(as_of), lambda path: write_export(combined, path)
            ),
            lambda: report_feed_statuses(statuses, txn, as_of),
            lambda: warn_on_unparseable_deadlines(combined),
        )
    return txn.table(run_date_path("outbox", as_of)).select(*OUTBOX_COLUMNS)


def _select_feed_outcomes(
    crawls: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select one crawl or file per zone and feed, and return the crawl and file outcomes separately.

    Failed crawls rank last, so one is selected, for reporting, only when there is no other candidate.
    """
    candidates = union_feeds(
        [
            crawls.withColumns({"stored": col("status") == "ok", "crawled": lit(True)}),
            files.select(*_OUTCOME_COLUMNS).withColumns(
                {"stored": lit(True), "crawled": lit(False)}
            ),
        ]
    )
    value_columns = ["snapshot_date", "crawled", "file_id", "status", "record_count"]
    selected = materialize(
        last_per_key(
            candidates, ZONE_FEED, ["stored", "snapshot_date", "crawled"], value_columns
        )
    )
    return selected.filter("crawled"), selected.filter("NOT crawled")
