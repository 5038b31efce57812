"""Track which days of pages and deliveries a job has processed, so its next run can be incremental.

A day's fingerprint (the `stamp` column) hashes the path, size and modification time of every file with rows for
that day. Computing it scans only the date column, never page or file content. Late-arriving pages, rewritten files
and deleted files all change it, whichever day they belong to. There is only one fingerprint per input and day.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, max_by, struct, when, xxhash64

from auctionlake.operators.unify import union_feeds
from auctionlake.sources.append_log import AppendLog
from auctionlake.sources.tables import Tables

_CRAWLS, _DELIVERIES = "crawls", "deliveries"
_DAY_KEY = ("input", "day")
_ENTRY_SCHEMA = "entry_no bigint, input string, day date, stamp bigint"

DayFingerprints = dict[tuple[str, date], int | None]


class Backlog(NamedTuple):
    """The inputs a run must process: crawls for `open_days`, and deliveries from `deliveries_since` on (all if None).

    Crawls for `settled_days` are unchanged since a successful run processed them.
    """

    open_days: frozenset[date]
    settled_days: frozenset[date]
    deliveries_since: date | None

    @property
    def crawl_days(self) -> frozenset[date] | None:
        """The days to restrict the page scan to, or None if no day can be skipped."""
        return self.open_days if self.settled_days else None


@contextmanager
def backlog(
    tables: Tables,
    out_dir: str | None,
    job: str,
    since: date | None,
    last: date | None = None,
) -> Iterator[Backlog]:
    """Yield the inputs `job` has yet to load into `out_dir`, with crawls up to `last`. Mark them processed on success.

    With `since`, every day from that date on is processed, changed or not, and earlier days are skipped. Fingerprints
    of pending days are invalidated before the block runs, so partial output from an interrupted run is redone.
    Without an `out_dir` no later run can resume from this one, so nothing is recorded.
    """
    if not out_dir:
        yield Backlog(frozenset(), frozenset(), since)
        return
    ledger = _get_ledger(tables, out_dir, job)
    recorded = _collect_fingerprints(_latest_entries(ledger))
    current = _collect_fingerprints(_compute_fingerprints(tables, since, last))
    pending = {
        key: fingerprint
        for key, fingerprint in current.items()
        if since or recorded.get(key) != fingerprint
    }
    _append_entries(
        ledger, {key: None for key in pending if recorded.get(key) is not None}
    )

    open_days = _days_for_input(pending, _CRAWLS)
    day_after_last_delivery = max(
        (day + timedelta(days=1) for day in _days_for_input(current, _DELIVERIES)),
        default=None,
    )
    deliveries_since = since or min(
        _days_for_input(pending, _DELIVERIES), default=day_after_last_delivery
    )
    yield Backlog(
        open_days, _days_for_input(current, _CRAWLS) - open_days, deliveries_since
    )
    _append_entries(ledger, pending)


def get_day_states(tables: Tables, out_dir: str, job: str) -> DataFrame:
    """Return one row per `input` and `day`, with its `row_count` and its `state` in the job's ledger."""
    entries = _latest_entries(_get_ledger(tables, out_dir, job)).select(
        *_DAY_KEY, struct("stamp").alias("entry")
    )
    state = (
        when(col("entry").isNull(), "new")
        .when(col("entry.stamp").isNull(), "unfinished")
        .when(col("entry.stamp") == col("stamp"), "settled")
        .otherwise("changed")
    )
    return (
        _compute_fingerprints(tables)
        .join(entries, list(_DAY_KEY), "left")
        .select(*_DAY_KEY, "row_count", state.alias("state"))
    )


def _get_ledger(tables: Tables, out_dir: str, job: str) -> AppendLog:
    return AppendLog(tables.spark, f"{out_dir}/ledgers/{job}", _ENTRY_SCHEMA)


def _compute_fingerprints(
    tables: Tables, since: date | None = None, last: date | None = None
) -> DataFrame:
    def select_versions(
        df: DataFrame, input_name: str, date_column: str, version: Column
    ) -> DataFrame:
        return df.select(lit(input_name), col(date_column).cast("date"), version).toDF(
            *_DAY_KEY, "version"
        )

    part_file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    # A landing file's id is already a hash of its path and modification time.
    delivery_version = col("file_id") if tables.landing_folder() else part_file_hash
    page_dfs = (
        tables.dated(name, since, last) for name in ("list_pages", "detail_pages")
    )
    file_versions = union_feeds(
        [
            *(
                select_versions(df, _CRAWLS, "snapshot_date", part_file_hash)
                for df in page_dfs
            ),
            select_versions(
                tables.landed(since), _DELIVERIES, "arrived_at", delivery_version
            ),
        ]
    )
    counts_per_file = file_versions.dropna().groupBy(*_DAY_KEY, "version").count()
    return counts_per_file.groupBy(*_DAY_KEY).agg(
        bit_xor("version").alias("stamp"), F.sum("count").alias("row_count")
    )


def _latest_entries(ledger: AppendLog) -> DataFrame:
    return (
        ledger.read().groupBy(*_DAY_KEY).agg(max_by("stamp", "entry_no").alias("stamp"))
    )


def _collect_fingerprints(df: DataFrame) -> DayFingerprints:
    return {
        (name, day): fingerprint
        for name, day, fingerprint in df.select(*_DAY_KEY, "stamp").collect()
    }


def _append_entries(ledger: AppendLog, fingerprints: DayFingerprints) -> None:
    if fingerprints:
        entry_no = ledger.last_batch() + 1
        entries = [
            dict(zip(ledger.schema.names, (entry_no, *key, fingerprint)))
            for key, fingerprint in fingerprints.items()
        ]
        ledger.append(
            ledger.spark.createDataFrame(
                pa.Table.from_pylist(entries), ledger.schema
            ).coalesce(1)
        )


def _days_for_input(fingerprints: DayFingerprints, input_name: str) -> frozenset[date]:
    return frozenset(day for name, day in fingerprints if name == input_name)
