"""Report how late and corrected deliveries affect the store, individual snapshots and previously sent alerts.

Each job first updates the change log in `out_dir` by running `snapshot_change_log`. Jobs that use the same
folder share that log, so each file is parsed only once.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from auctionlake.defaults import LANDED_RUN_DATE
from auctionlake.feeds import RECORD_KEY, SNAPSHOT_KEY, UNIFIED_COLUMNS
from auctionlake.operators.alerting import DEFAULT_THRESHOLD_DAYS
from auctionlake.operators.changes import SIGN
from auctionlake.operators.replay import (
    CHANGE_COUNT_COLUMNS,
    count_changes_by_file,
    replay_records_before,
    upcoming_count_deltas,
)
from auctionlake.operators.unify import union_feeds
from auctionlake.plans.deliveries import (
    read_applied_deliveries,
    get_delivery_change_log,
    snapshot_change_log,
)
from auctionlake.session import resolve_output_folder
from auctionlake.sources.append_log import AppendLog
from auctionlake.sources.parquet import run_date_path
from auctionlake.sources.tables import Tables
from auctionlake.sources.takes import OutputTransaction


def snapshots_as_known(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LANDED_RUN_DATE,
    hour: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the snapshot store's unified records as of `hour` on the run date, to reproduce a past run's input.

    This point-in-time view consists of the record tables plus the valid files that arrived before that time.
    It includes snapshot versions that were later overwritten.
    """
    change_log = _get_current_change_log(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    records = replay_records_before(
        Tables(spark, data_dir).aligned(),
        change_log.read(),
        datetime.combine(as_of, time(hour)),
    )
    return records.select(*RECORD_KEY, *UNIFIED_COLUMNS)


def alert_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LANDED_RUN_DATE,
    hour: int = 0,
    threshold: int = DEFAULT_THRESHOLD_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute corrections to an alert sent at `hour` on the run date, based on the files that have landed since.

    A row that closes within `threshold` days is `missed` if it is only in the current store, and `retracted` if
    it was only in the store at send time; `copies` is the number of occurrences. An amended row appears once as
    each. Rows unchanged in a newer snapshot are omitted, so a zone with no rows needs no follow-up. Malformed files
    are never applied and produce no corrections. The result overwrites the run date's partition of `alert_corrections/`.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    change_log = _get_current_change_log(spark, data_dir, folder)
    sent_at = datetime.combine(as_of, time(hour))
    snapshot_versions = union_feeds(
        [
            tables.read("feed_snapshots").select(*SNAPSHOT_KEY),
            read_applied_deliveries(change_log),
        ]
    )
    deltas = upcoming_count_deltas(
        tables.aligned(),
        change_log.read(),
        snapshot_versions,
        sent_at,
        as_of,
        threshold,
    )
    correction_columns = {
        "correction": when(col(SIGN) > 0, "missed").otherwise("retracted"),
        "copies": F.abs(SIGN),
    }
    partition_path = run_date_path("alert_corrections", as_of)
    with OutputTransaction(spark, folder) as txn:
        txn.write_table(
            partition_path, deltas.withColumns(correction_columns).drop(SIGN)
        )
    return txn.table(partition_path)


def delivery_effects(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count the records that each applied file added, withdrew, amended or only moved within its snapshot.

    The change log compares records by position, so inserting one lot at the top of a file marks all others as
    changed. These counts distinguish such a file from one that drops half of its snapshot. An amended record
    keeps its listing ID; a record without one, as in `ibbi`, counts as withdrawn and added instead. All four
    counts are zero for a duplicate delivery.
    """
    change_log = _get_current_change_log(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    return (
        read_applied_deliveries(change_log)
        .join(count_changes_by_file(change_log.read()), "file_id", "left")
        .fillna(0, list(CHANGE_COUNT_COLUMNS))
    )


def _get_current_change_log(
    spark: SparkSession, data_dir: str, folder: str
) -> AppendLog:
    snapshot_change_log(spark, data_dir, out_dir=folder)
    return get_delivery_change_log(spark, folder)
