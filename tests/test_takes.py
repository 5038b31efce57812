"""Tests that readers see the outputs of one complete run, no matter where a rerun is interrupted."""

from pathlib import Path

import pytest

from auctionlake.plans import alerts, daily
from auctionlake.plans.alerts import (
    alerts_from_newest_export,
    read_combined,
    read_outbox,
)
from auctionlake.sources import takes
from auctionlake.sources.takes import OutputTransaction, resolve_current_path
from tests.support import (
    make_albion_file,
    make_feed_snapshots,
    get_part_file_mtimes,
    june,
    make_snapshot_rows,
    stop,
    make_subscription,
    write_tables,
)


def make_text_writer(text, failing_folder=None):
    def write(folder):
        Path(folder).mkdir(parents=True, exist_ok=True)
        Path(folder, "part-0").write_text("torn" if folder == failing_folder else text)
        if folder == failing_folder:
            stop()

    return write


def test_transaction_commits_all_outputs_atomically(spark, out_dir):
    def run_transaction(
        text, output_names="ab", failing_folder=None, fail_before_commit=False
    ):
        with OutputTransaction(spark, out_dir) as transaction:
            for name in output_names:
                transaction.write(name, make_text_writer(text, failing_folder))
            if fail_before_commit:
                stop()

    def read_outputs():
        return [
            Path(resolve_current_path(spark, out_dir, name), "part-0").read_text()
            for name in "ab"
        ]

    run_transaction("first")
    assert not Path(out_dir, "_takes").exists()
    with pytest.raises(InterruptedError):
        run_transaction("never seen", fail_before_commit=True)
    assert read_outputs() == ["first", "first"] and not get_part_file_mtimes(
        out_dir, "_takes"
    )

    for text in ("second", "third"):
        with pytest.raises(InterruptedError):
            run_transaction(text, failing_folder=f"{out_dir}/b")
        assert read_outputs() == [text, text]

    run_transaction("fourth", "a")
    assert read_outputs() == ["fourth", "third"]
    run_transaction("fifth")
    assert [resolve_current_path(spark, out_dir, name) for name in "ab"] == [
        f"{out_dir}/a",
        f"{out_dir}/b",
    ]
    assert read_outputs() == ["fifth", "fifth"]


def test_interrupted_daily_rerun_keeps_outbox_combined_rows_and_export_consistent(
    spark, tmp_path, out_dir, monkeypatch
):
    def get_output_counts():
        return (
            read_outbox(spark, out_dir, june(24)).first().match_count,
            read_combined(spark, out_dir, june(24)).count(),
            alerts_from_newest_export(spark, out_dir).count(),
        )

    def fail_during_overwrite(*_):
        for file in get_part_file_mtimes(out_dir, "[co]*"):
            file.write_text("torn on purpose")
        stop()

    data_dir = write_tables(
        tmp_path,
        subscriptions=[make_subscription(1)],
        landed_files=[make_albion_file(1, 22, "25/06/2025")],
    )
    daily.daily_run(spark, data_dir, out_dir=out_dir)
    first_run_files = get_part_file_mtimes(out_dir, "[co]*")

    write_tables(
        data_dir, landed_files=[make_albion_file(2, 22, "25/06/2025", "26/06/2025")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "write_export", stop)
        daily.daily_run(spark, data_dir, out_dir=out_dir)
    assert get_output_counts() == (1, 1, 1)
    assert all(
        file.exists() for file in first_run_files if "crawl_reports" not in file.parts
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "store_collected", lambda *_: None)
        patch.setattr(takes, "side_by_side", fail_during_overwrite)
        daily.daily_run(spark, data_dir, out_dir=out_dir)
    assert get_output_counts() == (2, 2, 2)


def test_successful_rerun_leaves_plain_tables_and_no_staged_files(
    spark, tmp_path, out_dir
):
    for day in (15, 16):
        records = make_snapshot_rows(day, *[{"auction_date": "18/06/2025"}] * day)
        tables = {
            "feed_snapshots": make_feed_snapshots((1, "albion", day)),
            "subscriptions": [make_subscription(1)],
        }
        data_dir = write_tables(tmp_path / str(day), **tables, albion_records=records)
        assert (
            alerts.alert_outbox(spark, data_dir, out_dir=out_dir).first().match_count
            == day
        )
    assert spark.read.parquet(f"{out_dir}/outbox").select(
        "match_count", "as_of"
    ).collect() == [(16, june(17))]
    assert not get_part_file_mtimes(out_dir, "_takes")
