"""Tests that incremental runs process only days with changed input and match a full recompute."""

import os
from pathlib import Path

import pytest

from auctionlake.plans import collect, daily, publish
from auctionlake.sources.ledger import Backlog, backlog
from auctionlake.sources.tables import Tables
from tests.support import (
    ALBION_HEADER,
    assert_same_rows,
    at,
    make_list_pages,
    make_albion_file,
    get_part_file_mtimes,
    june,
    landed,
    stop,
    make_subscription,
    write_tables,
)
from tests.test_daily_run import expected_outbox
from tests.test_publish import LOT_PAGE, expected_store

NEXT_PAGE_LINK = "<a>Next</a>"
WIDE_PAGE = "<table><tr><td>1</td><td>2</td><td>3</td></table>"


def commit_backlog(spark, data_dir, out_dir, since=None, last=None):
    with backlog(Tables(spark, data_dir), out_dir, "job", since, last) as pending:
        return pending


def days(*day_numbers):
    return frozenset(map(june, day_numbers))


@pytest.fixture
def parsed_days(monkeypatch):
    """Spy on bank page parsing and record the set of snapshot days (in June) for each call."""
    calls, original_lots = [], collect._lots

    def spy_lots(pages_df):
        calls.append(
            {
                snapshot_date.day
                for (snapshot_date,) in pages_df.select("snapshot_date").collect()
            }
        )
        return original_lots(pages_df)

    monkeypatch.setattr(collect, "_lots", spy_lots)
    return calls


def test_backlog_includes_new_late_and_unfinished_days(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        landed_files=[{**make_albion_file(1, 20), "arrived_at": at(20, 23, 59)}],
    )
    for day in (22, 23, 24):
        write_tables(data_dir, list_pages=make_list_pages("web3", None, day=day))
    assert commit_backlog(spark, data_dir, out_dir, last=june(23)) == Backlog(
        days(22, 23), days(), june(20)
    )
    assert commit_backlog(spark, data_dir, out_dir) == Backlog(
        days(24), days(22, 23), june(21)
    )
    assert commit_backlog(spark, data_dir, out_dir) == Backlog(
        days(), days(22, 23, 24), june(21)
    )

    late_page = {
        "zone_id": 1,
        "snapshot_date": june(22),
        "url": "https://site.test/1",
        "fetched_at": at(25),
    }
    write_tables(
        data_dir,
        detail_pages=[late_page],
        landed_files=[{**make_albion_file(2, 19), "arrived_at": at(19)}],
    )
    assert commit_backlog(spark, data_dir, out_dir) == Backlog(
        days(22), days(23, 24), june(19)
    )

    with pytest.raises(InterruptedError), backlog(
        Tables(spark, data_dir), out_dir, "job", june(24)
    ) as backfill:
        stop()
    assert backfill == Backlog(days(24), days(), june(24))
    assert commit_backlog(spark, data_dir, out_dir) == Backlog(
        days(24), days(22, 23), june(21)
    )


def test_input_backlog_reports_all_four_states(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in")
    for day in (21, 22, 23):
        write_tables(data_dir, list_pages=make_list_pages("web3", None, day=day))
    with backlog(Tables(spark, data_dir), out_dir, "daily_run", None):
        pass
    with pytest.raises(InterruptedError), backlog(
        Tables(spark, data_dir), out_dir, "daily_run", june(23)
    ):
        stop()
    write_tables(
        data_dir,
        list_pages=make_list_pages("albion", None, day=22),
        landed_files=[make_albion_file(1, 20)],
    )

    assert sorted(daily.input_backlog(spark, data_dir, out_dir=out_dir).collect()) == [
        ("crawls", june(21), 1, "settled"),
        ("crawls", june(22), 2, "changed"),
        ("crawls", june(23), 1, "unfinished"),
        ("deliveries", june(22), 1, "new"),
    ]
    with pytest.raises(ValueError, match="no ledger"):
        daily.input_backlog(spark, data_dir, of_job="combine_latest")


def test_skips_nothing_without_input_rows_or_out_dir(
    spark, messy_dir, empty_dir, out_dir
):
    assert (
        commit_backlog(spark, messy_dir, None)
        == commit_backlog(spark, empty_dir, out_dir)
        == Backlog(days(), days(), None)
    )
    assert not Path(out_dir).exists()


def test_landing_file_is_reprocessed_when_mtime_changes(spark, tmp_path, out_dir):
    for name in ("list_pages.parquet", "detail_pages.parquet", "landing"):
        (tmp_path / name).mkdir()
    csv_path = tmp_path / "landing" / "albion_auctions_20250620.csv"
    june_20_noon_epoch = 1_750_420_800
    csv_path.write_text(ALBION_HEADER)
    start_dates = []
    for offset_seconds in (0, 0, 60):
        os.utime(csv_path, (june_20_noon_epoch + offset_seconds,) * 2)
        start_dates.append(
            commit_backlog(spark, str(tmp_path), out_dir).deliveries_since
        )
    assert start_dates == [june(20), june(21), june(20)]


def test_daily_run_parses_only_changed_days_and_matches_full_recompute(
    spark, tmp_path, out_dir, parsed_days
):
    def run_and_get_statuses():
        assert_same_rows(
            daily.daily_run(spark, data_dir, out_dir=out_dir), expected_outbox(data_dir)
        )
        statuses = (
            spark.read.parquet(f"{out_dir}/feed_status")
            .filter("feed = 'bank_e'")
            .collect()
        )
        return {row.zone_id: row.reason or row.snapshot_date.day for row in statuses}

    initial_pages = [
        page
        for zone in (1, 2)
        for page in make_list_pages(
            "bank_e", LOT_PAGE.format(7) + NEXT_PAGE_LINK, zone_id=zone, day=22
        )
    ]
    subscriptions = [make_subscription(zone_id, zone_id) for zone_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "in", list_pages=initial_pages, subscriptions=subscriptions
    )
    write_tables(
        data_dir,
        list_pages=make_list_pages("bank_e", LOT_PAGE.format(8), zone_id=3, day=23),
    )
    assert run_and_get_statuses() == {1: 22, 2: 22, 3: 23}

    # A late-arriving page invalidates zone 2's stored crawl, so its snapshot must no longer be used.
    write_tables(
        data_dir,
        list_pages=make_list_pages("bank_e", None, WIDE_PAGE, zone_id=2, day=22)[1:],
    )
    invalid_file = landed(1, "albion_auctions_20250622.csv", "")
    write_tables(
        data_dir,
        list_pages=make_list_pages("bank_e", LOT_PAGE.format(9)),
        landed_files=[invalid_file],
    )
    assert run_and_get_statuses() == {1: 24, 2: "wide_row", 3: 23}
    snapshot_mtimes = get_part_file_mtimes(out_dir, "snapshots")
    assert run_and_get_statuses() == {1: 24, 2: "wide_row", 3: 23}

    assert parsed_days == [{22, 23}, {22, 24}]
    assert get_part_file_mtimes(out_dir, "snapshots") == snapshot_mtimes
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == 1


def test_temporarily_missing_days_are_used_again_when_restored(
    spark, messy_dir, empty_dir, out_dir, parsed_days
):
    for data_dir in (messy_dir, empty_dir, messy_dir):
        assert_same_rows(
            daily.daily_run(spark, data_dir, out_dir=out_dir), expected_outbox(data_dir)
        )
    assert len(parsed_days) == 2


def test_publishing_parses_only_changed_days(spark, tmp_path, out_dir, parsed_days):
    data_dir = write_tables(
        tmp_path / "in",
        list_pages=make_list_pages(
            "bank_e", LOT_PAGE.format(7) + NEXT_PAGE_LINK, day=22
        ),
    )
    write_tables(
        data_dir, list_pages=make_list_pages("bank_e", LOT_PAGE.format(8), day=23)
    )
    publish.publish_snapshot_store(spark, data_dir, out_dir=out_dir)

    late_pages = make_list_pages("bank_e", None, LOT_PAGE.format(9), day=22)[1:]
    write_tables(
        data_dir,
        list_pages=late_pages,
        landed_files=[make_albion_file(1, 21, "25/06/2025")],
    )
    for _ in range(2):
        assert_same_rows(
            publish.publish_snapshot_store(spark, data_dir, out_dir=out_dir),
            expected_store(data_dir),
        )
    assert parsed_days == [{22, 23}, {22}]
