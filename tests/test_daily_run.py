from collections import Counter

import pytest

from auctionlake.feeds import ALBION, BANK_E, WEB3
from auctionlake.operators import file_chunks
from auctionlake.plans import daily
from auctionlake.sources.attachments import read_attachment
from auctionlake.sources.csv_export import read_export
from auctionlake.sources.snapshot_store import CsvSnapshotStore
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_list_pages,
    make_albion_file,
    read_csv_parts,
    check_and_sort_by_position,
    june,
    read_rows,
    collect_rows,
    stop,
    make_subscription,
    write_tables,
)


def expected_outbox(data_dir):
    crawls = [
        crawl for crawl in brute_force.crawls(data_dir) if crawl["status"] == "ok"
    ]
    return brute_force.outbox(
        data_dir, brute_force.parse_feed_files(data_dir) + crawls, june(24)
    )


def read_all_outputs(spark, out_dir):
    tables = [
        "combined",
        "outbox",
        "unserved_subscriptions",
        "feed_status",
        "quarantine",
    ]
    dfs = [
        *(spark.read.parquet(f"{out_dir}/{table}") for table in tables),
        *(
            CsvSnapshotStore(spark, f"{out_dir}/snapshots", feed).records()
            for feed in (ALBION, BANK_E, WEB3)
        ),
        read_export(spark, f"{out_dir}/combined_auctions_20250624"),
    ]
    return [Counter(map(repr, collect_rows(df))) for df in dfs]


def test_outbox(spark, data_dir):
    assert_same_rows(daily.daily_run(spark, data_dir), expected_outbox(data_dir))


def test_attachment_row_count_equals_digest_match_count(
    spark, messy_dir, empty_dir, out_dir
):
    rows = collect_rows(daily.daily_run_attachments(spark, messy_dir, out_dir=out_dir))
    expected_digests = {
        digest["subscription_id"]: digest
        for digest in expected_outbox(messy_dir)
        if digest["has_attachment"]
    }
    attachments = {
        group[0]["subscription_id"]: check_and_sort_by_position(group)
        for group in brute_force.grouped(rows, "subscription_id")
    }
    assert {
        subscription_id: len(group) for subscription_id, group in attachments.items()
    } == {
        subscription_id: digest["match_count"]
        for subscription_id, digest in expected_digests.items()
    }
    assert all(
        row["zone_id"] == expected_digests[row["subscription_id"]]["zone_id"]
        for row in rows
    )

    largest_attachment = max(attachments.values(), key=len)
    written_rows = read_attachment(
        spark, out_dir, june(24), largest_attachment[0]["subscription_id"]
    ).collect()
    assert [(line[3], line[7]) for line in written_rows] == [
        (row["last_date_of_submission"], row["source"]) for row in largest_attachment
    ]
    assert daily.daily_run_attachments(spark, empty_dir, out_dir=out_dir).isEmpty()
    assert read_csv_parts(f"{out_dir}/attachments") == []


def test_each_file_is_parsed_once(spark, messy_dir, monkeypatch):
    parsed_file_ids = []
    original_inspect_files = daily.inspect_files

    def spy_inspect_files(*args):
        inspected_df = original_inspect_files(*args)
        parsed_file_ids.extend(
            row.file_id for row in inspected_df.select("file_id").collect()
        )
        return inspected_df

    for module in (daily, file_chunks):
        monkeypatch.setattr(module, "inspect_files", spy_inspect_files)
    daily.daily_run(spark, messy_dir)
    assert sorted(parsed_file_ids) == sorted(
        file["file_id"] for file in brute_force.parse_feed_files(messy_dir)
    )


def test_rerun_after_crash_matches_uninterrupted_run(
    spark, messy_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "write_export", stop)
        daily.daily_run(spark, messy_dir, out_dir=tmp_path / "restarted")
    for subdir in ("restarted", "unbroken"):
        daily.daily_run(spark, messy_dir, out_dir=tmp_path / subdir)

    restarted_outputs = read_all_outputs(spark, tmp_path / "restarted")
    assert all(restarted_outputs)
    assert restarted_outputs == read_all_outputs(spark, tmp_path / "unbroken")


def test_incremental_run_reads_older_crawls_from_store(
    spark, messy_dir, tmp_path, out_dir
):
    tables = {
        name: read_rows(messy_dir, name)
        for name in ("detail_pages", "landed_files", "subscriptions")
    }
    # Odd-numbered zones have no crawl on the last day, so they must fall back to older crawls.
    pages = read_rows(messy_dir, "list_pages")
    pages = [
        page
        for page in pages
        if page["snapshot_date"] < june(24) or page["zone_id"] % 2 == 0
    ]
    data_dir = write_tables(tmp_path / "in", list_pages=pages, **tables)
    daily.daily_run(spark, data_dir, as_of=june(23), out_dir=out_dir)
    outbox_df = daily.daily_run(spark, data_dir, since=june(24), out_dir=out_dir)

    assert_same_rows(outbox_df, expected_outbox(data_dir))
    snapshot_dates = {
        row["snapshot_date"]
        for row in collect_rows(
            spark.read.parquet(f"{out_dir}/combined/as_of=2025-06-24")
        )
    }
    assert {june(23), june(24)} <= snapshot_dates


def test_empty_crawl_overrides_same_day_file_and_failed_crawl_is_reported(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path,
        list_pages=[
            *make_list_pages("albion", None),
            *make_list_pages("albion", None, zone_id=2, day=23),
            *make_list_pages("bank_e", None, zone_id=3),
        ],
        landed_files=[
            make_albion_file(zone_id, 24, "25/06/2025", zone_id=zone_id)
            for zone_id in (1, 2)
        ],
        subscriptions=[make_subscription(zone_id, zone_id) for zone_id in (1, 2, 3)],
    )
    outbox = collect_rows(daily.daily_run(spark, data_dir, out_dir=out_dir))
    assert {row["zone_id"]: row["match_count"] for row in outbox} == {1: 0, 2: 1}
    failed_feeds = (
        spark.read.parquet(f"{out_dir}/feed_status")
        .filter("status = 'failed'")
        .collect()
    )
    assert [(row.zone_id, row.feed, row.reason) for row in failed_feeds] == [
        (3, "bank_e", "no_rows")
    ]
