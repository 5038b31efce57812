"""Test point-in-time reads, alert corrections and store repair from the change logs, using hand-computed cases."""

import shutil
from pathlib import Path

from auctionlake.feeds import ALBION, IBBI, RECORD_KEY, UNIFIED_COLUMNS
from auctionlake.plans.corrections import (
    alert_corrections,
    delivery_effects,
    snapshots_as_known,
)
from auctionlake.plans.files import upsert_feed_snapshots
from auctionlake.plans.publish import (
    audit_snapshot_store,
    publish_snapshot_store,
    repair_snapshot_store,
)
from auctionlake.sources.tables import SCHEMAS, Tables
from tests.support import (
    assert_same_rows,
    at,
    make_feed_snapshots,
    get_part_file_mtimes,
    make_feed_file,
    june,
    landed,
    read_rows,
    collect_rows,
    make_snapshot_rows,
    write_tables,
)


def card(auction_id, deadline_day=24, price="5"):
    return {
        "auction_id": auction_id,
        "auction_date": f"{deadline_day}/06/2025",
        "reserve_price": price,
    }


def with_arrival_hour(file, hour):
    return {**file, "arrived_at": at(22, hour)}


def test_point_in_time_state_matches_upsert_of_files_before_cutoff(
    spark, sample_dir, tmp_path
):
    files = read_rows(sample_dir, "landed_files")
    files_before_cutoff = [file for file in files if file["arrived_at"] < at(20, 12)]
    assert 0 < len(files_before_cutoff) < len(files)
    stored_tables = {
        name: read_rows(sample_dir, name)
        for name in SCHEMAS
        if name.endswith(("_records", "_snapshots"))
    }
    merged_df = upsert_feed_snapshots(
        spark, write_tables(tmp_path, **stored_tables, landed_files=files_before_cutoff)
    )
    point_in_time_df = snapshots_as_known(spark, sample_dir, as_of=june(20), hour=12)
    assert_same_rows(
        point_in_time_df, collect_rows(merged_df.select(*RECORD_KEY, *UNIFIED_COLUMNS))
    )


def test_alert_corrections_include_only_changed_rows(spark, tmp_path, out_dir):
    original_records = [
        card("same"),
        card("extended"),
        card("cheaper"),
        card("sold"),
        card("far", 30),
    ]
    updated_records = [
        card("new"),
        card("new"),
        card("same"),
        card("extended", 30),
        card("cheaper", price="4"),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_snapshots=make_feed_snapshots(
            *((zone_id, "albion", 20) for zone_id in (1, 2, 3))
        ),
        albion_records=[
            row
            for zone_id in (1, 2, 3)
            for row in make_snapshot_rows(20, card("stored"), zone_id=zone_id)
        ],
        landed_files=[
            with_arrival_hour(make_feed_file(1, ALBION, 21, *original_records), 5),
            with_arrival_hour(make_feed_file(2, ALBION, 22, *updated_records), 6),
            with_arrival_hour(make_feed_file(3, ALBION, 22, zone_id=2), 7),
            # Zone 3 needs no correction: its files are an older snapshot, a future snapshot and an invalid file.
            with_arrival_hour(make_feed_file(4, ALBION, 19, card("old"), zone_id=3), 7),
            with_arrival_hour(
                make_feed_file(5, ALBION, 23, card("early"), zone_id=3), 7
            ),
            with_arrival_hour(
                landed(6, "albion_auctions_20250622.csv", "", zone_id=3), 7
            ),
        ],
    )

    def get_corrections(hour):
        corrections_df = alert_corrections(spark, data_dir, hour=hour, out_dir=out_dir)
        return sorted(
            corrections_df.select(
                "zone_id", "auction_id", "correction", "reserve_price", "copies"
            ).collect()
        )

    assert get_corrections(6) == [
        (1, "cheaper", "missed", "4", 1),
        (1, "cheaper", "retracted", "5", 1),
        (1, "extended", "retracted", "5", 1),
        (1, "new", "missed", "5", 2),
        (1, "sold", "retracted", "5", 1),
        (2, "stored", "retracted", "5", 1),
    ]
    change_log_mtimes = get_part_file_mtimes(out_dir, "snapshot_changes")
    assert get_corrections(8) == []
    assert get_part_file_mtimes(out_dir, "snapshot_changes") == change_log_mtimes


def test_stale_out_of_order_file_is_excluded_from_store_history(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path,
        feed_snapshots=make_feed_snapshots((1, "albion", 20)),
        albion_records=make_snapshot_rows(20, card("same")),
        landed_files=[
            with_arrival_hour(make_feed_file(2, ALBION, 22, card("same")), 9)
        ],
    )
    delivery_effects(spark, data_dir, out_dir=out_dir)
    write_tables(
        data_dir,
        landed_files=[
            with_arrival_hour(make_feed_file(1, ALBION, 22, card("outdated")), 3)
        ],
    )
    assert alert_corrections(spark, data_dir, hour=6, out_dir=out_dir).isEmpty()
    assert delivery_effects(spark, data_dir, out_dir=out_dir).select(
        "file_id"
    ).collect() == [(2,)]


def test_delivery_effects_distinguish_added_withdrawn_amended_and_moved_records(
    spark, tmp_path
):
    shifted_records = [card("top"), card("a"), card("b"), card("NA")]
    data_dir = write_tables(
        tmp_path,
        albion_records=make_snapshot_rows(20, *shifted_records[1:]),
        ibbi_records=make_snapshot_rows(
            20, {"cin_no": "company", "reserve_price": "5"}
        ),
        landed_files=[
            make_feed_file(1, ALBION, 20, *shifted_records),
            make_feed_file(2, ALBION, 20, *shifted_records),
            make_feed_file(3, ALBION, 20, card("top"), card("a", 26), card("NA", 26)),
            make_feed_file(4, IBBI, 20, {"cin_no": "company", "reserve_price": "4"}),
        ],
    )
    count_columns = ("added_count", "withdrawn_count", "amended_count", "moved_count")
    assert sorted(
        delivery_effects(spark, data_dir).select("file_id", *count_columns).collect()
    ) == [(1, 1, 0, 0, 3), (2, 0, 0, 0, 0), (3, 1, 2, 1, 0), (4, 1, 1, 0, 0)]


def test_repair_restores_only_snapshots_with_valid_change_log(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        feed_snapshots=make_feed_snapshots(
            *((1, "albion", day) for day in (17, 18, 19)),
            (2, "albion", 19),
            (1, "web3", 19),
        ),
        albion_records=[
            *(
                row
                for day in (17, 18, 19)
                for row in make_snapshot_rows(day, card("a"), card("b"))
            ),
            *make_snapshot_rows(19, card("c"), zone_id=2),
        ],
        web3_records=make_snapshot_rows(19, {"auction_id": "lost"}),
    )
    publish_snapshot_store(spark, data_dir, out_dir=out_dir)
    write_tables(
        data_dir, landed_files=[make_feed_file(1, ALBION, 19, card("corrected"))]
    )
    publish_snapshot_store(spark, data_dir, out_dir=out_dir)
    store = Tables(spark, out_dir)
    published_rows = collect_rows(store.read("albion_records"))

    # Simulate corruption: delete one partition, duplicate a file in another, and delete a third with its change log.
    for table_name in ("albion_records", "web3_records"):
        shutil.rmtree(f"{store.path(table_name)}/snapshot_date=2025-06-19")
    shutil.rmtree(f"{store.path('web3_changes')}/batch=1/snapshot_date=2025-06-19")
    (part_path,) = get_part_file_mtimes(
        store.path("albion_records"), "snapshot_date=2025-06-18"
    )
    shutil.copy(part_path, Path(part_path).with_name("part-again.parquet"))
    intact_mtimes = get_part_file_mtimes(
        out_dir, "*_changes.parquet"
    ) | get_part_file_mtimes(store.path("albion_records"), "*-17")

    assert sorted(
        repair_snapshot_store(spark, out_dir).drop("snapshot_id").collect()
    ) == [
        (1, "albion", june(18), "restored"),
        (1, "albion", june(19), "restored"),
        (1, "web3", june(19), "unrestorable"),
        (2, "albion", june(19), "restored"),
    ]
    assert_same_rows(store.read("albion_records"), published_rows)
    assert intact_mtimes == get_part_file_mtimes(
        out_dir, "*_changes.parquet"
    ) | get_part_file_mtimes(store.path("albion_records"), "*-17")
    assert audit_snapshot_store(spark, out_dir).filter("status != 'intact'").select(
        "feed"
    ).collect() == [("web3",)]

    repaired_mtimes = get_part_file_mtimes(out_dir)
    assert repair_snapshot_store(spark, out_dir).select("status").collect() == [
        ("unrestorable",)
    ]
    assert get_part_file_mtimes(out_dir) == repaired_mtimes
