"""Test the landed-file jobs against a character-by-character reference parser."""

import os
import random
import shutil
from pathlib import Path

import pytest

from auctionlake.feeds import FEEDS, IBBI, RECORD_KEY, SNAPSHOT_KEY
from auctionlake.plans import files
from auctionlake.plans.combine import combine_landed_files
from auctionlake.sources.csv_export import read_export
from auctionlake.sources.snapshot_store import ParquetSnapshotStore
from auctionlake.streaming.landing import stream_ingest_snapshots
from tests import brute_force
from tests.brute_force import grouped, select_fields, null_if_missing
from tests.support import (
    ALBION_HEADER,
    assert_same_rows,
    make_albion_file,
    june,
    landed,
    read_rows,
    collect_rows,
    make_snapshot_rows,
    write_tables,
)

IBBI_HEADER = (
    "CIN No.\tName of Corporate Debtor\tLast date of Submission\tReserve Price\n"
)


def expected_statuses(data_dir):
    columns = ("file_id", *SNAPSHOT_KEY, "status", "record_count", "short_count")
    return [
        select_fields(file, *columns) for file in brute_force.parse_feed_files(data_dir)
    ]


def expected_cells(data_dir, extension):
    return [
        {
            "file_id": file["file_id"],
            "row_no": row_no,
            "column_no": column_no,
            "column_name": column_name,
            "value": (
                null_if_missing(cells[column_no]) if column_no < len(cells) else None
            ),
        }
        for file in brute_force.parse_feed_files(data_dir)
        if file["file_name"].endswith(extension)
        and file["status"] in ("ok", "missing_header")
        for row_no, cells in enumerate(file["lines"], 1)
        for column_no, column_name in enumerate(file["names"])
    ]


def test_validation_quarantines_each_invalid_file_once_with_full_text(
    spark, data_dir, out_dir
):
    for _ in range(2):
        assert_same_rows(
            files.validate_landed_files(spark, data_dir, out_dir=out_dir),
            expected_statuses(data_dir),
        )
    columns = ("file_id", "status", "file_text")
    invalid_files = [
        select_fields(file, *columns)
        for file in brute_force.parse_feed_files(data_dir)
        if file["status"] != "ok"
    ]
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine").select(*columns), invalid_files
    )


@pytest.mark.parametrize(
    ("job", "extension"), [(files.scan_csv_feed, "csv"), (files.scan_tsv_feed, "xls")]
)
def test_scan(spark, data_dir, job, extension):
    assert_same_rows(job(spark, data_dir), expected_cells(data_dir, extension))


def test_fuzzed_quotes_separators_and_line_endings_match_reference(spark, tmp_path):
    # Generate synthetic, deliberately malformed input.
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\t",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "\ufeff",
    ]
    rng = random.Random(7)
    texts = [
        rng.choice(["", "a,b,c,d\n"]) + "".join(rng.choices(tokens, k=i % 14))
        for i in range(6000)
    ]
    file_names = ["web3_auctions_20250620.csv", "ibbi_auctions_20250620.xls"]
    deliveries = [
        landed(file_id, rng.choice(file_names), text)
        for file_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, landed_files=deliveries)
    assert_same_rows(
        files.validate_landed_files(spark, data_dir), expected_statuses(data_dir)
    )
    assert_same_rows(
        files.scan_csv_feed(spark, data_dir), expected_cells(data_dir, "csv")
    )
    assert_same_rows(
        files.scan_tsv_feed(spark, data_dir), expected_cells(data_dir, "xls")
    )


def test_large_field_and_long_file_are_not_truncated(spark, tmp_path):
    heading = 'a"b,\n' * 400_000
    escaped_heading = heading.replace('"', '""')
    text = f'{ALBION_HEADER}1,"{escaped_heading}"\n' + "2,Flat\n" * 50_000
    data_dir = write_tables(
        tmp_path, landed_files=[landed(1, "albion_auctions_20250620.csv", text)]
    )
    cells_df = files.scan_csv_feed(spark, data_dir)
    assert cells_df.count() == 6 * 50_001
    assert cells_df.filter("row_no = 1 AND column_no = 1").first().value == heading


def test_catalog(spark, data_dir):
    expected = [
        {
            **select_fields(file, "file_id", *SNAPSHOT_KEY, "arrived_at"),
            "length_bytes": len(file["file_text"].encode()),
            "days_late": (file["arrived_at"].date() - file["snapshot_date"]).days,
            "replaced": file is not deliveries[-1],
        }
        for deliveries in grouped(
            brute_force.parse_feed_files(data_dir), "zone_id", "file_name"
        )
        for file in deliveries
    ]
    assert_same_rows(files.snapshot_catalog(spark, data_dir), expected)


def test_latest_file_choice(spark, data_dir):
    expected = []
    for deliveries in grouped(
        brute_force.parse_feed_files(data_dir), "zone_id", "feed"
    ):
        eligible_files = [
            file for file in reversed(deliveries) if file["snapshot_date"] <= june(22)
        ]
        by_date = max(
            eligible_files, key=lambda file: file["snapshot_date"], default={}
        )
        by_arrival = deliveries[-1]
        expected.append(
            {
                **select_fields(by_arrival, "zone_id", "feed"),
                "by_date_file_id": by_date.get("file_id"),
                "by_date_snapshot": by_date.get("snapshot_date"),
                "by_arrival_file_id": by_arrival["file_id"],
                "by_arrival_snapshot": by_arrival["snapshot_date"],
                "choices_differ": by_date is not by_arrival,
            }
        )
    assert_same_rows(files.latest_file_choice(spark, data_dir), expected)


def test_feed_status(spark, data_dir):
    latest_files = {
        (file["zone_id"], file["feed"]): file
        for file in brute_force.parse_feed_files(data_dir)
    }
    expected = []
    for zone_id in {file["zone_id"] for file in read_rows(data_dir, "landed_files")}:
        latest_by_feed = {
            feed.name: latest_files.get((zone_id, feed.name), {}) for feed in FEEDS
        }
        expected += [
            {
                "zone_id": zone_id,
                "feed": feed_name,
                "status": {None: "missing", "ok": "ok"}.get(
                    file.get("status"), "failed"
                ),
                **{
                    column: file.get(column)
                    for column in ("file_id", "snapshot_date", "record_count")
                },
                "zone_usable": any(
                    zone_file.get("status") == "ok"
                    for zone_file in latest_by_feed.values()
                ),
            }
            for feed_name, file in latest_by_feed.items()
        ]
    assert_same_rows(files.feed_status(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    files_with_header = [
        file for file in brute_force.parse_feed_files(data_dir) if file["names"]
    ]
    expected = [
        {
            **select_fields(file, "file_id", "zone_id", "feed"),
            "previous_file_id": previous["file_id"],
            "added": sorted(set(file["names"]) - set(previous["names"])),
            "removed": sorted(set(previous["names"]) - set(file["names"])),
        }
        for deliveries in grouped(files_with_header, "zone_id", "feed")
        for previous, file in zip(deliveries, deliveries[1:])
        if previous["names"] != file["names"]
    ]
    assert_same_rows(files.header_drift(spark, data_dir), expected)


def test_ibbi_exports_are_loaded_and_stored(spark, data_dir, out_dir):
    expected = [
        {
            **select_fields(record, *RECORD_KEY, "file_id"),
            **{column: null_if_missing(record[column]) for column in IBBI.columns},
        }
        for deliveries in grouped(brute_force.parse_feed_files(data_dir), *SNAPSHOT_KEY)
        for record in deliveries[-1]["records"]
        if record["feed"] == "ibbi"
    ]
    assert_same_rows(
        files.load_ibbi_exports(spark, data_dir, out_dir=out_dir), expected
    )
    assert_same_rows(
        ParquetSnapshotStore(spark, f"{out_dir}/ibbi_snapshots", [IBBI])
        .records()
        .drop("feed"),
        expected,
    )


def test_invalid_redelivery_clears_only_its_own_zone_and_date(spark, tmp_path, out_dir):
    file_name = "ibbi_auctions_20250620.xls"
    initial_deliveries = [
        landed(1, file_name, f"{IBBI_HEADER}U1"),
        landed(2, file_name, f"{IBBI_HEADER}U2", zone_id=2),
    ]
    for run_no, deliveries in enumerate(
        [initial_deliveries, [landed(3, file_name, "")]]
    ):
        files.load_ibbi_exports(
            spark,
            write_tables(tmp_path / str(run_no), landed_files=deliveries),
            out_dir=out_dir,
        )
    stored_df = ParquetSnapshotStore(
        spark, f"{out_dir}/ibbi_snapshots", [IBBI]
    ).records()
    assert [(row["zone_id"], row["cin_no"]) for row in collect_rows(stored_df)] == [
        (2, "U2")
    ]


def test_upsert_is_idempotent(spark, data_dir, out_dir):
    stored_rows = [
        {**row, "feed": feed.name}
        for feed in FEEDS
        for row in read_rows(data_dir, f"{feed.name}_records")
    ]
    records_by_snapshot = {
        tuple(select_fields(rows[0], *SNAPSHOT_KEY).values()): rows
        for rows in grouped(stored_rows, *SNAPSHOT_KEY)
    }
    for file in brute_force.parse_feed_files(data_dir):
        if file["status"] == "ok":
            records_by_snapshot[tuple(select_fields(file, *SNAPSHOT_KEY).values())] = (
                file["records"]
            )
    expected = brute_force.unify_records(
        [record for records in records_by_snapshot.values() for record in records]
    )
    for _ in range(2):
        assert_same_rows(
            files.upsert_feed_snapshots(spark, data_dir, out_dir=out_dir), expected
        )


def test_header_only_file_clears_snapshot_across_runs(spark, tmp_path, out_dir):
    stored_rows = make_snapshot_rows(20, {"auction_id": "old"})
    dir_with_file = write_tables(
        tmp_path / "with",
        albion_records=stored_rows,
        landed_files=[make_albion_file(1, 20)],
    )
    dir_without_file = write_tables(tmp_path / "without", albion_records=stored_rows)
    for data_dir in (dir_with_file, dir_without_file):
        assert files.upsert_feed_snapshots(spark, data_dir, out_dir=out_dir).isEmpty()
    assert collect_rows(
        ParquetSnapshotStore(spark, f"{out_dir}/snapshot_store").snapshots()
    ) == [
        {"zone_id": 1, "feed": "albion", "snapshot_date": june(20), "record_count": 0}
    ]


def test_incremental_upsert_matches_full_load(spark, messy_dir, tmp_path, out_dir):
    deliveries = read_rows(messy_dir, "landed_files")
    last_day = max(file["arrived_at"] for file in deliveries).date()
    old_files = [file for file in deliveries if file["arrived_at"].date() < last_day]
    new_files = [file for file in deliveries if file not in old_files]
    assert old_files and new_files
    data_dir = write_tables(tmp_path / "in", landed_files=old_files)
    files.upsert_feed_snapshots(spark, data_dir, out_dir=out_dir)
    write_tables(data_dir, landed_files=new_files)
    store_df = files.upsert_feed_snapshots(
        spark, data_dir, since=last_day, out_dir=out_dir
    )
    assert_same_rows(
        store_df, collect_rows(files.upsert_feed_snapshots(spark, data_dir))
    )

    validated_files = collect_rows(
        files.validate_landed_files(spark, data_dir, since=last_day)
    )
    assert validated_files and {file["file_id"] for file in validated_files} <= {
        file["file_id"] for file in new_files
    }


def test_upsert_adds_new_snapshots_and_preserves_other_zones(spark, tmp_path, out_dir):
    for zone_id in (1, 2):
        data_dir = write_tables(
            tmp_path / "in",
            albion_records=make_snapshot_rows(20, {"auction_id": "a"}, zone_id=zone_id),
        )
        store_df = files.upsert_feed_snapshots(spark, data_dir, out_dir=out_dir)
    assert sorted(row["zone_id"] for row in collect_rows(store_df)) == [1, 2]


def test_crash_during_partition_overwrite_loses_no_zones(
    spark, tmp_path, out_dir, monkeypatch
):
    def load_zone(zone_id):
        delivery = landed(
            zone_id, "ibbi_auctions_20250620.xls", f"{IBBI_HEADER}U{zone_id}", zone_id
        )
        files.load_ibbi_exports(
            spark,
            write_tables(tmp_path / str(zone_id), landed_files=[delivery]),
            out_dir=out_dir,
        )

    def crash_during_overwrite(store, df):
        shutil.rmtree(f"{store.path}/feed=ibbi/snapshot_date=2025-06-20")
        raise InterruptedError

    load_zone(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetSnapshotStore, "_write", crash_during_overwrite)
        load_zone(2)
    for zone_id in (3, 4):
        load_zone(zone_id)
    stored_df = ParquetSnapshotStore(
        spark, f"{out_dir}/ibbi_snapshots", [IBBI]
    ).records()
    assert sorted(row["cin_no"] for row in collect_rows(stored_df)) == [
        "U1",
        "U2",
        "U3",
        "U4",
    ]


def test_partition_overwrite_does_not_read_other_dates(spark, tmp_path, out_dir):
    def load_day(day):
        delivery = landed(day, f"ibbi_auctions_202506{day}.xls", f"{IBBI_HEADER}U{day}")
        files.load_ibbi_exports(
            spark,
            write_tables(tmp_path / str(day), landed_files=[delivery]),
            out_dir=out_dir,
        )

    load_day(19)
    # Corrupt the previous day's file so that any attempt to read it fails.
    (previous_day_file,) = Path(out_dir).glob("ibbi_snapshots/*/*/*.parquet")
    previous_day_file.write_text("not Parquet")
    load_day(20)
    assert (
        spark.read.parquet(
            f"{out_dir}/ibbi_snapshots/feed=ibbi/snapshot_date=2025-06-20"
        )
        .first()
        .cin_no
        == "U20"
    )


def test_combine_landed_files(spark, data_dir, out_dir):
    latest_files = [
        deliveries[-1]
        for deliveries in grouped(
            brute_force.parse_feed_files(data_dir), "zone_id", "feed"
        )
    ]
    rows = brute_force.unify_records(
        [record for file in latest_files for record in file["records"]]
    )
    assert_same_rows(
        combine_landed_files(spark, data_dir, out_dir=out_dir),
        brute_force.with_days_left(rows, june(22)),
    )
    export_path = Path(out_dir) / "combined_auctions_20250622"
    assert (
        read_export(spark, str(export_path)).count() == len(rows)
        if rows
        else not export_path.exists()
    )


def test_combine_reports_invalid_input_and_preserves_earlier_exports(
    spark, tmp_path, out_dir, caplog
):
    deliveries = [
        make_albion_file(1, 20, "24/06/2025", "soon"),
        landed(2, "web3_auctions_20250620.csv", "", zone_id=2),
    ]
    data_dir = write_tables(tmp_path, landed_files=deliveries)
    for as_of in (june(21), june(22), june(22)):
        combine_landed_files(spark, data_dir, as_of=as_of, out_dir=out_dir)

    for date_suffix, days_left in (("20250621", "3"), ("20250622", "2")):
        export_rows = collect_rows(
            read_export(spark, f"{out_dir}/combined_auctions_{date_suffix}")
        )
        assert sorted(row["days_until_submission"] for row in export_rows) == [
            "-",
            days_left,
        ]
    failed_feed = (
        spark.read.parquet(f"{out_dir}/feed_status/as_of=2025-06-22")
        .filter("status = 'failed'")
        .first()
    )
    assert (
        failed_feed.zone_id,
        failed_feed.feed,
        failed_feed.reason,
        failed_feed.zone_usable,
    ) == (2, "web3", "no_header", False)
    assert "Albion: 1 records have no readable deadline" in caplog.text
    assert "1 zones have no usable feed" in caplog.text


def test_landing_dir_is_read_instead_of_landed_files_table(spark, tmp_path):
    for zone_id, day, auction_id, mtime in [
        (1, 21, "early", 1000),
        (1, 20, "late", 2000),
        (2, 20, "other", 1000),
    ]:
        path = (
            tmp_path
            / "landing"
            / f"zone_id={zone_id}"
            / f"albion_auctions_202506{day}.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            f"{ALBION_HEADER}{auction_id},Flat,Tor,Orvel,₹5,24/06/2025\n",
            encoding="utf-8-sig",
        )
        os.utime(path, (mtime, mtime))
    combined_rows = collect_rows(combine_landed_files(spark, str(tmp_path)))
    assert {
        (row["zone_id"], row["auction_id"], row["reserve_price"])
        for row in combined_rows
    } == {
        (1, "late", "₹5"),
        (2, "other", "₹5"),
    }
    streamed_rows = collect_rows(stream_ingest_snapshots(spark, str(tmp_path)))
    assert sorted((row["zone_id"], row["auction_id"]) for row in streamed_rows) == [
        (1, "early"),
        (1, "late"),
        (2, "other"),
    ]


def test_unpartitioned_landing_dir_defaults_to_single_zone(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "albion_auctions_20250620.csv").write_text(
        f"{ALBION_HEADER}007,Flat,Tor,Orvel,5,1/7/2025"
    )
    (tmp_path / "landing" / "ibbi_auctions_20250621.xls").write_text(f"{IBBI_HEADER}U1")
    combined_rows = collect_rows(combine_landed_files(spark, str(tmp_path)))
    assert sorted((row["zone_id"], row["auction_id"]) for row in combined_rows) == [
        (1, "007"),
        (1, "U1"),
    ]
