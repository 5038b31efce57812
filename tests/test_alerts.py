from pathlib import Path

import pytest

from auctionlake import statements
from auctionlake.feeds import DAYS_LEFT_COLUMN
from auctionlake.plans import alerts
from auctionlake.plans.browse import browse_newest_export
from auctionlake.sources.attachments import read_attachment
from auctionlake.sources.csv_export import EXPORT_HEADERS
from tests.brute_force import grouped
from tests.support import (
    run_with_shared_sql,
    assert_same_rows,
    read_csv_parts,
    check_and_sort_by_position,
    june,
    collect_rows,
    run_sql,
    settings,
)


def test_upcoming_auctions_are_numbered_and_written_in_order(spark, data_dir, out_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        upcoming_df = alerts.upcoming_auctions(spark, data_dir, out_dir=out_dir)
    assert_same_rows(
        upcoming_df.drop("position"),
        run_sql(data_dir, statements.load_statement("upcoming_rows")),
    )

    sorted_rows = check_and_sort_by_position(collect_rows(upcoming_df))
    written_rows = [
        (line[0], int(line[8]), int(line[9]))
        for _, *lines in read_csv_parts(out_dir)
        for line in lines
    ]
    assert written_rows == [
        (row["auction_id"] or "", row[DAYS_LEFT_COLUMN], row["zone_id"])
        for row in sorted_rows
    ]
    assert Path(out_dir).exists() == bool(sorted_rows)


def test_run_without_matches_removes_previous_export(spark, messy_dir, out_dir):
    for threshold in (7, -1):
        alerts.upcoming_auctions(spark, messy_dir, threshold=threshold, out_dir=out_dir)
    assert [path for path in Path(out_dir).rglob("*") if path.is_file()] == []


def test_attachments(spark, data_dir, out_dir):
    attachments_df = alerts.alert_attachments(spark, data_dir, out_dir=out_dir)
    assert_same_rows(
        attachments_df.drop("position"),
        run_sql(data_dir, statements.load_statement("attachment_rows")),
    )

    sorted_groups = [
        check_and_sort_by_position(rows)
        for rows in grouped(collect_rows(attachments_df), "subscription_id")
    ]
    for rows in sorted(sorted_groups, key=len)[-3:]:
        written_rows = collect_rows(
            read_attachment(spark, out_dir, june(17), rows[0]["subscription_id"])
        )
        assert [list(line) for line in written_rows] == [
            list(EXPORT_HEADERS.values())
        ] * len(rows)
        assert [list(line.values()) for line in written_rows] == [
            [
                None if row[column] in (None, "") else str(row[column])
                for column in EXPORT_HEADERS
            ]
            for row in rows
        ]


def test_outbox_is_idempotent_and_reports_unserved_subscriptions(
    spark, messy_dir, out_dir
):
    for _ in range(2):
        outbox = collect_rows(alerts.alert_outbox(spark, messy_dir, out_dir=out_dir))
    assert spark.read.parquet(f"{out_dir}/outbox").count() == len(outbox)

    unserved_sql = """
        SELECT subscription_id, zone_id, coalesce(reason, 'no_data') AS reason
        FROM checked_subscriptions s WHERE s.reason IS NOT NULL OR zone_id NOT IN (FROM zones)
    """
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/unserved_subscriptions").drop("as_of"),
        run_with_shared_sql(messy_dir, unserved_sql),
    )

    for digest, *_ in grouped(outbox, "match_count")[:5]:
        matches_df = alerts.digest_matches(
            spark, out_dir, june(17), digest["subscription_id"]
        )
        days_left = [row[DAYS_LEFT_COLUMN] for row in collect_rows(matches_df)]
        assert (len(days_left), days_left) == (digest["match_count"], sorted(days_left))


def write_legacy_export(
    export_dir, name, *days_left_values, headers=tuple(EXPORT_HEADERS.values())
):
    lines = [
        ",".join(headers),
        *(
            f"{days_left},NA,-,01-01-2020,,-,-,IBBI,{days_left}"
            for days_left in days_left_values
        ),
    ]
    (export_dir / f"{name}.csv").write_text("\r\n".join(lines))


def test_alerts_use_stored_days_left_from_latest_export(spark, tmp_path):
    write_legacy_export(
        tmp_path, "combined_auctions_20250616", "3", "7.0", "8", "-2.0", "-"
    )
    write_legacy_export(tmp_path, "combined_auctions_20250615", "1")
    write_legacy_export(tmp_path, "combined_auctions_filtered_20250617", "1")
    (tmp_path / "combined_auctions_20250618").mkdir()
    rows = alerts.alerts_from_newest_export(spark, str(tmp_path)).collect()
    assert sorted(
        (
            row.auction_id,
            row.organisation,
            str(row.deadline_date),
            row[DAYS_LEFT_COLUMN],
        )
        for row in rows
    ) == [
        ("3", None, "2020-01-01", 3),
        ("7.0", None, "2020-01-01", 7),
    ]


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({}, ["-", "-2", "3", "8"]),
        ({"day_range": (-2, 3)}, ["-2", "3"]),
        ({"source": "ibbi"}, []),
    ],
    ids=["no filter", "days", "source"],
)
def test_browse_filters_latest_export_and_writes_output_with_same_date(
    spark, tmp_path, options, kept
):
    write_legacy_export(tmp_path, "combined_auctions_20250616", "3", "8", "-2.0", "-")
    write_legacy_export(tmp_path, "combined_auctions_20250615", "1")
    assert browse_newest_export(spark, str(tmp_path), **options).count() == len(kept)
    parts = read_csv_parts(tmp_path / "combined_auctions_filtered_20250616")
    assert sorted(line[8] for _, *lines in parts for line in lines) == kept


def test_browse_filters_only_by_source_when_days_left_column_is_missing(
    spark, tmp_path
):
    lines = [
        "Auction ID,Source,last_date_of_submission",
        "expired,IBBI,01-01-2020",
        "undated,IBBI,-",
        "other,Albion,-",
    ]
    (tmp_path / "combined_auctions_20250616.csv").write_text("\n".join(lines))
    filtered_df = browse_newest_export(
        spark, str(tmp_path), source="IBBI", day_range=(0, 7)
    )
    assert [row.auction_id for row in filtered_df.collect()] == ["expired", "undated"]
    ((header, *written_rows),) = read_csv_parts(
        tmp_path / "combined_auctions_filtered_20250616"
    )
    assert (header, len(written_rows)) == (
        ["Auction ID", "last_date_of_submission", "Source", "zone_id"],
        2,
    )


def test_alerts_raise_on_missing_export_or_missing_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no combined export"):
        alerts.alerts_from_newest_export(spark, str(tmp_path))
    write_legacy_export(
        tmp_path,
        "combined_auctions_20250616",
        headers=list(EXPORT_HEADERS.values())[:-1],
    )
    with pytest.raises(ValueError, match="lacks these columns: days_until_submission"):
        alerts.alerts_from_newest_export(spark, str(tmp_path))
