"""Publishing crawls and files as the tables that later jobs read, and importing the archive of exports."""

import re
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from auctionlake import statements
from auctionlake.feeds import BANK_E, FEEDS, SNAPSHOT_KEY, UNIFIED_COLUMNS, WEB3
from auctionlake.plans.alerts import upcoming_auctions
from auctionlake.plans.archive import import_stored_exports
from auctionlake.plans.combine import combine_latest
from auctionlake.plans.history import snapshot_diff
from auctionlake.plans.publish import audit_snapshot_store, publish_snapshot_store
from auctionlake.sources import rewrites
from auctionlake.sources.append_log import AppendLog
from auctionlake.sources.csv_export import EXPORT_HEADERS
from auctionlake.sources.tables import SCHEMAS, Tables
from auctionlake.streaming import records as streams
from tests import brute_force
from tests.brute_force import grouped, select_fields, null_if_missing
from tests.support import (
    assert_same_rows,
    at,
    make_list_pages,
    make_albion_file,
    make_feed_snapshots,
    get_part_file_mtimes,
    make_feed_file,
    june,
    landed,
    read_rows,
    collect_rows,
    run_sql,
    make_snapshot_rows,
    stop,
    write_tables,
)

LOT_PAGE = (
    "<table><tr><th>Auction ID</th><th>Sealed Bid Submission last date</th></tr>"
    "<tr><td>{}</td><td>26 Jun 2025</td></table>"
)


def key(row):
    return tuple(select_fields(row, *SNAPSHOT_KEY).values())


def stop_at_change_logs(log, rows, append=AppendLog.append):
    (stop if log.path.endswith("_changes.parquet") else append)(log, rows)


def expected_store(data_dir):
    stored = [
        {**row, "feed": feed.name}
        for feed in FEEDS
        for row in read_rows(data_dir, f"{feed.name}_records")
    ]
    records = {key(rows[0]): rows for rows in grouped(stored, *SNAPSHOT_KEY)}
    crawls = grouped(read_rows(data_dir, "list_pages"), *SNAPSHOT_KEY)
    fetched = {
        key(pages[0]): max(page["fetched_at"] for page in pages) for pages in crawls
    }
    takes = [
        *(
            {**row, "status": "ok", "records": records.get(key(row), [])}
            for row in read_rows(data_dir, "feed_snapshots")
        ),
        *brute_force.parse_feed_files(data_dir),
        *(
            {**crawl, "arrived_at": fetched[key(crawl)]}
            for crawl in brute_force.crawls(data_dir)
        ),
    ]
    standing = {key(take): take for take in takes if take["status"] == "ok"}.values()
    unified = iter(
        brute_force.unify_records(
            [record for take in standing for record in take["records"]]
        )
    )
    return [
        {
            **select_fields(take, *SNAPSHOT_KEY, "arrived_at"),
            **{name: row.get(name) for name in ("row_no", *UNIFIED_COLUMNS[:-1])},
        }
        for take in standing
        for row in [next(unified) for _ in take["records"]] or [{}]
    ]


def read_snapshot_catalog(spark, out_dir):
    reader = spark.read.schema(f"{SCHEMAS['feed_snapshots']}, origin string")
    rows = collect_rows(reader.parquet(f"{out_dir}/feed_snapshots.parquet"))
    assert (
        len({row["snapshot_id"] for row in rows})
        == len({key(row) for row in rows})
        == len(rows)
    )
    return {key(row): (row["snapshot_id"], row["origin"]) for row in rows}


def test_the_published_store(spark, data_dir, out_dir):
    assert_same_rows(
        publish_snapshot_store(spark, data_dir, out_dir=out_dir),
        expected_store(data_dir),
    )
    ids = read_snapshot_catalog(spark, out_dir)
    for rows in grouped(read_rows(data_dir, "feed_snapshots"), *SNAPSHOT_KEY):
        assert ids[key(rows[0])][0] == min(row["snapshot_id"] for row in rows)
    assert audit_snapshot_store(spark, out_dir).filter("status != 'intact'").isEmpty()


def test_a_new_store_is_written_with_one_join_per_origin_and_read_back_once(
    spark, tmp_path, monkeypatch, capsys
):
    written = {}

    def watched(table, keys, rows, replace=rewrites.LoggedTable.replace):
        written[Path(table.path).stem] = rows
        replace(table, keys, rows)

    monkeypatch.setattr(rewrites.LoggedTable, "replace", watched)
    data_dir = write_tables(
        tmp_path,
        feed_snapshots=make_feed_snapshots((1, "bank_e", 18), (1, "bank_e", 19)),
        bank_e_records=make_snapshot_rows(19, {"auction_id": "stored"}),
        landed_files=[make_feed_file(1, BANK_E, 20, {"auction_id": "landed"})],
        list_pages=make_list_pages("bank_e", LOT_PAGE.format("crawled")),
    )
    store = publish_snapshot_store(spark, data_dir)
    store.explain("formatted")
    assert capsys.readouterr().out.count("bank_e_records.parquet") == 1
    written["bank_e_records"].explain()
    assert capsys.readouterr().out.count("Join") == 3
    ids = store.orderBy("snapshot_date").select("auction_id").collect()
    assert ids == [(None,), ("stored",), ("landed",), ("crawled",)]


def test_a_snapshot_is_one_empty_row_whenever_the_store_has_no_record_of_it(
    spark, tmp_path, out_dir
):
    def published(data_dir):
        store = publish_snapshot_store(spark, data_dir, out_dir=out_dir).orderBy(
            "snapshot_date", "zone_id", "row_no"
        )
        return store.selectExpr(
            "day(snapshot_date)", "zone_id", "row_no", "auction_id"
        ).collect()

    # Day 18 is listed twice and once without a zone, day 19 has an unknown feed, and day 17 is not listed.
    first = write_tables(
        tmp_path / "first",
        feed_snapshots=make_feed_snapshots(
            (1, "albion", 18), (1, "albion", 18), (None, "albion", 18), (1, "other", 19)
        ),
        albion_records=[
            *make_snapshot_rows(17, {"auction_id": "unlisted"}),
            *make_snapshot_rows(18, {"auction_id": "a"}, {"auction_id": "a"}, {}),
            *make_snapshot_rows(18, {"auction_id": "nowhere"}, zone_id=None),
        ],
    )
    held = [(18, 1, 1, "a"), (18, 1, 2, "a"), (18, 1, 3, None)]
    assert published(first) == [(18, None, None, None), *held, (19, 1, None, None)]

    shutil.rmtree(f"{out_dir}/albion_records.parquet/snapshot_date=2025-06-18")
    later = write_tables(
        tmp_path / "later",
        landed_files=[make_albion_file(1, 20), make_albion_file(2, 21, "1/7/2025")],
    )
    empty = [(day, 1, None, None) for day in (18, 19, 20)]
    assert published(later) == [(18, None, None, None), *empty, (21, 1, 1, "1")]


def test_a_store_without_date_folders_is_refused_before_any_write(spark, tmp_path):
    stored = {
        "feed_snapshots": make_feed_snapshots((1, "albion", 19)),
        "albion_records": make_snapshot_rows(19, {"auction_id": "a"}),
    }
    data_dir = write_tables(
        tmp_path, **stored, landed_files=[make_albion_file(1, 20, "1/7/2025")]
    )
    before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="not stored in folders by snapshot_date"):
        publish_snapshot_store(spark, data_dir, out_dir=f"file:{data_dir}/")
    assert set(tmp_path.rglob("*")) == before


def test_streams_see_a_correction_once_and_a_rerun_never(
    spark, tmp_path, out_dir, monkeypatch
):
    def lot(auction_id, bank="Orvel"):
        return {
            "auction_id": auction_id,
            "organisation": bank,
            "last_date": "26 Jun 2025",
        }

    def notice(auction_id, due):
        return {
            "auction_id": auction_id,
            "submission_end_date": f"{due}-Jun-2025 09:30 AM",
        }

    def assert_streams_equal_the_tables():
        held = {
            name: collect_rows(Tables(spark, store).read(name))
            for name in ("bank_e_records", "web3_records")
        }
        copy = write_tables(
            tmp_path / f"copy of {len(get_part_file_mtimes(store))}", **held
        )
        for job in (
            streams.stream_arrival_counts,
            streams.stream_new_listings,
            streams.stream_deadline_tracker,
        ):
            assert_same_rows(
                job(spark, store, out_dir=out_dir),
                run_sql(copy, statements.load_statement(job.__name__)),
            )

    store = str(tmp_path / "store")
    data_dir = write_tables(
        tmp_path / "in",
        feed_snapshots=make_feed_snapshots(
            *((1, feed, day) for feed in ("bank_e", "web3") for day in (18, 19))
        ),
        bank_e_records=make_snapshot_rows(18, lot("moves"), lot("goes", "Gone Bank"))
        + make_snapshot_rows(19, lot("moves"), lot("stays")),
        web3_records=make_snapshot_rows(18, notice("a", 25))
        + make_snapshot_rows(19, notice("a", 27), notice("goes", 25), notice("a", 25)),
        list_pages=make_list_pages("bank_e", LOT_PAGE.format("crawled")),
        landed_files=[make_feed_file(1, BANK_E, 20, lot("stays"))],
    )
    publish_snapshot_store(spark, data_dir, out_dir=store)
    assert_streams_equal_the_tables()
    written = get_part_file_mtimes(store, "*.parquet")
    publish_snapshot_store(spark, data_dir, out_dir=store)
    assert get_part_file_mtimes(store, "*.parquet") == written

    # Two stored snapshots are replaced, and a late zone joins a stored date. The store is updated in place.
    corrections = [
        make_feed_file(2, BANK_E, 18, lot("new")),
        make_feed_file(3, WEB3, 19, notice("a", 28)),
        make_feed_file(4, BANK_E, 19, lot("late"), zone_id=2),
    ]
    for name in ("landed_files", "list_pages", "detail_pages"):
        later = write_tables(tmp_path / name, landed_files=corrections)
        shutil.copytree(f"{later}/{name}.parquet", f"{store}/{name}.parquet")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendLog, "append", stop_at_change_logs)
        publish_snapshot_store(spark, store, out_dir=store)
    unsound = (
        audit_snapshot_store(spark, store)
        .filter("status != 'intact'")
        .select("zone_id", "feed", "status")
    )
    assert sorted(unsound.collect()) == [
        (1, "bank_e", "altered"),
        (1, "web3", "altered"),
        (2, "bank_e", "unlisted"),
    ]

    publish_snapshot_store(spark, store, chunk_lines=1, out_dir=store)
    assert_streams_equal_the_tables()
    logged = (
        spark.read.parquet(f"{store}/bank_e_changes.parquet")
        .filter("batch > 1")
        .select("sign", "auction_id")
    )
    assert sorted(logged.collect()) == [
        (-1, "goes"),
        (-1, "moves"),
        (1, "late"),
        (1, "new"),
    ]


def test_pages_and_files_alone_lead_to_alerts_and_history(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        list_pages=make_list_pages("bank_e", LOT_PAGE.format("a"), day=23)
        + make_list_pages("bank_e", LOT_PAGE.format("b")),
        landed_files=[
            make_albion_file(1, 21, "25/06/2025"),
            make_albion_file(2, 22),
            landed(3, "web3_auctions_20250622.csv", ""),
        ],
    )
    for table in (
        *Path(data_dir).glob("*_records.parquet"),
        Path(data_dir, "feed_snapshots.parquet"),
    ):
        shutil.rmtree(table)
    publish_snapshot_store(spark, data_dir, out_dir=out_dir)

    for job in (combine_latest, upcoming_auctions):
        assert job(spark, out_dir, as_of=june(24)).select(
            "auction_id", "days_until_submission"
        ).collect() == [("b", 2)]
    changes = (
        snapshot_diff(spark, out_dir)
        .select("auction_id", "snapshot_date", "change")
        .collect()
    )
    assert sorted(changes) == [
        ("1", june(22), "vanished"),
        ("a", june(24), "vanished"),
        ("b", june(24), "appeared"),
    ]
    assert spark.read.parquet(f"{out_dir}/quarantine").select(
        "file_id", "status"
    ).collect() == [(3, "no_header")]


def test_later_runs_add_what_is_new_even_after_a_stop_in_mid_swap(
    spark, tmp_path, out_dir, monkeypatch
):
    first = write_tables(
        tmp_path / "first",
        feed_snapshots=make_feed_snapshots((2, "albion", 24), (3, "albion", 24)),
        albion_records=[
            *make_snapshot_rows(24, {"auction_id": "old"}, zone_id=2),
            *make_snapshot_rows(24, {"auction_id": "kept"}, zone_id=3),
        ],
        list_pages=make_list_pages("albion", None),
    )
    later = write_tables(
        tmp_path / "later",
        landed_files=[
            make_albion_file(zone, 24, "1/7/2025", zone_id=zone) for zone in (1, 2, 4)
        ],
    )
    publish_snapshot_store(spark, first, out_dir=out_dir)
    before = read_snapshot_catalog(spark, out_dir)

    def stop_in_mid_swap(rows, table, *_):
        shutil.rmtree(f"{table}/snapshot_date=2025-06-24")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewrites, "replace_partitions", stop_in_mid_swap)
        publish_snapshot_store(spark, later, out_dir=out_dir)
    for data_dir in (later, first):
        store = publish_snapshot_store(spark, data_dir, out_dir=out_dir).select(
            "zone_id", "auction_id"
        )
        assert sorted(store.collect()) == [(1, None), (2, "1"), (3, "kept"), (4, "1")]
    after = read_snapshot_catalog(spark, out_dir)
    assert [origin for _, (_, origin) in sorted(after.items())] == [
        "crawl",
        "file",
        "stored",
        "file",
    ]
    assert all(
        after[known][0] == snapshot_id for known, (snapshot_id, _) in before.items()
    )


def expected_archive(data_dir):
    def date_in(pattern, text, order):
        found = re.fullmatch(pattern, text or "")
        try:
            return found and datetime(*map(int, found.groups()[::order]))
        except ValueError:
            return None

    files = sorted(
        read_rows(data_dir, "stored_exports"),
        key=lambda file: (file["arrived_at"], file["export_id"]),
    )
    for *_, file in grouped(files, "zone_id", "file_name"):
        as_of = date_in(
            r"combined_auctions_([0-9]{4})([0-9]{2})([0-9]{2})\.csv",
            file["file_name"],
            1,
        )
        lines, unclosed = brute_force.parse_delimited_text(file["file_text"], ",")
        if (
            not as_of
            or not lines
            or unclosed
            or "Source" not in lines[0]
            or max(map(len, lines)) > len(lines[0])
        ):
            continue
        for row_no, cells in enumerate(lines[1:], 1):
            by_header = dict(reversed(list(zip(lines[0], cells))))
            texts = {
                name: null_if_missing(by_header.get(header))
                for name, header in EXPORT_HEADERS.items()
            }
            deadline = date_in(
                "([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})",
                texts.pop("last_date_of_submission"),
                -1,
            )
            stored = re.fullmatch(
                r"(-?[0-9]{1,9})(\.0)?", texts["days_until_submission"] or ""
            )
            days = {
                "days_until_submission": deadline and (deadline - as_of).days,
                "stored_days": stored and int(stored[1]),
            }
            yield {
                **select_fields(file, "zone_id", "export_id"),
                "as_of": as_of.date(),
                "row_no": row_no,
                **texts,
                "deadline": deadline,
                **days,
            }


def test_the_imported_archive(spark, sample_dir, empty_dir):
    assert_same_rows(
        import_stored_exports(spark, sample_dir), list(expected_archive(sample_dir))
    )
    assert import_stored_exports(spark, empty_dir).isEmpty()


def test_a_later_import_replaces_its_own_zones_and_days(spark, tmp_path, out_dir):
    def export(export_id, zone_id, day, text):
        name = f"combined_auctions_202505{day}.csv"
        return dict(
            export_id=export_id,
            zone_id=zone_id,
            file_name=name,
            arrived_at=at(1),
            file_text=text,
        )

    def imported(name, *exports):
        rows = import_stored_exports(
            spark,
            write_tables(tmp_path / name, stored_exports=list(exports)),
            out_dir=out_dir,
        )
        return (
            rows.orderBy("export_id", "row_no")
            .select("export_id", "days_until_submission", "stored_days")
            .collect()
        )

    counted = "days_until_submission,Source,last_date_of_submission\n3.0,IBBI,9-5-2025\n7,IBBI,09-05-2025\n 3,x,-"
    first = [
        export(1, 1, "06", counted),
        export(2, 2, "06", "Source\nAlbion"),
        export(3, 1, "07", "Source\nIBBI"),
        export(4, 1, "32", counted),
    ]
    assert imported("first", *first) == [
        (1, 3, 3),
        (1, 3, 7),
        (1, None, None),
        (2, None, None),
        (3, None, None),
    ]
    report = spark.read.parquet(f"{out_dir}/export_archive/day_count_report")
    assert report.collect() == [(1, date(2025, 5, 6), 1, 1, 0)]

    assert imported(
        "later", export(5, 1, "06", "Source\nIBBI"), export(6, 1, "07", "EMD\n5")
    ) == [(2, None, None), (5, None, None)]
    assert spark.read.parquet(f"{out_dir}/export_archive/quarantine").select(
        "file_id", "status"
    ).collect() == [(6, "missing_header")]
