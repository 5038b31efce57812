"""Test chunked file parsing against a reference parser that reads each whole file character by character."""

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from auctionlake.operators.feed_files import filter_feed_files
from auctionlake.operators.file_chunks import compute_chunk_states, split_into_chunks
from auctionlake.plans import combine, daily, deliveries, files
from auctionlake.sources.landing import read_landing_chunks
from auctionlake.sources.tables import Tables
from auctionlake.streaming import landing
from tests import brute_force
from tests.support import (
    ALBION_HEADER,
    assert_same_rows,
    landed,
    collect_rows,
    settings,
    write_tables,
)
from tests.test_files import expected_cells, expected_statuses

FILE_NAME = "albion_auctions_20250620.csv"


def expected_records(data_dir):
    return brute_force.unify_records(
        [
            record
            for file in brute_force.parse_feed_files(data_dir)
            for record in file["records"]
        ]
    )


def test_scan_large_files_returns_records_of_all_valid_files(spark, data_dir):
    assert_same_rows(
        files.scan_large_files(spark, data_dir, chunk_lines=5),
        expected_records(data_dir),
    )


def test_chunk_sets_preserves_or_toggles_quote_state(spark):
    texts = ["a,b\n", '1,"x\n', "y\n", '"\n', '"\n', 'z",2\n3,4\n', '5"\n', "\n"]
    rows = [(1, "albion", chunk_no, text) for chunk_no, text in enumerate(texts)]
    chunks_df = spark.createDataFrame(
        rows, "file_id bigint, feed string, chunk_no int, chunk string"
    )
    states = compute_chunk_states(chunks_df).orderBy("chunk_no").collect()
    assert [state.starts_quoted for state in states] == [
        False,
        False,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [state.first_line for state in states] == [0, 1, 1, 1, 2, 2, 4, 5]


@pytest.mark.parametrize(
    ("chunk_lines", "scan", "ending"),
    [(1, files.scan_csv_feed, "csv"), (2, files.scan_tsv_feed, "xls")],
)
def test_fuzzed_quotes_and_line_endings_match_reference(
    spark, tmp_path, out_dir, chunk_lines, scan, ending
):
    # Generate synthetic, deliberately malformed input.
    tokens = ['"', '"', '""', ",", "\t", "\n", "\n", "\n", "\r\n", "\r", "a", "\\", "﻿"]
    rng = random.Random(chunk_lines)
    headers = ["", "a,b,c\td\te\n", ALBION_HEADER]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=i % 24))
        for i in range(3000)
    ]
    file_names = [FILE_NAME, "ibbi_auctions_20250620.xls"]
    landed_files = [
        landed(file_id, rng.choice(file_names), text)
        for file_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, landed_files=landed_files)

    statuses = expected_statuses(data_dir)
    assert_same_rows(
        files.validate_landed_files(
            spark, data_dir, chunk_lines=chunk_lines, out_dir=out_dir
        ),
        statuses,
    )
    assert_same_rows(
        scan(spark, data_dir, chunk_lines=chunk_lines), expected_cells(data_dir, ending)
    )
    quarantined = dict(
        spark.read.parquet(f"{out_dir}/quarantine")
        .select("file_id", "file_text")
        .collect()
    )
    assert quarantined == {
        file["file_id"]: texts[file["file_id"]]
        for file in statuses
        if file["status"] != "ok"
    }


def test_large_file_is_read_and_parsed_by_multiple_tasks(spark, tmp_path):
    def make_csv_record(auction_id):
        heading = 'Flat ""A"",\r\n\n' * (3000 if auction_id == 700 else auction_id % 4)
        return f'{auction_id},"{heading}","Tor,\nVale",Orvel,₹5,24/06/2025\r\n'

    text = "﻿" + ALBION_HEADER + "".join(map(make_csv_record, range(4000)))
    table_dir = write_tables(
        tmp_path / "table", landed_files=[landed(1, FILE_NAME, text)]
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / FILE_NAME).write_bytes(text.encode())
    (file_id,) = Tables(spark, str(tmp_path)).landed().select("file_id").first()

    def get_max_partition_chars(chunks_df):
        return max(
            size
            for _, size in chunks_df.groupBy(spark_partition_id())
            .agg(F.sum(length("chunk")))
            .collect()
        )

    assert (
        get_max_partition_chars(
            split_into_chunks(filter_feed_files(Tables(spark, table_dir).landed()))
        )
        < len(text) / 3
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        ranges_df = (
            read_landing_chunks(spark, f"{tmp_path}/landing", 256)
            .select("chunk_no.range_start")
            .distinct()
        )
        assert ranges_df.count() > 8
        records_df = files.scan_large_files(spark, str(tmp_path))
    assert_same_rows(
        records_df, [{**row, "file_id": file_id} for row in expected_records(table_dir)]
    )


def test_chunked_upsert_keeps_latest_valid_file(spark, tmp_path):
    texts = [
        f"{ALBION_HEADER}old",
        f'{ALBION_HEADER}a,"x\ny"\nb',
        f'{ALBION_HEADER}c,"never closed\n',
    ]
    data_dir = write_tables(
        tmp_path,
        landed_files=[
            landed(file_id, FILE_NAME, text) for file_id, text in enumerate(texts)
        ],
    )
    store_df = files.upsert_feed_snapshots(spark, data_dir, chunk_lines=1)
    assert sorted(store_df.select("file_id", "row_no", "auction_id").collect()) == [
        (1, 1, "a"),
        (1, 2, "b"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        files.feed_status,
        files.load_ibbi_exports,
        combine.combine_landed_files,
        deliveries.snapshot_change_log,
        daily.daily_run,
        landing.stream_ingest_snapshots,
        landing.stream_refresh_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_chunked_job_output_matches_unchunked(spark, messy_dir, job):
    unchunked_rows = collect_rows(job(spark, messy_dir))
    assert unchunked_rows
    assert_same_rows(job(spark, messy_dir, chunk_lines=2), unchunked_rows)


def test_chunked_combine_of_landing_dir_uses_latest_file_per_feed(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    texts = {
        "albion_auctions_20250621.csv": "old",
        FILE_NAME: 'a,"x\ny"\nb',
        "web3_auctions_20250620.csv": "broken",
    }
    for mtime, (file_name, text) in enumerate(texts.items()):
        (tmp_path / "landing" / file_name).write_text(ALBION_HEADER + text)
        os.utime(tmp_path / "landing" / file_name, (mtime, mtime))
    combined_df = combine.combine_landed_files(spark, str(tmp_path), chunk_lines=1)
    assert sorted(row.auction_id for row in combined_df.collect()) == ["a", "b"]
