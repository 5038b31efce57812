"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from auctionlake import statements
from auctionlake.feeds import DAYS_LEFT_COLUMN, Feed
from auctionlake.sources.tables import SCHEMAS

ALBION_HEADER = "Auction ID,Heading,Location,Bank Name,Reserve Price,Auction Date\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def june(day: int) -> date:
    return date(2025, 6, day)


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 6, day, hour, minute)


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Append one Parquet part file to each given table, and create any other missing table as empty."""
    for name, ddl in SCHEMAS.items():
        table_path = Path(data_dir) / f"{name}.parquet"
        if name in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                [
                    (column, _ARROW_TYPES[dtype])
                    for column, dtype in map(str.split, ddl.split(","))
                ]
            )
            # Write to a hidden file and rename it, so a running stream never reads a partial file.
            part_path = (
                table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
            )
            temp_path = table_path / ".unfinished"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema), temp_path
            )
            temp_path.rename(part_path)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_snapshot_rows(day: int, *records: dict, zone_id: int = 1) -> list[dict]:
    """Build snapshot rows from the records for the given day in June."""
    metadata = {
        "zone_id": zone_id,
        "snapshot_date": june(day),
        "arrived_at": at(day, 6),
    }
    return [
        {**metadata, "row_no": row_no, **record}
        for row_no, record in enumerate(records, 1)
    ]


def make_feed_snapshots(*snapshots: tuple[int, str, int]) -> list[dict]:
    """Build `feed_snapshots` rows from (zone_id, feed, day in June) tuples."""
    return [
        {
            "snapshot_id": snapshot_id,
            "zone_id": zone_id,
            "feed": feed,
            "snapshot_date": june(day),
            "arrived_at": at(day, 6),
        }
        for snapshot_id, (zone_id, feed, day) in enumerate(snapshots)
    ]


def landed(file_id: int, file_name: str, text: str, zone_id: int = 1) -> dict:
    """Build a `landed_files` row. All rows share one arrival time, so `file_id` determines their order."""
    return {
        "file_id": file_id,
        "zone_id": zone_id,
        "file_name": file_name,
        "arrived_at": at(22),
        "file_text": text,
    }


def make_albion_file(file_id: int, day: int, *deadlines: str, zone_id: int = 1) -> dict:
    """Build a valid `albion` file for the given day in June, with one record per deadline."""
    body = "".join(
        f"{auction_id},Flat,Tor,Orvel,5,{deadline}\n"
        for auction_id, deadline in enumerate(deadlines, 1)
    )
    return landed(
        file_id, f"albion_auctions_202506{day}.csv", ALBION_HEADER + body, zone_id
    )


def make_feed_file(
    file_id: int, feed: Feed, day: int, *records: dict, zone_id: int = 1
) -> dict:
    """Build a valid feed file for the given day in June. Field values must not need quoting."""
    rows = ([record.get(column, "") for column in feed.columns] for record in records)
    text = "\n".join(
        map(feed.separator.join, [[field.header for field in feed.fields], *rows])
    )
    return landed(
        file_id, f"{feed.name}_auctions_202506{day}.{feed.extension}", text, zone_id
    )


def make_list_pages(
    feed: str, *pages: str | None, zone_id: int = 1, day: int = 24
) -> list[dict]:
    """Build the `list_pages` rows for one crawl."""
    crawl = {
        "zone_id": zone_id,
        "feed": feed,
        "snapshot_date": june(day),
        "fetched_at": at(day, 6),
    }
    return [
        {**crawl, "page_no": page_no, "url": "https://site.test/app/list", "html": html}
        for page_no, html in enumerate(pages, 1)
    ]


def make_subscription(subscription_id: int, zone_id: int = 1, **values) -> dict:
    """Build a valid subscription with dummy email addresses."""
    return {
        "subscription_id": subscription_id,
        "zone_id": zone_id,
        "sender": "a@x.test",
        "recipients": "b@x.test",
        **values,
    }


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> list[dict]:
    with duckdb.connect() as connection:
        for name in tables:
            table_path = Path(data_dir) / f"{name}.parquet"
            path_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_with_shared_sql(data_dir: str, query: str) -> list[dict]:
    """Run a query that references the shared CTEs."""
    return run_sql(data_dir, statements.with_shared_ctes(query))


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_parts(directory) -> list[list[list[str]]]:
    """Return the rows of each CSV part file under a directory, in path order, as parsed by `csv.reader`."""
    parts = []
    for part_path in sorted(Path(directory).rglob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return parts


def get_part_file_mtimes(directory, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each part file under the subdirectories that match `pattern`."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).glob(f"{pattern}/**/part-*")
    }


def stop(*_):
    """Simulate an application crash at the step this function is patched over."""
    raise InterruptedError("stopped by the test")


def check_and_sort_by_position(rows):
    """Sort rows by position, asserting that positions are consecutive from 1 and days left are non-decreasing."""
    sorted_rows = sorted(rows, key=lambda row: row["position"])
    assert [row["position"] for row in sorted_rows] == list(range(1, len(rows) + 1))
    assert [row[DAYS_LEFT_COLUMN] for row in sorted_rows] == sorted(
        row[DAYS_LEFT_COLUMN] for row in rows
    )
    return sorted_rows


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert that `df` has the expected rows in any order, counting duplicates and comparing floats with a tolerance."""
    actual = collect_rows(df)
    if expected:
        assert set(df.columns) == set(expected[0])

    def sort_rows(rows):
        value_lists = [[row[column] for column in df.columns] for row in rows]
        return sorted(
            value_lists,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-12) if both_floats else left == right
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{df.columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
