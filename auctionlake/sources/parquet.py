"""Parquet writers for result tables. Returned DataFrames read the written files, to avoid recomputation."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from auctionlake.functions.dates import day
from auctionlake.sources import folders


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return the written rows."""
    rows.write.mode("overwrite").parquet(path)
    return _read_back(rows, path)


def run_date_path(table_path: str, as_of: date) -> str:
    return f"{table_path}/as_of={as_of.isoformat()}"


def write_run_date(rows: DataFrame, table_path: str, as_of: date) -> DataFrame:
    """Overwrite one run date's partition, even if `rows` is empty. Other partitions are unchanged."""
    return write_table(rows, run_date_path(table_path, as_of))


def partition_overwrite_writer(
    rows: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `rows` (dynamic partition overwrite).

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    writer = rows.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_partitioned_table(
    rows: DataFrame, path: str, *partition_columns: str
) -> DataFrame:
    """Overwrite a whole table, partitioned by `partition_columns`. Each task should hold only a few partition values."""
    rows.write.partitionBy(*partition_columns).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return _read_back(rows, path)


def replace_partitions(
    rows: DataFrame, table_path: str, column: str, values: Iterable[date | int]
) -> None:
    """Overwrite the partitions listed in `values` with `rows`, truncating those that have no new rows."""
    existing_entries = set(folders.list_entries(rows.sparkSession, table_path))
    existing_values = {
        value for value in values if f"{column}={value}" in existing_entries
    }
    partition_overwrite_writer(rows, column).parquet(table_path)
    if existing_values:
        # Dynamic overwrite skips existing partitions that have no new rows, so truncate them explicitly.
        for value in existing_values - {
            value for (value,) in rows.select(column).distinct().collect()
        }:
            write_table(rows.drop(column).limit(0), f"{table_path}/{column}={value}")


def write_run_dates(
    rows: DataFrame, table_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the `as_of` partitions from `start_date` to `end_date` inclusive in one write. `rows` must have `as_of`."""
    run_dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    replace_partitions(rows, table_path, "as_of", run_dates)
    return _read_back(rows, table_path).filter(
        col("as_of").between(day(start_date), day(end_date))
    )


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
