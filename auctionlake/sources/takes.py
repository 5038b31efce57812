"""Atomic replacement of a previous run's outputs, so that they stay readable if a rerun is interrupted.

A rerun first stages all outputs in a new transaction folder under `_takes/`, leaving the existing ones unchanged.
A single commit marker then switches readers to that folder. Only then are the final paths overwritten and the
transaction folder removed. If the run fails in between, readers use the staged outputs until another run
supersedes them. A first run has no outputs to protect, so it writes directly to the final paths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auctionlake.session import side_by_side
from auctionlake.sources import folders
from auctionlake.sources.parquet import write_table

_TRANSACTIONS_DIR = "_takes"
_SUPERSEDED = "_SUPERSEDED"

Writer = Callable[[str], object]


class OutputTransaction:
    """Context manager that commits one run's outputs on success. Output names are paths relative to `out_dir`."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        next_number = (
            max(
                map(_transaction_number, list_pending_transactions(spark, out_dir)),
                default=0,
            )
            + 1
        )
        self._folder = folders.ScratchFolder(
            spark, f"{out_dir}/{_TRANSACTIONS_DIR}", f"{next_number:06d}"
        )
        self._waiting: dict[str, Writer] = {}
        self._schemas: dict[str, StructType] = {}

    def __enter__(self) -> OutputTransaction:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        if self._waiting and not exc_type:
            folders.write_success_marker(self.spark, self._folder.path)
            final_writes = (
                partial(writer, f"{self.out_dir}/{name}")
                for name, writer in self._waiting.items()
            )
            side_by_side(self.spark, *final_writes)
            supersede_staged_outputs(self.spark, self.out_dir, self._waiting)
        if self._waiting:
            self._waiting = {}
            self._folder.remove()

    def write(self, name: str, writer: Writer) -> None:
        """Call `writer` with the output's path. A rerun calls it twice: for the staging path, then the final path."""
        if self._waiting or folders.exists(
            self.spark, resolve_current_path(self.spark, self.out_dir, name)
        ):
            self._waiting[name] = writer
        writer(self._path(name))

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows as Parquet, computing them once, and return the written rows for use within the `with` block."""
        self._schemas[name] = rows.schema
        self.write(name, partial(write_table, rows))
        written_df = self.table(name)
        if name in self._waiting:
            self._waiting[name] = partial(write_table, written_df)
        return written_df

    def table(self, name: str) -> DataFrame:
        """Read a table written by this transaction from its current path, whether staged or final."""
        return self.spark.read.schema(self._schemas[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder.path if name in self._waiting else self.out_dir}/{name}"


def list_pending_transactions(spark: SparkSession, out_dir: str) -> list[str]:
    """Return the folders of transactions that are committed but not yet finalized, newest first."""
    transactions_dir = f"{out_dir}/{_TRANSACTIONS_DIR}"
    return [
        f"{transactions_dir}/{name}"
        for name in reversed(folders.list_completed_folders(spark, transactions_dir))
    ]


def resolve_current_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """Return an output's final path, or its staged path if an overwrite is in progress or was interrupted."""
    for path in (
        f"{transaction_dir}/{name}"
        for transaction_dir in list_pending_transactions(spark, out_dir)
    ):
        if folders.exists(spark, path) and not folders.exists(
            spark, f"{path}/{_SUPERSEDED}"
        ):
            return path
    return f"{out_dir}/{name}"


def supersede_staged_outputs(
    spark: SparkSession, out_dir: str, names: Iterable[str]
) -> None:
    """Mark the staged copies of these outputs as superseded, so that readers use the newly written final paths."""
    oldest_first = list_pending_transactions(spark, out_dir)[::-1]
    for path in (
        f"{transaction_dir}/{name}"
        for name in names
        for transaction_dir in oldest_first
    ):
        if folders.exists(spark, path):
            folders.touch_file(spark, f"{path}/{_SUPERSEDED}")


def _transaction_number(take: str) -> int:
    return int(take.rpartition("/")[2].partition("-")[0])
