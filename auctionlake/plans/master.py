"""The listing master table: one current row per listing, maintained by incremental batch upserts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from auctionlake.defaults import MASTER_CUTOFF
from auctionlake.feeds import (
    LISTING_FEEDS,
    LISTING_VALUE_COLUMNS,
    SNAPSHOT_KEY,
    source_label,
)
from auctionlake.functions.dates import day
from auctionlake.operators.listings import (
    LISTING_KEY,
    has_listing_id,
    filter_with_listing_id,
)
from auctionlake.operators.snapshots import join_snapshots
from auctionlake.operators.unify import normalize_records
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.batch_table import BatchTable, KeyedTable
from auctionlake.sources.tables import (
    LISTING_VALUES_SCHEMA,
    RECORD_SCHEMA,
    UNIFIED_SCHEMA,
    Tables,
)

_MASTER_SCHEMA = (
    f"feed string, auction_id string, zone_id bigint, row_no int, {LISTING_VALUES_SCHEMA}, "
    "first_seen date, last_seen date, record_count bigint"
)
# Bitmap of the records a batch covered: one bit per row, in blocks of 64 consecutive row numbers of a snapshot.
_COVERAGE_SCHEMA = (
    "zone_id bigint, feed string, snapshot_date date, block int, bits bigint"
)
_BLOCK = "shiftright(row_no, 6)"
_BIT = "shiftleft(1L, row_no & 63)"


class ListingMaster:
    """The master table stored in a folder. Its contents do not depend on how the records are batched."""

    def __init__(self, spark: SparkSession, folder: str):
        self.listings = KeyedTable(
            spark, f"{folder}/listing_master", _MASTER_SCHEMA, LISTING_KEY
        )
        self.set_aside = BatchTable(
            spark, f"{folder}/records_without_id", f"{RECORD_SCHEMA}, {UNIFIED_SCHEMA}"
        )
        self.coverage = BatchTable(
            spark, f"{folder}/listing_master_input", _COVERAGE_SCHEMA
        )

    def merge_new(self, aligned_records: DataFrame, condition: Column) -> None:
        """Merge the records that match `condition` and that no earlier call has covered, as the next batch.

        The coverage bitmap is committed before the batch, so an interrupted batch resumes with the same records.
        """
        last_batch_no = self.coverage.last_batch()
        if last_batch_no > min(self.listings.last_batch(), self.set_aside.last_batch()):
            self._merge_covered(aligned_records, last_batch_no)
        candidate_bits = aligned_records.filter(condition).selectExpr(
            *SNAPSHOT_KEY, f"{_BLOCK} AS block", f"{_BIT} AS offered"
        )
        blocks = candidate_bits.unionByName(
            self.coverage.read(), allowMissingColumns=True
        ).groupBy(*SNAPSHOT_KEY, "block")
        new_coverage = materialize(
            blocks.agg(
                expr("bit_or(offered) & ~zeroifnull(bit_or(bits)) AS bits")
            ).filter("bits <> 0")
        )
        if not new_coverage.isEmpty():
            batch_no = self.listings.last_batch() + 1
            self.coverage.commit(new_coverage, batch_no)
            self._merge_covered(aligned_records, batch_no)

    def merge(self, aligned_records: DataFrame, batch_no: int) -> None:
        """Upsert the listings in a batch of records. Idempotent: replaying a merged batch number is a no-op."""
        snapshot_date = col("snapshot_date")
        incoming = filter_with_listing_id(aligned_records).withColumns(
            {
                "first_seen": snapshot_date,
                "last_seen": snapshot_date,
                "record_count": lit(1),
                "in_batch": lit(True),
            }
        )
        existing = self.listings.read_touched(
            incoming.select(*LISTING_KEY), batch_no
        ).withColumn("in_batch", lit(False))
        merged = _merge_observations(
            normalize_records(_merge_observations(incoming))
            .drop("source")
            .unionByName(existing)
        ).filter("in_batch")
        side_by_side(
            aligned_records.sparkSession,
            lambda: self.listings.commit(merged, batch_no),
            lambda: self.set_aside.commit(
                normalize_records(aligned_records.filter(~has_listing_id())), batch_no
            ),
        )

    def read(self) -> DataFrame:
        return self.listings.read().select(
            source_label(),
            "auction_id",
            "zone_id",
            *LISTING_VALUE_COLUMNS,
            "first_seen",
            "last_seen",
            "record_count",
        )

    def _merge_covered(self, aligned_records: DataFrame, batch_no: int) -> None:
        blocks = self.coverage.read_batches([batch_no])
        records = join_snapshots(
            aligned_records.withColumn("block", expr(_BLOCK)), blocks, also_on=["block"]
        )
        self.merge(records.filter(f"bits & {_BIT} <> 0"), batch_no)


def merge_listing_master(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = MASTER_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the listing master from the records that arrived before `cutoff`, then upsert the rest.

    Each listing keeps its latest record, so a late-arriving older record never overwrites a newer one.
    Later runs with the same `out_dir` merge only the records added since, including late-arriving ones.
    """
    master = ListingMaster(spark, resolve_output_folder(spark, out_dir))
    records = Tables(spark, data_dir).aligned(LISTING_FEEDS)
    is_before_cutoff = col("arrived_at") < day(cutoff).cast("timestamp_ntz")
    master.merge_new(records, is_before_cutoff)
    master.merge_new(records, ~is_before_cutoff)
    return master.read()


def _merge_observations(observations: DataFrame) -> DataFrame:
    latest_record = max_by(
        struct("zone_id", "row_no", *LISTING_VALUE_COLUMNS),
        struct("last_seen", "zone_id", "row_no"),
    )
    aggregated = observations.groupBy(*LISTING_KEY).agg(
        latest_record.alias("last"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("record_count").alias("record_count"),
        F.max("in_batch").alias("in_batch"),
    )
    return aggregated.select("*", "last.*").drop("last")
