"""Quarantine table that stores the full text of invalid feed files for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auctionlake.feeds import SNAPSHOT_KEY
from auctionlake.sources import folders


def quarantine(inspected_files: DataFrame, out_dir: str) -> None:
    """Append invalid files and their status to the quarantine table, skipping any `file_id` it already has."""
    spark = inspected_files.sparkSession
    path = f"{out_dir}/quarantine"
    invalid_files = inspected_files.filter(col("status") != "ok").select(
        "file_id",
        *SNAPSHOT_KEY,
        "file_name",
        "arrived_at",
        "status",
        col("broken_text").alias("file_text"),
    )
    if folders.exists(spark, path):
        invalid_files = invalid_files.join(
            spark.read.schema("file_id bigint").parquet(path), "file_id", "anti"
        )
    invalid_files.write.mode("append").parquet(path)
