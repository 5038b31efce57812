"""CSV storage for all attachment rows of a run date, with lookup by subscription.

Partitioning by subscription would create millions of small files and require a full shuffle. Instead, rows are
written by the task that matches them to subscriptions, and a small index maps each subscription to its partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auctionlake.session import side_by_side
from auctionlake.sources.csv_export import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    EXPORT_HEADERS,
    with_export_headers,
)
from auctionlake.sources.parquet import run_date_path, write_table
from auctionlake.sources.takes import OutputTransaction, resolve_current_path

_ATTACHMENT_NAME = "upcoming_auctions"


def write_attachments(
    df: DataFrame, subscribers: DataFrame, out_dir: str, as_of: date
) -> None:
    """Overwrite a run date's attachments, writing the export columns followed by `subscription_id` and `position`.

    Within each partition, rows are sorted by subscription and then by position.
    """
    spark = df.sparkSession
    sorted_df = df.sortWithinPartitions("part", "subscription_id", "position")
    writer = with_export_headers(
        sorted_df, ["subscription_id", "position", "part"]
    ).write.partitionBy("part")
    writer = writer.mode("overwrite").options(
        partitionOverwriteMode="static", **CSV_WRITE_OPTIONS
    )
    index = subscribers.select("subscription_id", "part").distinct()

    def write_csv_and_index(folder: str) -> None:
        side_by_side(
            spark,
            lambda: writer.csv(f"{folder}/{_ATTACHMENT_NAME}"),
            lambda: write_table(index, f"{folder}/index"),
        )

    with OutputTransaction(spark, out_dir) as transaction:
        transaction.write(run_date_path("attachments", as_of), write_csv_and_index)


def read_attachment(
    spark: SparkSession, out_dir: str, as_of: date, subscription_id: int
) -> DataFrame:
    """Read one subscription's attachment with the export headers, most urgent rows first."""
    folder = resolve_current_path(spark, out_dir, run_date_path("attachments", as_of))
    subscription_filter = col("subscription_id") == subscription_id
    partitions = [
        row.part
        for row in spark.read.parquet(f"{folder}/index")
        .filter(subscription_filter)
        .collect()
    ]
    export_ddl = ", ".join(f"`{header}` string" for header in EXPORT_HEADERS.values())
    reader = spark.read.schema(
        f"{export_ddl}, subscription_id bigint, position bigint, part int"
    )
    df = (
        reader.options(**CSV_READ_OPTIONS)
        .csv(f"{folder}/{_ATTACHMENT_NAME}")
        .filter(col("part").isin(partitions) & subscription_filter)
    )
    return df.orderBy("position").select(*EXPORT_HEADERS.values())
