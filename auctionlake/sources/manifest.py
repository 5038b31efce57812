"""A manifest of every version of every landed file, used as a streaming source.

A file stream tracks files by path, so it never rereads a file that is overwritten in place, e.g. by a second
collection on the same day. The manifest tracks versions by `file_id`, which for a physical file is derived from
its path and modification time. It also stores the file text, so a replayed batch gets the same input.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from auctionlake.functions.dates import timestamp_ntz_lit
from auctionlake.operators.execution import broadcast_if_small
from auctionlake.session import create_scratch_folder
from auctionlake.sources.append_log import AppendLog
from auctionlake.sources.tables import SCHEMAS, Tables


class DeliveryManifest:
    """Tracks the file versions that land in `source`, in the `landed_files` table under `folder`."""

    def __init__(self, source: Tables, folder: str):
        self.source = source
        manifest_tables = Tables(source.spark, folder)
        if manifest_tables.is_same_folder(source):
            raise ValueError(
                "A manifest needs a folder of its own, or it would hide the deliveries that it lists."
            )
        self.log = AppendLog(
            source.spark, manifest_tables.path("landed_files"), SCHEMAS["landed_files"]
        )

    def take_in(self) -> int:
        """Append new file versions and return their count. Files older than the earliest new version are not opened.

        A version that lands and is overwritten between two calls is never recorded.
        """
        known_files = self.log.read().select("file_id", "arrived_at")
        new_files = self.source.landed().join(
            known_files.select("file_id"), "file_id", "anti"
        )
        new_count, min_arrived_at = new_files.agg(
            count("*"), F.min("arrived_at")
        ).first()
        if new_count:
            recent_ids = broadcast_if_small(
                known_files.filter(
                    col("arrived_at") >= timestamp_ntz_lit(min_arrived_at)
                ).select("file_id")
            )
            self.log.append(
                self.source.landed(min_arrived_at).join(recent_ids, "file_id", "anti")
            )
        return new_count

    def watch(self, every: str) -> StreamingQuery:
        """Poll for new file versions at an interval such as `1 minute`, until the returned query stops."""
        spark = self.source.spark
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        writer = rate_stream.writeStream.foreachBatch(
            lambda *_: self.take_in()
        ).trigger(processingTime=every)
        return writer.option(
            "checkpointLocation", create_scratch_folder(spark).path
        ).start()
