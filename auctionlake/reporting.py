"""Log warnings as counts per feed. The underlying rows are available in the jobs' output tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

log = logging.getLogger("auctionlake")


def warn_on_unparseable_deadlines(combined: DataFrame) -> None:
    for source, count in sorted(
        combined.filter(col("deadline").isNull()).groupBy("source").count().collect()
    ):
        log.warning("%s: %d records have no readable deadline", source, count)


def warn_on_failures(statuses: DataFrame, item_label: str) -> None:
    """Log counts of rows whose `status` is not `ok`; `item_label` describes the rows in the message."""
    failures = statuses.filter(col("status") != "ok").groupBy("feed", "status").count()
    for feed, status, count in sorted(failures.collect()):
        log.warning("%s: %d %s skipped as %s", feed, count, item_label, status)


def warn_on_crawl_issues(crawls: DataFrame) -> None:
    status_counts = crawls.groupBy("feed", "status").agg(
        F.count("*"), F.sum("dropped_count")
    )
    for feed, status, count, dropped_count in sorted(status_counts.collect()):
        if status != "ok":
            log.warning("%s: %d crawls skipped as %s", feed, count, status)
        if dropped_count:
            log.warning(
                "%s: %d cards dropped because they lack a field", feed, dropped_count
            )


def warn_on_unusable_zones(statuses: DataFrame) -> None:
    if (
        zone_count := statuses.filter(~col("zone_usable"))
        .select("zone_id")
        .distinct()
        .count()
    ):
        log.warning("%d zones have no usable feed and are left out", zone_count)
