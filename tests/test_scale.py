"""Tests for query plan and scalability properties that results on small inputs cannot verify."""

import re
import weakref

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from auctionlake.catalog import get_jobs
from auctionlake.feeds import BANK_E
from auctionlake.functions import markup
from auctionlake.operators import pages
from auctionlake.operators.alerting import filter_upcoming
from auctionlake.operators.browsing import filter_by_source
from auctionlake.operators.execution import (
    broadcast_if_small,
    skew_safe_join,
    ensure_min_partitions,
    tiled_join,
)
from auctionlake.operators.paging import (
    parse_lot_pages_within_limit,
    filter_visited_lot_pages,
)
from auctionlake.plans import history
from auctionlake.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_feed_snapshots,
    june,
    collect_rows,
    settings,
    make_snapshot_rows,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE skew join thresholds so that test-sized data triggers Spark's built-in skew handling.
TINY_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan(capsys):
    def explain_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain_plan


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_safe_join_splits_hot_key_across_tasks(spark, how):
    with settings(spark, TINY_PARTITIONS_CONF):
        join_key = when(col("id") % 3 == 0, 0).when(col("id") > 9, col("id"))
        skewed_df = spark.range(0, 60_000, numPartitions=8).select(
            join_key.alias("key"), xxhash64("id").alias("payload")
        )
        key_counts_df = skewed_df.groupBy("key").count()
        joined_df = skew_safe_join(skewed_df, key_counts_df, ["key"], how)
        assert_same_rows(
            joined_df, collect_rows(skewed_df.join(key_counts_df, "key", how))
        )

        task_counts_df = joined_df.groupBy("key", spark_partition_id()).agg(
            count("*").alias("rows"), F.max("payload")
        )
        assert max(row["rows"] for row in collect_rows(task_counts_df)) <= 5000


def test_tiled_join_splits_high_fanout_key_across_tasks(spark):
    join_key = when(col("id") < 600, 0).when(col("id") < 640, col("id")).alias("key")
    left_df, right_df = (
        spark.range(size).select(join_key, col("id").alias(name))
        for name, size in (("a", 650), ("b", 620))
    )
    joined_df = tiled_join(left_df, right_df, ["key"], size=100)
    assert joined_df.exceptAll(left_df.join(right_df, "key")).isEmpty()
    rows_per_task = [
        row["count"]
        for row in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 600 * 600 + 20 > 3 * max(rows_per_task)


def test_skew_safe_join_broadcasts_small_side(spark, plan):
    assert "hashpartitioning" not in plan(
        skew_safe_join(spark.range(10**9), spark.range(5), ["id"])
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, plan, limit, broadcast):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), limit), "id"
        )
        assert ("BroadcastHashJoin" in plan(joined_df)) == broadcast
        assert joined_df.count() == 10


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_min_partitions(df) is df


@pytest.mark.parametrize(
    "name",
    ["normalize_bank_e", "normalize_web3", "filter_capture_scope", "amount_audit"],
)
def test_normalization_avoids_shuffles_python_udfs_and_description_column(
    spark, sample_dir, plan, name
):
    assert not re.search(
        "Exchange|Python|asset", plan(get_jobs()[name](spark, sample_dir), "formatted")
    )


def test_source_filter_scans_one_table_with_date_pushdown_and_parses_deadline_once(
    spark, sample_dir, plan
):
    with settings(spark, NO_BROADCAST_CONF):
        upcoming_df = filter_upcoming(
            filter_by_source(
                Tables(spark, sample_dir).combined(june(17)), BANK_E.source
            )
        )
        plan_text = plan(upcoming_df, "formatted")
    assert re.findall(r"(\w+)\.parquet", plan_text) == ["bank_e_records"]
    assert re.search(r"PushedFilters: .*In\(snapshot_date", plan_text)
    assert "hashpartitioning" not in plan_text
    assert plan_text.count("gettimestamp") == 1


def test_latest_file_choice_prunes_file_text_column(spark, sample_dir, plan):
    assert "file_text" not in plan(
        get_jobs()["latest_file_choice"](spark, sample_dir), "formatted"
    )


def test_file_text_scan_pushes_down_arrival_date_range(spark, sample_dir, plan):
    plan_text = plan(get_jobs()["feed_status"](spark, sample_dir), "formatted")
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*file_text", plan_text
    )
    assert (
        "GreaterThanOrEqual(arrived_at" in pushed_filters
        and "LessThanOrEqual(arrived_at" in pushed_filters
    )


def test_parsed_lot_pages_are_shuffled_once(spark, sample_dir, plan):
    lot_pages_df = filter_visited_lot_pages(
        parse_lot_pages_within_limit(Tables(spark, sample_dir).read("list_pages"))
    )
    assert plan(lot_pages_df).count("hashpartitioning") == 1


@pytest.mark.parametrize("name", ["scan_csv_feed", "feed_status"])
def test_file_text_is_tokenized_once_in_the_jvm(spark, sample_dir, plan, name):
    plan_text = plan(get_jobs()[name](spark, sample_dir), "formatted")
    assert "Python" not in plan_text
    # One branch for each of the two delimiters.
    assert plan_text.count("regexp_extract_all(file_text") == 2


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("extract_table_rows", 1),
        ("extract_cards", 1),
        ("extract_detail_links", 1),
        ("detail_refetch_list", 2),
    ],
)
def test_each_page_is_parsed_once(spark, sample_dir, plan, name, tables):
    assert plan(get_jobs()[name](spark, sample_dir)).count("ArrowEvalPython") == tables


@pytest.mark.parametrize(
    "name", ["preview_listings", "top_lots_per_organisation", "crawl_page_cutoff"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan, name):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(get_jobs()[name](spark, sample_dir))
    )


def find_listing_value_shuffles(formatted_plan: str) -> list[str]:
    """Return the input columns of each shuffle that carries listing values, directly or in an aggregation buffer."""
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", formatted_plan)
    return [
        columns
        for columns in exchange_inputs
        if re.search("organisation|valueWithExtremumOrdering", columns)
    ]


@pytest.mark.parametrize("name", ["snapshot_diff"])
def test_listing_values_are_shuffled_once_after_map_side_deduplication(
    spark, sample_dir, plan, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(get_jobs()[name](spark, sample_dir), "formatted")
    (shuffled_columns,) = find_listing_value_shuffles(plan_text)
    assert "organisation" not in shuffled_columns


def test_listing_versions_shuffles_once_after_map_side_deduplication(
    spark, sample_dir, plan, monkeypatch
):
    monkeypatch.setattr(history, "write_table", lambda df, path: df)
    (shuffled_columns,) = find_listing_value_shuffles(
        plan(history.listing_versions(spark, sample_dir), "formatted")
    )
    assert "organisation" not in shuffled_columns


def test_snapshot_diff_finds_unlisted_snapshots_with_one_shuffle_and_no_sort(
    spark, tmp_path, plan, monkeypatch
):
    broadcast_calls = []

    def spy_broadcast(keys, limit):
        broadcast_calls.append((plan(keys), keys.collect()))
        return broadcast_if_small(keys, limit)

    monkeypatch.setattr(history, "broadcast_if_small", spy_broadcast)
    data_dir = write_tables(
        tmp_path,
        feed_snapshots=make_feed_snapshots(
            (1, "bank_e", 1), (1, "bank_e", 1), (None, "bank_e", 2), (1, "albion", 2)
        ),
        bank_e_records=[
            *make_snapshot_rows(1, {"auction_id": "a"}),
            *make_snapshot_rows(2, {"auction_id": "a"}, {}),
        ],
    )
    with settings(spark, NO_BROADCAST_CONF):
        history.snapshot_diff(spark, data_dir)
    ((plan_text, keys),) = broadcast_calls
    assert keys == [(1, "bank_e", june(2))]
    assert plan_text.count("Exchange") == 1 and "Sort" not in plan_text


def make_large_pages(spark):
    """Generate 300 distinct synthetic 20 kB pages per core, plus some fetches with null HTML."""
    num_cores = spark.sparkContext.defaultParallelism
    return spark.range(0, 330 * num_cores, 1, num_cores).selectExpr(
        "1L AS zone_id",
        "'web3' AS feed",
        "DATE'2025-06-01' AS snapshot_date",
        "int(id) AS page_no",
        "IF(id % 11 = 0, '', string(id)) AS url",
        "TIMESTAMP_NTZ'2025-06-01 08:00:00' AS fetched_at",
        "IF(id % 11 = 0, NULL, rpad(string(id), 20000, ' ')) AS html",
    )


def make_counting_reader(build_fields):
    """Return a page parser that calls `build_fields` with the page text and the number of results still in memory."""
    live_finalizers = []

    class Result(dict):
        pass

    def parse_page(html):
        result = Result(build_fields((html or "").strip(), str(len(live_finalizers))))
        live_finalizers.append(weakref.finalize(result, live_finalizers.pop))
        return result

    return parse_page


def test_list_page_parsing_uses_bounded_worker_memory(spark, monkeypatch):
    monkeypatch.setitem(
        pages._PAGE_PARSERS,
        "web3",
        make_counting_reader(lambda text, live_count: {"hrefs": [text, live_count]}),
    )
    pages_df = make_large_pages(spark)
    parsed_pages = pages.parse_list_pages(pages_df).collect()
    assert len(parsed_pages) == pages_df.count() and all(
        page.hrefs[0] == page.url for page in parsed_pages
    )
    assert max(int(page.hrefs[1]) for page in parsed_pages) < 50


def test_detail_page_parsing_uses_bounded_worker_memory(spark, monkeypatch):
    reader = make_counting_reader(
        lambda text, live_count: {"auction_id": text, "emd_amount": live_count}
    )
    monkeypatch.setattr(markup, "read_detail_page", reader)
    pages_df = make_large_pages(spark)
    parsed_pages = pages.parse_detail_pages(pages_df).collect()
    assert len(parsed_pages) == pages_df.count() and all(
        page.auction_id == page.url for page in parsed_pages
    )
    assert max(int(page.emd_amount) for page in parsed_pages) < 50
