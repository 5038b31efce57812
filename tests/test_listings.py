"""Tests for listing history, master table merges and cross-feed record linkage."""

import random
from decimal import Decimal

import pytest

from auctionlake import statements
from auctionlake.feeds import LISTING_FEEDS
from auctionlake.plans import history, linking, market, quality
from auctionlake.plans.master import ListingMaster, merge_listing_master
from auctionlake.sources.tables import Tables
from tests.support import (
    run_with_shared_sql,
    assert_same_rows,
    make_feed_snapshots,
    june,
    read_rows,
    run_sql,
    make_snapshot_rows,
    write_tables,
)


def lot(auction_id, price="100", cites=None, day=10):
    base_fields = {"organisation": "Orvel Bank", "city": "Tor", "unnamed_13": "Flat"}
    asset = cites and f"Shed. Re-auction of lot {cites}."
    return {
        **base_fields,
        "auction_id": auction_id,
        "reserve_price": price,
        "asset": asset,
        "last_date": f"{day} Jun 2025",
    }


def card(auction_id, price, day):
    base_fields = {"bank_name": " ORVEL  bank", "property_location": "tor , Vel"}
    return {
        **base_fields,
        "auction_id": auction_id,
        "reserve_price": f"₹ {price}.00",
        "auction_date": f"{day}/6/2025",
    }


def test_master_merge_is_idempotent_and_order_independent(spark, messy_dir, out_dir):
    records_df = Tables(spark, messy_dir).aligned(LISTING_FEEDS)
    master = ListingMaster(spark, out_dir)
    batches = [
        records_df.filter(f"pmod(hash(row_no, snapshot_date), 4) = {bucket}")
        for bucket in range(4)
    ]
    random.Random(2).shuffle(batches)
    for batch_no in (0, 1, 1, 0, 2, 3, 2):
        master.merge(batches[batch_no], batch_no)

    assert_same_rows(
        master.read(),
        run_sql(messy_dir, statements.load_statement("merge_listing_master")),
    )
    missing_id_rows = run_with_shared_sql(
        messy_dir,
        "FROM unified WHERE feed <> 'ibbi' AND coalesce(auction_id, '-') = '-'",
    )
    assert master.set_aside.read().count() == len(missing_id_rows) > 0


def test_master_merge_is_incremental_and_resumes_after_interruption(
    spark, messy_dir, tmp_path, out_dir, monkeypatch
):
    def append_input_split(split_index):
        table_names = [f"{feed.name}_records" for feed in LISTING_FEEDS]
        return write_tables(
            tmp_path / "in",
            **{
                name: read_rows(messy_dir, name)[split_index::3] for name in table_names
            },
        )

    def raise_interrupted(*_):
        raise InterruptedError

    merge_listing_master(spark, append_input_split(0), out_dir=out_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ListingMaster, "merge", raise_interrupted)
        merge_listing_master(spark, append_input_split(1), out_dir=out_dir)

    data_dir = append_input_split(2)
    last_batch_ids = []
    for _ in range(2):
        master_df = merge_listing_master(spark, data_dir, out_dir=out_dir)
        assert_same_rows(
            master_df,
            run_sql(messy_dir, statements.load_statement("merge_listing_master")),
        )
        last_batch_ids.append(ListingMaster(spark, out_dir).listings.last_batch())
    assert last_batch_ids == [4, 4]


def test_lot_linking_handles_long_chains_hubs_and_cycles(spark, tmp_path):
    chain = [lot(str(i), cites=str(i - 1)) for i in range(100, 170)]
    hub = [lot("200"), *(lot(str(i), cites="200") for i in range(201, 400))]
    cycle = [lot(str(500 + i), cites=str(500 + (i + 1) % 9)) for i in range(9)]
    data_dir = write_tables(
        tmp_path, bank_e_records=make_snapshot_rows(1, *chain, *hub, *cycle)
    )

    chain_rows = (
        linking.reauction_chains(spark, data_dir)
        .orderBy("auction_id")
        .select("root_id", "round_no")
        .collect()
    )
    assert chain_rows == [
        *(("100", round_no) for round_no in range(1, 71)),
        ("200", 1),
        *[("200", 2)] * 199,
        *[(None, None)] * 9,
    ]
    groups_df = (
        linking.same_property_groups(spark, data_dir)
        .groupBy("group_auction_id", "group_size")
        .count()
    )
    assert sorted(groups_df.collect()) == [
        ("100", 70, 70),
        ("200", 200, 200),
        ("500", 9, 9),
    ]


def test_name_grouping_handles_long_chains_hubs_and_cycles(spark, tmp_path):
    chain = ["chain bank" + "x" * length for length in range(40)]
    hub = ["hub of vel"] * 2 + [
        f"{'hub of vel'[:i]}{digit}{'hub of vel'[i:]}"
        for i in range(10)
        for digit in "12"
    ]
    cycle = [
        f"round bank {suffix}" for suffix in ("aaa", "aab", "abb", "bbb", "bba", "baa")
    ]
    records = make_snapshot_rows(
        1, *({"organisation": name} for name in chain + hub + cycle)
    )
    name_groups_df = linking.organisation_name_groups(
        spark, write_tables(tmp_path, bank_e_records=records)
    )
    assert sorted(
        name_groups_df.groupBy("standard_name", "group_size").count().collect()
    ) == [
        ("chain bank", 40, 40),
        ("hub of vel", 21, 21),
        ("round bank aaa", 6, 6),
    ]


def test_reauction_chains_resolve_to_root_or_null_for_cycles(spark, tmp_path):
    lots = [
        *(
            lot("1", "200", cites="404"),
            lot("2", "150", cites="1"),
            lot("3", "50", cites="2"),
            lot("4", cites="01"),
        ),
        *(
            lot("5", cites="5"),
            lot("6", cites="7"),
            lot("7", cites="6"),
            lot("8", cites="7"),
        ),
        *(lot("9", "0"), lot("10", cites="9")),
    ]
    chains_df = linking.reauction_chains(
        spark, write_tables(tmp_path, bank_e_records=make_snapshot_rows(1, *lots))
    )
    assert {row[0]: row[1:] for row in chains_df.collect()} == {
        "1": (None, "1", 1, 1.0),
        "2": ("1", "1", 2, 0.75),
        "3": ("2", "1", 3, 0.25),
        "4": (None, "4", 1, 1.0),
        "5": ("5", None, None, None),
        "6": ("7", None, None, None),
        "7": ("6", None, None, None),
        "8": ("7", None, None, None),
        "9": (None, "9", 1, None),
        "10": ("9", "9", 2, None),
    }


def test_links_same_property_across_feeds_and_reauctions(spark, tmp_path):
    lots = [lot("1"), lot("2", "80", cites="1", day=20), lot("3", "55"), lot("4", "55")]
    cards = [
        card("a", "100", 13),
        card("b", "80", 20),
        card("c", "100", 14),
        card("1", "100", 9),
    ]
    data_dir = write_tables(
        tmp_path,
        bank_e_records=make_snapshot_rows(1, *lots),
        albion_records=make_snapshot_rows(1, *cards),
    )

    assert sorted(linking.cross_feed_matches(spark, data_dir).collect()) == [
        ("1", "a", "orvel bank", "tor", Decimal(100), 3),
        ("2", "b", "orvel bank", "tor", Decimal(80), 0),
    ]
    groups_df = (
        linking.same_property_groups(spark, data_dir)
        .filter("group_size > 1")
        .drop("source")
    )
    assert sorted(groups_df.collect()) == [
        (auction_id, "Albion", "a", 4) for auction_id in "12ab"
    ]


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        (["49.99", "50", "100", "100", "900"], [("49.99", 100.0)]),
        (["50", "60", "100", "100.01", "800", "900", "0"], [("50", 100.005)]),
        (["1", "100", "100", "100", "On request"], []),
    ],
)
def test_flags_lots_below_half_the_median_of_at_least_five_peers(
    spark, tmp_path, prices, expected
):
    lots = [lot(str(i), price) for i, price in enumerate(prices)]
    underpriced_df = market.underpriced_lots(
        spark, write_tables(tmp_path, bank_e_records=make_snapshot_rows(1, *lots))
    )
    assert underpriced_df.select("reserve_amount", "peer_median").collect() == [
        (Decimal(p), median) for p, median in expected
    ]


def test_reverted_value_creates_new_version_but_snapshot_gap_does_not(spark, tmp_path):
    price_by_day = {1: "100", 4: "100", 5: "90", 6: "100"}
    records = [
        record
        for day, price in price_by_day.items()
        for record in make_snapshot_rows(day, lot("1", price))
    ]
    versions_df = history.listing_versions(
        spark, write_tables(tmp_path, bank_e_records=records)
    )
    assert sorted(
        versions_df.select(
            "version_no", "reserve_price", "valid_from", "valid_to"
        ).collect()
    ) == [
        (1, "100", june(1), june(5)),
        (2, "90", june(5), june(6)),
        (3, "100", june(6), None),
    ]


def test_snapshots_with_equal_checksums_are_still_compared_exactly(spark, tmp_path):
    row_a = {"cin_no": "U1"}
    row_b = {"cin_no": "U2"}
    shifted_row = {"corporate_debtor": "U1"}
    snapshots = [
        [row_a, row_b],
        [row_a, row_b],
        [row_a, row_b],
        [row_b, row_a],
        [row_b, shifted_row],
        [],
        [],
    ]
    data_dir = write_tables(
        tmp_path,
        feed_snapshots=make_feed_snapshots(*((1, "ibbi", day) for day in range(1, 8))),
        ibbi_records=[
            record
            for day, records in enumerate(snapshots, 1)
            for record in make_snapshot_rows(day, *records)
        ],
    )
    unchanged_df = quality.unchanged_snapshots(spark, data_dir).select(
        "snapshot_date", "same_since"
    )
    assert sorted(unchanged_df.collect()) == [(june(2), june(1)), (june(3), june(1))]
