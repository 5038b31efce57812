"""Test reports on small inputs with hand-computed expected results. Deadlines and run dates are days in June 2025."""

from decimal import Decimal

import pytest

from auctionlake.feeds import BANK_E
from auctionlake.plans import alerts, browse, history, market, normalize, quality
from tests.support import (
    at,
    make_feed_snapshots,
    june,
    collect_rows,
    make_snapshot_rows,
    make_subscription,
    write_tables,
)

BANK = BANK_E.source


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects the selected columns, ignoring row order."""

    def run_job(job, columns, **tables):
        return UnorderedList(
            tuple(row.values())
            for row in collect_rows(
                job(spark, write_tables(tmp_path, **tables)).select(columns.split())
            )
        )

    return run_job


class UnorderedList(list):
    def __eq__(self, other):
        return len(self) == len(other) and all(
            self.count(row) == other.count(row) for row in other
        )


def lot(auction_id, due=None, **fields):
    return {"auction_id": auction_id, "last_date": due and f"{due} Jun 2025", **fields}


def make_bank_snapshots(lots_by_day: dict[int, list[dict]]) -> dict:
    """Build the snapshot and record tables for zone 1's bank feed, with one snapshot per given day."""
    return {
        "feed_snapshots": make_feed_snapshots(
            *((1, "bank_e", day) for day in lots_by_day)
        ),
        "bank_e_records": [
            record
            for day, lots in lots_by_day.items()
            for record in make_snapshot_rows(day, *lots)
        ],
    }


def test_snapshot_diff_keeps_last_duplicate_and_includes_empty_snapshots(run):
    lots_by_day = {
        1: [lot("a", 9, city="Tor"), lot("b", 9), lot("-", 9)],
        3: [
            lot("a", 9, city="Tor"),
            lot("a", 12, city="Vel"),
            lot("b", "09"),
            lot("c"),
        ],
        4: [],
    }
    columns = "snapshot_date auction_id previous_date change changed_columns"
    assert run(history.snapshot_diff, columns, **make_bank_snapshots(lots_by_day)) == [
        (june(3), "a", june(1), "changed", "location,deadline"),
        (june(3), "c", june(1), "appeared", None),
        *((june(4), auction_id, june(3), "vanished", None) for auction_id in "abc"),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_snapshot_diff_ignores_unlisted_snapshots_and_null_keys(
    run, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(history, "_MAX_BROADCAST_UNLISTED", broadcast_limit)
    unchanged_lots = [lot("steady"), lot("steady"), lot(None)]
    tables = make_bank_snapshots(
        {
            1: [*unchanged_lots, lot("a", city="Tor"), lot("goes")],
            2: [*unchanged_lots, lot("a"), lot("goes")],
            4: [*unchanged_lots, lot("a"), lot("comes")],
            5: [*unchanged_lots, lot("a", city="NA"), lot("comes")],
            6: [*unchanged_lots, lot("a", 9), lot("goes")],
        }
    )
    unmatched_lots = [lot("a", city="Vel"), lot("comes"), lot("goes")]
    tables["bank_e_records"] += [
        *make_snapshot_rows(3, *unmatched_lots),
        *make_snapshot_rows(2, *unmatched_lots, zone_id=None),
        *(
            {**record, "snapshot_date": None}
            for record in make_snapshot_rows(1, *unmatched_lots)
        ),
    ]
    tables["feed_snapshots"] += make_feed_snapshots(
        (1, "bank_e", 2), (None, "bank_e", 1), (None, "bank_e", 2)
    )
    assert run(
        history.snapshot_diff,
        "snapshot_date auction_id previous_date change changed_columns",
        **tables,
    ) == [
        (june(2), "a", june(1), "changed", "location"),
        (june(4), "comes", june(2), "appeared", None),
        (june(4), "goes", june(2), "vanished", None),
        (june(6), "a", june(5), "changed", "deadline"),
        (june(6), "comes", june(5), "vanished", None),
        (june(6), "goes", june(5), "appeared", None),
    ]


def test_listing_versions_keep_last_record_per_day_and_sort_null_dates_first(run):
    records = [
        *(
            {**record, "snapshot_date": None}
            for record in make_snapshot_rows(1, lot("a", 7), lot("a", 8))
        ),
        *make_snapshot_rows(1, lot("a", 20), lot("a", 9), lot(None, 9), lot("-", 9))
        * 2,
        *make_snapshot_rows(2, lot("a", 99), lot("a", 21)),
        *make_snapshot_rows(2, lot("a", 9), zone_id=2),
        *make_snapshot_rows(3, lot("a", 22), lot("b", 9), zone_id=None),
        *make_snapshot_rows(3, lot("a")),
        *make_snapshot_rows(4, lot("a")),
    ]
    columns = "source auction_id version_no valid_from valid_to"
    assert run(history.listing_versions, columns, bank_e_records=records) == [
        (BANK, "a", 1, None, june(1)),
        (BANK, "a", 2, june(1), june(3)),
        (BANK, "a", 3, june(3), None),
        (BANK, "b", 1, june(3), None),
    ]


def test_presence_spells_split_on_empty_snapshots_but_not_missing_days(run):
    lots_by_day = {1: [lot("a"), lot("a")], 4: [lot("a")], 5: [], 6: [lot("a")]}
    columns = "spell_no first_date last_date snapshot_count still_shown"
    assert run(
        history.listing_presence_spells, columns, **make_bank_snapshots(lots_by_day)
    ) == [
        (1, june(1), june(4), 2, False),
        (2, june(6), june(6), 1, True),
    ]


def test_deadline_changes_use_daily_max_and_ignore_formatting(run):
    lots_by_day = {
        1: [lot("a", 9)],
        2: [lot("a", "09")],
        3: [lot("a")],
        10: [lot("a", 9), lot("a", 15)],
        11: [lot("a", 13)],
    }
    columns = "snapshot_date old_deadline new_deadline direction shift_days notice_days"
    assert run(
        history.deadline_changes, columns, **make_bank_snapshots(lots_by_day)
    ) == [
        (june(10), at(9), at(15), "extended", 6, -1),
        (june(11), at(15), at(13), "advanced", -2, 4),
    ]


def test_reserve_price_changes_use_daily_min_positive_price(run):
    prices_by_day = {
        1: ["1,000"],
        2: ["₹ 1000.00", "0"],
        3: ["On request"],
        4: ["1000", "800"],
    }
    lots_by_day = {
        day: [lot("a", reserve_price=price) for price in prices]
        for day, prices in prices_by_day.items()
    }
    columns = "snapshot_date old_amount new_amount price_ratio"
    assert run(
        history.reserve_price_changes, columns, **make_bank_snapshots(lots_by_day)
    ) == [(june(4), 1000, 800, 0.8)]


def test_browse_reversed_range_matches_nothing_and_incomplete_range_matches_all(run):
    request_params = [
        (10, "All", 0, 5),
        (10, None, 5, 0),
        (10, BANK, 3, None),
        (10, BANK.upper(), None, None),
        (8, "All", None, None),
    ]
    requests = [
        dict(
            request_id=request_id,
            zone_id=1,
            requested_at=at(day, 23),
            source_choice=source,
            min_days=min_days,
            max_days=max_days,
        )
        for request_id, (day, source, min_days, max_days) in enumerate(request_params)
    ]
    tables = make_bank_snapshots(
        {
            9: [
                lot("expired", 9),
                lot("due", 15),
                lot("due", 15),
                lot("far", 16),
                lot("undated"),
            ]
        }
    )
    columns = "request_id match_count earliest_deadline"
    assert run(
        browse.answer_browse_requests, columns, browse_requests=requests * 2, **tables
    ) == [
        (0, 2, at(15)),
        (1, 0, None),
        (2, 5, at(9)),
        (3, 0, None),
        (4, 0, None),
    ]


def test_browse_slider_range_is_zero_to_one_when_all_deadlines_have_passed(run):
    assert run(
        browse.browse_choices,
        "zone_id position source_choice row_count min_days max_days",
        feed_snapshots=make_feed_snapshots(
            (1, "bank_e", 10), (1, "albion", 10), (2, "ibbi", 10)
        ),
        bank_e_records=make_snapshot_rows(10, lot("a", 12), lot("b", 15)),
        albion_records=make_snapshot_rows(10, {}),
    ) == [
        (1, 1, "All", 3, 0, 1),
        (1, 2, "Albion", 1, None, None),
        (1, 3, BANK, 2, 0, 1),
        (2, 1, "All", 0, None, None),
    ]


def test_preview_orders_by_feed_then_row_number(run):
    assert run(
        browse.preview_listings,
        "position auction_id",
        feed_snapshots=make_feed_snapshots((1, "bank_e", 10), (1, "ibbi", 3)),
        bank_e_records=make_snapshot_rows(10, *map(lot, "zyxwv")),
        ibbi_records=make_snapshot_rows(3, {"cin_no": "U1"}),
    ) == list(enumerate(["U1", "z", "y", "x", "w"], 1))


def test_listing_is_newly_due_on_day_it_enters_alert_window(run):
    lots_by_day = {
        16: [lot("was due", 23), lot("far", 24), lot("undated")],
        17: [
            lot("was due", 23),
            lot("far", 24),
            lot("undated", 20),
            lot("fresh", 19),
            lot("fresh", 17),
            lot("later", 25),
        ],
    }
    assert run(
        alerts.newly_due_listings,
        "auction_id days_until_submission reason",
        **make_bank_snapshots(lots_by_day),
    ) == [
        ("far", 7, "came_due"),
        ("undated", 3, "came_due"),
        ("fresh", 0, "new"),
    ]


def test_alert_lead_time_is_measured_from_record_arrival(run):
    records = [
        *make_snapshot_rows(1, lot("a", 10), lot("early", 30), lot("undated")),
        *make_snapshot_rows(3, lot("a", 10), lot("a", 8)),
        *make_snapshot_rows(4, lot("a", 10), lot("late", 5, arrived_at=at(6))),
    ]
    assert run(
        alerts.alert_lead_time,
        "auction_id first_alert_date lead_days alert_days outcome",
        bank_e_records=records,
    ) == [
        ("a", june(3), 5, 2, "alerted"),
        ("early", None, None, 0, "too_early"),
        ("undated", None, None, 0, "undated"),
        ("late", None, None, 0, "too_late"),
    ]


def test_recipient_digest_deduplicates_matches_across_subscriptions(run):
    # The email addresses are fictitious.
    subscriptions = [
        make_subscription(1, recipients="Ann@x.test, ann@x.test", days_threshold=1),
        make_subscription(2, recipients="ANN@x.test"),
        make_subscription(3, 2, recipients="ann@x.test,bo@x.test"),
        make_subscription(4, recipients="bo@x.test, no address"),
    ]
    tables = make_bank_snapshots(
        {17: [lot("a", 18), lot("b", 24), lot("c", 25), lot("d", 16)]}
    )
    columns = "address subscription_count zone_count match_count next_deadline"
    assert run(
        alerts.recipient_digest, columns, subscriptions=subscriptions, **tables
    ) == [
        ("ann@x.test", 3, 2, 2, at(18)),
        ("bo@x.test", 1, 1, 0, None),
    ]


def test_alert_digest_body_depends_on_match_count(run):
    window_text = "with submission deadlines between 0 and 7 days."
    assert run(
        alerts.alert_digest,
        "zone_id body has_attachment",
        feed_snapshots=make_feed_snapshots(
            (1, "bank_e", 17), (2, "bank_e", 17), (3, "bank_e", 18)
        ),
        bank_e_records=make_snapshot_rows(17, lot("a", 17), lot("a", 24), lot("b", 25)),
    ) == [
        (
            1,
            f"Found 2 auctions {window_text}\n\nFull details are attached in the CSV file.",
            True,
        ),
        (2, f"No auctions {window_text} No CSV file attached.", False),
    ]


def test_deadline_calendar_spans_eight_days_and_zero_fills_empty_dates(run):
    deadlines = ["16-Jun-2025 11:00 PM", "24-Jun-2025 11:59 PM"]
    assert run(
        alerts.deadline_calendar,
        "closing_date bank_e_count web3_count running_total",
        feed_snapshots=make_feed_snapshots((1, "bank_e", 17), (1, "web3", 15)),
        bank_e_records=make_snapshot_rows(17, lot("a", 18), lot("a", 18), lot("b", 25)),
        web3_records=make_snapshot_rows(
            15, *({"submission_end_date": deadline} for deadline in deadlines)
        ),
    ) == [
        (june(17), 0, 0, 0),
        (june(18), 2, 0, 2),
        *((june(day), 0, 0, 2) for day in range(19, 24)),
        (june(24), 0, 1, 3),
    ]


def test_partial_snapshot_alarm_flags_count_below_half_median_of_at_least_three_prior_snapshots(
    run,
):
    lots_by_day = {
        day: [lot("a")] * count for day, count in {1: 4, 2: 0, 5: 6, 6: 2, 7: 1}.items()
    }
    assert run(
        quality.partial_snapshot_alarm,
        "record_count usual_count suspect",
        **make_bank_snapshots(lots_by_day),
    ) == [
        (4, None, False),
        (0, None, False),
        (6, None, False),
        (2, 4.0, False),
        (1, 3.0, True),
    ]


def test_snapshot_gap_extending_to_run_date_is_ongoing(run):
    assert run(
        quality.snapshot_gaps,
        "gap_start gap_end gap_days ongoing",
        **make_bank_snapshots({10: [], 11: [], 13: [], 18: []}),
    ) == [
        (june(12), june(12), 1, False),
        (june(14), june(17), 4, True),
    ]


def test_duplicate_records_count_variants_by_raw_text_and_flag_conflicts_by_parsed_deadline(
    run,
):
    lots = [
        lot("a", 9),
        lot("a", "09"),
        lot("b", 9),
        lot("a", 9),
        lot("b", 10),
        lot("c"),
        lot("c", emd=""),
        lot("-"),
        lot("-"),
    ]
    columns = "auction_id copies variants first_row_no last_row_no deadline_conflict"
    assert run(
        quality.duplicate_records,
        columns,
        **make_bank_snapshots({1: lots, 2: [lot("a")]}),
    ) == [
        ("a", 3, 2, 1, 4, False),
        ("b", 2, 2, 3, 5, True),
        ("c", 2, 2, 6, 7, False),
    ]


def test_date_audit_counts_dash_as_unparseable_and_null_token_as_missing(run):
    lots_by_day = {
        1: [
            {"last_date": raw_date}
            for raw_date in ("NA", None, "31 Jun 2025", "-", "1 jun 2025")
        ],
        2: [lot("a", 3)],
    }
    columns = "record_count missing_count unreadable_count warning least_unreadable"
    assert run(
        quality.unparsed_date_audit, columns, **make_bank_snapshots(lots_by_day)
    ) == [(5, 2, 2, True, "-"), (1, 0, 0, False, None)]


def test_amount_audit_status_is_first_failed_check(run):
    amounts = [
        ("₹ 12,34,000", "Rs.123400"),
        ("-", "5"),
        ("12.5 Lakh", None),
        ("0", "5"),
        ("5", "5.00"),
    ]
    lots_by_day = {1: [{"reserve_price": price, "emd": emd} for price, emd in amounts]}
    assert run(
        quality.amount_audit,
        "reserve_amount emd_share status",
        **make_bank_snapshots(lots_by_day),
    ) == [
        (1234000, 0.1, "ok"),
        (None, None, "no_price"),
        (None, None, "unreadable_price"),
        (0, None, "zero_price"),
        (5, 1.0, "deposit_not_below_price"),
    ]


def test_field_completeness_counts_placeholders_as_values_and_null_tokens_as_missing(
    run,
):
    records = make_snapshot_rows(
        1, *({"cin_no": cin_no} for cin_no in ("null", "", " -- ", "U1", "U1", "u1"))
    )
    columns = "field_name missing_count placeholder_count distinct_count max_length"
    assert run(quality.field_completeness, columns, ibbi_records=records) == [
        ("cin_no", 2, 1, 3, 4),
        *(
            (field_name, 6, 0, 0, None)
            for field_name in ("corporate_debtor", "last_date", "reserve_price")
        ),
    ]


def test_schedule_audit_validates_latest_record_per_listing(run):
    def make_schedule(auction_id, *times):
        fields = ("submission_start_date", "submission_end_date", "auction_start_date")
        return {
            "auction_id": auction_id,
            **{name: f"5-Jun-2025 {time}" for name, time in zip(fields, times)},
        }

    records = make_snapshot_rows(
        1,
        make_schedule("a"),
        make_schedule("a", "11:30 AM", "12:15 PM", "12:15 PM"),
        make_schedule("b", "1:00 AM", "12:00 AM", "1:00 AM"),
        make_schedule("c", "1:00 AM", "3:00 AM", "2:59 AM"),
        make_schedule("d", "1:00 AM", "3:00 AM"),
    )
    assert run(
        quality.web3_schedule_audit,
        "window_minutes wait_minutes status",
        web3_records=records,
    ) == [
        (45, 0, "ok"),
        (-60, 60, "closes_before_opening"),
        (120, -1, "auction_before_closing"),
        (120, None, "unreadable"),
    ]


def test_open_value_rollup_deduplicates_across_zones_and_keeps_null_groups(run):
    flat_lot = lot("a", 17, unnamed_13=" FLAT", city="Tor", reserve_price="10.50")
    assert run(
        market.open_value_rollup,
        "level category location notice_count priced_count total_reserve",
        feed_snapshots=make_feed_snapshots((1, "bank_e", 17), (2, "bank_e", 17)),
        bank_e_records=make_snapshot_rows(
            17, flat_lot, lot("b", 20, unnamed_13="Flat"), {**flat_lot, **lot("c", 16)}
        )
        + make_snapshot_rows(17, flat_lot, zone_id=2),
    ) == [
        (3, "flat", "tor", 1, 1, Decimal("10.5")),
        (3, "flat", None, 1, 0, None),
        (2, "flat", None, 2, 1, Decimal("10.5")),
        (1, None, None, 2, 1, Decimal("10.5")),
        (0, None, None, 2, 1, Decimal("10.5")),
    ]


def test_rolling_activity_window_spans_seven_calendar_days(run):
    ids_by_day = {1: "aab", 7: "bc", 8: "d", 20: "a"}
    lots_by_day = {
        day: [lot(id_, organisation="Orvel" + " " * day + "BANK") for id_ in ids]
        for day, ids in ids_by_day.items()
    }
    columns = "organisation snapshot_date day_listings week_listings new_listings"
    assert run(
        market.organisation_rolling_activity,
        columns,
        **make_bank_snapshots(lots_by_day),
    ) == [
        ("orvel bank", june(1), 2, 2, 2),
        ("orvel bank", june(7), 2, 3, 1),
        ("orvel bank", june(8), 1, 3, 1),
        ("orvel bank", june(20), 1, 1, 0),
    ]


def test_organisation_chain_splits_only_on_double_pipes(run):
    listings = [
        ("1", "Old", "9"),
        ("1", "A|| B|C ||||D", "5"),
        ("2", "A", "2"),
        ("3", "a", None),
        ("4", "NA", "7"),
    ]
    records = [
        dict(auction_id=id_, organisation_chain=chain, starting_price=price)
        for id_, chain, price in listings
    ]
    columns = "path depth parent_path listing_count direct_count total_price"
    assert run(
        market.organisation_tree_rollup,
        columns,
        web3_records=make_snapshot_rows(1, *records),
    ) == [
        ("A", 1, None, 2, 1, 7),
        ("A||B|C", 2, "A", 1, 0, 5),
        ("A||B|C||D", 3, "A||B|C", 1, 1, 5),
        ("a", 1, None, 1, 1, None),
    ]


def test_top_lots_break_ties_by_id_and_report_share_of_organisation_total(run):
    lots = [
        lot(id_, organisation="Orvel", reserve_price=price)
        for id_, price in zip(["9", "10", "b", "a", "z"], "22150")
    ]
    assert run(
        market.top_lots_per_organisation,
        "place auction_id value_share",
        **make_bank_snapshots({1: lots}),
    ) == [
        (1, "a", 0.5),
        (2, "10", 0.2),
        (3, "9", 0.2),
    ]


def test_price_per_area_parses_first_complete_number_followed_by_unit(run):
    assets = ["Plot 7, 1,200 sq ft, built 50 SQ\nM", "100 sq ft", "0 sq m", "large"]
    lots = [
        lot(str(index), asset=asset, reserve_price="1000" * (index == 0))
        for index, asset in enumerate(assets)
    ]
    assert run(
        market.price_per_area,
        "area_sq_m price_per_sq_m",
        **make_bank_snapshots({1: lots}),
    ) == [
        (50.0, 20.0),
        (pytest.approx(9.290304), None),
    ]


def test_capture_scope_limits_web3_to_six_days_ahead_and_has_no_upper_bound_for_albion(
    run,
):
    assert run(
        normalize.filter_capture_scope,
        "auction_id days_until_submission",
        albion_records=make_snapshot_rows(
            10,
            *(
                {"auction_id": "card", "auction_date": f"{day}/6/2025"}
                for day in (9, 10, 30)
            ),
        ),
        web3_records=make_snapshot_rows(
            10,
            *(
                {"submission_end_date": f"{day}-Jun-2025 11:59 PM"}
                for day in (9, 16, 17)
            ),
        ),
    ) == [("card", 0), ("card", 20), ("-", 6)]


def test_deduplicate_web3_drops_all_null_records_but_keeps_partially_null_records(run):
    records = make_snapshot_rows(
        1,
        {},
        {"auction_id": ""},
        {"auction_id": "a"},
        {"auction_id": ""},
        {"auction_id": "a", "emd_amount": "NA"},
    )
    assert run(
        normalize.deduplicate_web3_snapshots, "row_no copies", web3_records=records
    ) == [(2, 2), (3, 1), (5, 1)]


UNIFIED_COLUMNS = (
    "auction_id organisation location deadline reserve_price emd category source"
)


def test_normalize_ibbi_preserves_leading_zeros_and_fills_absent_columns_with_dashes(
    run,
):
    notices = [
        {
            "cin_no": "007",
            "corporate_debtor": "Tor Mills",
            "last_date": "5-6-2025",
            "reserve_price": "1,20,000",
        },
        {"cin_no": "NA", "corporate_debtor": "", "last_date": "31-06-2025"},
    ]
    assert run(
        normalize.normalize_ibbi,
        UNIFIED_COLUMNS,
        ibbi_records=make_snapshot_rows(1, *notices),
    ) == [
        ("007", "Tor Mills", "-", at(5), "1,20,000", "-", "-", "IBBI"),
        (None, None, "-", None, None, "-", "-", "IBBI"),
    ]


def test_normalize_albion_derives_category_from_first_word_of_heading(run):
    base_record = {
        "auction_id": "c",
        "bank_name": "Orvel",
        "property_location": "Tor, Vale",
        "reserve_price": "₹5",
    }
    records = [
        {**base_record, "heading": " Flat in Tor", "auction_date": "09/06/2025"},
        {**base_record, "auction_date": "9-6-2025"},
    ]
    assert run(
        normalize.normalize_albion,
        UNIFIED_COLUMNS,
        albion_records=make_snapshot_rows(1, *records),
    ) == [
        ("c", "Orvel", "Tor, Vale", at(9), "₹5", "-", "Flat", "Albion"),
        ("c", "Orvel", "Tor, Vale", None, "₹5", "-", None, "Albion"),
    ]


def test_normalize_bank_e_reads_category_from_fourteenth_column(run):
    fields = {
        "organisation": "Orvel",
        "city": "Tor",
        "reserve_price": "9",
        "emd": "n/a",
    }
    lots = [lot("1", 9, **fields, unnamed_12="Immovable", unnamed_13="Land")] * 2
    assert (
        run(
            normalize.normalize_bank_e,
            UNIFIED_COLUMNS,
            bank_e_records=make_snapshot_rows(1, *lots),
        )
        == [("1", "Orvel", "Tor", at(9), "9", None, "Land", BANK)] * 2
    )


def test_normalize_web3_extracts_state_only_from_first_two_chain_levels(run):
    notices = [
        {
            "organisation_chain": "Govt of Vale ||Forests||Tor",
            "submission_end_date": "9-Jun-2025 12:30 AM",
        },
        {
            "organisation_chain": "Rail||North||Govt of Vale",
            "auction_id": "w",
            "starting_price": "7",
            "emd_amount": "",
        },
    ]
    assert run(
        normalize.normalize_web3,
        UNIFIED_COLUMNS,
        web3_records=make_snapshot_rows(1, *notices),
    ) == [
        (
            "-",
            "Govt of Vale ||Forests",
            "Vale",
            at(9, 0, 30),
            "-",
            "-",
            "-",
            "link_of_website_web3",
        ),
        ("w", "Rail||North", "-", None, "7", "-", "-", "link_of_website_web3"),
    ]


def test_listing_history_computes_days_until_submission_from_snapshot_date(run):
    tables = {
        **make_bank_snapshots({1: [lot("a", 3)], 4: [lot("a", 3), lot("b")]}),
        "ibbi_records": make_snapshot_rows(2, {"cin_no": "U"}),
    }
    assert run(
        normalize.listing_history,
        "source auction_id snapshot_date days_until_submission",
        **tables,
    ) == [
        (BANK, "a", june(1), 2),
        (BANK, "a", june(4), -1),
        (BANK, "b", june(4), None),
        ("IBBI", "U", june(2), None),
    ]
