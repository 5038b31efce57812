"""Unit tests for column functions and HTML parsers, using explicit input/output examples."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from auctionlake.functions import dates, markup, quantities, text
from auctionlake.functions.urls import resolve_url
from auctionlake.sources.csv_export import stored_day_count
from tests import brute_force


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, examples: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in examples], "given string"
        )
        results = (
            input_df.select("given", column_fn(F.col("given")).alias("result"))
            .toArrow()
            .to_pylist()
        )
        assert {row["given"]: row["result"] for row in results} == examples

    return assert_outputs


def test_missing_tokens_match_whole_fields_only(check):
    values = ["-", "--", " ", " NA", "Na", "NA,NULL"]
    check(
        text.present,
        {
            **dict.fromkeys([None, *text.MISSING_TOKENS]),
            **{value: value for value in values},
        },
    )


def test_text_functions_handle_unicode_whitespace(check):
    check(
        text.trimmed,
        {"  a  b \n": "a  b", "\x85": "", "\x1fa\u200b": "\x1fa\u200b", None: None},
    )
    check(text.folded, {" Bank  OF\nÉlan ": "bank of élan", " ": "", None: None})
    check(text.first_word, {"  Flat, in Pune": "Flat,", "Site of": "Site", "   ": None})


def test_parses_organisation_chain(check):
    check(
        text.leading_levels,
        {"A||B||C": "A||B", "A|B|C|D": "A|B|C", "A": "A", "||||": "||", None: None},
    )
    states = {
        "Govt of Goa (UT) ||Ports": "Goa (UT)",
        "Board||Dept, Govt of Goa": "Goa",
        "Govt of ||Ports": "",
        "Ministry||GOVT OF GOA": None,
        "A||B||Govt of Goa": None,
    }
    check(text.state_in_chain, states)


@pytest.mark.parametrize(
    ("shape", "readable", "unreadable"),
    [
        (
            dates.DASHED_DATE,
            {
                "2-6-2025": (2025, 6, 2),
                "29-02-2024": (2024, 2, 29),
                "10-10-1582": (1582, 10, 10),
                "1-1-0001": (1, 1, 1),
            },
            ["29-02-2025", "0-6-2025", "1-13-2025", "1-1-0000"]
            + ["2/6/2025", "2-6-25", " 2-6-2025", "2-6-2025\n", "२-6-2025"],
        ),
        (
            dates.SLASHED_DATE,
            {"31/12/9999": (9999, 12, 31)},
            ["18/06/2025 11:00 AM", "018/06/2025"],
        ),
        (
            dates.MONTH_NAME_DATE,
            {"8  jUN\n2025": (2025, 6, 8)},
            ["8 June 2025", "8 06 2025", "31 Jun 2025"],
        ),
        (
            dates.DATE_WITH_TIME,
            {
                "18-Jun-2025 12:30 AM": (2025, 6, 18, 0, 30),
                "18-jun-2025  12:5 pm": (2025, 6, 18, 12, 5),
                "09-Mar-2025 02:30 AM": (2025, 3, 9, 2, 30),
            },
            ["18-Jun-2025", "18-Jun-2025 9:30AM"]
            + [
                "18-Jun-2025 13:00 PM",
                "18-Jun-2025 0:30 AM",
                "18-Jun-2025 09:60 AM",
                "18-Foo-2025 09:30 AM",
            ],
        ),
    ],
)
def test_parses_dates(check, shape, readable, unreadable):
    expected = {
        **{raw: datetime(*parts) for raw, parts in readable.items()},
        **dict.fromkeys(unreadable),
    }
    check(lambda col: dates.parse_date(col, shape), expected)


def test_days_left_counts_calendar_days(check):
    examples = {
        "2025-06-16 23:00": -1,
        "2025-06-17 00:01": 0,
        "2025-06-24 23:59": 7,
        "2025-06-25 00:00": 8,
        None: None,
    }
    check(
        lambda col: dates.days_left(
            col.cast("timestamp_ntz"), dates.day(date(2025, 6, 17))
        ),
        examples,
    )


def test_parses_amounts(check):
    max_amount = "999999999999999.99"
    valid = {
        "₹ 12,34,000": "1234000",
        " Rs.1,,0.5\n": "10.5",
        "007": "7",
        max_amount: max_amount,
    }
    invalid = [
        "-",
        "12.5 Lakh",
        "1000000000000000",
        "1.005",
        "1.",
        ",1",
        "1,",
        "₹  1",
        "rs. 1",
        "-1",
        "",
        None,
    ]
    check(
        quantities.amount,
        {
            **{key: Decimal(value) for key, value in valid.items()},
            **dict.fromkeys(invalid),
        },
    )


def test_parses_areas_to_square_metres(check):
    examples = {
        "100 SQ\nFt": 100 * 0.09290304,
        "1,200 sq ft or 80.5 sq m": 80.5,
        "1234567890 sq m": None,
        "1.2.3 sq m": None,
    }
    check(
        lambda asset: quantities.parse_square_metres(
            quantities.extract_area_phrase(asset)
        ),
        examples,
    )


def test_parses_stored_day_counts(check):
    check(
        stored_day_count,
        {"3": 3, "3.0": 3, "-2.0": -2, "-": None, "soon": None, None: None},
    )


def test_resolves_urls_per_rfc_3986(check):
    # Examples from RFC 3986 section 5.4, plus a few extra cases.
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "g//h?": "http://a/b/c/g//h?",
        "https://z/x/../y": "https://z/y",
        None: None,
    }
    check(lambda href: resolve_url(lit("http://a/b/c/d;p?q"), href), examples)
    check(lambda href: resolve_url(lit("http://a?q"), href), {"g": "http://a/g"})


def test_extracts_table_cell_text():
    html = "<TABLE><tr><td> a < b <b> c&nbsp;</b></td><td/><th x='>'>d <!-- e --> f<script>g</script></tr><tr></table>"
    assert markup.read_lot_page(html)["grid"] == [["a < bc", "", "df"]]


def test_parses_deeply_nested_html():
    assert markup.read_lot_page("<table><tr><td>" + "<b>x" * 20_000)["grid"] == [
        ["x" * 20_000]
    ]


TAGS = ["table", "TR", "td", "th", "a", "p", "div", "h2", "b"]
HTML_FRAGMENTS = st.sampled_from(
    [
        *(f"<{tag}>" for tag in TAGS),
        *(f"</{tag}>" for tag in TAGS),
        *(
            "<table><tr><td>",
            "<div class=property-card>",
            "<p>Auction ID</p>",
            "<p>Bank Name</p>",
            "<br/>",
            "<td />",
        ),
        *(
            "<ul class='pagination'>",
            '<a class="next" id=view_1 href="x?a&amp;b">',
            "<a id=linkFwd class=DISABLED>",
        ),
        *("Next", " x ", "&nbsp;&lt;", "<!-- <td> -->", "<script>'<table>'</script>"),
    ]
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(HTML_FRAGMENTS, min_size=5, max_size=40).map("".join))
def test_parsers_match_reference_parser_on_arbitrary_nesting(html):
    parsers = {
        "bank_e": markup.read_lot_page,
        "albion": markup.read_card_page,
        "web3": markup.read_link_page,
    }
    for feed, parse in parsers.items():
        expected = brute_force.parse_list_page({"feed": feed, "url": "", "html": html})
        assert list(parse(html).values()) == [expected["items"], expected["has_next"]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            HTML_FRAGMENTS, st.text("<>/!-[&#;='\" a9"), st.just("&#" + "9" * 5000)
        ),
        max_size=12,
    ).map("".join)
)
def test_parsers_do_not_raise_on_malformed_html(html):
    for parse in (
        markup.read_lot_page,
        markup.read_card_page,
        markup.read_link_page,
        markup.read_detail_page,
    ):
        parse(html)
