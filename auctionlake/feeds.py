"""Definitions of the four feeds: file formats, source fields and mappings to the unified schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit, when

from auctionlake.functions import dates, text

# The mutable attributes of a listing, and the full unified schema.
LISTING_VALUE_COLUMNS = (
    "organisation",
    "location",
    "deadline",
    "reserve_price",
    "emd",
    "category",
)
UNIFIED_COLUMNS = ("auction_id", *LISTING_VALUE_COLUMNS, "source")

# Identifies a snapshot, which is the output of one crawl.
SNAPSHOT_KEY = ("zone_id", "feed", "snapshot_date")
# Identifies a record within its feed.
RECORD_KEY = ("zone_id", "snapshot_date", "row_no")

DAYS_LEFT_COLUMN = "days_until_submission"
COMBINED_COLUMNS = (*RECORD_KEY, *UNIFIED_COLUMNS, DAYS_LEFT_COLUMN)


@dataclass(frozen=True)
class Field:
    """A source column. If its header is empty, it is matched by its position in the feed's fields."""

    column: str
    header: str = ""


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema and file format of one source site.

    `mapping` maps each unified column to its source field; unmapped columns are filled with a dash.
    `derived` holds the transformation for each unified column that is extracted from part of its source field.
    """

    name: str
    source: str
    fields: tuple[Field, ...]
    mapping: Mapping[str, str]
    date_shape: dates.DateFormat
    derived: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    fills_missing: bool = False
    extension: str = "csv"
    separator: str = ","

    @property
    def columns(self) -> list[str]:
        return [source_field.column for source_field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The source columns required to map a file to the unified schema."""
        return list(dict.fromkeys(self.mapping.values()))

    def position_in(self, header: Column, column: str) -> Column:
        """Return the zero-based index of a field in an array of header names, or -1 if it is absent."""
        if column not in self.columns:
            return lit(-1)
        expected_index = self.columns.index(column)
        if header_name := self.fields[expected_index].header:
            return (array_position(header, header_name) - 1).cast("int")
        return when(get(header, expected_index) == "", expected_index).otherwise(-1)


# Header names and source labels match the spelling used by the source sites and by consumers of the exports.
IBBI = Feed(
    name="ibbi",
    source="IBBI",
    fields=(
        Field("cin_no", "CIN No."),
        Field("corporate_debtor", "Name of Corporate Debtor"),
        Field("last_date", "Last date of Submission"),
        Field("reserve_price", "Reserve Price"),
    ),
    mapping={
        "auction_id": "cin_no",
        "organisation": "corporate_debtor",
        "deadline": "last_date",
        "reserve_price": "reserve_price",
    },
    date_shape=dates.DASHED_DATE,
    extension="xls",
    separator="\t",
)

ALBION = Feed(
    name="albion",
    source="Albion",
    fields=(
        Field("auction_id", "Auction ID"),
        Field("heading", "Heading"),
        Field("property_location", "Location"),
        Field("bank_name", "Bank Name"),
        Field("reserve_price", "Reserve Price"),
        Field("auction_date", "Auction Date"),
    ),
    mapping={
        "auction_id": "auction_id",
        "organisation": "bank_name",
        "location": "property_location",
        "deadline": "auction_date",
        "reserve_price": "reserve_price",
        "category": "heading",
    },
    date_shape=dates.SLASHED_DATE,
    derived={"category": text.first_word},
)

BANK_E = Feed(
    name="bank_e",
    source="link_of_e_auction",
    fields=(
        Field("unnamed_0"),
        Field("auction_id", "Auction ID"),
        Field("organisation", "Bank/Organisation Name"),
        Field("asset", "Asset on Auction"),
        Field("city", "City/District"),
        Field("last_date", "Sealed Bid Submission last date"),
        Field("reserve_price", "Reserve Price"),
        Field("emd", "EMD"),
        Field("event_type", "Event Type"),
        Field("drt_name", "DRT Name"),
        Field("unnamed_10"),
        Field("unnamed_11"),
        Field("unnamed_12"),
        Field("unnamed_13"),
        Field("unnamed_14"),
    ),
    mapping={
        "auction_id": "auction_id",
        "organisation": "organisation",
        "location": "city",
        "deadline": "last_date",
        "reserve_price": "reserve_price",
        "emd": "emd",
        "category": "unnamed_13",
    },
    date_shape=dates.MONTH_NAME_DATE,
)

WEB3 = Feed(
    name="web3",
    source="link_of_website_web3",
    fields=(
        Field("organisation_chain", "Organisation Chain"),
        Field("auction_id", "Auction ID"),
        Field("emd_amount", "EMD Amount"),
        Field("starting_price", "Starting Price"),
        Field("submission_start_date", "Submission Start Date"),
        Field("submission_end_date", "Submission End Date"),
        Field("auction_start_date", "Auction Start Date"),
        Field("product_category", "Product Category"),
    ),
    mapping={
        "auction_id": "auction_id",
        "organisation": "organisation_chain",
        "location": "organisation_chain",
        "deadline": "submission_end_date",
        "reserve_price": "starting_price",
        "emd": "emd_amount",
        "category": "product_category",
    },
    date_shape=dates.DATE_WITH_TIME,
    derived={"organisation": text.leading_levels, "location": text.state_in_chain},
    fills_missing=True,
)

# Listed in the sort order of the combined table.
FEEDS = (IBBI, ALBION, BANK_E, WEB3)
# An `ibbi` notice's ID is a company number, so that feed has no listings to track.
LISTING_FEEDS = (ALBION, BANK_E, WEB3)


def get_field_columns(feeds: Iterable[Feed]) -> list[str]:
    """Return the deduplicated source columns for a table of raw records from several feeds."""
    return list(dict.fromkeys(column for feed in feeds for column in feed.columns))


def build_field_schema(feeds: Iterable[Feed]) -> str:
    """Build a DDL schema for the feeds' source columns. All fields are kept as raw strings."""
    return ", ".join(f"{column} string" for column in get_field_columns(feeds))


def is_feed(*feeds: Feed) -> Column:
    """Check whether the row's `feed` is one of the given feeds."""
    return col("feed").isin([feed.name for feed in feeds])


def select_by_feed(
    value_fn: Callable[[Feed], Column | str | int], feeds: Iterable[Feed] = FEEDS
) -> Column:
    """Build a CASE expression on the `feed` column. If `feed` is constant, Catalyst prunes the other branches."""
    case_expr = F
    for feed in feeds:
        case_expr = case_expr.when(expr(f"feed = '{feed.name}'"), value_fn(feed))
    return case_expr


@cache
def source_label() -> Column:
    return select_by_feed(lambda feed: feed.source).alias("source")


def feed_rank() -> Column:
    return select_by_feed(FEEDS.index)
