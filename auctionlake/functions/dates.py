"""Feed date formats and date helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    expr,
    hour,
    lit,
    regexp_replace,
    timestamp_add,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)

from auctionlake.functions.text import WHITESPACE

_NUMBER = r"\d\d?"
_YEAR = r"(?!0000)\d{4}"
_MONTH = "[A-Za-z]{3}"
_TIME = r"(?:0?[1-9]|1[0-2]):[0-5]?\d [AaPp][Mm]"


class DateFormat(NamedTuple):
    """A feed's date format: a regex that validates the whole field and the Spark datetime pattern that parses it."""

    expression: str
    pattern: str
    has_clock: bool = False


DASHED_DATE = DateFormat(f"{_NUMBER}-{_NUMBER}-{_YEAR}", "d-M-yyyy")
SLASHED_DATE = DateFormat(f"{_NUMBER}/{_NUMBER}/{_YEAR}", "d/M/yyyy")
MONTH_NAME_DATE = DateFormat(f"{_NUMBER} {_MONTH} {_YEAR}", "d MMM yyyy")
DATE_WITH_TIME = DateFormat(
    f"{_NUMBER}-{_MONTH}-{_YEAR} {_TIME}", "d-MMM-yyyy h:m a", has_clock=True
)


def parse_date(text: Column, fmt: DateFormat) -> Column:
    """Parse a string as `timestamp_ntz`, returning null unless the whole field is a valid date in this format.

    Parsing is case-insensitive, and any run of whitespace counts as a single space.
    """
    valid_text = when(_is_full_match(text, fmt.expression), text)
    if " " in fmt.expression:
        # Replacing is several times slower than matching, so only normalise the few fields that need it.
        is_loose_match = _is_full_match(
            text, fmt.expression.replace(" ", f"{WHITESPACE}+")
        )
        valid_text = valid_text.when(
            is_loose_match, regexp_replace(text, f"{WHITESPACE}+", " ")
        )
    if not fmt.has_clock:
        return try_to_date(valid_text, fmt.pattern).cast("timestamp_ntz")
    # `try_to_timestamp` only returns zoned timestamps. Parse as UTC so that a DST gap
    # in the session time zone cannot shift the wall-clock time.
    return to_utc_ntz(
        try_to_timestamp(concat(valid_text, lit("Z")), lit(f"{fmt.pattern}X"))
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a zoned timestamp to `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def parse_compact_date(digits: Column) -> Column:
    """Parse a `YYYYMMDD` string, as used in file names. Return null for an invalid date."""
    return try_to_date(
        when(_is_full_match(digits, rf"{_YEAR}\d{{4}}"), digits), "yyyyMMdd"
    )


def day(value: date) -> Column:
    """Return a date literal that is unaffected by time zone or calendar conversion."""
    return expr(f"DATE '{value.isoformat()}'")


def timestamp_ntz_lit(value: date) -> Column:
    """Return a `timestamp_ntz` literal for a datetime, or for midnight at the start of a date."""
    return expr(f"TIMESTAMP_NTZ '{_to_datetime(value)}'")


def utc_timestamp_lit(value: date) -> Column:
    """Like `timestamp_ntz_lit`, but return a zoned timestamp literal with the value interpreted as UTC."""
    return expr(f"TIMESTAMP_LTZ '{_to_datetime(value)}Z'")


def date_in_days(column: str, days: Iterable[date]) -> Column:
    """Build an IN filter on a date column that supports predicate pushdown."""
    literals = ", ".join(f"DATE '{value.isoformat()}'" for value in sorted(days))
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def timestamp_in_days(column: str, days: Iterable[date]) -> Column:
    """Like `date_in_days`, but for a `timestamp_ntz` column, with one range per run of consecutive days."""
    ranges = []
    for _, run in groupby(
        enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
    ):
        dates = [value for _, value in run]
        ranges.append(
            f"{column} BETWEEN TIMESTAMP_NTZ '{dates[0]}' AND TIMESTAMP_NTZ '{dates[-1]} 23:59:59.999999'"
        )
    return expr(" OR ".join(ranges) or "false")


def days_left(deadline: Column, today: Column) -> Column:
    """Count calendar days from `today` to the deadline: any time today is 0, and yesterday at 23:00 is -1."""
    return datediff(deadline.cast("date"), today.cast("date"))


def epoch_hours(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole hours since the Unix epoch."""
    return unix_date(timestamp.cast("date")) * 24 + hour(timestamp)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes between two `timestamp_ntz` values. Avoids `timestampdiff`, which would apply DST."""
    return (end - start).cast("interval minute").cast("bigint")


def _to_datetime(value: date) -> datetime:
    return value if isinstance(value, datetime) else datetime.combine(value, time())


def _is_full_match(text: Column, regex: str) -> Column:
    return text.rlike(rf"\A{regex}\z")
