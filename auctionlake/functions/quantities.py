"""Parse monetary amounts and areas from the free text of notices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    replace,
    try_divide,
    when,
)

from auctionlake.functions.text import WHITESPACE

AMOUNT_TYPE = "decimal(18,2)"
SQUARE_METRES_PER_SQUARE_FOOT = 0.09290304

_AMOUNT = rf"\A{WHITESPACE}*+(?:(?:₹|Rs\.) ?)?(\d(?:,*+\d){{0,14}}(?:\.\d\d?)?){WHITESPACE}*+\z"
_AREA = rf"(?i)(?<![\d,.])\d{{1,9}}+(?:\.\d++)?{WHITESPACE}++sq{WHITESPACE}++(?:ft|m)"


def amount(text: Column) -> Column:
    """Parse a price such as `₹ 12,34,000.50` as a decimal. Return null for other formats, such as `12.5 Lakh`."""
    digits = replace(regexp_extract(text, _AMOUNT, 1), lit(","))
    return nullif(digits, lit("")).cast(AMOUNT_TYPE)


def extract_area_phrase(text: Column) -> Column:
    """Extract the first area in a description, such as `438 sq ft`, or an empty string if there is none."""
    return regexp_extract(text, _AREA, 0)


def parse_square_metres(phrase: Column) -> Column:
    """Convert a phrase from `extract_area_phrase` to square metres."""
    number = regexp_substr(phrase, lit(r"[\d.]+")).cast("double")
    return number * when(
        phrase.rlike("(?i)ft"), SQUARE_METRES_PER_SQUARE_FOOT
    ).otherwise(1.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision to preserve very small ratios. Return null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
