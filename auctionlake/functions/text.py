"""Missing-value handling, whitespace normalisation and feed-specific string parsing."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from auctionlake.functions.markup import WHITESPACE_CHARS

# Tokens treated as null when they match the whole field. A dash is not one of them.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Fill value for fields that a feed does not publish.
PLACEHOLDER = "-"

# Regex for Unicode whitespace, including the no-break space. `WHITESPACE_CHARS` lists the same characters.
WHITESPACE = r"\p{IsWhite_Space}"


def is_present(text: Column) -> Column:
    """Build a predicate that is true only if the field is neither null nor a missing-value token."""
    return ~text.isin(_missing_token_literals())


def present(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(is_present(text), text)


@cache
def _missing_token_literals() -> list[Column]:
    return [lit(token) for token in MISSING_TOKENS]


def trimmed(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def folded(text: Column) -> Column:
    """Normalise a name for comparison: lowercase it, trim it and collapse whitespace."""
    # Most names are plain ASCII with single spaces, and checking for that is much cheaper than replacing.
    collapsed = when(
        text.rlike("[^ -~]") | text.contains("  "),
        regexp_replace(text, f"{WHITESPACE}+", " "),
    )
    return lower(trim(collapsed.otherwise(text)))


def split_trimmed(text: Column, separator: str) -> Column:
    """Split on a regex, trim each token and drop empty ones."""
    return array_remove(transform(split(text, separator), trimmed), "")


def first_word(text: Column) -> Column:
    """Extract the first whitespace-delimited token, or null for blank text."""
    return regexp_substr(text, lit(f"[^{WHITESPACE}]+"))


def words(text: Column) -> Column:
    """Tokenise text into lowercase runs of letters."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def leading_levels(chain: Column) -> Column:
    """Truncate an organisation chain at its third pipe. Levels are separated by `||`, so this keeps the first two."""
    return substring_index(chain, "|", 3)


def state_in_chain(chain: Column) -> Column:
    """Extract the state from `Govt of <state>` in a chain's leading levels, or null if there is no match."""
    levels = leading_levels(chain)
    return when(
        levels.contains("Govt of "),
        trimmed(regexp_extract(levels, "Govt of ([^|]*)", 1)),
    )
