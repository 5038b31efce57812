"""Parse delimited text stored in a column into records and fields.

Spark's CSV reader uses one header for all files and binds columns by position, but every landed
file has its own header and must be accepted or rejected as a whole. These expressions parse the
files inside the JVM. All quantifiers are possessive, so matching takes linear time and no stack.

A field that starts with a quote extends to its closing quote, may contain separators and line breaks,
and escapes quotes by doubling them. Text after the closing quote is appended. Other quotes, backslashes
and carriage returns not followed by a line feed are treated as literal text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_RECORD_PREFIX = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"


def _record_pattern(separator: str) -> str:
    field = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^{separator}\r\n]++|\r(?!\n))*+'
    return f"{field}(?:{separator}{field})*+"


def _terminated_field_pattern(separator: str) -> str:
    return f'(?:"({_QUOTED_CONTENT})")?+([^{separator}]*+){separator}'


def split_records(text: Column, separator: str) -> Column:
    """Split file contents into records, header first, skipping empty lines and the byte-order mark.

    If a record has an unclosed quote, it and the rest of the file become the last element.
    """
    pattern = (
        rf"(?s)\G{_RECORD_PREFIX}(?=.)({_record_pattern(separator)}(?=\r?\n|\z)|.++)"
    )
    return regexp_extract_all(text, lit(pattern), 1)


def first_record(text: Column, separator: str) -> Column:
    """Extract the header record, or an empty string if it is missing or has an unclosed quote."""
    return regexp_extract(
        text, rf"\A{_RECORD_PREFIX}({_record_pattern(separator)})(?=\r?\n|\z)", 1
    )


def has_unclosed_quote(record: Column, separator: str) -> Column:
    """Check whether a record from `split_records` has an unclosed quote."""
    return ~record.rlike(rf"\A{_record_pattern(separator)}\z")


def count_fields(record: Column, separator: str) -> Column:
    """Count the fields in a record."""
    quoted_count = regexp_count(
        concat(record, lit(separator)), lit(_terminated_field_pattern(separator))
    )
    return when(record.contains('"'), quoted_count).otherwise(
        array_size(split(record, separator))
    )


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into unquoted fields, using the cheapest of three strategies that its quoting allows."""
    terminated = concat(record, lit(separator))
    pattern = lit(_terminated_field_pattern(separator))
    has_simple_quoting = record.rlike(
        rf'\A[^"]*+(?:(?<![^{separator}])"[^"]*+"(?![^{separator}])[^"]*+)*+\z'
    )
    unquoted_fields = regexp_extract_all(
        terminated, lit(f'"?+((?<=")[^"]*+|[^{separator}]*+)"?+{separator}'), 1
    )
    unescaped_fields = zip_with(
        regexp_extract_all(terminated, pattern, 1),
        regexp_extract_all(terminated, pattern, 2),
        lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest),
    )
    fast_path = when(~record.contains('"'), split(record, separator))
    return fast_path.when(has_simple_quoting, unquoted_fields).otherwise(
        unescaped_fields
    )
