"""URL resolution."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

# Captures scheme, authority, path, query and fragment. Each group includes its delimiter and is empty if absent.
_URL_PARTS = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve `href` against `base` to an absolute URL (RFC 3986, section 5.2). Return null if `href` is null."""
    scheme, authority, path, query, fragment = (
        regexp_extract(href, _URL_PARTS, group) for group in range(1, 6)
    )
    base_scheme, base_authority, base_path, base_query = (
        regexp_extract(base, _URL_PARTS, group) for group in range(1, 5)
    )

    has_scheme_or_authority = (scheme != "") | (authority != "")
    base_dir = when((base_authority != "") & (base_path == ""), "/").otherwise(
        regexp_extract(base_path, "(?s).*/", 0)
    )
    full_path = when(has_scheme_or_authority | path.startswith("/"), path).otherwise(
        concat(base_dir, path)
    )
    fallback = concat(base_path, when(query != "", query).otherwise(base_query))
    return concat(
        when(scheme != "", scheme).otherwise(base_scheme),
        when(has_scheme_or_authority, authority).otherwise(base_authority),
        when(
            has_scheme_or_authority | (path != ""),
            concat(_remove_dot_segments(full_path), query),
        ).otherwise(fallback),
        fragment,
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(array_size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
