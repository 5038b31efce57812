"""Reference DuckDB SQL for the results that jobs return with their default arguments.

The statements are in the `sql/` folders next to the jobs. They share no code with the jobs and are not
optimized, so they serve as an independent correctness check and a concise specification of each job.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_CTES_NAME = "terms"
# Additional CTE files, included through `{name}` placeholders. Each may reference those listed after it.
_INCLUDED_CTE_FILES = ("delivery_terms", "unifying_terms")

# Regex placeholders available to the statements: a monetary amount and Unicode whitespace.
_REGEX_PLACEHOLDERS = {
    "{amount}": r"^{space}*(?:(?:₹|Rs\.) ?)?(\d(?:,*\d){0,14}(?:\.\d\d?)?){space}*$",
    "{space}": r"[\t-\r\x{85}\pZ]",
    "{not_space}": r"[^\t-\r\x{85}\pZ]",
}


def names() -> list[str]:
    return sorted(set(_list_sql_files()) - {_SHARED_CTES_NAME, *_INCLUDED_CTE_FILES})


def load_statement(name: str) -> str:
    """Load a SQL statement by name. It expects each input table to be registered as a view of the same name."""
    return with_shared_ctes(_read(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `unified` and `combined`, to a query and expand its placeholders."""
    sql = f"{_read(_SHARED_CTES_NAME)}SELECT * FROM (\n{query}\n)"
    for name in _INCLUDED_CTE_FILES:
        sql = sql.replace(f"{{{name}}}", _read(name).rstrip())
    for placeholder, pattern in _REGEX_PLACEHOLDERS.items():
        sql = sql.replace(placeholder, pattern)
    return sql


def _read(name: str) -> str:
    return _list_sql_files()[name].read_text(encoding="utf-8")


def _list_sql_files() -> dict:
    sql_dirs = (
        files("auctionlake") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
