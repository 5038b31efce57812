"""Reference DuckDB queries for the corpus jobs that can be expressed in SQL. They are not tuned for performance."""

import re
from importlib.resources import files


def get_job_sql(job: str) -> str:
    """Return the query for a job in `auctionlake.llm.jobs`, over views of its tables. Document ids must be unique."""
    return expand_crc32_calls(_read(job))


def expand_crc32_calls(query: str) -> str:
    """Replace each `crc32(column)` call with an equivalent SQL expression, since DuckDB has no such function."""
    return re.sub(
        r"crc32\((\w+)\)", lambda match: _read("crc32").format(text=match[1]), query
    )


def _read(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
