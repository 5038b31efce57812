"""Tests that each job returns the same rows as its reference SQL statement."""

import pytest

from auctionlake import statements
from auctionlake.catalog import get_jobs
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name for name in statements.names() if name in get_jobs()]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        get_jobs()[name](spark, data_dir),
        run_sql(data_dir, statements.load_statement(name)),
    )
