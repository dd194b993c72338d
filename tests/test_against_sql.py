"""Check that every job with a SQL equivalent returns the same columns, types and rows as that query."""

import pytest

from tallyhouse.catalog import GROUPS, get_jobs
from tallyhouse.equivalents import read_equivalent_sql
from tests.support.data import assert_matches_sql

JOBS_WITH_SQL_EQUIVALENT = [
    pytest.param(job, id=f"{group}.{name}")
    for group in GROUPS
    for name, job in get_jobs(group).items()
    if read_equivalent_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL_EQUIVALENT)
def test_job_matches_equivalent_sql(spark, dataset, job):
    assert_matches_sql(job(spark, dataset), dataset, read_equivalent_sql(job))
