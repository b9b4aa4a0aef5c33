"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.reference import duck, same_rows
from thematic import jobs
from thematic.reference_sql import reference_queries

SQL = reference_queries()


@pytest.fixture(scope="module")
def con(data_root):
    return duck(f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, con, name):
    ok, why = same_rows(getattr(jobs, name)(spark, f"{data_root}/sf0.01"), con, SQL[name])
    assert ok, why
