"""Test every job against its reference SQL and on empty tables."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.jobs import JOBS, plain_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if plain_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(JOBS[name], JOBS[name](spark, data_dir), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, at_scale, awkward_dir, name
):
    assert_matches_sql(JOBS[name], JOBS[name](spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(JOBS[name], result, empty_dir)
    else:
        assert result.collect() == []
