"""Each job with a DuckDB statement must return what the statement returns."""

import pytest

from compare import duckdb_rows, is_ordered, mismatches
from skymart import jobs
from skymart.sql import oracle_queries

ORACLES = oracle_queries()


def check(spark, folder, name):
    sql = ORACLES[name]
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problems = mismatches([tuple(r) for r in df.collect()], expected, is_ordered(sql))
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_on_small_data(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, name)
