"""Every query with a reference statement equals it, as a multiset of rows.

Runs on the small copy of the tables with nulls, repeated rows and repeated
keys, found under TEST_DATA_DIR.
"""

import pytest

from compare import diff, duckdb_connection, duckdb_rows, spark_rows
from moradia import jobs
from moradia.oracles import oracle_sql_by_query

QUERIES = sorted(oracle_sql_by_query())


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def con(odd):
    return duckdb_connection(odd)


@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_reference(spark, odd, con, name):
    sql = oracle_sql_by_query()[name]
    job = getattr(jobs, name)
    assert diff(spark_rows(job(spark, odd)), duckdb_rows(con, sql)) == ""
