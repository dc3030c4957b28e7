"""Check that each job returns the same columns, types and rows as its reference SQL query."""

import duckdb
import pytest

from rosterflow.jobs import discover_jobs
from rosterflow.plans import sql
from rosterflow.schemas import TABLE_SCHEMAS
from tests.support.data import assert_rows_equal, result_of, rows


@pytest.fixture(scope="module")
def database(stated):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{stated.path}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, stated, database, name):
    expected = database.sql(sql.build_statement(name))
    result_df = result_of(discover_jobs()[name], spark, stated)

    duckdb_to_spark_types = {"varchar": "string", "integer": "int"}
    expected_types = [
        duckdb_to_spark_types.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = rows(result_df)
    assert actual_rows
    assert_rows_equal(actual_rows, expected.to_arrow_table().to_pylist())
