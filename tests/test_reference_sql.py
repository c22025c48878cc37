"""Each query with reference SQL returns exactly what the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from bidsift import queries
from compare import diff, duckdb_over, rows_of_spark, rows_of_sql

WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(queries)
    if name.endswith("_SQL") and not name.startswith("_") and name != "CLEANED_RECORDS_SQL"
)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    path, con = tables
    got = rows_of_spark(getattr(queries, name)(spark, path))
    want = rows_of_sql(con, getattr(queries, name.upper() + "_SQL"))
    assert diff(got, want) == ""
