"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import inspect

import pytest

from flowsieve.plans import catalog
from tests.comparison import assert_matches_sql

QUERIES = catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])
