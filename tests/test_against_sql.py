"""Each report that has a SQL statement gives the same rows in Spark as the
statement does in DuckDB, over the same tables."""

import pytest

from inkstone.plans import catalog
from inkstone.plans.sql import available, statement
from tests.support import assert_same_rows, data_root, duck


@pytest.mark.parametrize("name", available())
def test_report_matches_sql(spark, name):
    root = data_root("sf0.01")
    expected = duck(root).execute(statement(name)).fetchdf()
    actual = catalog.JOBS[name](spark, root)
    assert_same_rows(actual, expected)
