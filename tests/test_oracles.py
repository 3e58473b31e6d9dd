"""Every query with reference SQL returns exactly the rows DuckDB returns."""

from __future__ import annotations

import pytest

from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import duck_views
from transcripta.plans import oracles
from transcripta.plans.registry import QUERIES

NAMES = sorted(oracles.ORACLE_SQL)


@pytest.mark.parametrize("folder", ["root_small", "root_odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = QUERIES[name](spark, root)
    expected = rows_of_duck(duck_views(root), oracles.ORACLE_SQL[name], df.columns)
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
