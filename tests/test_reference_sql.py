"""Every query with reference SQL returns what the SQL returns on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from quai.catalog import QUERIES
from quai.plans.oracle import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, tables_root, name):
    assert name in QUERIES, f"reference SQL without a query: {name}"
    assert_same(QUERIES[name](spark, tables_root), tables_root, SQL[name])
