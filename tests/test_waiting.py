"""Backlog and loading times of warehouses against SQL that compares every request with every day."""

from __future__ import annotations

import pytest

from stored_tables import assert_same_rows, data_dir, duck
from loadrecon.plans import jobs
from loadrecon.plans import reference_sql as sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, query", [("warehouse_backlog", sql.WAREHOUSE_BACKLOG), ("loading_times", sql.LOADING_TIMES)])
def test_warehouses_match_reference_sql(spark, tables, job, query):
    assert_same_rows(getattr(jobs, job)(spark, data_dir(tables)), duck(data_dir(tables)).execute(query).df())
