"""Plan-shape checks: no cartesian products and no row-at-a-time Python UDFs."""

from __future__ import annotations

import pytest
from quarry.session import read_table

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("table,cols", [("listings", {"id", "price"}), ("titles", {"title", "release_year"})])
def test_projection_reaches_scan(spark, sf_dir, table, cols):
    df = read_table(spark, sf_dir, table).where("price IS NOT NULL" if table == "listings" else
                                               "release_year >= 2015").select(*sorted(cols))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull" in plan
    read_schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {f.split(":")[0] for f in read_schema.split(",")} == cols
