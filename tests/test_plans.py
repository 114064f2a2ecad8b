"""Plan shape of the core jobs: native expressions, no cross products."""

from __future__ import annotations

import pytest

from tests.conftest import data_folder
from tripleframes.plans import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["describe_class", "describe_neighbours", "neighbour_sameas_rekey",
                                  "cleaning_report", "predicate_usage", "match_pattern"])
def test_no_python_rows_or_cross_products(spark, name):
    plan = _plan(getattr(runs, name)(spark, data_folder("sf0.001")))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_filters_reach_the_scan(spark):
    df = runs.describe_class(spark, data_folder("sf0.001"))
    plan = _plan(df)
    assert "EqualTo(predicate," in plan
    # The membership scan reads only the two object fields it tests.
    assert "ReadSchema: struct<subject:string,predicate:string,object:struct<kind:string,value:string>>" in plan
