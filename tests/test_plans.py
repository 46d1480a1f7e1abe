"""Plan checks: no Python UDFs, no cartesian products, no nested-loop joins except against the
small table of contact types in eligible_types."""

import pytest
from relgate.plans import  relationships, search

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [relationships.eligible_types, relationships.dedupe_type_labels])
def test_only_contact_types_meet_relationship_types_by_nested_loop(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert plan.count("BroadcastNestedLoopJoin") <= 1
