"""Compare plans with their DuckDB reference queries on sample and edge-case data, and run all plans on empty tables."""

import re

import pytest

from sectorpulse.plans import discover_plans, has_expected_sql
from tests.support import assert_matches_sql, recorded_executions

PLANS = discover_plans()
PLANS_WITH_EXPECTED_SQL = [name for name in PLANS if has_expected_sql(name)]


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_matches_sql_on_sample_tables(spark, sample, name):
    with recorded_executions(spark) as executions:
        assert assert_matches_sql(PLANS[name](spark, sample), name, sample) > 0
    assert executions
    for execution in executions:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InArrow",
            execution.physicalPlanDescription(),
        )


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_matches_sql_on_edge_cases(spark, awkward, tiny_slices, name):
    assert assert_matches_sql(PLANS[name](spark, awkward), name, awkward) > 0


@pytest.mark.parametrize("name", PLANS)
def test_runs_on_empty_tables(spark, empty, name):
    assert len(PLANS[name](spark, empty).collect()) == (
        9 if name == "set_up_tables" else 0
    )
