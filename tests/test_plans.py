"""Tests that every plan with a SQL equivalent returns exactly the same result as that SQL in DuckDB."""

from __future__ import annotations

import re

import pytest

from tablescribe.plans import sql
from tablescribe.plans.catalogue import get_all_plans
from tests.samples import write_archive
from tests.support import assert_same_table, get_physical_plan, run_sql


def _assert_matches_sql(spark, archive, name):
    result = get_all_plans()[name](spark, archive)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_same_table(result, run_sql(archive, sql.render_statement(name)))


@pytest.mark.parametrize("name", sql.list_sql_plans())
def test_plan_matches_sql_on_edge_cases(spark, odd_archive, tiny_slices, name):
    _assert_matches_sql(spark, odd_archive, name)


@pytest.mark.parametrize(
    "name",
    ["compress_timeline", "enrich", "recordings_to_dashboard", "dashboard_snapshot"],
)
def test_plan_matches_sql_on_sample_archive(spark, sample_archive, name):
    _assert_matches_sql(spark, sample_archive, name)


@pytest.mark.parametrize(
    "name",
    ["enrich", "live_panels", "event_view", "dashboard_snapshot", "campaign_overview"],
)
def test_plan_matches_sql_on_empty_archive(spark, tmp_path, name):
    _assert_matches_sql(spark, write_archive(spark, tmp_path, {}), name)
