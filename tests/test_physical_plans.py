"""Tests for the physical plan properties that keep jobs fast on large tables."""

from __future__ import annotations

import os
import re

import pytest

from tablescribe.plans.catalogue import get_all_plans
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, odd_archive):
    return lambda name: get_physical_plan(get_all_plans()[name](spark, odd_archive))


def _extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["enrich", "build_request", "outcome_status", "clip_range", "model_failure_report"],
)
def test_parsing_runs_in_jvm_and_is_not_inlined_into_filters(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(_extract_operators(plan))
    )
    assert not re.search("^Condition : .*from_json", plan, re.MULTILINE)


def test_field_and_time_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(party_risk,high\)", plan_of("filter_events")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,", plan_of("dashboard_snapshot")
    )


def test_risk_histogram_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<ts:timestamp,party_risk:string>" in plan_of(
        "risk_histogram"
    )


def test_event_feed_applies_window_group_limit_before_shuffle(plan_of):
    operators = _extract_operators(plan_of("event_feed"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["annotation_audit", "filter_events", "explode_segments"]
)
def test_narrow_transformations_do_not_shuffle_at_any_scale(spark, plan_of, name):
    large_input_plan = get_physical_plan(
        get_all_plans()[name](spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    )
    assert "Exchange" not in _extract_operators(plan_of(name)) + _extract_operators(
        large_input_plan
    )
