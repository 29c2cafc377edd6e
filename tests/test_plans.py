"""Physical plans: pushed filters, no nested-loop joins, one shuffle for per-drive windows."""

import datetime
import os

import pytest

from fleetwatch import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_date_filters_reach_the_scan(spark, small):
    plan = _plan(jobs.trailing_window(spark, small))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-02-08), LessThan(date,2025-02-15)]" in plan


@pytest.mark.parametrize("name", ["expand_windows", "trailing_labels", "daily_failure_counts", "rolling_test_set", "class_counts"])
def test_windows_never_plan_a_nested_loop(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["holdout_train_set", "first_differences", "last_records", "order_history"])
def test_per_drive_work_shuffles_once(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_a_group_limit(spark, small):
    assert "WindowGroupLimit" in _plan(jobs.last_records(spark, small))
