"""Tests for the physical plan properties that determine whether the jobs scale."""

import inspect
import re

import pytest

from ringload.jobs.registry import discover_jobs
from tests.support import get_data_dir, get_physical_plan

JOBS = discover_jobs()
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]
# Only these jobs hash variable-length keys, which requires NumPy.
PYTHON_UDF_JOBS = {"tokens_by_key_type", "session_token_ranges"}


@pytest.fixture
def plan_of(spark, configured):
    configured(**{"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_physical_plan(JOBS[name](spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_unnecessary_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert ("Python" in plan) == (name in PYTHON_UDF_JOBS)


@pytest.mark.parametrize(
    ("name", "read"),
    [
        ("hot_recommendation_keys", ["user_id", "item_id", "run_id"]),
        ("user_partition_quantiles", ["user_id", "surface", "item_id"]),
        ("session_token_ranges", ["blob_id", "session_key"]),
        ("late_profile_overwrites", ["user_id", "export_day", "updated_at"]),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, read):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert re.findall(r"(\w+):", schema) == read


def test_ttl_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(scored_at,2025-03-22T00:00:01)" in plan_of(
        "live_recommendations"
    )
