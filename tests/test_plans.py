"""Physical plans stay JVM-side and never pair all rows."""

from __future__ import annotations

import os

import pytest

from starforge import jobs

PLANNED = ["dim_user", "dim_branch", "dim_commit", "pull_request_metrics", "file_change_metrics",
           "lines_changed_by_language", "top_files_by_change_count", "read_event_lines",
           "stage_commit_files", "newer_versions", "weekly_pr_throughput"]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def read_schemas(spark, df):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("ReadSchema: ", 1)[1] for line in plan.split("\n") if "ReadSchema: " in line]


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.pull_request_metrics(spark, os.path.join(data_root, "sf0.001"))
    for schema in read_schemas(spark, df):
        assert "commits_list" not in schema and "actor" not in schema


@pytest.mark.parametrize("name", ["lines_changed_by_language", "top_files_by_change_count",
                                  "dim_file", "commit_ancestry_depth"])
def test_commit_jobs_never_read_patches(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    schemas = read_schemas(spark, df)
    assert schemas and all("patch" not in s and "blob_url" not in s for s in schemas), name
