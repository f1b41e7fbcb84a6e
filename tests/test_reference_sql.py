"""Each job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_rows, duckdb_views, spark_rows
from starforge import jobs
from starforge.plans import sql


@pytest.mark.parametrize("folder", ["sf0.01"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    ours = spark_rows(df)
    theirs = duck_rows(duckdb_views(data_dir), sql.load(name), df.columns)
    only_ours, only_theirs = diff(ours, theirs)
    assert not only_ours and not only_theirs, (only_ours, only_theirs)


ODD_SAMPLE = ["stage_pull_request_events", "activity_by_day_period", "apply_documented_rules",
              "lines_changed_by_language", "open_pr_backlog_daily", "audit_raw_event_quality",
              "pull_request_metrics", "fork_network_components"]
