"""Invariants of the star schema built from the sample tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import warehouse as wh


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, small):
    return jobs._warehouse(spark, small)


def test_every_dimension_has_one_unknown_member(tables):
    for name in ("dim_user", "dim_organization", "dim_pull_request", "dim_branch", "dim_file",
                 "dim_commit"):
        assert tables[name].filter(F.col("pk_id") == -1).count() == 1, name
    assert tables["dim_date"].filter(F.col("date_key") == "-1").count() == 1
    assert tables["dim_time"].filter(F.col("time_key") == "-1").count() == 1


def test_primary_keys_are_unique_and_present(spark, small):
    rows = jobs.audit_primary_keys(spark, small).collect()
    assert len(rows) == 12
    for r in rows:
        assert r["null_keys"] == 0 and r["duplicate_keys"] == 0, r


def test_every_reference_resolves(spark, small):
    rows = jobs.audit_foreign_keys(spark, small).collect()
    assert len(rows) == 21
    assert all(r["orphans"] == 0 for r in rows), [r for r in rows if r["orphans"]]


def test_fact_has_one_row_per_event(spark, small, tables):
    events = jobs._events(spark, small)
    assert tables["fact_pull_request"].count() == events.select("id").distinct().count()


def test_lookups_keep_row_count(spark, small):
    counts = [r["rows"] for r in jobs.audit_join_counts(spark, small).orderBy("stage_no").collect()]
    assert len(counts) == 9 and len(set(counts)) == 1


def test_surrogate_keys_are_stable_across_builds(spark, small, tables, tmp_path):
    again = wh.ensure_warehouse(jobs._events(spark, small), str(tmp_path / "again"))
    for name in ("dim_user", "dim_pull_request", "fact_pull_request"):
        a = tables[name].select("pk_id").exceptAll(again[name].select("pk_id")).count()
        assert a == 0, name


def test_replayed_events_leave_the_star_unchanged(spark, small, tmp_path):
    events = jobs._events(spark, small)
    out = wh.check_replay_invariance(events, str(tmp_path / "once"), str(tmp_path / "twice"))
    for r in out.collect():
        assert r["rows_once"] == r["rows_twice"] and r["same_rows"], r


def test_export_leaves_only_data_files(spark, small, tmp_path):
    out = wh.export_bi_extracts(jobs._warehouse(spark, small), str(tmp_path / "exports"), 2)
    rows = {r["table_name"]: r for r in out.collect()}
    assert len(rows) == 12
    for name, r in rows.items():
        assert 1 <= r["files"] <= 2
        folder = tmp_path / "exports" / name
        assert all(f.name.startswith("part-") for f in folder.iterdir() if not f.name.startswith(".")), name


def test_catalog_tables_read_like_their_folders(spark, small):
    out = jobs.register_warehouse_catalog(spark, small, "starforge_test")
    assert out.filter("table_name = 'dim_user' AND column_name = 'pk_id'").first()["nullable"] is False
    assert spark.table("starforge_test.dim_user").count() == jobs._warehouse(spark, small)["dim_user"].count()
