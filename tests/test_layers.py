"""The two layers built from hand-made events: values of every table, from Parquet, lines and files of lines."""

from __future__ import annotations

import json

import pytest
from made_events import  LINES
from pyspark.sql import functions as F

from starforge.plans import staging
from starforge.plans import warehouse as wh
from starforge.plans.increments import load_warehouse_increment
from starforge.plans.model import TABLES, add_faults
from starforge.sources.schema import EVENT_SCHEMA


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([(t,) for t in LINES], "line string").select(F.from_json("line", EVENT_SCHEMA).alias("e")).select("e.*")


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("star"))


@pytest.fixture(scope="module")
def star(events, root):
    return wh.ensure_warehouse(events, root)


def rows(df, *columns, where="pk_id != -1"):
    return sorted((tuple(r) for r in df.filter(where).select(*columns).collect()), key=str)


def test_one_read_feeds_all_staged_tables(spark, events, tmp_path):
    found = {r["table_name"]: r["rows"] for r in wh.stage_raw_events(events, str(tmp_path)).collect()}
    assert found == {"users": staging.stage_users(events).count(), "organizations": 1, "events": 4, "members": 3,
                     "commits": 3, "commit_files": staging.stage_commit_files(events).count()}
    assert not [p for p in tmp_path.iterdir() if p.name.startswith("_")]
    staged = wh.staged_tables(spark, str(tmp_path))
    assert rows(staged["members"], "event_id", "role", "user_id", "listed", where="true") == [
        ("1", "assignee", 5, True), ("2", "assignee", 7, False), ("2", "reviewer", 6, True)]
    assert rows(staged["commit_files"], "event_id", "commit_sha", "file_ordinal", "filename", "patch_chars", "parent_ordinal",
                "parent_sha", where="true") == [
        ("1", "c1", 0, "src/a.py", 2, 0, None), ("2", "c1", 0, "src/a.py", 2, 0, None), ("2", "c2", None, None, None, 0, "c1")]
    assert rows(staged["commits"], "event_id", "commit_sha", "message", "total", "comment_count", "parent_count", where="true") == [
        ("1", "c1", "Start", 3, 1, 0), ("2", "c1", "Start", 3, 1, 0), ("2", "c2", " ", None, None, 1)]


def test_user_dimension(star):
    found = {r["user_id"]: r for r in star["dim_user"].collect()}
    assert sorted(found) == [-1, 1, 3, 4, 5, 6, 7]
    one, three, unknown = found[1], found[3], found[-1]
    assert (one["login"], one["name"], one["followers"], one["followers_category"], one["site_admin"], one["hireable"]) == (
        "user1", "Name not available", "51", "51 - 100", "User is not site admin", "Not available")
    assert (one["bio"], one["following_category"]) == ("Biography not available", "Following not available")
    assert (three["name"], three["updated_at"]) == ("Three", "2023-03-02T00:00:00Z")
    assert (unknown["pk_id"], unknown["login"], unknown["bio"]) == (-1, "Undefined", "Undefined")


def test_organization_dimension(star):
    assert rows(star["dim_organization"], "organization_id", "login", "description", "is_verified", "twitter_username",
                "followers_category", "has_repository_projects") == [
        (70, "acme", "Description not available", "Is verified", "Twitter not available", "16 - 50",
         "Repository projects not available")]


def test_pull_request_dimension(star):
    assert rows(star["dim_pull_request"], "pull_request_id", "number", "title", "body", "locked") == [
        (900, 12, "Fix it well", "No Pull Request body available", "Is locked")]


def test_branch_dimension(star):
    assert rows(star["dim_branch"], "repo_id", "branch_name", "branch_sha", "full_name_repo", "license_repo", "is_forked_repo",
                "forks_repo", "size_repo", "language_repo", "disabled_repo") == [
        (10, "main", "b1", "acme/app", "MIT License", "Has not been forked", 4, 7, "Languge not available", "Not available"),
        (20, "fix", "h1", "one/app", "License not available", "Has been forked", None, -1, "Languge not available", "Not available")]


def test_file_dimension(star):
    assert rows(star["dim_file"], "sha", "name", "path", "extension", "full_file_name", "language") == [
        ("File sha not available", "Not available", "Not available", "Not available", "Full filename not available", "Not available"),
        ("f1", "a.py", "src", "py", "src/a.py", "Python")]


def test_commit_dimension(star):
    assert rows(star["dim_commit"], "sha", "message", "message_with_good_practices", "changes", "comment_count",
                "pull_request_state", "pull_request_title", "pull_request_body", "pull_request_locked", "pull_request_merged") == sorted([
        ("Not available", "Message not available", "It could be better", 0, 0, "Not available", "Not available", "Not available",
         "Undefined", "Undefined"),
        ("Not available", "Message not available", "It could be better", 0, 0, "closed", "Fix it well", "Not available", "Locked", "Merged"),
        ("c1", "Start", "Good message", 3, 1, "open", "Fix it", "Why", "Unlocked", "Unmerged"),
        ("c1", "Start", "Good message", 3, 1, "open", "Fix it well", "Not available", "Unlocked", "Unmerged"),
        ("c2", "Empty value", "Good message", 0, 0, "open", "Fix it well", "Not available", "Unlocked", "Unmerged")], key=str)


def keys(star, table, natural):
    return {r[natural]: r["pk_id"] for r in star[table].select("pk_id", natural).collect()}


def test_bridges(star):
    users = keys(star, "dim_user", "user_id")
    assert rows(star["bridge_assignees"], "*", where="true") == [(-1, -1), (900, users[5])]
    assert rows(star["bridge_reviewers"], "*", where="true") == [(-1, -1), (900, users[6])]


def test_pull_request_fact(star):
    users, repos = keys(star, "dim_user", "user_id"), keys(star, "dim_branch", "repo_id")
    found = {r["event_id"]: r for r in star["fact_pull_request"].collect()}
    assert sorted(found) == ["1", "2", "3", "4"]
    last, bare = found["3"], found["4"]
    assert (last["actor_id"], last["merged_by_id"], last["owner_repo"]) == (users[1], users[3], users[1])
    assert (last["head_branch"], last["base_branch"]) == (repos[20], repos[10])
    assert last["organization_id"] == keys(star, "dim_organization", "organization_id")[70]
    assert (last["created_at_date"], last["created_at_time"], last["merged_at_date"], last["merged_at_time"]) == (
        "20230301", "100000", "2023-03-02", "10:00:00")
    assert (last["canceled"], last["merged"], last["mergeable"], last["different_time_pullrequest"]) == (
        "Is not canceled", "Is merged", "Not available", 24.0)
    assert [(found[i]["assignee_group_id"], found[i]["reviewers_group_id"]) for i in "123"] == [(900, -1), (-1, 900), (-1, -1)]
    assert (found["1"]["canceled"], found["1"]["additions"], found["1"]["deletions"]) == ("Not available", 5, -1)
    assert (bare["pull_request_id"], bare["user_id"], bare["created_at_date"], bare["updated_at_date"]) == (-1, -1, "-1", "Not available")
    assert (bare["canceled"], bare["different_time_pullrequest"]) == ("Is canceled", 0.0)


def test_file_changes_fact(star):
    users = keys(star, "dim_user", "user_id")
    newest = {r["sha"]: r["pk_id"] for r in star["dim_commit"].filter("pull_request_title = 'Fix it well'").collect()}
    found = rows(star["fact_file_changes"], "commit_id", "author_id", "committer_id", "additions", "bytes_changes", "file_status",
                 "committed_at_date", "committed_at_parent_date_full", "diferent_time_commit")
    assert found == sorted([
        (-1, -1, -1, 0, 0, "Not available", "-1", "Not available", 0.0),
        (-1, -1, -1, 0, 0, "Not available", "-1", "Not available", 0.0),
        (newest["c1"], users[1], users[4], 2, 2, "added", "20230301", "Not available", 0.0),
        (newest["c2"], users[1], -1, 0, 0, "Not available", "20230301", "2023-03-01 08:00:00", 1.5)], key=str)


def test_declared_tables_match_the_built_ones(star):
    for name, table in TABLES.items():
        kinds = {c: "string" if t.startswith("varchar") else t for c, t in table.types.items()}
        assert dict(star[name].dtypes) == kinds, name


def test_rows_that_the_declared_table_refuses(spark, star, tmp_path):
    table = TABLES["dim_pull_request"]
    some = spark.createDataFrame([(1, 1, 1, "é" * 75, "b", "Is locked"), (2, 2, None, "é" * 76, "b" * 251, "Is locked")],
                                 star["dim_pull_request"].schema)
    assert [r["faults"] for r in add_faults(some, table).orderBy("pk_id").collect()] == [[], ["number", "title", "body"]]
    out = wh.split_dimension_load(star | {"dim_pull_request": some}, str(tmp_path))
    assert rows(out, "*", where="table_name IN ('dim_pull_request', 'dim_branch')") == [("dim_branch", 3, 3, 0), ("dim_pull_request", 2, 1, 1)]
    found = wh.warehouse_columns(star | {"dim_pull_request": some}).filter("table_name = 'dim_pull_request'")
    assert rows(found, "column_name", "null_violations", "width_violations", where="null_violations + width_violations > 0") == [
        ("body", 0, 1), ("number", 1, 0), ("title", 0, 1)]


def test_exports_replace_each_other_and_survive_a_stop(spark, star, tmp_path):
    tables = {n: star[n] for n in ("dim_user", "bridge_reviewers")}
    for _ in range(2):
        out = wh.export_bi_extracts(tables, str(tmp_path))
    assert rows(out, "*", where="true") == [("bridge_reviewers", 1, 2), ("dim_user", 1, 7)]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["_replaced", "bridge_reviewers", "dim_user"]
    assert [p.suffix for p in (tmp_path / "dim_user").iterdir() if not p.name.startswith(".")] == [".parquet"]
    # As a run leaves it that stops before the new folder takes the old one's place.
    (tmp_path / "dim_user").rename(tmp_path / "_replaced" / "dim_user@9")
    wh.export_bi_extracts({"dim_user": star["dim_user"]}, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "dim_user")).count() == 7


def test_the_catalog_knows_references(spark, star, root):
    for _ in range(2):
        wh.register_warehouse_catalog(spark, root, "layers_test")
    found = rows(wh.catalog_references(spark, "layers_test"), "*", where="true")
    assert len(found) == 21 and ("fact_pull_request", "created_at_date", "dim_date.date_key") in found
    assert "pk_id" in str(spark.sql("SHOW TBLPROPERTIES layers_test.dim_user ('warehouse.key')").collect())
    assert spark.table("layers_test.dim_user").count() == 7
