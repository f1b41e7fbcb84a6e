"""Tables made straight from the feed, without the layers: values from hand-made events."""

from __future__ import annotations

import pytest
from made_events import EVENTS, FIRST, LINES, event, user
from pyspark.sql import functions as F

from starforge.plans import facts, metrics, staging
from starforge.sources.schema import EVENT_SCHEMA


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([(t,) for t in LINES], "line string").select(F.from_json("line", EVENT_SCHEMA).alias("e")).select("e.*")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_staged_users_have_every_role_and_profile_once(events):
    found = staging.stage_users(events)
    assert len(found.columns) == 32
    assert rows(found, "id", "followers", "name") == sorted([
        (1, 51, None), (1, None, None), (3, None, "Three"), (4, None, None), (5, None, None), (6, None, None), (7, None, None)], key=str)


def test_wide_table_has_a_row_for_each_combination(events):
    wide = staging.stage_event_payloads(events)
    expected = {e["id"]: 0 for e in EVENTS}
    for e in EVENTS:
        pr = e["payload"].get("pull_request", {})
        within = sum(max(1, len(c["files"] or [])) * max(1, len(c["parents"])) for c in pr.get("commits_list", []))
        expected[e["id"]] += max(1, len(pr.get("requested_reviewers", []))) * max(1, len(pr.get("assignees", []))) * max(1, within)
    assert {r["event_id"]: r["count"] for r in wide.groupBy("event_id").count().collect()} == expected
    first = wide.filter("event_id = '1' AND pull_request_assignees_item IS NOT NULL").first()
    assert (first["pull_request_commit_file_filename"], first["pull_request_head_repo_full_name"], first["actor_login"]) == (
        "src/a.py", "one/app", "user1")
    assert (first["create_at_date_temporal"], first["pull_request_base_repo_license"]["name"]) == ("2023-03-01", "MIT License")


def test_older_commit_table_drops_commits_without_files_or_parents(spark, events):
    assert staging.stage_commits(events).count() == 0
    child = FIRST | {"sha": "c3", "parents": [{"sha": "c1"}, {"sha": "c2"}]}
    more = spark.createDataFrame([(event("7", "2023-03-01T12:00:00Z", "opened", commits_list=[FIRST, child]),)] * 2,
                                 "e struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in EVENT_SCHEMA) + ">")
    assert rows(staging.stage_commits(more.select("e.*")), "sha", "file_filename", "parent_sha") == [
        ("c3", "src/a.py", "c1"), ("c3", "src/a.py", "c1"), ("c3", "src/a.py", "c2"), ("c3", "src/a.py", "c2")]


def test_event_facts_without_joins(events):
    found = rows(facts.extract_event_facts(events), "event_id", "closed_at_date", "merged_at_time", "create_at_time_temporal",
                 "assignee_group_id", "reviewers_group_id", "merged_by_id", "owner_id")
    assert found == [
        ("1", "Has not been closed", "Has not been merged", "10:00:00", 900, -1, None, 1),
        ("2", "Has not been closed", "Has not been merged", "10:00:00", -1, 900, None, 1),
        ("2", "Has not been closed", "Has not been merged", "10:00:00", -1, 900, None, 1),
        ("3", "2023-03-02", "10:00:00", "10:00:00", -1, -1, 3, 1),
        ("4", "Has not been closed", "Has not been merged", None, -1, -1, None, None)]
    assert rows(facts.extract_group_lists(events, "assignees"), "*") == [("1", 900, 5)]


def test_file_change_metrics(events):
    assert rows(metrics.file_change_metrics(events), "repo_full_name", "commit_month", "file_changes", "additions", "deletions",
                "patch_chars", "avg_gap_hours") == [("acme/app", "2023-03", 1, 2, 1, 2, None)]


def test_profiles_lack_what_short_ones_lack(spark):
    short = spark.createDataFrame([(event("8", "2023-03-01T12:00:00Z", "opened", assignee=user(9, name="not in a short profile")),)],
                                  "e struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in EVENT_SCHEMA) + ">")
    assert rows(staging.stage_users(short.select("e.*")).filter("id = 9"), "login", "type", "name", "site_admin") == [
        ("user9", "User", None, False)]
