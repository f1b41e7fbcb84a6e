"""Jobs on reviews, authors and changed feeds, over a few made-up events."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import calendars, metrics, reviewing
from starforge.sources.schema import EVENT_SCHEMA


def commit(sha, author, email, files=(), kind="User"):
    return {"sha": sha, "author": author and {"id": author, "type": kind},
            "commit": {"author": {"email": email}, "committer": {"date": "2023-02-03T00:00:00Z"}},
            "files": [{"sha": f"{sha}-{f}", "filename": f, "additions": 2, "deletions": None} for f in files]}


def event(number, at, action, pr, state="open", owner=1, commits=()):
    return {"id": str(number), "created_at": f"2023-01-{at}Z", "repo": {"id": 5}, "payload": {"action": action, "pull_request": {
        "id": pr, "state": state, "user": {"id": owner}, "base": {"repo": {"id": 5}}, "commits_list": list(commits)}}}


@pytest.fixture(scope="module")
def events(spark):
    ann, bob = commit("a1", 7, " Ann@x.example ", ["m.py", "n.py"]), commit("b1", 8, "bob@x.example", ["m.py"])
    rows = [
        event(10, "02T00:00:00", "review_requested", 1, commits=[commit("o1", 1, None, ["m.py", "n.py", "o.py"])]),
        event(9, "02T06:00:00", "review_requested", 1, commits=[commit("o1", 1, None, ["m.py", "n.py", "o.py"])]),
        event(11, "01T00:00:00", "opened", 2, "closed", 2, [ann, bob, commit("c1", None, "ANN@x.example", ["o.py"])]),
        event(12, "03T00:00:00", "closed", 2, "closed", 2, [ann, commit("r1", 66, "r@x.example", ["m.py"], "Bot")]),
        event(13, "04T00:00:00", "review_requested", 3, "closed", 3, [commit("d1", None, "who@x.example")]),
    ]
    rows.append(rows[0])
    lines = spark.createDataFrame([(json.dumps(r),) for r in rows], "line string")
    return lines.select(F.from_json("line", EVENT_SCHEMA).alias("e")).select("e.*")


def test_waits_after_requests(events):
    assert [tuple(r) for r in reviewing.reviewer_response_by_repo(events).collect()] == [(5, 3, 1, 6.0, 6.0)]


def test_authors_by_account_and_address(events):
    found = {r["commit_sha"]: (r["author_email"], r["user_id"], r["source"])
             for r in reviewing.resolve_commit_authors(events).collect()}
    assert found == {
        "a1": ("ann@x.example", 7, "account"), "b1": ("bob@x.example", 8, "account"), "o1": (None, 1, "account"),
        "c1": ("ann@x.example", 7, "email"), "r1": ("r@x.example", 66, "account"), "d1": ("who@x.example", None, "unresolved")}


def test_suggested_reviewers(events):
    found = sorted(tuple(r) for r in reviewing.suggest_reviewers(events, events).collect())
    assert found == [(1, 1, 7, 2, 1), (1, 2, 8, 1, 1)]


def test_churn_counts_each_changed_file_once(events):
    rows = metrics.commit_file_churn_by_language_month(events).collect()
    assert [tuple(r) for r in rows] == [("Python", "2023-02", 8, 5, 16, 0, 16)]


def test_refreshed_dates(spark):
    rows = [(20210101, "2021-01-01", "satur"), (20210101, "2021-01-01", None), (-1, "Undefined", "x"), (-1, "Undefined", "y"),
            (7, "no day", "Monday")]
    fresh = calendars.refresh_date_dimension(spark.createDataFrame(rows, "date_key bigint, date string, day_of_week string"))
    expected = {(20210101, "2021-01-01", "Friday", 53), (-1, "Undefined", "Undefined", 0), (7, "no day", None, None)}
    for dim in (fresh, calendars.refresh_date_dimension(fresh)):
        assert sorted(map(tuple, dim.collect()), key=str) == sorted(expected, key=str)


def test_a_changed_feed_gets_a_new_warehouse(spark, data_root, tmp_path):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "pr_events.parquet"))
    ids = [r["id"] for r in feed.select("id").distinct().orderBy("id").limit(6).collect()]
    for kept in (ids, ids[:2]):
        feed.filter(F.col("id").isin(kept)).write.mode("overwrite").parquet(str(tmp_path / "pr_events.parquet"))
        assert {r["event_id"] for r in jobs.fact_pull_request(spark, str(tmp_path)).select("event_id").collect()} == set(kept)
