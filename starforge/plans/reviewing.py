"""Who reviews and who writes: waits after review requests, commit authors, reviewer suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.times import hours_between, parse_utc
from starforge.operators.keys import latest_by
from starforge.plans.metrics import NEWEST, newest_pr_snapshots
from starforge.plans.staging import PR, event_number


def reviewer_response_by_repo(events: DataFrame) -> DataFrame:
    """Hours from each review request to the next event of its pull request, by repository."""
    rows = events.select(F.col("id").alias("event_id"), parse_utc("created_at").alias("event_at"),
                         event_number("id").alias("event_num"), F.col("payload.action").alias("action"),
                         F.col(PR)["id"].alias("pr_id"), F.col("repo.id").alias("repo_id"))
    once = latest_by(rows.filter(F.col("pr_id").isNotNull()), ["event_id"], NEWEST)
    following = F.lead("event_at").over(Window.partitionBy("pr_id").orderBy("event_at", "event_num"))
    waits = (once.withColumn("next_at", following).filter(F.col("action") == "review_requested")
             .withColumn("hours", hours_between("event_at", "next_at")))
    return waits.groupBy("repo_id").agg(
        F.count("*").alias("review_requests"), F.count("next_at").alias("answered_requests"),
        F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours"))


def _commits(events: DataFrame, *fields: Column) -> DataFrame:
    """Every copy of every commit: its event's time and number, its place in the list and ``fields``."""
    listed = events.select(parse_utc("created_at").alias("event_at"), event_number("id").alias("event_num"),
                           F.col(PR)["id"].alias("pr_id"), F.posexplode(F.col(PR)["commits_list"]).alias("place", "c"))
    return listed.select("event_at", "event_num", "pr_id", "place", F.col("c.sha").alias("commit_sha"), *fields)


def resolve_commit_authors(events: DataFrame) -> DataFrame:
    """Account behind each commit: the linked one, or the one that most commits of its address have.

    Only commits that need the address are joined by it, so that commits without one
    don't gather under a null key.
    """
    email = F.lower(F.regexp_replace("c.commit.author.email", "(?U)^\\s+|\\s+$", ""))
    copies = _commits(events, F.when(email != "", email).alias("author_email"), F.col("c.author.id").alias("user_id"))
    commits = latest_by(copies.filter(F.col("commit_sha").isNotNull()), ["commit_sha"], [*NEWEST, ("place", False)])
    linked = F.col("user_id").isNotNull()
    votes = (commits.filter(linked & F.col("author_email").isNotNull())
             .groupBy("author_email", "user_id").agg(F.count("*").alias("n")))
    owners = latest_by(votes, ["author_email"], [("n", True), ("user_id", False)]).select("author_email", "user_id")
    known = (commits.filter(linked | F.col("author_email").isNull())
             .select("commit_sha", "author_email", "user_id", F.when(linked, "account").otherwise("unresolved").alias("source")))
    asked = (commits.filter(~linked & F.col("author_email").isNotNull()).select("commit_sha", "author_email")
             .join(owners, "author_email", "left")
             .select("commit_sha", "author_email", "user_id", F.when(linked, "email").otherwise("unresolved").alias("source")))
    return known.unionByName(asked)


def suggest_reviewers(events: DataFrame, commit_events: DataFrame, k: int = 3) -> DataFrame:
    """For each open pull request, the ``k`` people who changed most of its files in other ones.

    ``events`` and ``commit_events`` are the same feed, read with the columns of pull
    requests and of commits.
    """
    requests = newest_pr_snapshots(events).select("pr_id", "repo_id", "state", "author_id").filter(F.col("repo_id").isNotNull())
    touched = (_commits(commit_events, F.col("c.author.id").alias("user_id"), F.col("c.author.type").alias("user_type"),
                        F.explode("c.files.filename").alias("filename"))
               .filter(F.col("filename").isNotNull())
               .select("pr_id", "commit_sha", "user_id", "user_type", "filename").distinct().join(requests, "pr_id"))
    wanted = (touched.filter(F.col("state") == "open")
              .select("repo_id", "filename", F.col("pr_id").alias("pull_request_id"), F.col("author_id").alias("owner_id"))
              .distinct())
    able = (touched.filter(F.col("user_id").isNotNull() & ~F.col("user_type").eqNullSafe("Bot"))
            .select("repo_id", "filename", "pr_id", "commit_sha", "user_id"))
    found = (wanted.join(able, ["repo_id", "filename"])
             .filter((F.col("pr_id") != F.col("pull_request_id")) & ~F.col("user_id").eqNullSafe(F.col("owner_id")))
             .groupBy("pull_request_id", "user_id")
             .agg(F.count_distinct("filename").alias("known_files"), F.count_distinct("commit_sha").alias("commits")))
    order = Window.partitionBy("pull_request_id").orderBy(F.desc("known_files"), F.desc("commits"), "user_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("pull_request_id", "rank", "user_id", "known_files", "commits"))
