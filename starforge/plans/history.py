"""What became of pull requests, repositories and contributors over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.times import parse_utc
from starforge.operators.keys import latest_by
from starforge.plans.metrics import NEWEST, newest_pr_snapshots
from starforge.plans.staging import PR, dedupe_by_key, event_number


def fact_pull_request_lifecycle(events: DataFrame) -> DataFrame:
    """One row per pull request: the times of its milestones, its reopenings and the hours it was open.

    State and opening come from its last event. A stretch between two events counts as
    open if the earlier one saw the pull request open.
    """
    pr = F.col(PR)
    once = dedupe_by_key(events.select(
        F.col("id").alias("event_id"), parse_utc("created_at").alias("event_at"), event_number("id").alias("event_num"),
        F.col("payload.action").alias("action"), pr["id"].alias("pull_request_id"), pr["base"]["repo"]["id"].alias("repo_id"),
        pr["state"].alias("state"), parse_utc(pr["created_at"]).alias("opened_at"), parse_utc(pr["merged_at"]).alias("merged_at"),
    ).filter(F.col("pull_request_id").isNotNull()), ["event_id"])
    following = F.lead("event_at").over(Window.partitionBy("pull_request_id").orderBy("event_at", "event_num"))
    open_seconds = F.when(F.col("state") == "open", F.unix_micros(following) - F.unix_micros("event_at")) / 1_000_000

    def when_done(action: str, pick) -> Column:
        return pick(F.when(F.col("action") == action, F.col("event_at")))

    last = F.max_by(F.struct("repo_id", "state", "opened_at", "merged_at"), F.struct("event_at", "event_num"))
    found = once.withColumn("open_seconds", open_seconds).groupBy("pull_request_id").agg(
        last.alias("last"),
        when_done("review_requested", F.min).alias("first_review_requested_at"),
        when_done("synchronize", F.max).alias("last_pushed_at"),
        when_done("closed", F.min).alias("first_closed_at"),
        F.count_if(F.col("action") == "reopened").alias("times_reopened"),
        F.count("*").alias("events"),
        (F.coalesce(F.sum("open_seconds"), F.lit(0.0)) / 3600).alias("hours_open"))
    return found.select("pull_request_id", "last.repo_id", "last.state", "last.opened_at", "first_review_requested_at",
                        "last_pushed_at", "first_closed_at", "last.merged_at", "times_reopened", "events", "hours_open")


def repository_daily_snapshot(events: DataFrame) -> DataFrame:
    """Stars, forks and open issues of every base repository on each day from its first event on.

    Days without events repeat the snapshot of the last one before, with 0 events. Events
    are reduced to one row per repository and day before any day is filled in.
    """
    repo = F.col(PR)["base"]["repo"]
    counts = ("stargazers_count", "forks_count", "open_issues_count")
    once = dedupe_by_key(events.select(
        F.col("id").alias("event_id"), parse_utc("created_at").alias("event_at"), event_number("id").alias("event_num"),
        repo["id"].alias("repo_id"), *[repo[c].alias(c) for c in counts]).filter(F.col("repo_id").isNotNull()), ["event_id"])
    days = (once.groupBy("repo_id", F.to_date("event_at").alias("day"))
            .agg(F.max_by(F.struct(*counts), F.struct("event_at", "event_num")).alias("seen"), F.count("*").alias("events")))
    end = days.agg(F.max("day").alias("end"))  # one row
    until = F.date_sub(F.lead("day").over(Window.partitionBy("repo_id").orderBy("day")), 1)
    filled = (days.withColumn("until", until).join(F.broadcast(end))
              .select("repo_id", "seen", "events", F.col("day").alias("first"),
                      F.explode(F.sequence("day", F.coalesce("until", "end"))).alias("day")))
    return filled.select("repo_id", "day", "seen.*",
                         F.when(F.col("day") == F.col("first"), F.col("events")).otherwise(F.lit(0)).cast("long").alias("events"))


def contributor_retention(events: DataFrame) -> DataFrame:
    """Of the authors whose first pull request falls in a month, how many opened one in each later month."""
    opened = newest_pr_snapshots(events).filter("author_id IS NOT NULL AND created_ts IS NOT NULL")
    active = opened.select("author_id", F.trunc("created_ts", "month").alias("month")).distinct()
    cohorts = active.groupBy("author_id").agg(F.min("month").alias("cohort_month"))
    # From here on there is at most one row for each pair of months.
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(cohorts, "author_id").groupBy("cohort_month", since).agg(F.count("*").alias("active_authors"))
    sizes = counts.filter("months_since = 0").select("cohort_month", F.col("active_authors").alias("authors"))
    last = counts.agg(F.max(F.expr("add_months(cohort_month, months_since)")).alias("last"))
    grid = sizes.join(F.broadcast(last)).select("cohort_month", "authors", F.explode(F.sequence(
        F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    number = F.coalesce("active_authors", F.lit(0).cast("long"))
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "authors", number.alias("active_authors"), (number / F.col("authors")).alias("retention"))


# ---------------------------------------------------------------- files and the people who know them


def changed_files(commit_events: DataFrame) -> DataFrame:
    """Distinct (pr_id, filename) over all commits of all events of each pull request."""
    return (commit_events.select(F.col(PR)["id"].alias("pr_id"), F.explode(F.col(PR)["commits_list"]).alias("c"))
            .select("pr_id", F.explode("c.files.filename").alias("filename"))
            .filter(F.col("pr_id").isNotNull() & F.col("filename").isNotNull()).distinct())


def files_changed_together(events: DataFrame, commit_events: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of files that at least ``least`` pull requests of a repository change both, and how surely
    a change of one brings a change of the other.

    Files that fewer pull requests change can't be in a pair, and are left out before
    files of one pull request are paired.
    """
    repos = newest_pr_snapshots(events).filter(F.col("repo_id").isNotNull()).select("pr_id", "repo_id")
    touched = changed_files(commit_events).join(repos, "pr_id")
    often = touched.groupBy("repo_id", "filename").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    kept = touched.join(often, ["repo_id", "filename"])
    a = kept.select("pr_id", "repo_id", F.col("filename").alias("file_a"), F.col("n").alias("n_a"))
    b = kept.select("pr_id", F.col("filename").alias("file_b"), F.col("n").alias("n_b"))
    pairs = (a.join(b, "pr_id").filter(F.col("file_a") < F.col("file_b"))
             .groupBy("repo_id", "file_a", "file_b", "n_a", "n_b").agg(F.count("*").alias("pull_requests"))
             .filter(F.col("pull_requests") >= least))
    return pairs.select("repo_id", "file_a", "file_b", "pull_requests", (F.col("pull_requests") / F.col("n_a")).alias("a_brings_b"),
                        (F.col("pull_requests") / F.col("n_b")).alias("b_brings_a"))


def find_overlapping_pull_requests(events: DataFrame, commit_events: DataFrame) -> DataFrame:
    """Pairs of open pull requests into the same branch that change the same files."""
    pr = F.col(PR)
    seen = events.select(pr["id"].alias("pr_id"), parse_utc("created_at").alias("event_at"), event_number("id").alias("event_num"),
                         pr["state"].alias("state"), pr["base"]["repo"]["id"].alias("repo_id"), pr["base"]["ref"].alias("branch"))
    waiting = (latest_by(seen.filter(F.col("pr_id").isNotNull()), ["pr_id"], NEWEST)
               .filter("state = 'open' AND repo_id IS NOT NULL AND branch IS NOT NULL").select("pr_id", "repo_id", "branch"))
    files = changed_files(commit_events).join(waiting, "pr_id")
    one = files.withColumnRenamed("pr_id", "pull_request_id")
    other = files.withColumnRenamed("pr_id", "other_pull_request_id")
    return (one.join(other, ["repo_id", "branch", "filename"])
            .filter(F.col("pull_request_id") < F.col("other_pull_request_id"))
            .groupBy("pull_request_id", "other_pull_request_id", "repo_id", "branch").agg(F.count("*").alias("shared_files")))


def knowledge_concentration_by_repo(commit_events: DataFrame, authors: DataFrame) -> DataFrame:
    """The fewest authors who together wrote half of a repository's changed lines.

    ``authors`` has the account of each commit, as
    :func:`~starforge.plans.reviewing.resolve_commit_authors` finds it.
    """
    pr = F.col(PR)
    copies = (commit_events.select(pr["base"]["repo"]["id"].alias("repo_id"), parse_utc("created_at").alias("event_at"),
                                   event_number("id").alias("event_num"), F.posexplode(pr["commits_list"]).alias("place", "c"))
              .select("repo_id", "event_at", "event_num", "place", F.col("c.sha").alias("commit_sha"),
                      F.coalesce("c.stats.total", F.lit(0)).alias("total"))
              .filter(F.col("repo_id").isNotNull() & F.col("commit_sha").isNotNull()))
    # The newest copy in any repository has a commit's lines; each repository that carries it counts them.
    newest = latest_by(copies, ["commit_sha"], [*NEWEST, ("place", False)]).select("commit_sha", "total")
    commits = (copies.select("repo_id", "commit_sha").distinct().join(newest, "commit_sha")
               .join(authors.select("commit_sha", "user_id"), "commit_sha", "left"))
    per_author = commits.groupBy("repo_id", "user_id").agg(F.sum("total").alias("n"))
    order = Window.partitionBy("repo_id", F.col("user_id").isNull()).orderBy(F.desc("n"), "user_id")
    known = F.col("user_id").isNotNull()
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.sum("n").over(Window.partitionBy("repo_id", F.col("user_id").isNull()))
    ranked = per_author.withColumns({"before": before, "whole": whole})
    lines = F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0))
    return ranked.groupBy("repo_id").agg(
        F.count("user_id").alias("authors"), lines.alias("lines"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unattributed_lines"),
        F.count_if(known & (F.col("before") * 2 < F.col("whole"))).alias("key_authors"),
        F.when(lines > 0, F.max(F.when(known, F.col("n"))) / lines).alias("top_author_share"))
