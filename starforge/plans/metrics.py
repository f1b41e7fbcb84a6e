"""Analyses over the event feed: the measures the BI dashboards aggregate.

Most count each pull request once at its newest snapshot (greatest event time,
then greatest numeric event id). All aggregate with hash aggregates that Spark
combines on the map side, so a repository or bot that owns a large share of
the events is reduced per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.files import file_extension, labelled_language, good_message, language_of
from starforge.functions.times import (
    day_period,
    hours_between,
    is_holiday,
    month_text,
    parse_utc,
    week_start,
)
from starforge.operators.joins import join_by_text
from starforge.operators.keys import latest_by
from starforge.plans.staging import PR, commit_file_rows, dedupe_by_key, event_commit_lists, event_number

NEWEST = [("event_at", True), ("event_num", True)]


def pr_snapshot_rows(events: DataFrame) -> DataFrame:
    """(pull request, event) rows with the snapshot fields the analyses use."""
    pr = F.col(PR)
    return events.select(
        F.col("id").alias("event_id"),
        parse_utc("created_at").alias("event_at"),
        event_number("id").alias("event_num"),
        F.col("payload.action").alias("action"),
        pr["id"].alias("pr_id"),
        pr["state"].alias("state"),
        pr["merged"].alias("merged"),
        parse_utc(pr["created_at"]).alias("created_ts"),
        parse_utc(pr["merged_at"]).alias("merged_ts"),
        pr["base"]["repo"]["id"].alias("repo_id"),
        pr["base"]["repo"]["full_name"].alias("repo_full_name"),
        pr["head"]["repo"]["id"].alias("head_repo_id"),
        pr["user"]["id"].alias("author_id"),
        pr["user"]["type"].alias("author_type"),
        pr["author_association"].alias("author_association"),
        F.col("org.id").alias("org_id"),
        F.col("org.type").alias("org_type"),
        *[pr[m].alias(m) for m in ("additions", "deletions", "changed_files", "commits",
                                   "comments", "review_comments")],
    )


def newest_pr_snapshots(events: DataFrame) -> DataFrame:
    """Each pull request once, at its newest snapshot."""
    rows = pr_snapshot_rows(events).filter(F.col("pr_id").isNotNull())
    return latest_by(rows, ["pr_id"], NEWEST)


def _sum_skipping(c: str):
    return F.coalesce(F.sum(F.when(F.col(c) != -1, F.col(c))), F.lit(0)).cast("bigint")


def pull_request_metrics(events: DataFrame) -> DataFrame:
    """Additive PR measures by base repository and month of creation."""
    snaps = newest_pr_snapshots(events)
    return (snaps.groupBy(F.col("repo_full_name"), month_text("created_ts").alias("created_month"))
            .agg(F.count("*").alias("pull_requests"),
                 *[_sum_skipping(m).alias(m) for m in ("additions", "deletions", "changed_files",
                                                      "commits", "comments", "review_comments")]))


def merged_hours(events: DataFrame) -> DataFrame:
    """Newest snapshots of merged PRs with their hours from creation to merge."""
    snaps = newest_pr_snapshots(events)
    return (snaps.filter(F.col("merged") & F.col("created_ts").isNotNull()
                         & F.col("merged_ts").isNotNull())
            .withColumn("hours", hours_between("created_ts", "merged_ts")))


def time_to_merge_by_repo_month(events: DataFrame) -> DataFrame:
    m = merged_hours(events)
    return (m.groupBy("repo_full_name", month_text("merged_ts").alias("merge_month"))
            .agg(F.count("*").alias("merged_pull_requests"), F.avg("hours").alias("avg_hours"),
                 F.max("hours").alias("max_hours")))


def cancellation_rate_by_organization(events: DataFrame) -> DataFrame:
    snaps = newest_pr_snapshots(events).filter(F.col("state") == "closed")
    org = F.when((F.col("org_type") == "Organization") & F.col("org_id").isNotNull(),
                 F.col("org_id")).otherwise(F.lit(-1).cast("bigint"))
    return (snaps.groupBy(org.alias("organization_id"))
            .agg(F.count("*").alias("closed_pull_requests"),
                 F.count_if(~F.coalesce(F.col("merged"), F.lit(False))).alias("canceled"))
            .withColumn("cancel_rate", F.col("canceled") / F.col("closed_pull_requests")))


def outcomes_by_author_association(events: DataFrame) -> DataFrame:
    snaps = newest_pr_snapshots(events)
    merged = F.coalesce(F.col("merged"), F.lit(False))
    closed = F.col("state") == "closed"
    return (snaps.groupBy("author_association")
            .agg(F.count("*").alias("pull_requests"),
                 F.count_if(F.col("state") == "open").alias("open"),
                 F.count_if(closed & merged).alias("merged"),
                 F.count_if(closed & ~merged).alias("canceled")))


def cross_repo_pr_share(events: DataFrame) -> DataFrame:
    snaps = newest_pr_snapshots(events)
    head, base = F.col("head_repo_id"), F.col("repo_id")
    return (snaps.groupBy("repo_id")
            .agg(F.count("*").alias("pull_requests"),
                 F.count_if(head.isNotNull() & (head != base)).alias("from_fork"),
                 F.count_if(head.isNotNull() & (head == base)).alias("same_repo"),
                 F.count_if(head.isNull()).alias("head_deleted")))


def top_authors_by_repo(events: DataFrame, k: int = 3) -> DataFrame:
    snaps = newest_pr_snapshots(events).filter(F.col("merged") & F.col("author_id").isNotNull())
    counts = snaps.groupBy("repo_id", F.col("author_id").alias("user_id")).agg(
        F.count("*").alias("merged_pull_requests"))
    w = Window.partitionBy("repo_id").orderBy(F.desc("merged_pull_requests"), F.asc("user_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("repo_id", F.col("rank").cast("int"), "user_id", "merged_pull_requests"))


def _member_pairs(events: DataFrame, lists: list[str], single: str | None = None) -> DataFrame:
    pr = F.col(PR)
    arrays = [F.coalesce(pr[c], F.array()) for c in lists]
    if single:
        arrays.append(F.array(pr[single]))
    return (events.select(pr["id"].alias("pr_id"), F.explode(F.concat(*arrays)).alias("u"))
            .select("pr_id", F.col("u.id").alias("user_id"))
            .filter(F.col("pr_id").isNotNull() & F.col("user_id").isNotNull())
            .distinct())


def reviewer_workload(events: DataFrame, users: DataFrame) -> DataFrame:
    """``users`` is the user dimension (for logins)."""
    pairs = _member_pairs(events, ["requested_reviewers"])
    snaps = newest_pr_snapshots(events).select("pr_id", "merged")
    logins = users.filter(F.col("pk_id") != -1).select("user_id", "login")
    return (pairs.join(snaps, "pr_id", "left")
            .groupBy("user_id")
            .agg(F.count("*").alias("pull_requests"),
                 F.count_if(F.coalesce(F.col("merged"), F.lit(False))).alias("merged_pull_requests"))
            .join(logins, "user_id", "left")
            .select("user_id", "login", "pull_requests", "merged_pull_requests"))


def assignee_workload(events: DataFrame) -> DataFrame:
    pairs = _member_pairs(events, ["assignees"], single="assignee")
    snaps = newest_pr_snapshots(events).select("pr_id", "state")
    return (pairs.join(snaps, "pr_id", "left")
            .groupBy("user_id")
            .agg(F.count("*").alias("pull_requests"),
                 F.count_if(F.col("state") == "open").alias("open_pull_requests")))


def newest_commits(events: DataFrame) -> DataFrame:
    """Distinct (PR id, commit sha), from the PR's newest event carrying the commit."""
    pr = F.col(PR)
    rows = (events.select(parse_utc("created_at").alias("event_at"),
                          event_number("id").alias("event_num"),
                          pr["id"].alias("pr_id"),
                          pr["base"]["repo"]["id"].alias("repo_id"),
                          F.explode(pr["commits_list"]).alias("c"))
            .filter(F.col("c.sha").isNotNull())
            .select("event_at", "event_num", "pr_id", "repo_id",
                    F.col("c.sha").alias("commit_sha"),
                    F.col("c.commit.message").alias("message"),
                    F.coalesce(F.size("c.parents"), F.lit(0)).alias("parent_count")))
    return latest_by(rows, ["pr_id", "commit_sha"], NEWEST)


def commit_message_quality_by_repo(events: DataFrame) -> DataFrame:
    c = newest_commits(events)
    return (c.groupBy("repo_id")
            .agg(F.count("*").alias("commits"),
                 F.count_if(good_message("message")).alias("good_messages"))
            .withColumn("good_share", F.col("good_messages") / F.col("commits")))


def merge_commit_share_by_repo(events: DataFrame) -> DataFrame:
    c = newest_commits(events)
    return (c.groupBy("repo_id")
            .agg(F.count("*").alias("commits"),
                 F.count_if(F.col("parent_count") >= 2).alias("merge_commits"),
                 F.count_if(F.col("parent_count") <= 0).alias("root_commits"))
            .withColumn("merge_share", F.col("merge_commits") / F.col("commits")))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct event id with its time, action and PR fields."""
    pr = F.col(PR)
    rows = events.select(F.col("id").alias("event_id"), parse_utc("created_at").alias("event_at"),
                         event_number("id").alias("event_num"),
                         F.col("payload.action").alias("action"), pr["id"].alias("pr_id"),
                         pr["state"].alias("state"), pr["merged"].alias("merged"),
                         parse_utc(pr["created_at"]).alias("created_ts"),
                         pr["base"]["repo"]["id"].alias("repo_id"))
    return dedupe_by_key(rows, ["event_id"])


def activity_by_day_period(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    return ev.groupBy(day_period(F.hour("event_at")).alias("period"), "action").agg(
        F.count("*").alias("events"))


def holiday_activity(events: DataFrame, year: int = 2023) -> DataFrame:
    from starforge.plans.calendars import date_spine

    pr = F.col(PR)
    prs = (events.select(pr["id"].alias("pr_id"), parse_utc(pr["created_at"]).alias("created_ts"))
           .filter(F.col("pr_id").isNotNull())
           .groupBy("pr_id").agg(F.min("created_ts").alias("created_ts"))
           .select(F.to_date("created_ts").alias("d"))
           .filter(F.year("d") == year))
    label = F.when(is_holiday("d"), F.lit("Holiday")).otherwise(F.lit("Non-holiday"))
    counts = prs.groupBy(label.alias("holiday_indicator")).agg(F.count("*").alias("pull_requests"))
    days = (date_spine(events.sparkSession, f"{year}-01-01", f"{year}-12-31")
            .groupBy(label.alias("holiday_indicator")).agg(F.count("*").cast("int").alias("days")))
    return (days.join(counts, "holiday_indicator", "left")
            .select("holiday_indicator", "days",
                    F.coalesce("pull_requests", F.lit(0).cast("bigint")).alias("pull_requests"))
            .withColumn("per_day", F.col("pull_requests") / F.col("days")))


def user_band_distribution(users: DataFrame) -> DataFrame:
    """``users`` is the user dimension."""
    u = users.filter(F.col("pk_id") != -1)
    bands = u.select(F.explode(F.array(
        F.struct(F.lit("followers").alias("measure"), F.col("followers_category").alias("band")),
        F.struct(F.lit("public_repos").alias("measure"),
                 F.col("public_repos_category").alias("band")))).alias("b")).select("b.*")
    return bands.groupBy("measure", "band").agg(F.count("*").alias("users"))


def file_changes(events: DataFrame) -> DataFrame:
    """Distinct (PR id, commit sha, file sha, filename) over all commits, with the
    base repository and per-file values."""
    pr = F.col(PR)
    rows = (events.select(pr["id"].alias("pr_id"), pr["base"]["repo"]["id"].alias("repo_id"),
                          F.explode(pr["commits_list"]).alias("c"))
            .select("pr_id", "repo_id", F.col("c.sha").alias("commit_sha"),
                    F.explode("c.files").alias("f"))
            .select("pr_id", "commit_sha", F.col("f.sha").alias("file_sha"),
                    F.col("f.filename").alias("filename"), "repo_id",
                    F.col("f.additions").alias("additions"),
                    F.col("f.deletions").alias("deletions")))
    return dedupe_by_key(rows, ["pr_id", "commit_sha", "file_sha", "filename"])


def lines_changed_by_language(events: DataFrame) -> DataFrame:
    ch = file_changes(events)
    lang = labelled_language(file_extension("filename"))
    zero = F.lit(0).cast("bigint")
    return (ch.groupBy(lang.alias("language"))
            .agg(F.count("*").alias("file_changes"),
                 F.coalesce(F.sum(F.coalesce("additions", zero)), zero).alias("additions"),
                 F.coalesce(F.sum(F.coalesce("deletions", zero)), zero).alias("deletions"),
                 F.count_distinct(F.struct("file_sha", "filename")).alias("files")))


def commit_file_churn_by_language_month(events: DataFrame) -> DataFrame:
    """Lines changed per language and commit month; each changed file counts as its newest event has it."""
    pr = F.col(PR)
    listed = events.select(parse_utc("created_at").alias("event_at"), event_number("id").alias("event_num"),
                           pr["id"].alias("pr_id"), F.posexplode(pr["commits_list"]).alias("commit_place", "c"))
    files = listed.select("event_at", "event_num", "pr_id", "commit_place", F.col("c.sha").alias("commit_sha"),
                          month_text(parse_utc("c.commit.committer.date")).alias("commit_month"),
                          F.posexplode("c.files").alias("file_place", "f"))
    rows = files.select("*", F.col("f.sha").alias("file_sha"), F.col("f.filename").alias("filename"),
                        *[F.coalesce(F.col("f")[m], F.lit(0)).alias(m) for m in ("additions", "deletions")]).drop("f")
    newest = latest_by(rows, ["pr_id", "commit_sha", "file_sha", "filename"],
                       [*NEWEST, ("commit_place", False), ("file_place", False)])
    return (newest.groupBy(labelled_language(file_extension("filename")).alias("language"), "commit_month")
            .agg(F.count("*").alias("file_changes"), F.count_distinct("commit_sha").alias("commits"),
                 F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"))
            .withColumn("lines_changed", F.col("additions") + F.col("deletions")))


def top_repos_by_churn(events: DataFrame, k: int = 10) -> DataFrame:
    ch = file_changes(events)
    zero = F.lit(0).cast("bigint")
    churn = (ch.filter(F.col("repo_id").isNotNull()).groupBy("repo_id")
             .agg(F.sum(F.coalesce("additions", zero) + F.coalesce("deletions", zero)).alias("churn")))
    top = churn.orderBy(F.desc("churn"), F.asc("repo_id")).limit(k)
    pr = F.col(PR)
    named = events.select(pr["base"]["repo"]["id"].alias("repo_id"),
                          pr["base"]["repo"]["full_name"].alias("repo_full_name"),
                          parse_utc("created_at").alias("event_at"),
                          event_number("id").alias("event_num"))
    names = latest_by(named.filter(F.col("repo_id").isNotNull()), ["repo_id"], NEWEST)
    w = Window.orderBy(F.desc("churn"), F.asc("repo_id"))
    return (top.join(names, "repo_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "repo_id",
                    F.col("repo_full_name").alias("full_name"), "churn"))


def file_commit_pairs(events: DataFrame) -> DataFrame:
    """Distinct (base repository, commit sha, filename) with both present."""
    pr = F.col(PR)
    return (events.select(pr["base"]["repo"]["id"].alias("repo_id"),
                          F.explode(pr["commits_list"]).alias("c"))
            .select("repo_id", F.col("c.sha").alias("commit_sha"),
                    F.explode("c.files.filename").alias("filename"))
            .filter(F.col("commit_sha").isNotNull() & F.col("filename").isNotNull())
            .distinct())


def top_files_by_change_count(events: DataFrame, k: int = 5) -> DataFrame:
    counts = file_commit_pairs(events).groupBy("repo_id", "filename").agg(
        F.count("*").alias("commits"))
    w = Window.partitionBy("repo_id").orderBy(F.desc("commits"), F.asc("filename"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("repo_id", F.col("rank").cast("int"), "filename", "commits"))


def approx_top_changed_files(events: DataFrame, k: int = 50) -> DataFrame:
    """Heavy hitters among (repository, file) by distinct commits.

    Counts are exact (distinct pairs, then a map-side-combined count), which is
    within any error bound; only the ``k`` largest reach the driver, through a
    distributed top-k."""
    counts = file_commit_pairs(events).groupBy("repo_id", "filename").agg(
        F.count("*").alias("commits"))
    top = counts.orderBy(F.desc("commits"), F.asc("repo_id"), F.asc("filename")).limit(k)
    w = Window.orderBy(F.desc("commits"), F.asc("repo_id"), F.asc("filename"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "repo_id", "filename",
                      "commits")


def weekly_pr_throughput(events: DataFrame) -> DataFrame:
    ev = distinct_events(events).filter(F.col("event_at").isNotNull())
    merged = F.coalesce(F.col("merged"), F.lit(False))
    action = F.col("action")

    def pr_or_null(cond):
        return F.when(cond, F.col("pr_id"))

    out = (ev.groupBy(week_start("event_at").alias("week_start"))
           .agg(F.count_distinct(pr_or_null(action == "opened")).alias("opened"),
                F.count_distinct(pr_or_null((action == "closed") & merged)).alias("merged"),
                F.count_distinct(pr_or_null((action == "closed") & ~merged)).alias(
                    "closed_unmerged")))
    return out.filter((F.col("opened") + F.col("merged") + F.col("closed_unmerged")) > 0)


def open_pr_backlog_daily(events: DataFrame, year: int = 2023) -> DataFrame:
    """Open PRs at the end of each day of ``year``.

    Each PR's state changes become intervals of days [day of change, day of
    the next change); open intervals add +1 on their first day and -1 after
    their last. Only the per-day sums (one row per day) are then accumulated in
    day order, so no PR's history is expanded day by day."""
    from starforge.plans.calendars import date_spine

    ev = distinct_events(events).filter(F.col("pr_id").isNotNull() & F.col("event_at").isNotNull())
    ev = ev.withColumn("day", F.to_date("event_at"))
    last_of_day = latest_by(ev, ["pr_id", "day"], NEWEST)
    w = Window.partitionBy("pr_id").orderBy("day")
    first = F.to_date(F.lit(f"{year}-01-01"))
    after = F.to_date(F.lit(f"{year + 1}-01-01"))
    spans = (last_of_day.select("pr_id", "day", "state",
                                F.lead("day").over(w).alias("next_day"))
             .filter(F.col("state") == "open")
             .select(F.greatest("day", first).alias("start"),
                     F.least(F.coalesce("next_day", after), after).alias("stop"))
             .filter(F.col("start") < F.col("stop")))
    deltas = (spans.select(F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("stop").alias("day"), F.lit(-1).alias("delta")))).alias("x"))
        .select("x.*").groupBy("day").agg(F.sum("delta").alias("delta")))
    days = date_spine(events.sparkSession, f"{year}-01-01", f"{year}-12-31").select(
        F.col("d").alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(deltas, "day", "left")
            .select("day", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint")
                    .alias("open_pull_requests")))


def repo_license_language_profile(branches: DataFrame) -> DataFrame:
    """``branches`` is the branch dimension."""
    b = branches.filter(F.col("pk_id") != -1)
    return b.groupBy("language_repo", "license_repo").agg(
        F.count("*").alias("repositories"),
        F.count_if(F.col("is_forked_repo") == "Has been forked").alias("forked"))


def review_request_latency_by_repo(events: DataFrame) -> DataFrame:
    ev = distinct_events(events).filter(F.col("pr_id").isNotNull())
    per_pr = (ev.groupBy("pr_id")
              .agg(F.min(F.when(F.col("action") == "review_requested", F.col("event_at")))
                   .alias("first_request"),
                   F.min("created_ts").alias("created_ts"),
                   F.max_by("repo_id", F.struct("event_at", "event_num")).alias("repo_id"))
              .filter(F.col("first_request").isNotNull() & F.col("created_ts").isNotNull())
              .withColumn("hours", hours_between("created_ts", "first_request")))
    return per_pr.groupBy("repo_id").agg(
        F.count("*").alias("requested_pull_requests"), F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"))


def bot_share_by_month(events: DataFrame) -> DataFrame:
    rows = pr_snapshot_rows(events).filter(F.col("pr_id").isNotNull())
    per_pr = rows.groupBy("pr_id").agg(
        F.min("created_ts").alias("created_ts"),
        F.max(F.coalesce(F.col("author_type") == "Bot", F.lit(False))).alias("bot"))
    return (per_pr.groupBy(month_text("created_ts").alias("month"))
            .agg(F.count("*").alias("pull_requests"), F.count_if("bot").alias("bot_pull_requests"))
            .withColumn("bot_share", F.col("bot_pull_requests") / F.col("pull_requests")))


def approx_distinct_contributors_by_repo_month(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per base repository and month.
    Repeated deliveries carry the same actor id, so they cannot change it."""
    return (events.select(F.col("repo.id").alias("repo_id"),
                          month_text(parse_utc("created_at")).alias("month"),
                          F.col("actor.id").alias("actor_id"))
            .groupBy("repo_id", "month")
            .agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("contributors")))


def approx_merge_hours_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of hours to merge per base repository, from a
    mergeable quantile sketch (rank error about n / accuracy)."""
    m = merged_hours(events)
    return (m.groupBy("repo_id")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"))
            .select("repo_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def unit_interval_hash(key, seed: int):
    """A uniform number in [0, 1) decided only by ``key`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_events_by_repo(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct event kept with probability ``fraction``, decided by its id
    and the seed, so copies agree and reruns repeat the sample."""
    pr = F.col(PR)
    rows = events.select(F.col("id").alias("event_id"),
                         pr["base"]["repo"]["id"].alias("repo_id"),
                         F.col("payload.action").alias("action"))
    kept = rows.filter(unit_interval_hash(F.col("event_id"), seed) < fraction)
    return dedupe_by_key(kept, ["event_id"])


def classify_file_languages(events: DataFrame) -> DataFrame:
    pr = F.col(PR)
    files = (events.select(F.explode(pr["commits_list"]).alias("c"))
             .select(F.explode("c.files").alias("f"))
             .select(F.col("f.sha").alias("sha"), F.col("f.filename").alias("filename"))
             .filter(F.col("filename").isNotNull())
             .distinct())
    ext = file_extension("filename")
    return (files.groupBy(ext.alias("extension"))
            .agg(F.count("*").alias("files"))
            .select("extension", language_of("extension").alias("language"), "files"))


def file_change_metrics(events: DataFrame) -> DataFrame:
    """Line and patch measures by base repository and commit month, counting a
    merge commit's files once (first parent only)."""
    from starforge.plans.facts import newest_file_changes

    rows = newest_file_changes(commit_file_rows(event_commit_lists(events))).filter(
        (F.col("file_sha").isNotNull() | F.col("filename").isNotNull())
        & (F.col("parent_ordinal") == 0))
    rows = rows.withColumn("committed_ts", parse_utc("committer_date"))
    pr = F.col(PR)
    named = events.select(pr["id"].alias("pull_request_id"),
                          pr["base"]["repo"]["full_name"].alias("repo_full_name"),
                          parse_utc("created_at").alias("event_at"),
                          event_number("id").alias("event_num"))
    names = latest_by(named.filter(F.col("pull_request_id").isNotNull()), ["pull_request_id"],
                      NEWEST).select("pull_request_id", "repo_full_name")
    commit_times = (newest_commits_times(events)
                    .groupBy(F.col("commit_sha").alias("parent_sha"))
                    .agg(F.max("committed_ts").alias("parent_ts")))
    zero = F.lit(0).cast("bigint")
    gap = F.when(F.col("parent_ts").isNotNull() & F.col("committed_ts").isNotNull(),
                 hours_between("parent_ts", "committed_ts"))
    return (join_by_text(rows.join(names, "pull_request_id", "left"), commit_times, "parent_sha")
            .groupBy("repo_full_name", month_text("committed_ts").alias("commit_month"))
            .agg(F.count("*").alias("file_changes"),
                 F.coalesce(F.sum(F.coalesce("additions", zero)), zero).alias("additions"),
                 F.coalesce(F.sum(F.coalesce("deletions", zero)), zero).alias("deletions"),
                 F.coalesce(F.sum(F.coalesce(F.col("patch_chars").cast("bigint"), zero)), zero)
                 .alias("patch_chars"),
                 F.avg(gap).alias("avg_gap_hours")))


def newest_commits_times(events: DataFrame) -> DataFrame:
    """Commit sha and committer time of every commit in the input."""
    pr = F.col(PR)
    return (events.select(F.explode(pr["commits_list"]).alias("c"))
            .select(F.col("c.sha").alias("commit_sha"),
                    parse_utc("c.commit.committer.date").alias("committed_ts"))
            .filter(F.col("commit_sha").isNotNull()))
