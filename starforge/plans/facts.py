"""Bridges and facts of the pull-request warehouse.

Facts resolve natural ids to dimension surrogate keys with left lookups, so the
row count of a fact never depends on the dimensions; a miss reads -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.labels import label_flag
from starforge.functions.times import (
    date_key,
    date_text,
    full_text,
    parse_utc,
    rounded_hours,
    time_key,
    time_text,
)
from starforge.operators.audit import JoinCounts
from starforge.operators.joins import checked_broadcast, join_by_text, lookup_key, lookup_roles
from starforge.operators.keys import add_group_key, hash_key
from starforge.plans.dimensions import commit_key, label_commit_columns, of_newest_event
from starforge.plans.staging import COMMIT_FILE_COLUMNS, PR, dedupe_by_key

# ---------------------------------------------------------------- bridges


def bridge(members: DataFrame, users: DataFrame, role: str, group_col: str) -> DataFrame:
    """Bridge from each pull request's group of staged ``members`` with a role to the user
    dimension, accumulated over all its events, plus (-1, -1)."""
    pairs = (members.filter((F.col("role") == role) & F.col("listed") & F.col("pull_request_id").isNotNull())
             .select(F.col("pull_request_id").alias(group_col), "user_id").distinct())
    dim = checked_broadcast(users.filter(F.col("pk_id") != -1).select("user_id", "pk_id"))
    joined = pairs.join(dim, "user_id").select(group_col, F.col("pk_id").alias("user_dim_id")).distinct()
    unknown = members.sparkSession.range(1).select(
        F.lit(-1).cast("bigint").alias(group_col), F.lit(-1).cast("bigint").alias("user_dim_id"))
    return joined.unionByName(unknown)


def bridge_assignees(members: DataFrame, users: DataFrame) -> DataFrame:
    return bridge(members, users, "assignee", "asignees_group_id")


def bridge_reviewers(members: DataFrame, users: DataFrame) -> DataFrame:
    return bridge(members, users, "reviewer", "reviewers_group_id")


# ---------------------------------------------------------------- pull-request fact

PR_MEASURES = ("additions", "deletions", "changed_files", "commits", "comments", "review_comments")


def pull_request_event_rows(events: DataFrame) -> DataFrame:
    """The natural ids and values that the PR fact takes from each staged event."""
    group = F.coalesce("pull_request_id", F.lit(-1))
    return events.select(
        "event_id", "event_at",
        F.col("pull_request_id").alias("pr_id"), F.col("org_id").alias("org_nk"),
        F.col("head_repo_id").alias("head_repo_nk"), F.col("base_repo_id").alias("base_repo_nk"),
        F.col("actor_id").alias("actor_nk"), F.col("user_id").alias("user_nk"),
        F.col("merged_by_id").alias("merged_by_nk"), F.col("head_repo_owner_id").alias("owner_nk"),
        add_group_key("assignees_count", group).alias("assignee_group_id"),
        add_group_key("reviewers_count", group).alias("reviewers_group_id"),
        *[parse_utc(f"{when}_at").alias(f"{when}_ts") for when in ("created", "updated", "closed", "merged")],
        *PR_MEASURES, "state", "author_association",
        F.col("merged").alias("merged_flag"), F.col("mergeable").alias("mergeable_flag"))


# Lookups in build order: name, key it adds, natural id, dimension, the dimension's natural id.
PR_FACT_LOOKUPS = (
    ("pull_request", "pull_request_id", "pr_id", "pull_request", "pull_request_id"),
    ("organization", "organization_id", "org_nk", "organization", "organization_id"),
    ("head_branch", "head_branch", "head_repo_nk", "branch", "repo_id"),
    ("base_branch", "base_branch", "base_repo_nk", "branch", "repo_id"),
    ("actor", "actor_id", "actor_nk", "user", "user_id"),
    ("user", "user_id", "user_nk", "user", "user_id"),
    ("merged_by", "merged_by_id", "merged_by_nk", "user", "user_id"),
    ("owner_repo", "owner_repo", "owner_nk", "user", "user_id"),
)

# Columns of the fact that say what happened when and to whom, without the other measures and dates.
PR_FACT_SHORT_COLUMNS = (
    "pk_id", "event_id", "event_at", "pull_request_id", "organization_id", "head_branch",
    "base_branch", "actor_id", "user_id", "merged_by_id", "owner_repo", "assignee_group_id",
    "reviewers_group_id", "created_at_date", "created_at_time", "state", "merged", "canceled",
    "different_time_pullrequest")


def resolve_pull_request_keys(rows: DataFrame, dims: dict[str, DataFrame], counts: JoinCounts | None = None) -> DataFrame:
    """Apply the eight lookups of the PR fact in build order. ``counts`` takes the number
    of rows before the first lookup and after each."""
    out = counts.watch("events", rows) if counts else rows
    shipped = {}
    for stage, out_col, fact_col, dim_name, nk in PR_FACT_LOOKUPS:
        if dim_name not in shipped:
            shipped[dim_name] = checked_broadcast(dims[dim_name].select(nk, "pk_id"))
        out = lookup_key(out, shipped[dim_name], {fact_col: nk}, out_col, broadcast_rows=None)
        out = counts.watch(stage, out) if counts else out
    return out


def finish_pull_request_fact(resolved: DataFrame) -> DataFrame:
    """Labels, calendar keys, measures and gaps of the PR fact."""
    state = F.col("state")
    merged = F.col("merged_flag")
    minus_one = F.lit(-1).cast("bigint")
    return resolved.select(
        hash_key("event_id").alias("pk_id"),
        "event_id", "event_at",
        *[F.coalesce(F.col(c), minus_one).alias(c) for c in (
            "pull_request_id", "organization_id", "head_branch", "base_branch", "actor_id",
            "user_id", "merged_by_id", "owner_repo", "assignee_group_id", "reviewers_group_id")],
        date_key("created_ts").alias("created_at_date"),
        time_key("created_ts").alias("created_at_time"),
        date_text("updated_ts", "Not available").alias("updated_at_date"),
        time_text("updated_ts", "Not available").alias("updated_at_time"),
        date_text("closed_ts", "Not available").alias("closed_at_date"),
        time_text("closed_ts", "Not available").alias("closed_at_time"),
        date_text("merged_ts", "Not available").alias("merged_at_date"),
        time_text("merged_ts", "Not available").alias("merged_at_time"),
        *[F.coalesce(F.col(m), minus_one).alias(m) for m in PR_MEASURES],
        "state", "author_association",
        label_flag(merged, "Is merged", "Is not merged").alias("merged"),
        label_flag("mergeable_flag", "Is mergeable", "Is not mergeable",
                   "Not available").alias("mergeable"),
        F.coalesce(rounded_hours("created_ts", "updated_ts"), F.lit(0.0)).alias(
            "different_time_pullrequest"),
        F.when(state == "open", F.lit("Not available"))
        .when(F.coalesce(merged, F.lit(False)), F.lit("Is not canceled"))
        .otherwise(F.lit("Is canceled")).alias("canceled"),
    )


def fact_pull_request(events: DataFrame, dims: dict[str, DataFrame], counts: JoinCounts | None = None) -> DataFrame:
    """Pull-request fact at event grain, from staged events. ``dims`` holds the user,
    organization, pull_request and branch dimensions."""
    rows = pull_request_event_rows(events)
    return finish_pull_request_fact(resolve_pull_request_keys(rows, dims, counts))


# ---------------------------------------------------------------- file-change fact

FILE_CHANGE_KEY = ("pull_request_id", "commit_sha", "file_sha", "filename", "parent_sha")


def newest_file_changes(rows: DataFrame) -> DataFrame:
    """One row per distinct (PR, commit, file sha, filename, parent sha), taken from
    the newest event carrying it."""
    return of_newest_event(rows, list(FILE_CHANGE_KEY))


def with_commitless(commit_files: DataFrame, events: DataFrame) -> DataFrame:
    """Staged commit files, and a row with null commit fields for each event without commits."""
    types = dict(commit_files.dtypes)
    bare = events.filter(F.col("listed_commits") <= 0)
    kept = {"event_id", "event_at", "pull_request_id", "org_id", "head_repo_id", "head_repo_owner_id"}
    return commit_files.select(*COMMIT_FILE_COLUMNS).unionByName(bare.select(*[
        F.col(c) if c in kept else F.lit(0 if c == "parent_ordinal" else None).cast(types[c]).alias(c)
        for c in COMMIT_FILE_COLUMNS]))


def commit_dimension_keys(contexts: DataFrame) -> DataFrame:
    """(PR id, commit sha) to the commit dimension key of the newest event
    carrying that commit in that PR."""
    named = contexts.filter(F.col("commit_sha").isNotNull()).select(
        "event_id", "event_at", "commit_sha", F.col("pull_request_id").alias("pr_id"), *label_commit_columns())
    keyed = named.select("event_id", "event_at", F.col("pr_id").alias("pull_request_id"), "commit_sha",
                         commit_key().alias("commit_pk"))
    return of_newest_event(keyed, ["pull_request_id", "commit_sha"]).drop("event_id", "event_at")


def parent_dates(changes: DataFrame) -> DataFrame:
    """Committer time of each commit sha present in the fact."""
    return (changes.filter(F.col("commit_sha").isNotNull())
            .groupBy(F.col("commit_sha").alias("parent_sha"))
            .agg(F.max("committed_ts").alias("parent_ts")))


def fact_file_changes(changes: DataFrame, contexts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """File-change fact from staged commit files (see :func:`with_commitless`) and commits in their
    contexts. ``dims`` holds user, organization, branch and file dimensions; commit keys follow
    the commit dimension's rows."""
    rows = newest_file_changes(changes).withColumn("committed_ts", parse_utc("committer_date"))
    rows = rows.withColumnsRenamed({"org_id": "org_nk", "head_repo_id": "head_repo_nk", "head_repo_owner_id": "owner_nk"})
    rows = rows.join(commit_dimension_keys(contexts), ["pull_request_id", "commit_sha"], "left")
    rows = lookup_key(rows.withColumn("__file_pk", hash_key("file_sha", "filename")),
                      dims["file"], {"__file_pk": "pk_id"}, "file_pk_raw")
    rows = lookup_key(rows, dims["branch"], {"head_repo_nk": "repo_id"}, "branch_id")
    rows = lookup_key(rows, dims["organization"], {"org_nk": "organization_id"}, "organization_id")
    rows = lookup_roles(rows, dims["user"], "user_id",
                        {"author_id": "author_user_id", "committer_id": "committer_user_id",
                         "repo_owner_id": "owner_nk"})
    rows = join_by_text(rows, parent_dates(rows), "parent_sha")
    zero = F.lit(0).cast("bigint")
    child, parent = F.col("committed_ts"), F.col("parent_ts")
    gap = (F.when(parent.isNull(), F.lit(0.0))
           .when(child.isNull(), F.lit(None).cast("double"))
           .otherwise(rounded_hours(parent, child)))
    no_file = F.col("file_sha").isNull() & F.col("filename").isNull()
    return rows.select(
        hash_key(*FILE_CHANGE_KEY).alias("pk_id"),
        F.when(F.col("commit_sha").isNull(), F.lit(-1).cast("bigint"))
        .otherwise(F.coalesce("commit_pk", F.lit(-1).cast("bigint"))).alias("commit_id"),
        F.when(no_file, F.lit(-1).cast("bigint")).otherwise(F.col("file_pk_raw")).alias("file_id"),
        "branch_id", "organization_id", "author_id", "committer_id", "repo_owner_id",
        F.col("parent_ordinal").cast("int").alias("parent_ordinal"),
        F.coalesce("additions", zero).alias("additions"),
        F.coalesce("deletions", zero).alias("deletions"),
        F.coalesce("changes", zero).alias("changes"),
        F.coalesce(F.col("patch_chars").cast("bigint"), zero).alias("bytes_changes"),
        F.coalesce("status", F.lit("Not available")).alias("file_status"),
        date_key(child).alias("committed_at_date"),
        time_key(child).alias("committed_at_time"),
        full_text(child, "Not available").alias("committed_at_date_full"),
        full_text(parent, "Not available").alias("committed_at_parent_date_full"),
        gap.alias("diferent_time_commit"),
    )


# ---------------------------------------------------------------- join-free extracts

EVENT_FACT_COLUMNS = (
    "event_id", "state", "additions", "deletions", "changed_files", "commits", "comments",
    "review_comments", "updated_at_date", "updated_at_time", "closed_at_date", "merged_at_date",
    "closed_at_time", "merged_at_time", "create_at_date_temporal", "create_at_time_temporal",
    "pull_request_id", "head_repo_id", "base_repo_id", "user_id", "actor_id", "org_id",
    "owner_id", "merged_by_id", "assignee_group_id", "reviewers_group_id")


def _first_member_group(members, pr_id):
    first = F.get(members, 0)
    return F.when(first.isNotNull(), pr_id).otherwise(F.lit(-1).cast("bigint"))


def extract_event_facts(events: DataFrame) -> DataFrame:
    """Join-free PR fact straight from raw events: one row per delivered row,
    natural keys, no dedup."""
    pr = F.col(PR)
    upd, clo, mer, cre = (parse_utc(pr[c]) for c in ("updated_at", "closed_at", "merged_at",
                                                      "created_at"))
    return events.select(
        F.col("id").alias("event_id"),
        pr["state"].alias("state"),
        *[pr[m].alias(m) for m in PR_MEASURES],
        date_text(upd).alias("updated_at_date"),
        time_text(upd).alias("updated_at_time"),
        date_text(clo, "Has not been closed").alias("closed_at_date"),
        date_text(mer, "Has not been merged").alias("merged_at_date"),
        time_text(clo, "Has not been closed").alias("closed_at_time"),
        time_text(mer, "Has not been merged").alias("merged_at_time"),
        date_text(cre).alias("create_at_date_temporal"),
        time_text(cre).alias("create_at_time_temporal"),
        pr["id"].alias("pull_request_id"),
        pr["head"]["repo"]["id"].alias("head_repo_id"),
        pr["base"]["repo"]["id"].alias("base_repo_id"),
        pr["user"]["id"].alias("user_id"),
        F.col("actor.id").alias("actor_id"),
        F.col("org.id").alias("org_id"),
        pr["head"]["repo"]["owner"]["id"].alias("owner_id"),
        pr["merged_by"]["id"].alias("merged_by_id"),
        _first_member_group(pr["assignees"], pr["id"]).alias("assignee_group_id"),
        _first_member_group(pr["requested_reviewers"], pr["id"]).alias("reviewers_group_id"),
    )


def extract_group_lists(events: DataFrame, members: str) -> DataFrame:
    """Per-event member lists written beside the join-free fact: (event id, PR id,
    user id) for each member."""
    pr = F.col(PR)
    return (events.select(F.col("id").alias("event_id"), pr["id"].alias("pull_request_id"),
                          F.explode(pr[members]).alias("u"))
            .select("event_id", "pull_request_id", F.col("u.id").alias("user_id"))
            .filter(F.col("user_id").isNotNull()))


def extract_pull_request_snapshots(events: DataFrame) -> DataFrame:
    """PR attributes as each delivered event saw them."""
    pr = F.col(PR)
    body = pr["body"]
    return events.select(
        F.col("id").alias("event_id"),
        pr["id"].alias("pull_request_id"),
        pr["number"].alias("number"),
        pr["title"].alias("title"),
        F.when(body.isNull(), F.lit("No Pull Request body available"))
        .otherwise(F.substring(body, 1, 50)).alias("body"),
        label_flag(pr["locked"], "Is locked", "Is not locked").alias("locked"),
        label_flag(pr["merged"], "Is merged", "Is not merged").alias("merged"),
        label_flag(pr["mergeable"], "Is mergeable", "Is not mergeable", "Not available").alias(
            "mergeable"),
        pr["merge_commit_sha"].alias("merge_commit_sha"),
        pr["author_association"].alias("author_association"),
    )


def apply_documented_rules(events: DataFrame) -> DataFrame:
    """Documented labels: event visibility, base repository features and
    homepage, and the PR author's empty blog; one row per distinct event id."""
    pr = F.col(PR)
    repo = pr["base"]["repo"]
    blog = pr["user"]["blog"]
    rows = events.select(
        F.col("id").alias("event_id"),
        label_flag("public", "Public event", "Private event").alias("public"),
        label_flag(repo["has_issues"], "Has issues", "Doesn’t have issues").alias("has_issues"),
        label_flag(repo["has_downloads"], "Has downloads", "Doesn’t have downloads").alias(
            "has_downloads"),
        label_flag(repo["has_wiki"], "Has wiki", "Doesn’t have wiki").alias("has_wiki"),
        label_flag(repo["has_pages"], "Has pages", "Doesn’t have pages").alias("has_pages"),
        F.coalesce(repo["homepage"], F.lit("Homepage url not available")).alias("homepage"),
        F.when(blog.isNull() | (blog == ""), F.lit("Blog not available")).otherwise(blog).alias(
            "author_blog"),
    )
    return dedupe_by_key(rows, ["event_id"])
