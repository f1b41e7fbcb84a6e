"""Dimensions of the pull-request warehouse.

Every dimension has a hash surrogate key ``pk_id`` computed from its natural key
(repeatable across reruns and partitionings) and one unknown member keyed -1.
Where an entity has several snapshots, the newest wins through a per-key
``row_number() = 1`` that Spark limits on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.files import file_dir, file_extension, file_name, grade_message, labelled_language
from starforge.functions.labels import (
    count_band,
    label_flag,
    label_null,
    label_null_blank,
    not_available_label,
)
from starforge.functions.times import parse_utc
from starforge.operators.keys import add_unknown_member, hash_key, latest_by
from starforge.plans.staging import PR, event_number

# ---------------------------------------------------------------- users

USER_DIM_COLUMNS = (
    "pk_id", "user_id", "login", "type", "site_admin", "name", "company", "blog",
    "location", "email", "hireable", "bio", "twitter_username", "public_repos",
    "followers", "following", "created_at", "updated_at", "followers_category",
    "following_category", "public_repos_category")

# Columns of the user dimension whose null reads '<Column name> not available'.
USER_NULL_LABELLED = ("type", "email", "name", "location", "company", "blog",
                      "twitter_username", "created_at", "updated_at", "followers",
                      "following", "public_repos")


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per non-null id: greatest updated_at (unparseable last), then
    greatest followers, then smallest login."""
    return latest_by(profiles.filter(F.col("id").isNotNull()), ["id"],
                     [(parse_utc("updated_at"), True), ("followers", True), ("login", False)])


def dim_user(users: DataFrame) -> DataFrame:
    """User dimension from staged user profiles."""
    u = newest_profiles(users)
    labelled = {c: label_null(c, not_available_label(c)) for c in USER_NULL_LABELLED}
    out = u.select(
        hash_key("id").alias("pk_id"),
        F.col("id").alias("user_id"),
        "login",
        labelled["type"].alias("type"),
        label_flag("site_admin", "User is site admin", "User is not site admin",
                   "Name not available").alias("site_admin"),
        *[labelled[c].alias(c) for c in ("name", "company", "blog", "location", "email")],
        label_flag("hireable", "Is hireable", "Is not hireable", "Not available").alias("hireable"),
        label_null("bio", "Biography not available").alias("bio"),
        labelled["twitter_username"].alias("twitter_username"),
        *[labelled[c].alias(c) for c in ("public_repos", "followers", "following",
                                         "created_at", "updated_at")],
        count_band("followers", not_available_label("followers")).alias("followers_category"),
        count_band("following", not_available_label("following")).alias("following_category"),
        count_band("public_repos", not_available_label("public_repos")).alias(
            "public_repos_category"),
    )
    return add_unknown_member(out)


# ---------------------------------------------------------------- organizations

ORG_NULL_LABELLED = ("email", "type", "name", "company", "location", "blog", "created_at",
                     "updated_at", "public_repos", "followers", "following")


def dim_organization(orgs: DataFrame) -> DataFrame:
    """Organization dimension from staged organizations of type Organization."""
    o = newest_profiles(orgs.filter(F.col("type") == "Organization"))
    lab = {c: label_null(c, not_available_label(c)) for c in ORG_NULL_LABELLED}
    desc = F.col("description")
    out = o.select(
        hash_key("id").alias("pk_id"),
        F.col("id").alias("organization_id"),
        "login",
        *[lab[c].alias(c) for c in ("email", "type", "name")],
        F.when(desc.isNull() | (desc == ""), F.lit("Description not available"))
        .otherwise(desc).alias("description"),
        *[lab[c].alias(c) for c in ("company", "location", "blog")],
        label_null("twitter_username", "Twitter not available").alias("twitter_username"),
        label_flag("is_verified", "Is verified", "Is not verified",
                   "Is verified not available").alias("is_verified"),
        label_flag("has_organization_projects", "Is organization projects",
                   "Is not organization projects",
                   "Organization projects not available").alias("has_organization_projects"),
        label_flag("has_repository_projects", "Is repository projects",
                   "Is not repository projects",
                   "Repository projects not available").alias("has_repository_projects"),
        *[lab[c].alias(c) for c in ("public_repos", "followers", "following", "created_at",
                                    "updated_at")],
        count_band("public_repos", not_available_label("public_repos")).alias(
            "public_repos_category"),
        count_band("followers", not_available_label("followers")).alias("followers_category"),
        count_band("following", not_available_label("following")).alias("following_category"),
    )
    return add_unknown_member(out)


# ---------------------------------------------------------------- pull requests


def of_newest_event(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key's newest event; of events at one time, that with the greatest number."""
    return latest_by(rows, keys, [("event_at", True), (event_number("event_id"), True)])


def dim_pull_request(events: DataFrame) -> DataFrame:
    """Pull-request dimension from each PR's newest event snapshot; ``events`` are staged or
    :func:`~starforge.plans.staging.event_rows`."""
    seen = events.select("event_id", "event_at", "pull_request_id", "number", "title", "body", "locked")
    newest = of_newest_event(seen.filter(F.col("pull_request_id").isNotNull()), ["pull_request_id"])
    out = newest.select(
        hash_key("pull_request_id").alias("pk_id"),
        "pull_request_id", "number", "title",
        label_null("body", "No Pull Request body available").alias("body"),
        label_flag("locked", "Is locked", "Is not locked").alias("locked"))
    return add_unknown_member(out)


# ---------------------------------------------------------------- branches


def repo_candidates(events: DataFrame) -> DataFrame:
    """Head and base refs of every event row whose repository id is known."""
    sides = F.array(*[F.struct(F.lit(i).alias("side"), *[F.col(f"{side}_{c}").alias(c) for c in ("ref", "sha", "repo")])
                      for i, side in enumerate(("head", "base"))])
    return (events.select("event_at", F.inline(sides))
            .filter(F.col("repo.id").isNotNull())
            .withColumns({"repo_id": F.col("repo.id"), "pushed_ts": parse_utc("repo.pushed_at")}))


def newest_repos(events: DataFrame) -> DataFrame:
    """One candidate per repository id: greatest pushed_at, then latest event,
    then head before base, then greatest ref."""
    return latest_by(repo_candidates(events), ["repo_id"],
                     [("pushed_ts", True), ("event_at", True), ("side", False), ("ref", True)])


def dim_branch(events: DataFrame) -> DataFrame:
    """Branch dimension: head and base repositories, one row per repository id."""
    r = newest_repos(events)
    lic = F.col("repo.license")
    out = r.select(
        hash_key("repo_id").alias("pk_id"),
        F.col("ref").alias("branch_name"),
        F.col("sha").alias("branch_sha"),
        "repo_id",
        F.col("repo.full_name").alias("full_name_repo"),
        F.col("repo.default_branch").alias("default_branch_repo"),
        F.col("repo.open_issues").alias("open_issues_repo"),
        F.col("repo.forks").alias("forks_repo"),
        F.col("repo.stargazers_count").alias("stargazer_count_repo"),
        F.col("repo.watchers_count").alias("watchers_count_repo"),
        F.col("repo.pushed_at").alias("pushed_at"),
        F.lit("Not available").alias("protected_branch"),
        F.lit("Not available").alias("disabled_repo"),
        label_null("repo.description", "Description not available").alias("description_repo"),
        label_null("repo.language", "Languge not available").alias("language_repo"),
        F.when(lic.isNull() | lic["name"].isNull(), F.lit("License not available"))
        .otherwise(lic["name"]).alias("license_repo"),
        label_flag("repo.fork", "Has been forked", "Has not been forked").alias("is_forked_repo"),
        label_flag("repo.archived", "Is archived", "Is not archived").alias("archived_repo"),
        label_flag("repo.private", "Private repository", "Public repository").alias("private_repo"),
        F.coalesce(F.col("repo.size"), F.lit(-1).cast("bigint")).alias("size_repo"),
    )
    return add_unknown_member(out)


# ---------------------------------------------------------------- files


def event_file_pairs(events: DataFrame) -> DataFrame:
    """Distinct (blob sha, filename) of all files of all commits, plus (null,
    null) when an event has no commit or a commit has no files."""
    pr = F.col(PR)
    return (events.select(F.explode_outer(pr["commits_list"]).alias("c"))
            .select(F.explode_outer("c.files").alias("f"))
            .select(F.col("f.sha").alias("sha"), F.col("f.filename").alias("filename"))
            .distinct())


def label_files(pairs: DataFrame) -> DataFrame:
    """File dimension rows (without the unknown member) from (sha, filename)."""
    fn = F.col("filename")
    name = file_name(fn)
    ext = file_extension(fn)
    d = file_dir(fn)
    return pairs.select(
        hash_key("sha", "filename").alias("pk_id"),
        label_null_blank("sha", "File sha not available", "Empty value").alias("sha"),
        label_null_blank(name, "Not available", "Empty value").alias("name"),
        F.when(fn.isNull(), F.lit("Not available"))
        .when((F.length(F.trim(d)) == 0) | ~fn.contains("/"), F.lit("Root path"))
        .otherwise(d).alias("path"),
        label_null_blank(ext, "Not available", "Empty value").alias("extension"),
        label_null_blank(fn, "Full filename not available", "Empty value").alias("full_file_name"),
        labelled_language(ext).alias("language"),
    )


def staged_file_pairs(events: DataFrame, commit_files: DataFrame) -> DataFrame:
    """The same pairs as :func:`event_file_pairs`, from staged events and commit files."""
    without = events.filter(F.col("listed_commits") <= 0).limit(1).select(
        F.lit(None).cast("string").alias("sha"), F.lit(None).cast("string").alias("filename"))
    return commit_files.select(F.col("file_sha").alias("sha"), "filename").unionByName(without).distinct()


def dim_file(pairs: DataFrame) -> DataFrame:
    """File dimension: one row per distinct (blob sha, filename)."""
    return add_unknown_member(label_files(pairs))


# ---------------------------------------------------------------- commits

COMMIT_DIM_COLUMNS = (
    "sha", "message", "message_with_good_practices", "changes", "additions", "deletions",
    "comment_count", "pull_request_id", "pull_request_number", "pull_request_state",
    "pull_request_title", "pull_request_body", "pull_request_locked", "pull_request_merged",
    "pull_request_merge_commit_sha", "pull_request_author_association")


# A commit and the pull request it stands in, as one event saw them.
CONTEXT_OF_EVENT = ("number", "state", "title", "body", "locked", "merged", "merge_commit_sha", "author_association")
CONTEXT_OF_COMMIT = ("message", "total", "additions", "deletions", "comment_count")


def event_commit_contexts(events: DataFrame) -> DataFrame:
    """Each commit of each event with its pull request; an event without commits keeps one row."""
    pr = F.col(PR)
    return (events.select(F.col("id").alias("event_id"), parse_utc("created_at").alias("event_at"),
                          pr["id"].alias("pull_request_id"), *[pr[c].alias(f"pr_{c}") for c in CONTEXT_OF_EVENT],
                          F.explode_outer(pr["commits_list"]).alias("c"))
            .select("event_id", "event_at", "pull_request_id", *[f"pr_{c}" for c in CONTEXT_OF_EVENT], F.col("c.sha").alias("commit_sha"),
                    F.col("c.commit.message").alias("message"), "c.stats.total", "c.stats.additions", "c.stats.deletions",
                    F.col("c.commit.comment_count").alias("comment_count")))


def staged_commit_contexts(events: DataFrame, commits: DataFrame) -> DataFrame:
    """The same rows as :func:`event_commit_contexts`, from staged events and commits, with the event of each.

    Both tables have the event id as key, so no key of the join is hot. Commits
    without a sha are not staged; an event that has no others counts as one without commits.
    """
    seen = events.select("event_id", "event_at", "pull_request_id", *[F.col(c).alias(f"pr_{c}") for c in CONTEXT_OF_EVENT])
    found = commits.select("event_id", F.col("pull_request_id").alias("of"), "commit_sha", *CONTEXT_OF_COMMIT)
    # Deliveries of different pull requests may share an event id by mistake; their commits stay apart.
    return seen.join(found, (seen["event_id"] == found["event_id"]) & seen["pull_request_id"].eqNullSafe(F.col("of")),
                     "left").drop(found["event_id"]).drop("of")


def newest_contexts(contexts: DataFrame) -> DataFrame:
    """Each commit of each pull request as the newest event with it saw them."""
    return of_newest_event(contexts, ["pull_request_id", "commit_sha"])


def label_commit_columns():
    """The labelled commit dimension columns over commits in their contexts."""
    msg = F.col("message")
    zero = F.lit(0).cast("bigint")
    return [
        label_null("commit_sha", "Not available").alias("sha"),
        label_null_blank(msg, "Message not available", "Empty value").alias("message"),
        grade_message(msg).alias("message_with_good_practices"),
        F.coalesce(F.col("total"), zero).alias("changes"),
        F.coalesce(F.col("additions"), zero).alias("additions"),
        F.coalesce(F.col("deletions"), zero).alias("deletions"),
        F.coalesce(F.col("comment_count"), zero).alias("comment_count"),
        label_null("pull_request_id", "Not available").alias("pull_request_id"),
        label_null("pr_number", "Pull request number not available").alias("pull_request_number"),
        label_null("pr_state", "Not available").alias("pull_request_state"),
        label_null_blank("pr_title", "Not available", "Empty value").alias("pull_request_title"),
        label_null_blank("pr_body", "Not available", "Empty value").alias("pull_request_body"),
        label_flag("pr_locked", "Locked", "Unlocked", "Undefined").alias("pull_request_locked"),
        label_flag("pr_merged", "Merged", "Unmerged", "Undefined").alias("pull_request_merged"),
        label_null("pr_merge_commit_sha", "Not available").alias("pull_request_merge_commit_sha"),
        label_null("pr_author_association", "Not available").alias(
            "pull_request_author_association"),
    ]


def commit_key():
    """Surrogate key of a commit dimension row: a hash of all its columns."""
    return hash_key(*COMMIT_DIM_COLUMNS)


def dim_commit(contexts: DataFrame) -> DataFrame:
    """Commit dimension: each commit in each distinct pull-request context."""
    rows = contexts.select(*label_commit_columns()).distinct()
    out = rows.select(commit_key().alias("pk_id"), *COMMIT_DIM_COLUMNS)
    return add_unknown_member(out, overrides={"pk_id": -1}, number=0)
