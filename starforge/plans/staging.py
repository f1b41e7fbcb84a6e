"""Raw events to the staging layer, one table per grain.

Each builder projects the few nested fields it needs before any shuffle, so the
Parquet scan reads only those leaves, and removes repeated deliveries with a
distinct or a per-key aggregate that Spark partially applies on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.times import date_text, parse_utc, time_text
from starforge.sources.schema import SHORT_USER_FIELDS, USER, USER_FIELD_NAMES

PR = "payload.pull_request"


def event_number(id_col: Column | str = "id") -> Column:
    """Event id compared as a number (ids are digits as text)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return c.try_cast("decimal(38,0)")


def dedupe_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, deterministically: the smallest of the key's rows.

    Copies of one delivery agree, so the choice only matters for conflicting
    copies; a hash aggregate with a map-side partial step makes it cheap.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("__r"))
            .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in rest]))


# ---------------------------------------------------------------- users


def conform_user(s: Column) -> Column:
    """A short profile as the 32 user fields: the fields it lacks are null."""
    short = {n for n, _ in SHORT_USER_FIELDS}
    return F.struct(*[
        (s[f.name] if f.name in short else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in USER.fields])


def _full(s: Column) -> Column:
    return F.struct(*[s[n].alias(n) for n in USER_FIELD_NAMES])


def _empty_if_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array())


def profiles() -> Column:
    """The user profiles that an event carries in nine roles, brought to the 32 user fields."""
    pr = F.col(PR)
    singles = F.array(
        _full(F.col("actor")),
        conform_user(pr["head"]["repo"]["owner"]),
        _full(pr["user"]),
        _full(pr["merged_by"]),
        conform_user(pr["assignee"]),
    )
    assignees = F.transform(_empty_if_null(pr["assignees"]), conform_user)
    reviewers = F.transform(_empty_if_null(pr["requested_reviewers"]), conform_user)
    committers = F.flatten(F.transform(
        _empty_if_null(pr["commits_list"]),
        lambda c: F.array(conform_user(c["author"]), conform_user(c["committer"]))))
    return F.concat(singles, assignees, reviewers, committers)


def distinct_profiles(parsed: DataFrame) -> DataFrame:
    """Each different profile of a column ``profiles`` once. Equal ones of a hot account
    collapse within each task before the shuffle."""
    return (parsed.select(F.explode("profiles").alias("u"))
            .filter(F.col("u").isNotNull() & F.col("u.id").isNotNull())
            .select("u.*")
            .distinct())


def stage_users(events: DataFrame) -> DataFrame:
    """Every user profile snapshot carried by events, from nine roles, as one flat
    table of the 32 user fields; identical profiles collapse to one row."""
    return distinct_profiles(events.select(profiles().alias("profiles")))


# ---------------------------------------------------------------- organizations


def stage_organizations(events: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct organization snapshots carried by events, of any type."""
    from starforge.sources.schema import STAGED_ORG_FIELDS

    fields = fields or STAGED_ORG_FIELDS
    return (events.filter(F.col("org").isNotNull())
            .select(*[F.col(f"org.{f}").alias(f) for f in fields])
            .distinct())


# ---------------------------------------------------------------- events


# What the staged events keep of the repositories at both ends of a pull request.
REPO_SNAPSHOT_FIELDS = (
    "id", "full_name", "default_branch", "open_issues", "open_issues_count", "forks", "forks_count",
    "stargazers_count", "watchers_count", "pushed_at", "description", "language", "license",
    "fork", "archived", "private", "size")


def repo_snapshot(repo: Column) -> Column:
    return F.when(repo.isNotNull(), F.struct(*[repo[f].alias(f) for f in REPO_SNAPSHOT_FIELDS]))


def event_columns() -> list[Column]:
    """Event-grain columns: the event, its PR snapshot's scalar fields, the head and
    base repositories as the event saw them, and the lengths of its lists."""
    pr = F.col(PR)
    return [
        F.col("id").alias("event_id"),
        parse_utc("created_at").alias("event_at"),
        F.col("payload.action").alias("action"),
        pr["id"].alias("pull_request_id"),
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("org.id").alias("org_id"),
        F.col("type").alias("event_type"),
        F.col("public").alias("public"),
        F.col("payload.number").alias("payload_number"),
        pr["number"].alias("number"),
        pr["state"].alias("state"),
        pr["locked"].alias("locked"),
        pr["title"].alias("title"),
        pr["body"].alias("body"),
        pr["user"]["id"].alias("user_id"),
        pr["merged_by"]["id"].alias("merged_by_id"),
        pr["created_at"].alias("created_at"),
        pr["updated_at"].alias("updated_at"),
        pr["closed_at"].alias("closed_at"),
        pr["merged_at"].alias("merged_at"),
        pr["merge_commit_sha"].alias("merge_commit_sha"),
        pr["author_association"].alias("author_association"),
        pr["merged"].alias("merged"),
        pr["mergeable"].alias("mergeable"),
        pr["comments"].alias("comments"),
        pr["review_comments"].alias("review_comments"),
        pr["commits"].alias("commits"),
        pr["additions"].alias("additions"),
        pr["deletions"].alias("deletions"),
        pr["changed_files"].alias("changed_files"),
        pr["head"]["ref"].alias("head_ref"),
        pr["head"]["sha"].alias("head_sha"),
        pr["head"]["repo"]["id"].alias("head_repo_id"),
        pr["head"]["repo"]["owner"]["id"].alias("head_repo_owner_id"),
        pr["base"]["ref"].alias("base_ref"),
        pr["base"]["sha"].alias("base_sha"),
        pr["base"]["repo"]["id"].alias("base_repo_id"),
        pr["base"]["repo"]["full_name"].alias("base_repo_full_name"),
        F.coalesce(F.size(pr["assignees"]), F.lit(0)).alias("assignees_count"),
        F.coalesce(F.size(pr["requested_reviewers"]), F.lit(0)).alias("reviewers_count"),
        F.coalesce(F.size(pr["commits_list"]), F.lit(0)).alias("listed_commits"),
        repo_snapshot(pr["head"]["repo"]).alias("head_repo"),
        repo_snapshot(pr["base"]["repo"]).alias("base_repo"),
    ]


def event_rows(events: DataFrame) -> DataFrame:
    """The event-grain columns of every delivery; repeated ones stay."""
    return events.select(*event_columns())


STAGED_EVENT_COLUMNS = ("event_id", "event_at", "action", "pull_request_id", "actor_id",
                        "repo_id", "org_id")


def stage_pull_request_events(events: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One flat row per distinct event id with its PR snapshot's scalar fields
    (or only ``columns``). Conflicting copies of an id keep the smallest row
    over the kept columns."""
    rows = events.select(*event_columns())
    if columns:
        rows = rows.select(*columns)
    return dedupe_by_key(rows, ["event_id"])


# ---------------------------------------------------------------- members


def members() -> Column:
    """An event's assignees and requested reviewers; ``listed`` is false for one only named as the single assignee."""
    pr = F.col(PR)

    def role(users: Column, name: str, listed: bool) -> Column:
        return F.transform(users, lambda u: F.struct(F.lit(name).alias("role"), u["id"].alias("user_id"),
                                                     F.lit(listed).alias("listed")))
    return F.concat(role(F.array(pr["assignee"]), "assignee", False),
                    role(_empty_if_null(pr["assignees"]), "assignee", True),
                    role(_empty_if_null(pr["requested_reviewers"]), "reviewer", True))


def distinct_members(parsed: DataFrame) -> DataFrame:
    """(event, role, member) rows of a column ``members``, with whether a list names the member."""
    return (parsed.select("event_id", "pull_request_id", F.explode("members").alias("m"))
            .filter(F.col("m.user_id").isNotNull())
            .groupBy("event_id", "m.role", "m.user_id", "pull_request_id")
            .agg(F.max("m.listed").alias("listed")))


def stage_event_members(events: DataFrame) -> DataFrame:
    """Distinct (event, role, member) rows for assignees and requested reviewers."""
    parsed = events.select(F.col("id").alias("event_id"), F.col(PR)["id"].alias("pull_request_id"),
                           members().alias("members"))
    return distinct_members(parsed).drop("listed")


# ---------------------------------------------------------------- commits


def commits(files: bool = True) -> Column:
    """An event's commits with the fields that staging keeps; of patches, only their length in characters."""
    def of_file(f: Column) -> Column:
        return F.struct(f["sha"].alias("file_sha"), f["filename"].alias("filename"), f["status"].alias("status"),
                        *[f[c].alias(c) for c in ("additions", "deletions", "changes")],
                        F.char_length(f["patch"]).alias("patch_chars"))

    def of_commit(c: Column) -> Column:
        return F.struct(
            c["sha"].alias("commit_sha"), c["commit"]["message"].alias("message"),
            c["commit"]["committer"]["date"].alias("committer_date"),
            c["author"]["id"].alias("author_user_id"), c["committer"]["id"].alias("committer_user_id"),
            *[c["stats"][n].alias(n) for n in ("additions", "deletions", "total")],
            c["commit"]["comment_count"].alias("comment_count"),
            F.transform(c["parents"], lambda p: p["sha"]).alias("parents"),
            *([F.transform(c["files"], of_file).alias("files")] if files else []))
    return F.transform(F.col(PR)["commits_list"], of_commit)


# What commit files keep of their event, so that facts on files need no join with events.
FILE_CONTEXT = ("event_id", "event_at", "pull_request_id", "org_id", "head_repo_id", "head_repo_owner_id")


def file_context() -> list[Column]:
    pr = F.col(PR)
    return [F.col("id").alias("event_id"), parse_utc("created_at").alias("event_at"), pr["id"].alias("pull_request_id"),
            F.col("org.id").alias("org_id"), pr["head"]["repo"]["id"].alias("head_repo_id"),
            pr["head"]["repo"]["owner"]["id"].alias("head_repo_owner_id")]


def distinct_commits(parsed: DataFrame) -> DataFrame:
    """One row per (event, commit) of a column ``commits``; those without a sha are left out."""
    rows = (parsed.select("event_id", "pull_request_id", F.explode("commits").alias("c"))
            .filter(F.col("c.commit_sha").isNotNull())
            .select("event_id", "c.commit_sha", "pull_request_id",
                    parse_utc("c.committer_date").alias("committed_at"),
                    "c.message", "c.additions", "c.deletions", "c.total", "c.comment_count",
                    F.greatest(F.coalesce(F.size("c.parents"), F.lit(0)), F.lit(0)).alias("parent_count")))
    return dedupe_by_key(rows, ["event_id", "commit_sha"])


def stage_event_commits(events: DataFrame) -> DataFrame:
    """One row per distinct (event, commit) with the commit's dates and totals."""
    return distinct_commits(events.select(F.col("id").alias("event_id"), F.col(PR)["id"].alias("pull_request_id"),
                                          commits(files=False).alias("commits")))


STAGED_COMMIT_FILE_COLUMNS = (
    "event_id", "commit_sha", "file_ordinal", "file_sha", "filename", "status",
    "additions", "deletions", "changes", "patch_chars", "parent_ordinal", "parent_sha")
COMMIT_FILE_COLUMNS = (*STAGED_COMMIT_FILE_COLUMNS, "committer_date", "author_user_id", "committer_user_id",
                       *FILE_CONTEXT[1:])


def commit_file_rows(parsed: DataFrame) -> DataFrame:
    """(event, commit, file, parent) rows of a column ``commits``; a commit without files keeps one
    row with null file fields, and one without parents a row with parent ordinal 0."""
    listed = parsed.select(*FILE_CONTEXT, F.explode("commits").alias("c"))
    filed = listed.select("*", F.posexplode_outer("c.files").alias("file_ordinal", "f"))
    rows = filed.select("*", F.posexplode_outer("c.parents").alias("parent_position", "parent_sha"))
    return (rows.withColumn("parent_ordinal", F.coalesce("parent_position", F.lit(0)))
            .select(*FILE_CONTEXT, "c.commit_sha", "c.committer_date", "c.author_user_id", "c.committer_user_id",
                    "file_ordinal", "f.*", "parent_ordinal", "parent_sha")
            .select(*COMMIT_FILE_COLUMNS))


def event_commit_lists(events: DataFrame) -> DataFrame:
    """What :func:`commit_file_rows` reads, for every delivery."""
    return events.select(*file_context(), commits().alias("commits"))


def stage_commit_files(events: DataFrame) -> DataFrame:
    """Distinct (event, commit, file, parent) rows with the parent ordinal."""
    return commit_file_rows(event_commit_lists(events)).select(*STAGED_COMMIT_FILE_COLUMNS).distinct()


def stage_commits(events: DataFrame) -> DataFrame:
    """The older commit table: commit x file x parent with inner explodes, every
    delivered row, no dedup and no PR id."""
    pr = F.col(PR)
    c = (events.select(F.explode(pr["commits_list"]).alias("c"))
         .select("c.sha", F.col("c.commit.message").alias("message"),
                 F.col("c.commit.author.date").alias("author_date"),
                 F.col("c.commit.committer.date").alias("committer_date"),
                 F.explode("c.files").alias("f"), F.col("c.parents").alias("ps")))
    return c.select(
        "sha", "message", "author_date", "committer_date",
        F.col("f.sha").alias("file_sha"), F.col("f.filename").alias("file_filename"),
        F.col("f.status").alias("file_status"), F.col("f.additions").alias("file_additions"),
        F.col("f.deletions").alias("file_deletions"), F.col("f.changes").alias("file_changes"),
        F.explode("ps").alias("p")).select(
        "sha", "message", "author_date", "committer_date", "file_sha", "file_filename",
        "file_status", "file_additions", "file_deletions", "file_changes",
        F.col("p.sha").alias("parent_sha"))


# ---------------------------------------------------------------- all tables from one read


def parse_events(events: DataFrame) -> DataFrame:
    """One row per delivery with a column for each grain of the staging layer.

    Written once, it lets every staged table be made from its own columns alone: the
    feed is read and parsed a single time, and its patches go no further than here.
    """
    return events.select(F.struct(*event_columns()).alias("event"), F.col("org").alias("organization"),
                         F.array_distinct(profiles()).alias("profiles"), members().alias("members"),
                         *file_context(), commits().alias("commits"))


STAGED_TABLES = {
    "users": distinct_profiles,
    "organizations": lambda parsed: stage_organizations(parsed.select(F.col("organization").alias("org"))),
    "events": lambda parsed: dedupe_by_key(parsed.select("event.*"), ["event_id"]),
    "members": distinct_members,
    "commits": distinct_commits,
    "commit_files": lambda parsed: dedupe_by_key(commit_file_rows(parsed), list(STAGED_COMMIT_FILE_COLUMNS)),
}


# ---------------------------------------------------------------- wide table


def _flatten(prefix: str, col: Column, dtype) -> list[Column]:
    from pyspark.sql.types import StructType

    out = []
    for f in dtype.fields:
        name = f"{prefix}_{f.name}"
        if isinstance(f.dataType, StructType) and not name.endswith(("_license", "_milestone")):
            out += _flatten(name, col[f.name], f.dataType)
        else:
            out.append(col[f.name].alias(name))
    return out


def stage_event_payloads(events: DataFrame) -> DataFrame:
    """The wide, fully unnested table: one row per delivered event x reviewer x
    assignee x commit x file x parent, each expansion keeping a row for a null or
    empty list. Event, PR, head and base fields are flattened to prefixed
    columns; milestone and licence stay structs."""
    from starforge.sources.schema import EVENT_SCHEMA, PULL_REQUEST

    pr, types = F.col(PR), {f.name: f.dataType for f in PULL_REQUEST.fields}
    scalar_pr = [f for f in PULL_REQUEST.fields
                 if f.name not in ("assignees", "requested_reviewers", "commits_list",
                                   "user", "merged_by", "assignee", "head", "base")]
    parts = [c for part in ("user", "merged_by", "assignee", "head", "base")
             for c in _flatten(f"pull_request_{part}", pr[part], types[part])]
    around = [c for part in ("actor", "org", "repo")
              for c in _flatten(part, F.col(part), EVENT_SCHEMA[part].dataType)]
    base = events.select(
        F.col("id").alias("event_id"), F.col("type").alias("event_type"),
        F.col("public").alias("event_public"), F.col("created_at").alias("event_created_at"),
        *around,
        F.col("payload.action").alias("payload_action"),
        F.col("payload.number").alias("payload_number"),
        *[pr[f.name].alias(f"pull_request_{f.name}") for f in scalar_pr],
        *parts,
        date_text(parse_utc(pr["created_at"])).alias("create_at_date_temporal"),
        time_text(parse_utc(pr["created_at"])).alias("create_at_time_temporal"),
        F.explode_outer(pr["requested_reviewers"]).alias("pull_request_requested_reviewer"),
        pr["assignees"].alias("__assignees"),
        pr["commits_list"].alias("__commits"),
    )
    a = base.select(*[c for c in base.columns if c != "__assignees"],
                    F.explode_outer("__assignees").alias("pull_request_assignees_item"))
    c = a.select(*[x for x in a.columns if x != "__commits"],
                 F.explode_outer("__commits").alias("__c"))
    f = c.select(*[x for x in c.columns if x != "__c"],
                 F.col("__c.sha").alias("pull_request_commit_sha"),
                 F.col("__c.commit.message").alias("pull_request_commit_message"),
                 F.col("__c.commit.author.date").alias("pull_request_commit_author_date"),
                 F.col("__c.commit.committer.date").alias("pull_request_commit_committer_date"),
                 *[F.col(f"__c.commit.{who}.{what}").alias(f"pull_request_commit_{who}_{what}")
                   for who in ("author", "committer") for what in ("name", "email")],
                 F.col("__c.commit.comment_count").alias("pull_request_commit_comment_count"),
                 F.col("__c.commit.verification").alias("pull_request_commit_verification"),
                 F.col("__c.author.id").alias("pull_request_commit_author_id"),
                 F.col("__c.committer.id").alias("pull_request_commit_committer_id"),
                 F.col("__c.stats.total").alias("pull_request_commit_stats_total"),
                 F.col("__c.stats.additions").alias("pull_request_commit_stats_additions"),
                 F.col("__c.stats.deletions").alias("pull_request_commit_stats_deletions"),
                 F.col("__c.parents").alias("__parents"),
                 F.explode_outer("__c.files").alias("__f"))
    p = f.select(*[x for x in f.columns if x not in ("__f", "__parents")],
                 *[F.col(f"__f.{n}").alias(f"pull_request_commit_file_{n}")
                   for n in ("sha", "filename", "status", "additions", "deletions", "changes",
                             "patch")],
                 F.explode_outer("__parents").alias("__p"))
    return p.select(*[x for x in p.columns if x != "__p"],
                    F.col("__p.sha").alias("pull_request_commit_parent_sha"))


WIDE_KEY_COLUMNS = {
    "event_id": "event_id",
    "reviewer_id": "pull_request_requested_reviewer.id",
    "assignee_id": "pull_request_assignees_item.id",
    "commit_sha": "pull_request_commit_sha",
    "file_filename": "pull_request_commit_file_filename",
    "parent_sha": "pull_request_commit_parent_sha",
    "create_at_date_temporal": "create_at_date_temporal",
    "create_at_time_temporal": "create_at_time_temporal",
}
