"""Declared schema of a pull-request event, as the feed delivers it.

Every field is nullable. Timestamps inside events are ISO-8601 text and are
parsed where they are used. Jobs always read events with this schema, never by
inference: inference turns an always-empty list into ``array<string>`` and an
always-null struct into ``string`` on small inputs, which breaks nested paths.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, L, B = StringType(), LongType(), BooleanType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The 18 fields of a short user profile, in feed order.
SHORT_USER_FIELDS = (
    ("login", S), ("id", L), ("node_id", S), ("avatar_url", S), ("gravatar_id", S),
    ("url", S), ("html_url", S), ("followers_url", S), ("following_url", S),
    ("gists_url", S), ("starred_url", S), ("subscriptions_url", S),
    ("organizations_url", S), ("repos_url", S), ("events_url", S),
    ("received_events_url", S), ("type", S), ("site_admin", B),
)

# The 14 fields a full profile adds to the short one.
FULL_USER_EXTRA_FIELDS = (
    ("name", S), ("company", S), ("blog", S), ("location", S), ("email", S),
    ("hireable", B), ("bio", S), ("twitter_username", S), ("public_repos", L),
    ("public_gists", L), ("followers", L), ("following", L), ("created_at", S),
    ("updated_at", S),
)

SHORT_USER = _struct(*SHORT_USER_FIELDS)
USER = _struct(*SHORT_USER_FIELDS, *FULL_USER_EXTRA_FIELDS)
ACTOR = _struct(("display_login", S), *SHORT_USER_FIELDS, *FULL_USER_EXTRA_FIELDS)

ORG = _struct(
    ("login", S), ("id", L), ("node_id", S), ("url", S), ("repos_url", S),
    ("events_url", S), ("hooks_url", S), ("issues_url", S), ("members_url", S),
    ("public_members_url", S), ("avatar_url", S), ("description", S), ("name", S),
    ("company", S), ("blog", S), ("location", S), ("email", S),
    ("twitter_username", S), ("is_verified", B), ("has_organization_projects", B),
    ("has_repository_projects", B), ("public_repos", L), ("public_gists", L),
    ("followers", L), ("following", L), ("html_url", S), ("created_at", S),
    ("updated_at", S), ("type", S),
)

# Columns of the staged organization table: the org struct without the links to
# its repositories, events, hooks, issues, members and avatar.
STAGED_ORG_FIELDS = (
    "login", "id", "node_id", "url", "description", "name", "company", "blog",
    "location", "email", "twitter_username", "is_verified",
    "has_organization_projects", "has_repository_projects", "public_repos",
    "public_gists", "followers", "following", "html_url", "created_at",
    "updated_at", "type",
)

LICENSE = _struct(("key", S), ("name", S), ("spdx_id", S), ("url", S), ("node_id", S))

REPO = _struct(
    ("id", L), ("node_id", S), ("name", S), ("full_name", S), ("private", B),
    ("owner", SHORT_USER), ("html_url", S), ("description", S), ("fork", B),
    ("url", S), ("forks_url", S), ("keys_url", S), ("collaborators_url", S),
    ("teams_url", S), ("hooks_url", S), ("events_url", S), ("branches_url", S),
    ("tags_url", S), ("languages_url", S), ("stargazers_url", S),
    ("contributors_url", S), ("commits_url", S), ("contents_url", S),
    ("compare_url", S), ("issues_url", S), ("pulls_url", S), ("milestones_url", S),
    ("labels_url", S), ("releases_url", S), ("created_at", S), ("updated_at", S),
    ("pushed_at", S), ("git_url", S), ("clone_url", S), ("homepage", S),
    ("size", L), ("stargazers_count", L), ("watchers_count", L), ("language", S),
    ("has_issues", B), ("has_projects", B), ("has_downloads", B), ("has_wiki", B),
    ("has_pages", B), ("forks_count", L), ("mirror_url", S), ("archived", B),
    ("disabled", B), ("open_issues_count", L), ("license", LICENSE), ("forks", L),
    ("open_issues", L), ("watchers", L), ("default_branch", S),
)

REF = _struct(("label", S), ("ref", S), ("sha", S), ("user", SHORT_USER), ("repo", REPO))

MILESTONE = _struct(
    ("url", S), ("html_url", S), ("labels_url", S), ("id", L), ("node_id", S),
    ("number", L), ("title", S), ("description", S), ("creator", SHORT_USER),
    ("open_issues", L), ("closed_issues", L), ("state", S), ("created_at", S),
    ("updated_at", S), ("due_on", S), ("closed_at", S),
)

SIGNATURE = _struct(("name", S), ("email", S), ("date", S))

FILE = _struct(
    ("sha", S), ("filename", S), ("status", S), ("additions", L), ("deletions", L),
    ("changes", L), ("blob_url", S), ("raw_url", S), ("contents_url", S), ("patch", S),
)

COMMIT = _struct(
    ("sha", S), ("node_id", S),
    ("commit", _struct(
        ("author", SIGNATURE), ("committer", SIGNATURE), ("message", S),
        ("tree", _struct(("sha", S), ("url", S))), ("url", S), ("comment_count", L),
        ("verification", _struct(("verified", B), ("reason", S), ("signature", S),
                                 ("payload", S))),
    )),
    ("url", S), ("html_url", S), ("comments_url", S), ("author", SHORT_USER),
    ("committer", SHORT_USER),
    ("parents", ArrayType(_struct(("sha", S), ("url", S), ("html_url", S)), True)),
    ("stats", _struct(("total", L), ("additions", L), ("deletions", L))),
    ("files", ArrayType(FILE, True)),
)

PULL_REQUEST = _struct(
    ("url", S), ("id", L), ("node_id", S), ("html_url", S), ("diff_url", S),
    ("patch_url", S), ("issue_url", S), ("number", L), ("state", S), ("locked", B),
    ("title", S), ("user", USER), ("body", S), ("created_at", S), ("updated_at", S),
    ("closed_at", S), ("merged_at", S), ("merge_commit_sha", S),
    ("assignee", SHORT_USER), ("assignees", ArrayType(SHORT_USER, True)),
    ("requested_reviewers", ArrayType(SHORT_USER, True)), ("milestone", MILESTONE),
    ("commits_url", S), ("review_comments_url", S), ("review_comment_url", S),
    ("comments_url", S), ("statuses_url", S), ("head", REF), ("base", REF),
    ("author_association", S), ("merged", B), ("mergeable", B), ("rebaseable", B),
    ("mergeable_state", S), ("merged_by", USER), ("comments", L),
    ("review_comments", L), ("maintainer_can_modify", B), ("commits", L),
    ("additions", L), ("deletions", L), ("changed_files", L),
    ("commits_list", ArrayType(COMMIT, True)),
)

EVENT_SCHEMA = _struct(
    ("id", S), ("type", S), ("actor", ACTOR),
    ("repo", _struct(("id", L), ("name", S), ("url", S))),
    ("payload", _struct(("action", S), ("number", L), ("pull_request", PULL_REQUEST))),
    ("public", B), ("created_at", S), ("org", ORG),
)

USER_FIELD_NAMES = tuple(n for n, _ in SHORT_USER_FIELDS + FULL_USER_EXTRA_FIELDS)


def prune_schema(schema: StructType, paths: tuple[str, ...]) -> StructType:
    """The part of ``schema`` holding only the dotted ``paths`` (lists are
    walked through transparently; a path naming a struct keeps all of it).

    Reading Parquet with the pruned schema fetches only those leaves, whatever
    the query does afterwards; the optimizer's own nested pruning stops at
    generators such as ``explode``.
    """
    def keep(dtype: DataType, rest: list[list[str]]) -> DataType:
        if any(not r for r in rest):
            return dtype
        if isinstance(dtype, ArrayType):
            return ArrayType(keep(dtype.elementType, rest), dtype.containsNull)
        fields = []
        for f in dtype.fields:
            sub = [r[1:] for r in rest if r[0] == f.name]
            if sub:
                fields.append(StructField(f.name, keep(f.dataType, sub), f.nullable))
        return StructType(fields)

    return keep(schema, [p.split(".") for p in paths])


def without(schema: StructType, path: str) -> StructType:
    """``schema`` less the field at the dotted ``path``, through lists as well."""
    name, _, rest = path.partition(".")

    def less(dtype: DataType) -> DataType:
        if isinstance(dtype, ArrayType):
            return ArrayType(less(dtype.elementType), dtype.containsNull)
        return without(dtype, rest)

    return StructType([StructField(f.name, less(f.dataType), f.nullable) if f.name == name else f
                       for f in schema.fields if rest or f.name != name])


_PR = "payload.pull_request"
_COMMIT = f"{_PR}.commits_list"

# Everything but the files of commits, whose patches are most of the feed. Jobs on
# users, members, repositories and events read this.
PROFILE_SCHEMA = without(EVENT_SCHEMA, f"{_COMMIT}.files")

# Leaves read by the commit- and file-level jobs (commits, files, parents and
# the PR context they are reported with). Patch text, by far the largest
# field, is read only by the jobs that measure it.
COMMIT_FIELDS = (
    "id", "created_at", "org.id", "org.type",
    f"{_PR}.id", f"{_PR}.number", f"{_PR}.state", f"{_PR}.title", f"{_PR}.body",
    f"{_PR}.locked", f"{_PR}.merged", f"{_PR}.merge_commit_sha", f"{_PR}.author_association",
    f"{_PR}.created_at", f"{_PR}.base.repo.id", f"{_PR}.base.repo.full_name",
    f"{_PR}.head.repo.id", f"{_PR}.head.repo.owner.id",
    f"{_COMMIT}.sha", f"{_COMMIT}.commit.author.date", f"{_COMMIT}.commit.committer.date",
    f"{_COMMIT}.commit.message", f"{_COMMIT}.commit.comment_count", f"{_COMMIT}.author.id",
    f"{_COMMIT}.committer.id", f"{_COMMIT}.parents.sha", f"{_COMMIT}.stats",
    f"{_COMMIT}.files.sha", f"{_COMMIT}.files.filename", f"{_COMMIT}.files.status",
    f"{_COMMIT}.files.additions", f"{_COMMIT}.files.deletions", f"{_COMMIT}.files.changes",
)
COMMIT_SCHEMA = prune_schema(EVENT_SCHEMA, COMMIT_FIELDS)
COMMIT_PATCH_SCHEMA = prune_schema(EVENT_SCHEMA, COMMIT_FIELDS + (f"{_COMMIT}.files.patch",))

# Files of commits and the accounts behind them.
AUTHOR_SCHEMA = prune_schema(EVENT_SCHEMA, (
    "id", "created_at", f"{_PR}.id", f"{_COMMIT}.sha", f"{_COMMIT}.author.id", f"{_COMMIT}.author.type",
    f"{_COMMIT}.files.filename"))

# Leaves read by the pull-request-level analyses: the event, the PR's scalar
# fields, its repositories' ids and names, and member ids.
PR_FIELDS = (
    "id", "created_at", "repo.id", "actor.id", "org.id", "org.type", "payload.action",
    f"{_PR}.id", f"{_PR}.number", f"{_PR}.state", f"{_PR}.locked", f"{_PR}.title",
    f"{_PR}.body", f"{_PR}.merged", f"{_PR}.mergeable", f"{_PR}.created_at",
    f"{_PR}.updated_at", f"{_PR}.closed_at", f"{_PR}.merged_at", f"{_PR}.author_association",
    f"{_PR}.additions", f"{_PR}.deletions", f"{_PR}.changed_files", f"{_PR}.commits",
    f"{_PR}.comments", f"{_PR}.review_comments", f"{_PR}.base.repo.id",
    f"{_PR}.base.repo.full_name", f"{_PR}.head.repo.id", f"{_PR}.user.id", f"{_PR}.user.type",
    f"{_PR}.assignee.id", f"{_PR}.assignees.id", f"{_PR}.requested_reviewers.id",
    f"{_PR}.merge_commit_sha", f"{_PR}.base.repo.stargazers_count",
)
PR_SCHEMA = prune_schema(EVENT_SCHEMA, PR_FIELDS)
