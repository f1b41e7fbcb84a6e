"""The declared tables of the warehouse: columns, text widths, keys and references.

Audits, loads and the catalog all read these declarations. ``varchar(n)`` is text of
at most ``n`` bytes of UTF-8, as the warehouse that takes the extracts counts them;
``string`` has no limit.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    definition: str  # "column type, column type, ..."
    key: tuple[str, ...] = ("pk_id",)
    references: Mapping[str, str] = field(default_factory=dict)  # column: table whose key it holds
    nulls: bool = False  # whether columns outside the key may be null

    @property
    def types(self) -> dict[str, str]:
        return dict(c.split() for c in self.definition.split(", "))

    def width(self, column: str) -> int | None:
        kind = self.types[column]
        return int(kind[8:-1]) if kind.startswith("varchar(") else None

    def required(self, column: str) -> bool:
        return not self.nulls or column in self.key

    def fault(self, column: str) -> Column:
        """Whether a row's value can't be loaded: it is null or too long."""
        value, width = F.col(column), self.width(column)
        null = value.isNull() if self.required(column) else F.lit(False)
        return null | F.coalesce(F.octet_length(value) > width, F.lit(False)) if width else null


COUNTS = "public_repos varchar(25), followers varchar(25), following varchar(25)"
BANDS = "followers_category varchar(25), following_category varchar(25), public_repos_category varchar(25)"

TABLES = {
    "dim_user": Table(
        "pk_id bigint, user_id bigint, login varchar(150), type varchar(20), site_admin string, name varchar(150), "
        "company varchar(150), blog varchar(250), location varchar(200), email varchar(150), hireable string, "
        f"bio varchar(250), twitter_username varchar(150), {COUNTS}, created_at varchar(60), updated_at varchar(60), {BANDS}"),
    "dim_organization": Table(
        "pk_id bigint, organization_id bigint, login varchar(150), email varchar(150), type varchar(20), name varchar(150), "
        "description varchar(250), company varchar(150), location varchar(200), blog varchar(250), "
        "twitter_username varchar(150), is_verified string, has_organization_projects string, "
        f"has_repository_projects string, {COUNTS}, created_at varchar(60), updated_at varchar(60), {BANDS}"),
    "dim_pull_request": Table(
        "pk_id bigint, pull_request_id bigint, number bigint, title varchar(150), body varchar(250), locked string"),
    "dim_branch": Table(
        "pk_id bigint, branch_name varchar(200), branch_sha varchar(250), repo_id bigint, full_name_repo varchar(250), "
        "default_branch_repo varchar(100), open_issues_repo bigint, forks_repo bigint, stargazer_count_repo bigint, "
        "watchers_count_repo bigint, pushed_at varchar(60), protected_branch string, disabled_repo string, "
        "description_repo varchar(250), language_repo varchar(60), license_repo varchar(150), is_forked_repo string, "
        "archived_repo string, private_repo string, size_repo bigint", nulls=True),
    "dim_file": Table(
        "pk_id bigint, sha varchar(250), name varchar(150), path varchar(350), extension varchar(150), "
        "full_file_name varchar(350), language varchar(100)"),
    "dim_commit": Table(
        "pk_id bigint, sha varchar(250), message varchar(250), message_with_good_practices string, changes bigint, "
        "additions bigint, deletions bigint, comment_count bigint, pull_request_id string, pull_request_number varchar(20), "
        "pull_request_state varchar(50), pull_request_title varchar(150), pull_request_body varchar(250), "
        "pull_request_locked string, pull_request_merged string, pull_request_merge_commit_sha varchar(250), "
        "pull_request_author_association varchar(50)"),
    "dim_date": Table(
        "date_key string, date string, full_date_description string, day_of_week string, calendar_month string, "
        "calendar_quarter int, calendar_year int, week_of_year int, holiday_indicator string", key=("date_key",)),
    "dim_time": Table(
        "time_key string, time24h string, hour int, minute int, second int, hour12 int, meridian_indicator string, "
        "time_ampm string, period string", key=("time_key",)),
    "bridge_assignees": Table(
        "asignees_group_id bigint, user_dim_id bigint", key=("asignees_group_id", "user_dim_id"),
        references={"user_dim_id": "dim_user"}),
    "bridge_reviewers": Table(
        "reviewers_group_id bigint, user_dim_id bigint", key=("reviewers_group_id", "user_dim_id"),
        references={"user_dim_id": "dim_user"}),
    "fact_pull_request": Table(
        "pk_id bigint, event_id string, event_at timestamp, pull_request_id bigint, organization_id bigint, "
        "head_branch bigint, base_branch bigint, actor_id bigint, user_id bigint, merged_by_id bigint, owner_repo bigint, "
        "assignee_group_id bigint, reviewers_group_id bigint, created_at_date varchar(25), created_at_time varchar(25), "
        "updated_at_date varchar(25), updated_at_time varchar(25), closed_at_date varchar(25), closed_at_time varchar(25), "
        "merged_at_date varchar(25), merged_at_time varchar(60), additions bigint, deletions bigint, changed_files bigint, "
        "commits bigint, comments bigint, review_comments bigint, state varchar(40), author_association varchar(50), "
        "merged varchar(50), mergeable varchar(50), different_time_pullrequest double, canceled varchar(50)",
        references={"pull_request_id": "dim_pull_request", "organization_id": "dim_organization",
                    "head_branch": "dim_branch", "base_branch": "dim_branch", "actor_id": "dim_user", "user_id": "dim_user",
                    "merged_by_id": "dim_user", "owner_repo": "dim_user", "created_at_date": "dim_date",
                    "created_at_time": "dim_time"}),
    "fact_file_changes": Table(
        "pk_id bigint, commit_id bigint, file_id bigint, branch_id bigint, organization_id bigint, author_id bigint, "
        "committer_id bigint, repo_owner_id bigint, parent_ordinal int, additions bigint, deletions bigint, changes bigint, "
        "bytes_changes bigint, file_status varchar(50), committed_at_date varchar(25), committed_at_time varchar(25), "
        "committed_at_date_full varchar(60), committed_at_parent_date_full varchar(60), diferent_time_commit double",
        references={"commit_id": "dim_commit", "file_id": "dim_file", "branch_id": "dim_branch",
                    "organization_id": "dim_organization", "author_id": "dim_user", "committer_id": "dim_user",
                    "repo_owner_id": "dim_user", "committed_at_date": "dim_date", "committed_at_time": "dim_time"}),
}

DIMENSIONS = ("dim_user", "dim_organization", "dim_pull_request", "dim_branch", "dim_file", "dim_commit")


def add_faults(rows: DataFrame, table: Table) -> DataFrame:
    """Adds ``faults``: the names of the columns that keep a row from being loaded; empty if it is accepted."""
    named = [F.when(table.fault(c), F.lit(c)) for c in table.types]
    return rows.withColumn("faults", F.filter(F.array(*named), lambda c: c.isNotNull()))
