"""Runnable jobs: each takes a Spark session and a folder of source tables.

The folder holds ``pr_events.parquet`` (the parsed event feed),
``event_lines.parquet`` (raw landed JSON lines) and ``user_dim_prior.parquet``
(a user dimension left by an earlier load). Jobs that write tables keep them
under ``spark.starforge.tables.dir``, or else the session's shared checkpoint folder,
in a subfolder per job and input, so a rerun replaces or resumes its own output.
Every job returns a DataFrame; nothing is collected here.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.audit import JoinCounts
from starforge.operators.keys import newer_versions as _newer_versions
from starforge.plans import calendars as cal
from starforge.plans import dimensions as dims
from starforge.plans import facts as fct
from starforge.plans import increments as inc
from starforge.plans import history, learning, metrics, networks, reviewing, staging
from starforge.plans import warehouse as wh
from starforge.session import configure, tables_dir
from starforge.sources import event_lines as lines_src
from starforge.sources.io import (
    content_version,
    publish,
    qualified_path,
    read_events,
    read_tables,
    source_path,
)
from starforge.sources.schema import (
    AUTHOR_SCHEMA,
    COMMIT_PATCH_SCHEMA,
    COMMIT_SCHEMA,
    EVENT_SCHEMA,
    PR_SCHEMA,
    PROFILE_SCHEMA,
)
from starforge.streaming import jobs as streams


def _events(spark: SparkSession, data_dir: str, schema=None) -> DataFrame:
    configure(spark)
    return read_events(spark, source_path(data_dir, "pr_events"),
                       schema if schema is not None else EVENT_SCHEMA)


def _pr_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events read with only the pull-request-level leaves the analyses use."""
    return _events(spark, data_dir, PR_SCHEMA)


def _profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events read without the files of their commits."""
    return _events(spark, data_dir, PROFILE_SCHEMA)


def _commit_events(spark: SparkSession, data_dir: str, patches: bool = False) -> DataFrame:
    """Events read with only the leaves commit- and file-level jobs use."""
    return _events(spark, data_dir, COMMIT_PATCH_SCHEMA if patches else COMMIT_SCHEMA)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_tables(spark, source_path(data_dir, "event_lines"))


def _prior_users(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_tables(spark, source_path(data_dir, "user_dim_prior"))


def _root(spark: SparkSession, data_dir: str, job: str) -> str:
    tag = hashlib.md5(qualified_path(spark, data_dir).encode("utf-8")).hexdigest()[:12]
    return tables_dir(spark, job, tag)


def _feed_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """A job's folder for the event feed as it is now; a changed feed gets a new one."""
    return os.path.join(_root(spark, data_dir, job), content_version(spark, source_path(data_dir, "pr_events")))


def _layers(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = _feed_root(spark, data_dir, "layers")
    return os.path.join(root, "staging"), os.path.join(root, "presentation")


def _warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The warehouse of ``data_dir``, built by :func:`build_warehouse` once for each
    state of the feed and reused by the jobs that read it."""
    from starforge.sources.io import path_exists

    _, presentation = _layers(spark, data_dir)
    if not path_exists(spark, os.path.join(presentation, "_BUILT")):
        build_warehouse(spark, data_dir)
    return wh.warehouse_tables(spark, presentation)


def _stored(job):
    """The job, with its table published as Parquet and read back."""
    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.parquet(publish(job(spark, data_dir), _root(spark, data_dir, job.__name__)))
    return run


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_user(staging.stage_users(_profile_events(spark, data_dir)))


# ---------------------------------------------------------------- staging


@_stored
def stage_users(spark, data_dir):
    return staging.stage_users(_profile_events(spark, data_dir))


@_stored
def stage_organizations(spark, data_dir):
    return staging.stage_organizations(_profile_events(spark, data_dir))


def stage_pull_request_events(spark, data_dir):
    """Publish the staged events with all their columns, then return the key columns read back."""
    staged = staging.stage_pull_request_events(_profile_events(spark, data_dir))
    folder = publish(staged, _root(spark, data_dir, "stage_pull_request_events"))
    return spark.read.parquet(folder).select(*staging.STAGED_EVENT_COLUMNS)


def stage_event_members(spark, data_dir):
    return staging.stage_event_members(_profile_events(spark, data_dir))


def stage_event_commits(spark, data_dir):
    return staging.stage_event_commits(_commit_events(spark, data_dir))


def stage_commit_files(spark, data_dir):
    return staging.stage_commit_files(_commit_events(spark, data_dir, patches=True))


def stage_commits(spark, data_dir):
    return staging.stage_commits(_commit_events(spark, data_dir))


def stage_event_payloads(spark, data_dir):
    """Publish the wide table, then return its key columns read back."""
    wide = staging.stage_event_payloads(_events(spark, data_dir))
    folder = publish(wide, os.path.join(_root(spark, data_dir, "wide"), "event_payloads"))
    back = spark.read.parquet(folder)
    return back.select(*[F.col(src).alias(name)
                         for name, src in staging.WIDE_KEY_COLUMNS.items()])


def stage_raw_events(spark, data_dir):
    return wh.stage_raw_events(_events(spark, data_dir),
                               _layers(spark, data_dir)[0])


# ---------------------------------------------------------------- dimensions, bridges, facts


@_stored
def dim_user(spark, data_dir):
    return _users(spark, data_dir)


@_stored
def dim_organization(spark, data_dir):
    return dims.dim_organization(staging.stage_organizations(_profile_events(spark, data_dir)))


@_stored
def dim_pull_request(spark, data_dir):
    return dims.dim_pull_request(staging.event_rows(_profile_events(spark, data_dir)))


@_stored
def dim_branch(spark, data_dir):
    return dims.dim_branch(staging.event_rows(_profile_events(spark, data_dir)))


@_stored
def dim_file(spark, data_dir):
    return dims.dim_file(dims.event_file_pairs(_commit_events(spark, data_dir)))


@_stored
def dim_commit(spark, data_dir):
    return dims.dim_commit(dims.event_commit_contexts(_commit_events(spark, data_dir)))


def dim_date(spark, data_dir):
    pr = F.col(staging.PR)
    events = _commit_events(spark, data_dir)
    commits = events.select(F.explode(pr["commits_list"]).alias("c")).select("c.commit.committer.date")
    return cal.dim_date(spark, *cal.year_bounds(*wh.calendar_years(events.select(pr["created_at"].alias("at")), commits)))


def dim_time(spark, data_dir):
    configure(spark)
    return cal.dim_time(spark)


def bridge_assignees(spark, data_dir):
    return _warehouse(spark, data_dir)["bridge_assignees"]


def bridge_reviewers(spark, data_dir):
    return _warehouse(spark, data_dir)["bridge_reviewers"]


def fact_pull_request(spark, data_dir):
    return _warehouse(spark, data_dir)["fact_pull_request"]


def fact_file_changes(spark, data_dir):
    return _warehouse(spark, data_dir)["fact_file_changes"]


def extract_event_facts(spark, data_dir):
    """Publish the member lists beside the join-free fact; return the fact."""
    events = _events(spark, data_dir)
    root = _root(spark, data_dir, "event_facts")
    publish(fct.extract_group_lists(events, "assignees"), os.path.join(root, "assignee_groups"))
    publish(fct.extract_group_lists(events, "requested_reviewers"),
            os.path.join(root, "reviewer_groups"))
    return fct.extract_event_facts(events)


def extract_pull_request_snapshots(spark, data_dir):
    return fct.extract_pull_request_snapshots(_pr_events(spark, data_dir))


def apply_documented_rules(spark, data_dir):
    return fct.apply_documented_rules(_profile_events(spark, data_dir))


# ---------------------------------------------------------------- pipelines and checks


def build_warehouse(spark, data_dir):
    """Stage the feed, then build and publish the twelve star tables."""
    from starforge.sources.io import path_exists, write_text_marker

    staging_root, presentation = _layers(spark, data_dir)
    stage_raw_events(spark, data_dir)
    counts = wh.build_warehouse(spark, staging_root, presentation)
    marker = os.path.join(presentation, "_BUILT")
    if not path_exists(spark, marker):
        write_text_marker(spark, marker, "complete\n")
    return counts


def warehouse_from_json_lines(spark, data_dir):
    """The whole job over landed lines: staging, then the star built from it."""
    return wh.warehouse_from_lines(_lines(spark, data_dir), _root(spark, data_dir, "line_warehouse"))


def split_dimension_load(spark, data_dir):
    return wh.split_dimension_load(_warehouse(spark, data_dir), _root(spark, data_dir, "dimension_load"))


def export_bi_extracts(spark, data_dir, files: int = 1):
    return wh.export_bi_extracts(_warehouse(spark, data_dir),
                                 _root(spark, data_dir, "exports"), files)


def register_warehouse_catalog(spark, data_dir, database: str = "pr_warehouse"):
    tables = _warehouse(spark, data_dir)
    del tables
    return wh.register_warehouse_catalog(spark, _layers(spark, data_dir)[1], database)


def audit_primary_keys(spark, data_dir):
    return wh.warehouse_primary_keys(_warehouse(spark, data_dir))


def audit_foreign_keys(spark, data_dir):
    return wh.warehouse_foreign_keys(_warehouse(spark, data_dir))


def audit_columns(spark, data_dir):
    return wh.warehouse_columns(_warehouse(spark, data_dir))


def audit_join_counts(spark, data_dir):
    """Build the fact once, without writing it, and return the counts taken on the way.

    That runs in a session of its own: one that has observed anything can't be sent to
    tasks any more, which some evaluators of models do.
    """
    _warehouse(spark, data_dir)
    staging_root, presentation = _layers(spark, data_dir)
    apart, counts = configure(spark.newSession()), JoinCounts()
    events, tables = wh.staged_tables(apart, staging_root)["events"], wh.warehouse_tables(apart, presentation)
    fct.fact_pull_request(events, wh.fact_dims(tables), counts).write.format("noop").mode("overwrite").save()
    return spark.createDataFrame(counts.rows(), "stage_no int, stage string, rows bigint")


def sorted_table_preview(spark, data_dir, n: int = 10):
    users = _users(spark, data_dir)
    return users.orderBy("user_id").limit(n).select("user_id", "login", "followers_category")


def audit_raw_event_quality(spark, data_dir):
    events = _events(spark, data_dir)
    pr = F.col(staging.PR)
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in events.columns])), 256)
    per_id = (events.groupBy("id").agg(
        F.count("*").alias("n"),
        F.count_distinct(fingerprint).alias("versions"),
        F.max(F.col("org").isNull().cast("int")).alias("no_org"),
        F.max(pr["head"]["repo"].isNull().cast("int")).alias("no_head"),
        F.max((F.coalesce(F.size(pr["commits_list"]), F.lit(0)) <= 0).cast("int"))
        .alias("no_commits")))
    return per_id.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.col("id")).alias("distinct_ids"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.count_if(F.col("versions") > 1).alias("conflicting_ids"),
        F.count_if((F.col("no_org") == 1) & F.col("id").isNotNull()).alias("null_org"),
        F.count_if((F.col("no_head") == 1) & F.col("id").isNotNull()).alias("null_head_repo"),
        F.count_if((F.col("no_commits") == 1) & F.col("id").isNotNull()).alias("no_commits"))


# ---------------------------------------------------------------- generic operators


def classify_file_languages(spark, data_dir):
    return metrics.classify_file_languages(_commit_events(spark, data_dir))


def newer_versions(spark, data_dir, strict: bool = True):
    cands = dims.repo_candidates(staging.event_rows(_profile_events(spark, data_dir))).select(
        "repo_id", F.col("pushed_ts").alias("pushed_at"))
    return _newer_versions(cands, "repo_id", "pushed_at", strict)


def latest_snapshot(spark, data_dir):
    r = dims.newest_repos(staging.event_rows(_profile_events(spark, data_dir)))
    return r.select("repo_id", F.col("repo.full_name").alias("full_name"),
                    F.col("pushed_ts").alias("pushed_at"),
                    F.col("repo.stargazers_count").alias("stargazers_count"),
                    F.col("repo.forks_count").alias("forks_count"),
                    F.col("repo.open_issues_count").alias("open_issues_count"),
                    F.col("repo.default_branch").alias("default_branch"))


# ---------------------------------------------------------------- networks


def commit_ancestry_depth(spark, data_dir):
    return networks.commit_ancestry_depth(_commit_events(spark, data_dir))


def fork_network_components(spark, data_dir):
    return networks.fork_network_components(_profile_events(spark, data_dir))


def collaboration_components(spark, data_dir):
    return networks.collaboration_components(_profile_events(spark, data_dir))


# ---------------------------------------------------------------- analyses


def pull_request_metrics(spark, data_dir):
    return metrics.pull_request_metrics(_pr_events(spark, data_dir))


def file_change_metrics(spark, data_dir):
    return metrics.file_change_metrics(_commit_events(spark, data_dir, patches=True))


def lines_changed_by_language(spark, data_dir):
    return metrics.lines_changed_by_language(_commit_events(spark, data_dir))


def time_to_merge_by_repo_month(spark, data_dir):
    return metrics.time_to_merge_by_repo_month(_pr_events(spark, data_dir))


def cancellation_rate_by_organization(spark, data_dir):
    return metrics.cancellation_rate_by_organization(_pr_events(spark, data_dir))


def reviewer_workload(spark, data_dir):
    events = _profile_events(spark, data_dir)
    return metrics.reviewer_workload(events, dims.dim_user(staging.stage_users(events)))


def assignee_workload(spark, data_dir):
    return metrics.assignee_workload(_pr_events(spark, data_dir))


def commit_message_quality_by_repo(spark, data_dir):
    return metrics.commit_message_quality_by_repo(_commit_events(spark, data_dir))


def activity_by_day_period(spark, data_dir):
    return metrics.activity_by_day_period(_pr_events(spark, data_dir))


def holiday_activity(spark, data_dir):
    return metrics.holiday_activity(_pr_events(spark, data_dir))


def user_band_distribution(spark, data_dir):
    return metrics.user_band_distribution(_users(spark, data_dir))


def outcomes_by_author_association(spark, data_dir):
    return metrics.outcomes_by_author_association(_pr_events(spark, data_dir))


def top_repos_by_churn(spark, data_dir):
    return metrics.top_repos_by_churn(_commit_events(spark, data_dir))


def top_files_by_change_count(spark, data_dir):
    return metrics.top_files_by_change_count(_commit_events(spark, data_dir))


def weekly_pr_throughput(spark, data_dir):
    return metrics.weekly_pr_throughput(_pr_events(spark, data_dir))


def open_pr_backlog_daily(spark, data_dir):
    return metrics.open_pr_backlog_daily(_pr_events(spark, data_dir))


def cross_repo_pr_share(spark, data_dir):
    return metrics.cross_repo_pr_share(_pr_events(spark, data_dir))


def repo_license_language_profile(spark, data_dir):
    return metrics.repo_license_language_profile(dim_branch(spark, data_dir))


def review_request_latency_by_repo(spark, data_dir):
    return metrics.review_request_latency_by_repo(_pr_events(spark, data_dir))


def bot_share_by_month(spark, data_dir):
    return metrics.bot_share_by_month(_pr_events(spark, data_dir))


def top_authors_by_repo(spark, data_dir):
    return metrics.top_authors_by_repo(_pr_events(spark, data_dir))


def merge_commit_share_by_repo(spark, data_dir):
    return metrics.merge_commit_share_by_repo(_commit_events(spark, data_dir))


def approx_distinct_contributors_by_repo_month(spark, data_dir):
    return metrics.approx_distinct_contributors_by_repo_month(_pr_events(spark, data_dir))


def approx_merge_hours_quantiles(spark, data_dir):
    return metrics.approx_merge_hours_quantiles(_pr_events(spark, data_dir))


def approx_top_changed_files(spark, data_dir):
    return metrics.approx_top_changed_files(_commit_events(spark, data_dir))


def sample_events_by_repo(spark, data_dir, fraction: float = 0.01, seed: int = 42):
    return metrics.sample_events_by_repo(_pr_events(spark, data_dir), fraction, seed)


def predict_merge_outcome(spark, data_dir):
    from starforge.sources.io import _new_version

    root = os.path.join(_root(spark, data_dir, "merge_model"), _new_version())
    return learning.predict_merge_outcome(_pr_events(spark, data_dir), root)


# ---------------------------------------------------------------- landed lines and increments


def read_event_lines(spark, data_dir):
    return lines_src.read_event_lines(_lines(spark, data_dir))


@_stored
def quarantine_bad_event_lines(spark, data_dir):
    return lines_src.quarantine_bad_event_lines(_lines(spark, data_dir))


def load_event_batch_incremental(spark, data_dir):
    staged = staging.stage_pull_request_events(_profile_events(spark, data_dir))
    return inc.load_event_batch_incremental(staged, _lines(spark, data_dir),
                                            _root(spark, data_dir, "event_batches"))


@_stored
def merge_user_dimension(spark, data_dir):
    updates = _users(spark, data_dir).filter(F.col("pk_id") != -1)
    return inc.merge_user_dimension(_prior_users(spark, data_dir), updates)


def user_dimension_changes(spark, data_dir):
    return inc.user_dimension_changes(_prior_users(spark, data_dir), _users(spark, data_dir))


def append_fact_pull_request_increment(spark, data_dir):
    fact = inc.append_fact_pull_request_increment(_warehouse(spark, data_dir), _lines(spark, data_dir),
                                                  _feed_root(spark, data_dir, "fact_increments"))
    return fact.select(*fct.PR_FACT_SHORT_COLUMNS)


def load_warehouse_increment(spark, data_dir):
    return inc.load_warehouse_increment(_warehouse(spark, data_dir), _lines(spark, data_dir),
                                        _feed_root(spark, data_dir, "warehouse_increments"))


def refresh_date_dimension(spark, data_dir):
    """Publish the repaired date dimension beside the one it was made from, and read it back."""
    configure(spark)
    prior = read_tables(spark, source_path(data_dir, "date_dim_prior"))
    return spark.read.parquet(publish(cal.refresh_date_dimension(prior), _root(spark, data_dir, "date_dimension")))


# ---------------------------------------------------------------- people and reviews


def reviewer_response_by_repo(spark, data_dir):
    return reviewing.reviewer_response_by_repo(_pr_events(spark, data_dir))


def resolve_commit_authors(spark, data_dir):
    return reviewing.resolve_commit_authors(_profile_events(spark, data_dir))


def suggest_reviewers(spark, data_dir):
    return reviewing.suggest_reviewers(_pr_events(spark, data_dir), _events(spark, data_dir, AUTHOR_SCHEMA))


def commit_file_churn_by_language_month(spark, data_dir):
    return metrics.commit_file_churn_by_language_month(_commit_events(spark, data_dir))


# ---------------------------------------------------------------- history


@_stored
def fact_pull_request_lifecycle(spark, data_dir):
    return history.fact_pull_request_lifecycle(_pr_events(spark, data_dir))


@_stored
def repository_daily_snapshot(spark, data_dir):
    return history.repository_daily_snapshot(_profile_events(spark, data_dir))


def contributor_retention(spark, data_dir):
    return history.contributor_retention(_pr_events(spark, data_dir))


def files_changed_together(spark, data_dir):
    return history.files_changed_together(_pr_events(spark, data_dir), _commit_events(spark, data_dir))


def find_overlapping_pull_requests(spark, data_dir):
    return history.find_overlapping_pull_requests(_profile_events(spark, data_dir), _commit_events(spark, data_dir))


def knowledge_concentration_by_repo(spark, data_dir):
    return history.knowledge_concentration_by_repo(_commit_events(spark, data_dir), resolve_commit_authors(spark, data_dir))


# ---------------------------------------------------------------- streams


def _event_stream(spark, data_dir):
    configure(spark)
    return streams.event_stream(spark, source_path(data_dir, "pr_events"))


def _line_stream(spark, data_dir):
    configure(spark)
    return streams.line_stream(spark, source_path(data_dir, "event_lines"))


def stream_ingest_event_lines(spark, data_dir):
    return streams.stream_ingest_event_lines(_line_stream(spark, data_dir),
                                             _root(spark, data_dir, "line_stream"))


def stream_quarantine_bad_lines(spark, data_dir):
    return streams.stream_quarantine_bad_lines(_line_stream(spark, data_dir),
                                               _root(spark, data_dir, "line_stream"))


def stream_pull_request_latest_state(spark, data_dir):
    return streams.stream_pull_request_latest_state(_event_stream(spark, data_dir),
                                                    _root(spark, data_dir, "pr_state_stream"))


def stream_hourly_event_counts(spark, data_dir):
    return streams.stream_hourly_event_counts(_event_stream(spark, data_dir),
                                              _root(spark, data_dir, "hourly_stream"))


def stream_daily_merged_lines(spark, data_dir):
    return streams.stream_daily_merged_lines(_event_stream(spark, data_dir),
                                             _root(spark, data_dir, "merged_stream"))


def stream_event_facts_append(spark, data_dir):
    return streams.stream_event_facts_append(_event_stream(spark, data_dir),
                                             _root(spark, data_dir, "facts_stream"))


def stream_upsert_user_dimension(spark, data_dir):
    return streams.stream_upsert_user_dimension(_prior_users(spark, data_dir),
                                                _event_stream(spark, data_dir),
                                                _root(spark, data_dir, "user_stream"))
