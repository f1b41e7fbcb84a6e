"""Incremental loads: newly landed batches and dimension upserts.

State lives in folders under a state root: the staged or fact table as a set
of append-only parts (one per loaded batch), dimensions as published versions,
and a ledger of the landed files already loaded. Each run loads only files the
ledger lacks and only event ids the table lacks, so rerunning a batch, or
resuming after a stop between writing a part and recording it, adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import parse_utc
from starforge.operators.scd import merge_dimension, merge_members, one_per_key
from starforge.plans import dimensions, facts, staging
from starforge.plans.dimensions import USER_DIM_COLUMNS
from starforge.plans.warehouse import star_builders
from starforge.session import cut_lineage
from starforge.sources.buckets import bucket_folders, bucket_of, read_buckets, write_buckets
from starforge.sources.event_lines import good_events, quarantine_bad_event_lines
from starforge.sources.io import list_names, publish, written_once

USER_FIXED = ("user_id", "created_at", "type")


def merge_user_dimension(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold a freshly built user dimension into an existing one (type 0:
    user_id, created_at, type; everything else type 1)."""
    cur = current.select(*USER_DIM_COLUMNS)
    upd = updates.select(*USER_DIM_COLUMNS)
    return merge_dimension(cur, upd, ["user_id"], USER_FIXED)


def user_dimension_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """(user, column, old, new) for every type 1 column whose text changed."""
    watched = [c for c in USER_DIM_COLUMNS if c not in ("pk_id", "user_id", "created_at", "type")]
    cur = one_per_key(current, ["user_id"]).select("user_id", *watched).alias("c")
    upd = updates.filter(F.col("pk_id") != -1).select("user_id", *watched).alias("u")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c.{c}").alias("old_value"),
                               F.col(f"u.{c}").alias("new_value")) for c in watched])
    return (cur.join(upd, "user_id")
            .select("user_id", F.explode(pairs).alias("x"))
            .select("user_id", "x.*")
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


# ---------------------------------------------------------------- part tables


def read_parts(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """Union of all published parts of an append-only table, or None."""
    parts = sorted(n for n in list_names(spark, table_dir) if n.startswith("v-"))
    if not parts:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[os.path.join(table_dir, p) for p in parts])


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.count("*").alias("lines"))


def new_batch_lines(lines: DataFrame, state_root: str) -> DataFrame:
    """Landed lines of files that the ledger lacks, or knows with fewer lines than they have now."""
    done = read_parts(lines.sparkSession, os.path.join(state_root, "ledger"), "file_name string, lines long")
    if done is None:
        return lines
    grown = line_counts(lines).join(done, ["file_name", "lines"], "left_anti")
    return lines.join(grown.select("file_name"), "file_name", "left_semi")


def record_files(lines: DataFrame, state_root: str) -> None:
    """Add the files of a loaded batch to the ledger, with their numbers of lines."""
    publish(line_counts(lines), os.path.join(state_root, "ledger"))


def quarantine_batch(lines: DataFrame, state_root: str) -> None:
    """Append the batch's bad lines not already quarantined."""
    spark = lines.sparkSession
    bad = quarantine_bad_event_lines(lines)
    table = os.path.join(state_root, "quarantine")
    seen = read_parts(spark, table)
    if seen is not None:
        bad = bad.join(seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    publish(bad, table)


def staged_event_rows(events: DataFrame) -> DataFrame:
    """The staged event columns of typed events, one row per event id."""
    return staging.stage_pull_request_events(events, staging.STAGED_EVENT_COLUMNS)


def append_new(rows: DataFrame, table_dir: str, key: str) -> DataFrame:
    """Append the rows whose key the table lacks, and return the table; nothing is written if there are none."""
    spark = rows.sparkSession
    current = read_parts(spark, table_dir)
    if current is None:
        publish(rows, table_dir)
        return read_parts(spark, table_dir)
    fresh = cut_lineage(rows.select(*current.columns).join(current.select(key), key, "left_anti"))
    if fresh.isEmpty():
        return current
    publish(fresh.select(*current.columns), table_dir)
    return read_parts(spark, table_dir)


def load_event_batch_incremental(staged_events: DataFrame, lines: DataFrame,
                                 state_root: str) -> DataFrame:
    """Upsert the good lines of a landed batch into the staged event table.

    Returns the table after the load: one row per event id, staged rows unchanged, new
    ids appended. Ids that ``staged_events`` has gained since the last run come in first.
    """
    table = os.path.join(state_root, "events")
    append_new(staged_events.select(*staging.STAGED_EVENT_COLUMNS), table, "event_id")
    batch = cut_lineage(new_batch_lines(lines, state_root))
    if not batch.isEmpty():
        append_new(staged_event_rows(good_events(batch)), table, "event_id")
        quarantine_batch(batch, state_root)
        record_files(batch, state_root)
    return read_parts(lines.sparkSession, table)


# ---------------------------------------------------------------- warehouse increments

# Dimensions with one row per natural key: the key and the columns that keep their first value.
UPSERTS = {
    "dim_user": (("user_id",), USER_FIXED),
    "dim_organization": (("organization_id",), ("organization_id", "created_at", "type")),
    "dim_pull_request": (("pull_request_id",), ("pull_request_id", "number")),
    "dim_branch": (("repo_id",), ("repo_id", "branch_name")),
}

# Tables that only grow: a row's key follows from its content, and rows that are there stay.
APPENDS = {"dim_file": "pk_id", "dim_commit": "pk_id", "fact_pull_request": "event_id", "fact_file_changes": "pk_id",
           "dim_date": "date_key", "dim_time": "time_key"}


def upsert_buckets(updates: DataFrame, table_dir: str, key: tuple[str, ...], fixed: tuple[str, ...]) -> int:
    """Upsert into a dimension stored in buckets (see :mod:`starforge.sources.buckets`); return
    how many of them were rewritten. The unknown member is never touched."""
    spark = updates.sparkSession
    updates = cut_lineage(one_per_key(updates, key))
    touched = [r["b"] for r in updates.select(bucket_of(key).alias("b")).distinct().collect()]
    if not touched:
        return 0
    table = read_buckets(spark, table_dir)
    current = read_buckets(spark, table_dir, touched)
    current = table.limit(0) if current is None else current
    unknown = current.filter("pk_id = -1")
    merged = merge_members(current.filter("pk_id != -1"), updates.select(*table.columns), key, fixed, table)
    write_buckets(merged.unionByName(unknown), table_dir, key)
    return len(touched)


class GrowingWarehouse:
    """A warehouse under ``state_root`` that takes in batches of events, table by table.

    It starts as a copy of ``tables``. Every step can be repeated: rows that a stopped
    load has already written are found by their keys, and files count as loaded only
    when all tables have been brought up to date.
    """

    def __init__(self, tables: dict[str, DataFrame], state_root: str):
        self.root, self.spark = state_root, next(iter(tables.values())).sparkSession
        for name, df in tables.items():
            if name in UPSERTS:
                if not bucket_folders(self.spark, self.folder(name)):
                    write_buckets(df, self.folder(name), UPSERTS[name][0])
            elif read_parts(self.spark, self.folder(name)) is None:
                publish(df, self.folder(name))

    def folder(self, name: str) -> str:
        return os.path.join(self.root, name)

    def table(self, name: str) -> DataFrame:
        return (read_buckets if name in UPSERTS else read_parts)(self.spark, self.folder(name))

    def add(self, name: str, rows: DataFrame) -> None:
        """Bring a table up to date with rows built from a batch."""
        if name in UPSERTS:
            upsert_buckets(rows.filter("pk_id != -1"), self.folder(name), *UPSERTS[name])
        elif name in APPENDS:
            append_new(rows, self.folder(name), APPENDS[name])
        else:  # a bridge, whose rows are their own key
            fresh = cut_lineage(rows.join(self.table(name), rows.columns, "left_anti"))
            if not fresh.isEmpty():
                publish(fresh, self.folder(name))

    def new_events(self, batch: DataFrame) -> DataFrame:
        """Good events of a batch whose ids the fact lacks."""
        known = self.table("fact_pull_request").select(F.col("event_id").alias("id"))
        return good_events(batch).join(known, "id", "left_anti")


def append_fact_pull_request_increment(tables: dict[str, DataFrame], lines: DataFrame, state_root: str) -> DataFrame:
    """Add the PR fact rows of a landed batch to an existing fact.

    ``tables`` (the PR fact and its user, organization, pull_request and branch
    dimensions) are what the first run starts from. The dimensions are merged with the
    batch's events first; new event ids are then resolved against them and appended.
    """
    store = GrowingWarehouse({n: tables[n] for n in (*UPSERTS, "fact_pull_request")}, state_root)
    batch = cut_lineage(new_batch_lines(lines, state_root))
    if not batch.isEmpty():
        events = cut_lineage(store.new_events(batch))
        rows = staging.event_rows(events)
        store.add("dim_user", dimensions.dim_user(staging.stage_users(events)))
        store.add("dim_organization", dimensions.dim_organization(staging.stage_organizations(events)))
        store.add("dim_pull_request", dimensions.dim_pull_request(rows))
        store.add("dim_branch", dimensions.dim_branch(rows))
        dims = {n.removeprefix("dim_"): store.table(n) for n in UPSERTS}
        store.add("fact_pull_request", facts.fact_pull_request(staging.stage_pull_request_events(events), dims))
        record_files(batch, state_root)
    return store.table("fact_pull_request")


def load_warehouse_increment(tables: dict[str, DataFrame], lines: DataFrame, state_root: str) -> DataFrame:
    """The daily load: bring all twelve tables up to date with newly landed lines.

    The batch is staged and made into a small star of its own, whose rows are then merged
    into the tables, dimensions first; facts are resolved against the merged dimensions.
    Returns each table's rows before and after, without the calendars.
    """
    spark = lines.sparkSession
    store = GrowingWarehouse(tables, state_root)
    counted = [n for n in tables if n not in ("dim_date", "dim_time")]
    before = {n: store.table(n).count() for n in counted}
    batch = cut_lineage(new_batch_lines(lines, state_root))
    if not batch.isEmpty():
        with written_once(staging.parse_events(store.new_events(batch)), state_root) as parsed:
            staged = {name: cut_lineage(build(parsed)) for name, build in staging.STAGED_TABLES.items()}
        for name, build in star_builders(staged, lambda n: store.table(f"dim_{n}")).items():
            store.add(name, build())
        quarantine_batch(batch, state_root)
        record_files(batch, state_root)
    after = {n: store.table(n).count() for n in counted}
    return spark.createDataFrame([(n, before[n], after[n] - before[n], after[n]) for n in counted],
                                 "table_name string, rows_before bigint, added_rows bigint, rows_after bigint")


def events_in_window(events: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Events whose created_at lies in [start, stop) (UTC ISO dates or times)."""
    t = parse_utc("created_at")
    cond = F.lit(True)
    if start:
        cond = cond & (t >= F.to_timestamp(F.lit(start)))
    if stop:
        cond = cond & (t < F.to_timestamp(F.lit(stop)))
    return events.filter(cond)


def upsert_dimension(current: DataFrame, updates: DataFrame, key: list[str], fixed: list[str],
                     table_dir: str, keep_rows: bool = False) -> DataFrame:
    """Merge ``updates`` into ``current`` (see :func:`merge_dimension`), publish
    the result as a new version under ``table_dir`` and return it read back."""
    merged = merge_dimension(current, updates.select(*current.columns), key, fixed, keep_rows=keep_rows)
    folder = publish(merged, table_dir)
    return current.sparkSession.read.parquet(folder)

