"""The two pipelines (raw to staging, staging to star) and checks on their output.

Staging reads the raw events once; the star is built from the staged tables alone.
Each table is published as a new version (see :mod:`starforge.sources.io`), so
a rerun replaces the earlier output and a stopped run leaves no partial table.
Dimensions are published and read back before bridges and facts use them:
facts then join against stable files instead of recomputing the dimensions.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from starforge.functions.times import parse_utc
from starforge.operators.audit import (
    audit_columns,
    audit_foreign_keys,
    audit_primary_keys,
    same_multiset,
)
from starforge.plans import calendars, dimensions, facts, staging
from starforge.plans.model import DIMENSIONS, TABLES, add_faults
from starforge.sources.event_lines import good_events, quarantine_bad_event_lines
from starforge.sources.io import (
    current_version,
    list_data_files,
    path_exists,
    publish,
    read_published,
    switch_folder,
    write_text_marker,
    written_once,
)
from starforge.sources.schema import EVENT_SCHEMA

WAREHOUSE_TABLES = tuple(TABLES)


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    schema = StructType([StructField("table_name", StringType(), False),
                         StructField("rows", LongType(), False)])
    return spark.createDataFrame(counts, schema)


# ---------------------------------------------------------------- staging


def stage_raw_events(events: DataFrame, staging_root: str) -> DataFrame:
    """Write the six staged tables under ``staging_root`` from one read of the events; one
    row per table with its row count. Repeated deliveries never add rows anywhere."""
    spark = events.sparkSession
    with written_once(staging.parse_events(events), staging_root) as parsed:
        folders = {name: publish(build(parsed), os.path.join(staging_root, name))
                   for name, build in staging.STAGED_TABLES.items()}
    return counts_frame(spark, [(n, spark.read.parquet(folder).count()) for n, folder in folders.items()])


def staged_tables(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    """The staged tables, read with the types that follow from the declared event schema."""
    none = staging.parse_events(spark.createDataFrame([], EVENT_SCHEMA))
    return {name: read_published(spark, os.path.join(staging_root, name), schema=build(none).schema)
            for name, build in staging.STAGED_TABLES.items()}


# ---------------------------------------------------------------- star


def calendar_years(*dates: DataFrame) -> tuple[int, int]:
    """First and last year of the dates in the first column of each table."""
    rows = [df.select(F.year(parse_utc(df.columns[0])).alias("y")).agg(F.min("y"), F.max("y")).first() for df in dates]
    years = [y for row in rows for y in row if y is not None] or [2000]
    return min(years), max(years)


def star_builders(staged: dict[str, DataFrame], dim: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """What makes each warehouse table from the staged ones, in build order.

    ``dim`` gives a finished dimension by its short name; bridges and facts ask for them,
    so the dimensions must be stored before those are made.
    """
    events, members, files = staged["events"], staged["members"], staged["commit_files"]
    spark = events.sparkSession
    contexts = dimensions.staged_commit_contexts(events, staged["commits"])

    def dates() -> DataFrame:
        years = calendar_years(events.select("created_at"), files.select("committer_date"))
        return calendars.dim_date(spark, *calendars.year_bounds(*years))

    def dims() -> dict[str, DataFrame]:
        return {name.removeprefix("dim_"): dim(name.removeprefix("dim_")) for name in DIMENSIONS}

    return {
        "dim_user": lambda: dimensions.dim_user(staged["users"]),
        "dim_organization": lambda: dimensions.dim_organization(staged["organizations"]),
        "dim_pull_request": lambda: dimensions.dim_pull_request(events),
        "dim_branch": lambda: dimensions.dim_branch(events),
        "dim_file": lambda: dimensions.dim_file(dimensions.staged_file_pairs(events, files)),
        "dim_commit": lambda: dimensions.dim_commit(contexts),
        "dim_date": dates,
        "dim_time": lambda: calendars.dim_time(spark),
        "bridge_assignees": lambda: facts.bridge_assignees(members, dim("user")),
        "bridge_reviewers": lambda: facts.bridge_reviewers(members, dim("user")),
        "fact_pull_request": lambda: facts.fact_pull_request(events, dims()),
        "fact_file_changes": lambda: facts.fact_file_changes(facts.with_commitless(files, events), contexts, dims()),
    }


def fact_dims(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions as the facts name them."""
    return {name.removeprefix("dim_"): tables[name] for name in DIMENSIONS}


def build_star(staged: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Dimensions, then bridges, then facts, each published under ``root``; return their folders."""
    spark = staged["events"].sparkSession
    folders: dict[str, str] = {}
    for name, build in star_builders(staged, lambda n: spark.read.parquet(folders[f"dim_{n}"])).items():
        folders[name] = publish(build(), os.path.join(root, name))
    return folders


def build_warehouse(spark: SparkSession, staging_root: str, presentation_root: str) -> DataFrame:
    """Staging to star: build and publish the twelve tables from the staged ones, and count them."""
    folders = build_star(staged_tables(spark, staging_root), presentation_root)
    return counts_frame(spark, [(n, spark.read.parquet(folders[n]).count()) for n in WAREHOUSE_TABLES])


def warehouse_from_lines(lines: DataFrame, root: str) -> DataFrame:
    """Raw JSON lines to the finished star; one row per layer and table with its row count.

    ``lines`` has ``file_name``, ``line_no``, ``landed_at`` and ``line`` (see
    :func:`~starforge.sources.event_lines.read_line_files` for a folder of files). Bad
    lines go to the table ``quarantine``. The calendars are written but not counted.
    """
    staging_root, presentation = os.path.join(root, "staging"), os.path.join(root, "presentation")
    publish(quarantine_bad_event_lines(lines), os.path.join(root, "quarantine"))
    staged = stage_raw_events(good_events(lines), staging_root)
    built = build_warehouse(lines.sparkSession, staging_root, presentation)
    return (staged.select(F.lit("staging").alias("layer"), "*")
            .unionByName(built.filter(~F.col("table_name").isin("dim_date", "dim_time"))
                         .select(F.lit("presentation").alias("layer"), "*")))


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_published(spark, os.path.join(root, n)) for n in WAREHOUSE_TABLES}


def ensure_warehouse(events: DataFrame, root: str) -> dict[str, DataFrame]:
    """The warehouse under ``root``, built once: a marker written after the last
    table is published tells later calls to reuse it."""
    spark = events.sparkSession
    marker = os.path.join(root, "_BUILT")
    if not path_exists(spark, marker):
        stage_raw_events(events, os.path.join(root, "staging"))
        build_warehouse(spark, os.path.join(root, "staging"), root)
        write_text_marker(spark, marker, "complete\n")
    return warehouse_tables(spark, root)


# ---------------------------------------------------------------- exports and catalog


def export_bi_extracts(tables: dict[str, DataFrame], export_root: str, files: int = 1) -> DataFrame:
    """One compact extract per table in a folder of its name: ``files`` data files and nothing
    else. A rerun replaces the folder (see :func:`~starforge.sources.io.switch_folder`)."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        folder = os.path.join(export_root, name)
        switch_folder(df, folder, files)
        data = [f for f in list_data_files(spark, folder) if not f.startswith((".", "_"))]
        rows.append((name, len(data), spark.read.parquet(folder).count()))
    schema = StructType([StructField("table_name", StringType(), False),
                         StructField("files", IntegerType(), False),
                         StructField("rows", LongType(), False)])
    return spark.createDataFrame(rows, schema)


def split_dimension_load(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the rows of each dimension that its declared table accepts under ``root/accepted``, and
    those it refuses, with the ``faults`` of each, under ``root/refused``; one row per table with the counts."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name in DIMENSIONS:
        judged = add_faults(tables[name], TABLES[name])
        accepted = publish(judged.filter(F.size("faults") == 0).drop("faults"), os.path.join(root, "accepted", name))
        refused = publish(judged.filter(F.size("faults") > 0), os.path.join(root, "refused", name))
        counts = [spark.read.parquet(folder).count() for folder in (accepted, refused)]
        rows.append((name, sum(counts), *counts))
    return spark.createDataFrame(rows, "table_name string, rows bigint, accepted_rows bigint, refused_rows bigint")


def register_warehouse_catalog(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Register each warehouse table over its newest folder as a SQL table in ``database``; return
    one row per (table, column).

    Keys, references and text widths are table properties: ``warehouse.key``,
    ``warehouse.reference.<column>`` and ``warehouse.width.<column>``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name, table in TABLES.items():
        folder = current_version(spark, os.path.join(root, name))
        df = spark.read.parquet(folder)
        properties = {"warehouse.key": ",".join(table.key)}
        properties |= {f"warehouse.reference.{c}": f"{to}.{TABLES[to].key[0]}" for c, to in table.references.items()}
        properties |= {f"warehouse.width.{c}": str(table.width(c)) for c in table.types if table.width(c)}
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet", schema=df.schema)
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET TBLPROPERTIES ({listed})")
        rows += [(name, f.name, f.dataType.simpleString(), f.name not in table.key) for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean")


def catalog_references(spark: SparkSession, database: str) -> DataFrame:
    """(table, column, target) of every reference that the catalog declares."""
    found = []
    for table in spark.catalog.listTables(database):
        properties = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{table.name}`").collect()
        found += [(table.name, p["key"].removeprefix("warehouse.reference."), p["value"])
                  for p in properties if p["key"].startswith("warehouse.reference.")]
    return spark.createDataFrame(found, "table_name string, column_name string, target string")


# ---------------------------------------------------------------- checks


def warehouse_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return audit_primary_keys({n: (tables[n], t.key) for n, t in TABLES.items()})


def warehouse_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return audit_foreign_keys(tables, [(n, c, to, TABLES[to].key[0])
                                       for n, t in TABLES.items() for c, to in t.references.items()])


def warehouse_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and width violations of every declared column of every table."""
    parts = [audit_columns(tables[n], {c: (t.required(c), t.width(c)) for c in t.types})
             .select(F.lit(n).alias("table_name"), "*") for n, t in TABLES.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_replay_invariance(events: DataFrame, root_once: str, root_twice: str) -> DataFrame:
    """Build the warehouse from the events and from every event twice; compare."""
    spark = events.sparkSession
    once = ensure_warehouse(events, root_once)
    twice = ensure_warehouse(events.unionByName(events), root_twice)
    rows = []
    for name in WAREHOUSE_TABLES:
        a, b = once[name], twice[name]
        rows.append((name, a.count(), b.count(), same_multiset(a, b)))
    schema = "table_name string, rows_once bigint, rows_twice bigint, same_rows boolean"
    return spark.createDataFrame(rows, schema)
