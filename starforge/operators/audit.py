"""Integrity audits of warehouse tables, each returned as a small table.

Every audit is one aggregate (or anti-join) per table, so it scales with the
tables and sends only counts to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class JoinCounts:
    """Row counts of a build's stages, taken while the build itself runs.

    ``watch`` marks a stage; once the last one has been written, ``rows`` has the counts.
    """

    def __init__(self) -> None:
        self.stages: list[tuple[str, Observation]] = []

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        seen = Observation(name)
        self.stages.append((name, seen))
        return df.observe(seen, F.count(F.lit(1)).alias("rows"))

    def rows(self) -> list[tuple[int, str, int]]:
        """(number, name, rows) of each stage, in build order."""
        return [(i, name, seen.get["rows"]) for i, (name, seen) in enumerate(self.stages)]


def audit_primary_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows, rows with a null key column, and key values held by several rows."""
    parts = []
    for name, (df, keys) in tables.items():
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
        dup = per_key.agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"))
        totals = df.agg(F.count("*").alias("rows"), F.count_if(any_null).alias("null_keys"))
        parts.append(totals.crossJoin(dup).select(
            F.lit(name).alias("table_name"), "rows", "null_keys", "duplicate_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_foreign_keys(tables: Mapping[str, DataFrame],
                       references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Orphans per reference: rows whose value has no match in the target."""
    parts = []
    for src, col, dst, key in references:
        target = tables[dst].select(F.col(key).alias("__k")).distinct()
        orphans = (tables[src].select(F.col(col).alias("__v"))
                   .join(target, F.col("__v") == F.col("__k"), "left_anti")
                   .agg(F.count("*").alias("orphans")))
        parts.append(orphans.select(F.lit(src).alias("from_table"), F.lit(col).alias("from_column"),
                                    F.lit(dst).alias("to_table"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_columns(df: DataFrame, declared: Mapping[str, tuple[bool, int | None]]) -> DataFrame:
    """Per column: nulls where it is declared not null, and text of more bytes than declared.

    ``declared`` gives for each column whether nulls are forbidden, and its width.
    """
    found = [F.struct(
        F.lit(c).alias("column_name"), F.lit(not_null).alias("not_null"), F.lit(width).cast("int").alias("max_width"),
        (F.count_if(F.col(c).isNull()) if not_null else F.lit(0).cast("bigint")).alias("null_violations"),
        (F.count_if(F.octet_length(c) > width) if width else F.lit(0).cast("bigint")).alias("width_violations"))
        for c, (not_null, width) in declared.items()]
    return df.agg(F.array(*found).alias("found")).select(F.inline("found"))


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same rows with the same multiplicities."""
    if a.columns != b.columns:
        return False
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
