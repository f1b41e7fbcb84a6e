"""Dimension lookups: natural keys to surrogate keys, and roles; values of parent rows.

Every dimension has one row per natural key, so a left lookup never changes the
row count of the fact. A dimension is broadcast only when its row count has been
checked against ``broadcast_rows``; otherwise Spark plans a shuffle join, and
adaptive execution splits skewed fact keys (a bot or relay account that owns a
third of all rows) across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that a lookup ships to every task.
BROADCAST_ROWS = 2_000_000


def checked_broadcast(dim: DataFrame, max_rows: int | None = BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it has at most ``max_rows`` rows.

    Counting a published dimension reads only Parquet footers.
    """
    if max_rows is None or max_rows <= 0:
        return dim
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_key(fact: DataFrame, dim: DataFrame, on: Mapping[str, str], out: str,
               key: str = "pk_id", missing: int = -1,
               broadcast_rows: int | None = BROADCAST_ROWS) -> DataFrame:
    """Left equi-join that adds the dimension's surrogate key as ``out``.

    ``on`` maps fact columns to dimension natural-key columns. A miss, or a null
    natural key, gives ``missing``.
    """
    alias = f"__{out}"
    proj = dim.select(*[F.col(d).alias(f"{alias}_{i}") for i, d in enumerate(on.values())],
                      F.col(key).alias(alias))
    proj = checked_broadcast(proj, broadcast_rows)
    keyed = fact
    cond = None
    types = dict(fact.dtypes)
    for i, f in enumerate(on.keys()):
        probe = F.col(f)
        if types[f] in ("bigint", "int", "smallint", "tinyint"):
            # A null id never matches; spread nulls over many values so they
            # do not all land in one task of a shuffle join.
            spread = -(F.lit(2) + F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns[:3]]),
                                         F.lit(1 << 20)))
            keyed = keyed.withColumn(f"{alias}_probe{i}", F.coalesce(probe, spread.cast(types[f])))
            c = (F.col(f"{alias}_probe{i}") == proj[f"{alias}_{i}"]) & F.col(f).isNotNull()
        else:
            c = (probe == proj[f"{alias}_{i}"])
        cond = c if cond is None else cond & c
    joined = keyed.join(proj, cond, "left")
    return joined.select(
        *[F.col(c) for c in fact.columns],
        F.coalesce(F.col(alias), F.lit(missing).cast("bigint")).alias(out))


def lookup_roles(fact: DataFrame, dim: DataFrame, natural_key: str,
                 roles: Mapping[str, str], key: str = "pk_id",
                 broadcast_rows: int | None = BROADCAST_ROWS) -> DataFrame:
    """Resolve several role columns of ``fact`` against one dimension.

    ``roles`` maps each output column to the fact column holding the role's
    natural id. The dimension is projected to (natural key, surrogate key) once
    and the size check is made once.
    """
    proj = dim.select(natural_key, key)
    proj = checked_broadcast(proj, broadcast_rows)
    out = fact
    for out_col, fact_col in roles.items():
        out = lookup_key(out, proj, {fact_col: natural_key}, out_col, key,
                         broadcast_rows=None)
    return out


def join_by_text(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Left join by a text column. Rows without the key are spread, so that they
    don't all land in one task; they match nothing."""
    spread = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns[:4]]), F.lit(1 << 20)))
    keyed = rows.withColumn("__probe", F.coalesce(F.col(key), spread))
    return keyed.join(values.withColumnRenamed(key, "__probe"), "__probe", "left").drop("__probe")
