"""Slowly changing dimension upkeep: fold new snapshots into a dimension.

Type 0 columns keep their first value; type 1 columns are overwritten by the
newer snapshot. Existing surrogate keys never change; new members get a key
that no existing member holds. The merged table is written to a new location
by the caller and switched to, since plain Parquet has no MERGE.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import add_unknown_member, hash_key, latest_by
from starforge.session import cut_lineage


def one_per_key(dim: DataFrame, key: Sequence[str], pk: str = "pk_id") -> DataFrame:
    """Known members only, one per natural key: the row with the smallest key."""
    known = dim.filter(F.col(pk) != -1)
    return latest_by(known, list(key), [(pk, False)])


def fresh_keys(new: DataFrame, taken: DataFrame, key: Sequence[str], pk: str = "pk_id") -> DataFrame:
    """Give each new member a hash key of its natural key that is neither in
    ``taken`` (a one-column table of keys in use) nor held by another new
    member; a rare clash is rehashed with a salt, round after round.

    The candidates are checkpointed once, so each round's check reads them
    instead of recomputing the plan that produced them.
    """
    taken = taken.select(F.col(pk).alias("__taken")).distinct()
    out = cut_lineage(new.withColumn(pk, hash_key(*key)))
    for round_no in count(1):
        in_use = out.join(taken, out[pk] == taken["__taken"], "left_semi").select(*key)
        doubled = (out.groupBy(pk).agg(F.count("*").alias("__n")).filter("__n > 1")
                   .join(out, pk).select(*key))
        clash = in_use.unionByName(doubled).distinct().withColumn("__clash", F.lit(True))
        if clash.limit(1).count() == 0:
            return out
        out = cut_lineage(out.join(clash, list(key), "left")
                          .withColumn(pk, F.when(F.col("__clash"),
                                                 hash_key(*key, salt=str(round_no)))
                                      .otherwise(F.col(pk)))
                          .drop("__clash"))


def merge_members(current: DataFrame, updates: DataFrame, key: Sequence[str], fixed: Sequence[str],
                  taken: DataFrame, pk: str = "pk_id") -> DataFrame:
    """Known members after an upsert of ``updates``, which has one row per key.

    Members only in ``current`` stay as they are; members only in ``updates`` are
    inserted with a surrogate key that is not in ``taken``; members in both keep ``pk``,
    the key and the ``fixed`` (type 0) columns from ``current`` and take every other
    column from ``updates``.
    """
    cols = current.columns
    # Both sides are written out first: the merge then plans over two stored
    # tables instead of over the (large) plans that built them.
    c, u = cut_lineage(current).alias("c"), cut_lineage(updates).alias("u")
    keep = set(key) | set(fixed) | {pk}
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"u.{k}")) for k in key]
    in_cur = F.col(f"c.{pk}").isNotNull()
    in_upd = F.col(f"u.{pk}").isNotNull()

    def pick(n: str):
        if n in keep:
            return F.when(in_cur, F.col(f"c.{n}")).otherwise(F.col(f"u.{n}")).alias(n)
        return F.when(in_upd, F.col(f"u.{n}")).otherwise(F.col(f"c.{n}")).alias(n)

    # One full outer join decides every member; it is checkpointed because the
    # kept and the inserted members are read from it separately.
    joined = cut_lineage(c.join(u, cond, "full_outer")
                         .select(*[pick(n) for n in cols], in_cur.alias("__kept")))
    kept = joined.filter("__kept").drop("__kept")
    fresh = joined.filter(~F.col("__kept")).drop("__kept", pk)
    return kept.unionByName(fresh_keys(fresh, taken.select(pk), key, pk).select(*cols))


def merge_dimension(current: DataFrame, updates: DataFrame, key: Sequence[str],
                    fixed: Sequence[str], pk: str = "pk_id",
                    unknown_overrides: dict | None = None, keep_rows: bool = False) -> DataFrame:
    """Upsert ``updates`` into the whole dimension ``current`` by natural ``key`` (see :func:`merge_members`).

    The result has exactly one unknown member, the current one if there is any. Of
    several current rows with one key the one with the smallest ``pk`` stays;
    ``keep_rows`` keeps and updates them all, for dimensions that hold a member in
    several contexts.
    """
    known = current.filter(F.col(pk) != -1) if keep_rows else one_per_key(current, key, pk)
    merged = merge_members(known, one_per_key(updates, key, pk), key, fixed, current, pk)
    unknown = current.filter(F.col(pk) == -1).limit(1)
    if unknown_overrides or unknown.isEmpty():
        return add_unknown_member(merged, overrides=unknown_overrides)
    return merged.unionByName(unknown)
