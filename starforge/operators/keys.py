"""Keys and deduplication: surrogate keys, unknown members, newest versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

NULL_MARKER = "\u0000"
KEY_SEPARATOR = "\u001f"


def key_text(*cols: Column | str) -> Column:
    """Text of a composite natural key with a separator and an explicit null
    marker, so that (null, 'a') and ('a', null) and ('', null) all differ."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(NULL_MARKER)) for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def hash_key(*cols: Column | str, salt: str | None = None) -> Column:
    """A repeatable non-negative 60-bit key from the MD5 of a natural key.

    It needs no shuffle and no global ordering, gives the same value for the same
    natural key on every run and partitioning, and is never -1.
    """
    text = key_text(*cols)
    if salt is not None:
        text = F.concat(text, F.lit(KEY_SEPARATOR + salt))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def unknown_value(dtype: DataType, text: str = "Undefined", number: int = -1):
    if isinstance(dtype, StringType):
        return F.lit(text)
    if isinstance(dtype, (LongType, IntegerType)):
        return F.lit(number).cast(dtype)
    if isinstance(dtype, DoubleType):
        return F.lit(float(number))
    if isinstance(dtype, BooleanType):
        return F.lit(None).cast(dtype)
    if isinstance(dtype, (DateType, TimestampType)):
        return F.lit(None).cast(dtype)
    return F.lit(None).cast(dtype)


def add_unknown_member(dim: DataFrame, overrides: Mapping[str, object] | None = None,
                       text: str = "Undefined", number: int = -1) -> DataFrame:
    """Append the unknown member: -1 in numeric columns and ``text`` in text
    columns, unless ``overrides`` gives a column's value. Built from the schema
    as a one-row relation, so it adds no scan."""
    overrides = dict(overrides or {})
    spark = dim.sparkSession
    cols = []
    for field in dim.schema.fields:
        if field.name in overrides:
            cols.append(F.lit(overrides[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(unknown_value(field.dataType, text, number).alias(field.name))
    unknown = spark.range(1).select(*cols)
    return dim.unionByName(unknown)


def order_spec(order: Sequence[tuple[Column | str, bool]]) -> list[Column]:
    """Sort expressions from (column, descending) pairs; descending puts nulls
    last, ascending puts them last too."""
    out = []
    for c, desc in order:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return out


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[Column | str, bool]]) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    A ``row_number() = 1`` filter, which Spark plans as a window group limit: each
    map task keeps only its top row per key before the shuffle, so a hot key
    sends at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_spec(order))
    return (df.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1)
            .drop("__rank"))


def newer_versions(df: DataFrame, key: str, version: str, strict: bool = True) -> DataFrame:
    """Distinct (key, version) pairs whose version is greater (``strict``) or
    greater-or-equal than that of some row with the same key; null keys and
    versions never match.

    Equal to a self-join on the key filtered by the version comparison, but
    computed as a comparison with the key's smallest version, so no key's rows are
    ever paired with each other. The smallest versions are aggregated on the map side
    and joined back, which adaptive execution can spread over tasks for a hot key.
    """
    pairs = (df.select(key, version)
             .filter(F.col(key).isNotNull() & F.col(version).isNotNull())
             .distinct())
    if not strict:
        return pairs
    smallest = pairs.groupBy(key).agg(F.min(version).alias("__min"))
    return pairs.join(smallest, key).filter(F.col(version) > F.col("__min")).drop("__min")


def add_group_key(members: Column | str, group_id: Column | str) -> Column:
    """Bridge group key: the group id where the number of ``members`` is above 0, else -1."""
    m = F.col(members) if isinstance(members, str) else members
    g = F.col(group_id) if isinstance(group_id, str) else group_id
    return F.when(m > 0, g).otherwise(F.lit(-1)).cast("bigint")
