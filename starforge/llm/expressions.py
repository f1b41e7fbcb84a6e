"""Column expressions shared by the text operators that run inside Spark's JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of white space, as a Java regular expression.
GAP = "[ \\t-\\r]+"

#: A word of letters, digits and every character outside ASCII.
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, UPPER, LOWER)


def kept_length(text: Column, others: str) -> Column:
    """Number of characters left once all matches of the pattern ``others`` are gone."""
    return F.length(F.regexp_replace(text, F.lit(others), F.lit("")))


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; equal texts, and only they, share it. Null counts as empty."""
    return F.unhex(F.md5(or_empty(text).cast("binary")))


def temp(name: str) -> str:
    """A column name that does not clash with a table's own columns."""
    return f"__llm_{name}"
