"""Column expressions that turn raw values into readable dimension labels.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Numbers are cast to text explicitly before a text label can replace
them, which keeps the expressions valid under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Decimal text of a number, or the text itself."""
    return _c(c).cast("string")


def label_null(c: Column | str, label: str) -> Column:
    """The value as text, or ``label`` when it is null."""
    return F.coalesce(as_text(c), F.lit(label))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty after trimming spaces."""
    return F.length(F.trim(_c(c))) == 0


def label_null_blank(c: Column | str, null_label: str, blank_label: str) -> Column:
    """The text, ``null_label`` when null, ``blank_label`` when only spaces."""
    c = _c(c)
    return (F.when(c.isNull(), F.lit(null_label))
            .when(is_blank(c), F.lit(blank_label))
            .otherwise(c))


def label_flag(c: Column | str, true_label: str, false_label: str,
               null_label: str | None = None) -> Column:
    """Boolean to text. Without ``null_label`` a null reads as false."""
    c = _c(c)
    if null_label is None:
        return F.when(c, F.lit(true_label)).otherwise(F.lit(false_label))
    return (F.when(c, F.lit(true_label))
            .when(~c, F.lit(false_label))
            .otherwise(F.lit(null_label)))


def not_available_label(column_name: str) -> str:
    """``'<Column name> not available'`` for a snake_case column name."""
    words = column_name.replace("_", " ")
    return f"{words[:1].upper()}{words[1:]} not available"


# Upper ends of the count bands; each band includes both of its ends.
COUNT_BAND_EDGES = (15, 50, 100, 500, 1000, 2500, 5000, 10000)


def band_label(lo: int, hi: int) -> str:
    return f"{lo} - {hi}"


def count_band(c: Column | str, null_label: str, edges: tuple[int, ...] = COUNT_BAND_EDGES) -> Column:
    """Count band of a non-negative count: ``0 - 15`` ... ``5001 - 10000``,
    ``10000+`` above the last edge, ``Uncategorized`` when negative, and
    ``null_label`` when the count is null."""
    c = _c(c)
    expr = F.when(c.isNull(), F.lit(null_label)).when(c < 0, F.lit("Uncategorized"))
    lo = 0
    for hi in edges:
        expr = expr.when(c <= hi, F.lit(band_label(lo, hi)))
        lo = hi + 1
    return expr.otherwise(F.lit(f"{edges[-1]}+"))
