"""Calendar and clock dimensions, generated rather than read.

Keys are the same text the facts carry: ``yyyyMMdd`` for days and ``HHmmss``
for seconds of the day, with ``'-1'`` as the unknown member.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import day_period, is_holiday


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (``yyyy-MM-dd``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d"))


def add_calendar_attributes(df: DataFrame, d: str = "d") -> DataFrame:
    """Day and month names, quarter, year, ISO week and holiday flag of a date."""
    c = F.col(d)
    return df.select(
        "*",
        F.date_format(c, "MMMM dd yyyy").alias("full_date_description"),
        F.date_format(c, "EEEE").alias("day_of_week"),
        F.date_format(c, "MMMM").alias("calendar_month"),
        F.quarter(c).alias("calendar_quarter"),
        F.year(c).alias("calendar_year"),
        F.weekofyear(c).alias("week_of_year"),
        F.when(is_holiday(c), F.lit("Holiday")).otherwise(F.lit("Non-holiday")).alias(
            "holiday_indicator"),
    )


DATE_COLUMNS = ("date_key", "date", "full_date_description", "day_of_week", "calendar_month",
                "calendar_quarter", "calendar_year", "week_of_year", "holiday_indicator")


def dim_date(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Date dimension over an inclusive range of days, plus the unknown member
    (key '-1', numbers 0, text 'Undefined')."""
    days = add_calendar_attributes(date_spine(spark, start, end))
    out = days.select(
        F.date_format("d", "yyyyMMdd").alias("date_key"),
        F.date_format("d", "yyyy-MM-dd").alias("date"),
        "full_date_description", "day_of_week", "calendar_month", "calendar_quarter",
        "calendar_year", "week_of_year", "holiday_indicator")
    unknown = spark.range(1).select(
        F.lit("-1").alias("date_key"), F.lit("Undefined").alias("date"),
        F.lit("Undefined").alias("full_date_description"), F.lit("Undefined").alias("day_of_week"),
        F.lit("Undefined").alias("calendar_month"), F.lit(0).alias("calendar_quarter"),
        F.lit(0).alias("calendar_year"), F.lit(0).alias("week_of_year"),
        F.lit("Undefined").alias("holiday_indicator"))
    return out.unionByName(unknown)


def refresh_date_dimension(dim: DataFrame) -> DataFrame:
    """Recomputes weekday and ISO week of every known day, drops repeated rows and
    puts back exactly one unknown member (key -1, numbers 0); idempotent.

    All other columns stay as given. Text that is no day gets no weekday or week.
    """
    day = F.try_to_date(F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("date")), "yyyy-MM-dd")
    known = (dim.filter(~F.col("date_key").cast("string").eqNullSafe("-1"))
             .withColumns({"day_of_week": F.date_format(day, "EEEE"), "week_of_year": F.weekofyear(day)}).distinct())
    # An aggregate without keys gives one row, also over an empty table.
    unknown = dim.agg(F.count("*")).select(*[
        F.lit("Undefined" if t == "string" and n != "date_key" else -1 if n == "date_key" else 0).cast(t).alias(n)
        for n, t in known.dtypes])
    return known.unionByName(unknown)


def time_spine(spark: SparkSession) -> DataFrame:
    """The 86,400 seconds of a day."""
    return spark.range(86400).select(F.col("id").cast("int").alias("s"))


def add_clock_attributes(df: DataFrame, s: str = "s") -> DataFrame:
    """Clock parts, 12-hour text, meridian and period of a second of the day."""
    sec = F.col(s)
    hour = (sec / 3600).cast("int")
    minute = ((sec % 3600) / 60).cast("int")
    second = (sec % 60).cast("int")
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    meridian = (F.when(hour < 12, F.lit("AM")).when(hour == 12, F.lit("M"))
                .otherwise(F.lit("PM")))
    suffix = (F.when(hour < 12, F.lit("a.m.")).when(hour == 12, F.lit("m"))
              .otherwise(F.lit("p.m.")))
    return df.select(
        F.format_string("%02d%02d%02d", hour, minute, second).alias("time_key"),
        F.format_string("%02d:%02d:%02d", hour, minute, second).alias("time24h"),
        hour.alias("hour"), minute.alias("minute"), second.alias("second"),
        hour12.alias("hour12"), meridian.alias("meridian_indicator"),
        F.format_string("%d:%02d:%02d %s", hour12, minute, second, suffix).alias("time_ampm"),
        day_period(hour).alias("period"))


def dim_time(spark: SparkSession) -> DataFrame:
    """Time-of-day dimension plus the unknown member (key '-1', numbers -1)."""
    out = add_clock_attributes(time_spine(spark))
    unknown = spark.range(1).select(
        F.lit("-1").alias("time_key"), F.lit("Undefined").alias("time24h"),
        F.lit(-1).alias("hour"), F.lit(-1).alias("minute"), F.lit(-1).alias("second"),
        F.lit(-1).alias("hour12"), F.lit("Undefined").alias("meridian_indicator"),
        F.lit("Undefined").alias("time_ampm"), F.lit("Undefined").alias("period"))
    return out.unionByName(unknown)


def year_bounds(first_year: int, last_year: int) -> tuple[str, str]:
    return (_dt.date(first_year, 1, 1).isoformat(), _dt.date(last_year, 12, 31).isoformat())
