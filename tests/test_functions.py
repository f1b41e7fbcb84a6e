"""Scalar rules on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions.files import file_dir, file_extension, file_name, grade_message, labelled_language
from starforge.functions.labels import count_band, label_flag, not_available_label
from starforge.functions.times import date_key, parse_utc, rounded_hours, time_key
from starforge.plans import calendars


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("count,band", [
    (-1, "Uncategorized"), (0, "0 - 15"), (15, "0 - 15"), (16, "16 - 50"), (50, "16 - 50"),
    (51, "51 - 100"), (100, "51 - 100"), (101, "101 - 500"), (500, "101 - 500"),
    (501, "501 - 1000"), (1000, "501 - 1000"), (1001, "1001 - 2500"), (2500, "1001 - 2500"),
    (2501, "2501 - 5000"), (5000, "2501 - 5000"), (5001, "5001 - 10000"),
    (10000, "5001 - 10000"), (10001, "10000+"), (None, "Followers not available")])
def test_count_bands(spark, count, band):
    assert one(spark, count_band("v", "Followers not available"), count, "v bigint") == band


def python_band(n):
    if n < 0:
        return "Uncategorized"
    lo = 0
    for hi in (15, 50, 100, 500, 1000, 2500, 5000, 10000):
        if n <= hi:
            return f"{lo} - {hi}"
        lo = hi + 1
    return "10000+"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=20000), min_size=1, max_size=40))
def test_count_bands_match_a_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r["b"] for r in df.select(count_band("v", "n/a").alias("b")).collect()]
    assert got == [python_band(v) for v in values]


def test_not_available_labels():
    assert not_available_label("twitter_username") == "Twitter username not available"
    assert not_available_label("public_repos") == "Public repos not available"


@pytest.mark.parametrize("path,name,folder,ext,language", [
    ("a/b/c.py", "c.py", "a/b", "py", "Python"),
    ("Makefile", "Makefile", "", "Makefile", "Other"),
    (".gitignore", ".gitignore", "", "gitignore", "Other"),
    ("x.tar.gz", "x.tar.gz", "", "gz", "Other"),
    ("bin/go", "go", "bin", "go", "Go"),
    ("m.R", "m.R", "", "R", "Other"),
    ("a.", "a.", "", "", "Empty Value"),
    ("src/lib.H", "lib.H", "src", "H", "C/C++"),
])
def test_file_paths_and_languages(spark, path, name, folder, ext, language):
    df = spark.createDataFrame([(path,)], "p string")
    row = df.select(file_name("p").alias("n"), file_dir("p").alias("d"),
                    file_extension("p").alias("e"),
                    labelled_language(file_extension("p")).alias("l")).first()
    assert (row["n"], row["d"], row["e"], row["l"]) == (name, folder, ext, language)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab./c", min_size=0, max_size=8), min_size=1, max_size=20))
def test_file_paths_match_string_rules(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(file_name("p").alias("n"), file_dir("p").alias("d"),
                     file_extension("p").alias("e")).collect()
    for p, r in zip(paths, rows):
        name = p.rsplit("/", 1)[-1]
        assert r["n"] == name
        assert r["d"] == (p.rsplit("/", 1)[0] if "/" in p else "")
        assert r["e"] == name.rsplit(".", 1)[-1]


@pytest.mark.parametrize("message,grade", [
    (None, "It could be better"), ("", "It could be better"), ("x" * 81, "It could be better"),
    ("x" * 80, "Good message"), ("   ", "Good message"), ("é" * 80, "Good message")])
def test_message_grades(spark, message, grade):
    assert one(spark, grade_message("m"), message, "m string") == grade


@pytest.mark.parametrize("seconds,hours", [
    (17, 0.0), (18, 0.01), (-18, -0.01), (522, 0.15), (3618, 1.01), (5400, 1.5)])
def test_rounded_hours(spark, seconds, hours):
    start = dt.datetime(2023, 1, 1)
    df = spark.createDataFrame([(start, start + dt.timedelta(seconds=seconds))],
                               "a timestamp, b timestamp")
    assert df.select(rounded_hours("a", "b").alias("h")).first()["h"] == hours


def test_calendar_keys_keep_leading_zeros(spark):
    df = spark.createDataFrame([("2020-03-05T01:02:03Z",), (None,)], "t string")
    rows = df.select(date_key(parse_utc("t")).alias("d"), time_key(parse_utc("t")).alias("h")).collect()
    assert (rows[0]["d"], rows[0]["h"]) == ("20200305", "010203")
    assert (rows[1]["d"], rows[1]["h"]) == ("-1", "-1")


def test_flags(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    two = [r[0] for r in df.select(label_flag("b", "T", "F")).collect()]
    three = [r[0] for r in df.select(label_flag("b", "T", "F", "N")).collect()]
    assert two == ["T", "F", "F"] and three == ["T", "F", "N"]


def test_time_dimension(spark):
    t = calendars.dim_time(spark)
    assert t.count() == 86401
    rows = {r["time24h"]: r for r in t.filter(F.col("time24h").isin(
        "00:00:00", "12:30:00", "18:59:59", "19:00:00")).collect()}
    assert rows["00:00:00"]["time_ampm"] == "12:00:00 a.m."
    assert rows["00:00:00"]["period"] == "Midnight"
    assert rows["12:30:00"]["time_ampm"] == "12:30:00 m"
    assert rows["12:30:00"]["meridian_indicator"] == "M"
    assert rows["12:30:00"]["period"] == "Midday"
    assert rows["18:59:59"]["time_ampm"] == "6:59:59 p.m."
    assert rows["18:59:59"]["period"] == "Afternoon"
    assert rows["19:00:00"]["period"] == "Night"
    assert t.filter(F.col("time_key") == "-1").count() == 1


def test_date_dimension(spark):
    d = calendars.dim_date(spark, "2018-01-01", "2020-12-31")
    known = d.filter(F.col("date_key") != "-1")
    assert known.count() == 1096
    assert known.filter(F.col("holiday_indicator") == "Holiday").count() == 15
    row = known.filter(F.col("date") == "2020-03-05").first()
    assert row["full_date_description"] == "March 05 2020"
    assert row["day_of_week"] == "Thursday"
    week = calendars.dim_date(spark, "2021-01-01", "2021-01-01").filter(
        F.col("date_key") == "20210101").first()
    assert week["week_of_year"] == 53
    assert calendars.refresh_date_dimension(d.unionByName(d)).count() == d.count()
