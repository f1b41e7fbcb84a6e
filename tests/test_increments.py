"""Incremental loads: grown feeds and files, and upserts that rewrite only the buckets they touch."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from starforge.plans import increments as inc

STAGED = "event_id string, event_at timestamp, action string, pull_request_id long, actor_id long, repo_id long, org_id long"
LANDED = "file_name string, line_no long, landed_at timestamp, line string"
NOON = dt.datetime(2023, 3, 1, 12)


def staged(spark, *ids):
    return spark.createDataFrame([(i, NOON, "opened", 1, 1, 1, None) for i in ids], STAGED)


def lines(spark, **files):
    """Invented landed lines: one event for each id, and text that is no event as it is."""
    return spark.createDataFrame(
        [(name, i, NOON, json.dumps({"id": text, "created_at": "2023-03-01T12:00:00Z"}) if text.isdigit() else text)
         for name, texts in files.items() for i, text in enumerate(texts)], LANDED)


def test_a_batch_load_takes_in_what_has_grown(spark, tmp_path):
    def load(feed, **files):
        found = inc.load_event_batch_incremental(staged(spark, *feed), lines(spark, **files), str(tmp_path))
        return sorted(r["event_id"] for r in found.collect())

    assert load("12", a="23") == ["1", "2", "3"]
    assert load("12", a="23") == ["1", "2", "3"]
    assert load("124", a="23") == ["1", "2", "3", "4"]
    assert load("124", a=["2", "3", "5", "cut off {"], b="6") == ["1", "2", "3", "4", "5", "6"]
    assert load("124", a=["2", "3", "5", "cut off {"], b="6") == ["1", "2", "3", "4", "5", "6"]
    assert inc.read_parts(spark, str(tmp_path / "quarantine")).count() == 1


def test_a_load_that_stopped_before_it_was_recorded_can_be_repeated(spark, tmp_path):
    for i in range(2):
        inc.load_event_batch_incremental(staged(spark, "1"), lines(spark, a="23"), str(tmp_path))
        ledger = tmp_path / "ledger"
        if ledger.exists():
            ledger.rename(tmp_path / f"ledger-lost-{i}")
    assert sorted(r["event_id"] for r in inc.read_parts(spark, str(tmp_path / "events")).collect()) == ["1", "2", "3"]
