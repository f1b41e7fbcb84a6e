"""Type 0 / type 1 upserts of a dimension."""

from __future__ import annotations

from starforge.operators.scd import merge_dimension

SCHEMA = "pk_id bigint, user_id bigint, created_at string, login string"


def test_merge_keeps_fixed_columns_and_keys(spark):
    current = spark.createDataFrame([(-1, -1, "Undefined", "Undefined"), (10, 1, "2020", "old"),
                                     (11, 2, "2021", "keep"), (12, 1, "1999", "dup")], SCHEMA)
    updates = spark.createDataFrame([(500, 1, "2022", "new"), (501, 3, "2023", "fresh")], SCHEMA)
    merged = merge_dimension(current, updates, ["user_id"], ["user_id", "created_at"])
    rows = {r["user_id"]: r for r in merged.collect()}
    assert set(rows) == {-1, 1, 2, 3}
    assert (rows[1]["pk_id"], rows[1]["created_at"], rows[1]["login"]) == (10, "2020", "new")
    assert (rows[2]["pk_id"], rows[2]["login"]) == (11, "keep")
    assert rows[3]["pk_id"] not in (-1, 10, 11, 12) and rows[3]["pk_id"] >= 0
    again = merge_dimension(merged, updates, ["user_id"], ["user_id", "created_at"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_rows_of_one_member_in_several_contexts_all_stay(spark):
    schema = "pk_id bigint, sha string, context string, number bigint, stars bigint"
    current = spark.createDataFrame([(-1, "Undefined", "Undefined", 0, 0), (10, "a", "x", 1, 5), (11, "a", "y", 1, 6)], schema)
    updates = spark.createDataFrame([(70, "a", "z", 1, 9), (71, "b", "z", 2, 1)], schema)
    merged = merge_dimension(current, updates, ["sha"], ["context", "number"], keep_rows=True)
    rows = {r["pk_id"]: tuple(r)[1:] for r in merged.collect()}
    assert rows[10] == ("a", "x", 1, 9) and rows[11] == ("a", "y", 1, 9)
    assert rows[-1] == ("Undefined", "Undefined", 0, 0)
    assert len(rows) == 4
