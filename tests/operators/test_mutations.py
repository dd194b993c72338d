"""Test updates, deletes, change data capture and constraint checks on small tables."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import mutations
from tallyhouse.operators.changes import capture_changes, merge_changes
from tallyhouse.operators.constraints import (
    Allowed,
    ForeignKey,
    InRange,
    MaxLength,
    PrimaryKey,
    Required,
    Unique,
    find_violations,
)
from tallyhouse.operators.mutations import (
    BlockedDeleteError,
    delete_where,
    update_by_keys,
    update_where,
)
from tests.support.data import assert_same_rows, to_tuples


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [(1, 10, 20), (2, None, 5), (3, 7, 1)], "id int, a int, b int"
    )


def test_update_reads_old_values_and_skips_rows_with_null_condition(rows):
    update = update_where(rows, F.expr("a < b"), {"a": F.col("b"), "b": F.col("a")})
    assert_same_rows(update.table, [(1, 20, 10), (2, None, 5), (3, 7, 1)])
    row_images = [{"id": 1, "a": 10, "b": 20}, {"id": 1, "a": 20, "b": 10}]
    assert to_tuples(update.changes) == [(1, "update", *row_images)]


def test_duplicate_keys_update_row_once(spark, rows):
    keys_df = spark.createDataFrame([(3,), (3,), (None,), (8,)], "id int")
    assert_same_rows(
        update_by_keys(rows, keys_df, {"b": F.col("b") + 1}).table,
        [(1, 10, 20), (2, None, 5), (3, 7, 2)],
    )


def test_large_source_is_joined_once_for_table_and_changes(
    spark, rows, monkeypatch, capsys
):
    monkeypatch.setattr(mutations, "SMALL_SOURCE_ROWS", 1)
    update = update_by_keys(
        rows, spark.range(3, 9).selectExpr("int(id) AS id"), {"b": F.col("b") + 1}
    )
    update.table.explain()
    update.changes.explain()
    assert "Join" not in capsys.readouterr().out
    assert_same_rows(update.table, [(1, 10, 20), (2, None, 5), (3, 7, 2)])
    assert to_tuples(update.changes, "id op") == [(3, "update")]


def test_delete_is_blocked_for_rows_with_children(rows):
    deletion = delete_where(rows, F.col("a") > 0, {"children": F.expr("nullif(b, 1)")})
    assert_same_rows(deletion.table.select("id"), [(1,), (2,)])
    assert to_tuples(deletion.changes) == [(3, "delete", {"id": 3, "a": 7, "b": 1})]
    with pytest.raises(BlockedDeleteError, match="1 rows"):
        deletion.require_unblocked()


def test_merging_captured_changes_reproduces_new_snapshot(spark, rows):
    new_snapshot = [(1, 10, 20), (2, 0, 5), (4, None, None)]
    changes_df = capture_changes(
        rows, spark.createDataFrame(new_snapshot, rows.schema), "id"
    )
    assert_same_rows(
        changes_df.select("id", "op"), [(2, "update"), (3, "delete"), (4, "insert")]
    )
    assert_same_rows(
        merge_changes(rows, changes_df.withColumn("seq", F.lit(1)), "id").drop(
            "last_seq"
        ),
        new_snapshot,
    )


def test_each_constraint_type_reports_violations(spark, rows):
    child_rows = [
        ("k1", 1, "On ", 5),
        ("k1", None, "on", None),
        ("k2", 9, None, 6),
        (None, 1, None, 1),
        ("k3", 2, "é", 1),
    ]
    tables = {
        "parent": rows,
        "child": spark.createDataFrame(
            child_rows, "key string, id int, state string, n int"
        ),
    }
    constraints = [
        PrimaryKey("child", "key"),
        Required("child", "id"),
        ForeignKey("child", "id", "parent", "id"),
        Unique("child", "state"),
        Allowed("child", "state", ["ON", "it's off"]),
        MaxLength("child", "state", 2),
        InRange("child", "n", 1, 5),
    ]
    assert_same_rows(
        find_violations(tables, constraints).select(
            "rule", "row_key", "bad_value", "observed"
        ),
        [
            ("primary_key", "k1", "k1", 2),
            ("primary_key", None, None, 1),
            ("required", "k1", None, None),
            ("foreign_key", "k2", "9", None),
            ("unique", "k1", "On ", 2),
            ("unique", "k1", "on", 2),
            ("unique", "k2", None, 2),
            ("unique", None, None, 2),
            ("allowed", "k3", "é", None),
            ("length", "k1", "On ", 3),
            ("range", "k2", "6", None),
        ],
    )
