"""Test that sliced scans match native window functions and split skewed groups evenly."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import (
    assign_ids,
    max_id_subquery,
    next_value,
    previous_value,
    rank_descending,
    remaining_minimum,
    running_total,
    with_running_measures,
    scan_slices,
)
from tallyhouse.operators.selection import is_above_mean, top_n_with_ties
from tallyhouse.operators.slices import CUT_COL, GROUP_COL, SLICE_COL, slice_rows
from tests.support.data import assert_same_rows, settings, to_tuples


@pytest.mark.parametrize(
    ("order_type", "order_values"),
    [
        (
            "timestamp_ntz",
            [datetime(1, 1, 1), datetime(2025, 1, 1), datetime(2025, 1, 1, 0, 0, 0, 1)],
        ),
        ("string", ["", "Z", "a", '"\\', "￿", "😀"]),
        ("decimal(38,2)", [Decimal(-(10**30)), Decimal("0.01"), Decimal("0.02")]),
    ],
)
def test_running_measures_match_native_window_functions(
    spark, tiny_slices, order_type, order_values
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, None, None, key]),
            rng.choice([None, *order_values]),
            key,
            value,
        )
        for key in range(400)
        for value in [rng.randrange(-9, 9) if rng.random() < 0.1 else None]
    ]
    df = spark.createDataFrame(rows, f"k int, o {order_type}, id int, v int")
    actual_df = with_running_measures(
        df,
        ["k"],
        ["o", "id"],
        total=running_total(F.col("v")),
        before=previous_value(F.col("v")),
        after=next_value(F.col("v")),
        lowest=remaining_minimum(F.col("v")),
    )
    window = "PARTITION BY k ORDER BY o, id"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(v) OVER ({window}), 0)",
        f"lag(v) IGNORE NULLS OVER ({window})",
        f"lead(v) IGNORE NULLS OVER ({window})",
        f"min(v) OVER ({window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)",
    )
    assert_same_rows(actual_df, to_tuples(expected_df))
    assert (
        slice_rows(df, ["k"], ["o", "id"])
        .rows.groupBy("k", SLICE_COL)
        .count()
        .filter("count > 26")
        .isEmpty()
    )


def test_splits_skewed_group_evenly_and_keeps_small_groups_intact(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 100000, -1, id div 10) AS k", "id * id AS seq"
    )
    sliced_df = slice_rows(df, ["k"], ["seq"]).rows
    assert (
        sliced_df.groupBy("k", SLICE_COL).count().agg(F.max("count")).first()[0]
        < 30_000
    )
    assert to_tuples(sliced_df.filter(CUT_COL).select("k").distinct()) == [(-1,)]
    assert sliced_df.filter("k > 0").select("k", SLICE_COL).distinct().count() == 20_000


def test_query_plan_stays_small_with_cluster_scale_slice_count(
    spark, tiny_slices, capsys
):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        slices = slice_rows(spark.range(20_000), [], ["id"])
    tail_slices_df = slices.rows.filter(f"{SLICE_COL} > 200")
    tail_slices_df.explain()
    assert capsys.readouterr().out.count("element_at") <= 9
    assert not tail_slices_df.isEmpty()
    assert (
        scan_slices(slices, n=running_total(F.lit(1))).filter("n != id + 1").isEmpty()
    )


@pytest.mark.parametrize("key", ["id", "id % 2"], ids=["whole groups", "cut groups"])
def test_scan_shuffles_rows_once_without_derived_columns(spark, capsys, key):
    df = spark.range(100_000).selectExpr(f"{key} AS k", "id")
    with_running_measures(
        df, ["k"], ["id"], before=previous_value(F.struct("id"))
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    (shuffled_columns,) = [
        set(re.findall(r"(\w+)#", columns))
        for columns in exchange_inputs
        if "id#" in columns
    ]
    assert shuffled_columns <= {"k", "id", SLICE_COL}


@pytest.mark.parametrize(("rows", "partitions"), [(1000, 1), (100_000, 8)])
def test_partitions_are_coalesced_only_for_small_scans(spark, rows, partitions):
    scanned_df = with_running_measures(
        spark.range(rows).selectExpr("id div 5 AS k", "id"),
        ["k"],
        ["id"],
        n=running_total(F.lit(1)),
    )
    assert scanned_df.rdd.getNumPartitions() == partitions


@pytest.mark.parametrize(("in_key_order", "first"), [(False, GROUP_COL), (True, "k")])
def test_groups_are_sorted_by_hash_unless_key_order_is_requested(
    spark, capsys, in_key_order, first
):
    df = spark.range(100).selectExpr("string(id div 5) AS k", "id")
    with_running_measures(
        df, ["k"], ["id"], in_key_order, n=running_total(F.lit(1))
    ).explain()
    assert re.findall(r"Sort \[(\w+)#", capsys.readouterr().out) == [first]


def test_assigns_consecutive_ids_after_max_existing_id(spark, tiny_slices):
    df = spark.range(100).selectExpr("99 - id AS seq")
    numbered_df = assign_ids(
        df, "key", ["seq"], max_id_subquery("id", spark.range(8)), F.col("seq") >= 40
    )
    assert_same_rows(
        numbered_df, [(seq, seq - 32 if seq >= 40 else None) for seq in range(100)]
    )


def test_ties_share_a_rank_and_leave_a_gap(spark, tiny_slices):
    values = [0] * 50 + list(range(-20, 20))
    ranked_df = rank_descending(
        spark.createDataFrame([(v,) for v in values], "v int"), "v", "rank"
    )
    assert_same_rows(
        ranked_df, [(v, 1 + sum(other > v for other in values)) for v in values]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([9, 8, 7, 7, 6], [(9, 1), (8, 2), (7, 3), (7, 3)]),
        ([5, 5, 5, 5, 4], [(5, 1)] * 4),
        ([-1, None, None, None], [(-1, 1), (None, 2), (None, 2), (None, 2)]),
        ([], []),
    ],
)
def test_top_n_includes_ties(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    assert_same_rows(top_n_with_ties(df, "v", 3, "rank"), expected)


@pytest.mark.parametrize(
    ("usual", "odd_one", "above"), [(1, 0.99, 99_999), (-1, -1.01, 99_999), (1, 1, 0)]
)
def test_is_above_mean_uses_unrounded_mean(spark, usual, odd_one, above):
    df = spark.range(100_000).selectExpr(
        f"CAST(IF(id = 0, {odd_one}, {usual}) AS decimal(12,2)) AS v"
    )
    assert df.filter(is_above_mean("v", df)).count() == above
