"""Test that stock allocation matches a sequential reference regardless of slicing and batching."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from tallyhouse.operators.allocation import allocate, deduct_stock
from tests.support.data import assert_same_rows, settings, to_tuples

DEMAND_SCHEMA = "seq long, product_id long, quantity int, stock_qty int"


def make_demand_rows(stock: dict, demands: list[tuple]) -> list[tuple]:
    return [
        (seq, product, quantity, stock.get(product))
        for seq, (product, quantity) in enumerate(demands)
    ]


def allocate_sequentially(stock: dict, demands: list[tuple]) -> list[tuple]:
    stock, decisions = dict(stock), []
    for seq, (product, quantity) in enumerate(demands):
        stock_before = stock.get(product)
        accepted = None not in (stock_before, quantity) and stock_before >= quantity
        stock[product] = stock_before - quantity if accepted else stock_before
        decisions.append(
            (seq, product, quantity, accepted, stock_before, stock[product])
        )
    return decisions


def test_rejected_demand_does_not_consume_stock(spark):
    decisions_df = allocate(
        spark.createDataFrame(
            make_demand_rows({1: 10}, [(1, 7), (1, 5), (1, 3)]), DEMAND_SCHEMA
        ),
        ["seq"],
    )
    assert to_tuples(decisions_df.orderBy("seq"), "accepted stock_after") == [
        (True, 3),
        (False, 3),
        (True, 0),
    ]
    stock_df = spark.createDataFrame(
        [(1, 10), (2, 4)], "product_id long, stock_qty int"
    )
    assert_same_rows(deduct_stock(stock_df, decisions_df), [(1, 0), (2, 4)])


@search(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 4), st.none() | st.integers(-5, 60), min_size=3),
    st.lists(
        st.tuples(st.none() | st.integers(1, 5), st.none() | st.integers(-8, 20)),
        min_size=40,
    ),
)
def test_allocation_state_carries_across_arrow_batches(spark, stock, demands):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        decisions_df = allocate(
            spark.createDataFrame(make_demand_rows(stock, demands), DEMAND_SCHEMA),
            ["seq"],
        )
        assert_same_rows(decisions_df, allocate_sequentially(stock, demands))


@pytest.mark.parametrize(
    ("opening", "quantities"),
    [
        pytest.param(10**9, [1, 2, 50], id="plenty"),
        pytest.param(2000, [1, 1, 2, 3, 9, 40, -3, None], id="runs out"),
        pytest.param(5000, [1, 2, 3, 10**6], id="mistyped quantities"),
        pytest.param(-7, [2, 4, 6, -2, -8], id="never reaches zero"),
    ],
)
def test_slicing_skewed_products_matches_sequential_allocation(
    spark, tiny_slices, opening, quantities
):
    rng = random.Random(5)
    stock = {1: opening, 2: opening // 2, **dict.fromkeys(range(3, 99), 20)}
    demands = [
        (rng.choice([1, 1, 2, None, rng.randrange(99)]), rng.choice(quantities))
        for _ in range(3000)
    ]
    decisions_df = allocate(
        spark.createDataFrame(make_demand_rows(stock, demands), DEMAND_SCHEMA), ["seq"]
    )
    assert_same_rows(decisions_df, allocate_sequentially(stock, demands))
