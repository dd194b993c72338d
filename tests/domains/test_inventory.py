"""Tests for the inventory jobs against hand-computed examples."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.inventory import jobs
from tallyhouse.plans import jobs as plans
from tallyhouse.sources.output import OutputFolder
from tests.support.data import assert_same_rows, make_requests, table, to_tuples

ORDER_ITEM_COLUMNS = "item_id order_id product_id quantity unit_price"
RECENT_TIMESTAMP = datetime(2025, 6, 9)


def test_inventory_batch_run_end_to_end(spark, extracts, tmp_path):
    products = [
        (1, 1, 450, 80, 20),
        (2, 1, 4500, 25, 5),
        (3, 1, 95, 120, 30),
        (4, 2, 280, 50, 15),
        (5, 3, 12, 500, 100),
        (6, 4, 650, 35, 10),
    ]
    po_items = {1: [(100, 100), (150, 150)], 2: [(20, 20), (50, 50)], 3: [(1000, 0)]}
    purchase_orders = [
        (n, n, table("quantity received_qty", *items)) for n, items in po_items.items()
    ]
    order_items = [
        (1, 1, 30, 799),
        (1, 3, 60, 180),
        (2, 2, 10, 6999),
        (2, 6, 5, 1200),
        (3, 1, 10, 799),
        (3, 4, 8, 450),
    ]
    input_dir = extracts(
        products=table(
            "product_id category_id cost_price stock_qty reorder_level", *products
        ),
        purchase_orders=table(
            "po_id supplier_id po_items", *purchase_orders, status="sent"
        ),
        sales_orders=table(
            "order_id status",
            (1, "fulfilled"),
            (2, "fulfilled"),
            (3, "pending"),
            order_date=RECENT_TIMESTAMP,
        ),
        order_items=table(
            ORDER_ITEM_COLUMNS,
            *((item_id, *item) for item_id, item in enumerate(order_items, 1))
        ),
        requests=make_requests("fulfil_order", "order_id", (3,))
        + make_requests(
            "rate_supplier",
            "supplier_id rating",
            (1, 2),
            (1, Decimal("4.8")),
            first_seq=2,
        ),
    )
    expected_margins = [(2, "35.71"), (1, "43.68"), (3, "47.22"), (6, "45.83")]
    assert (
        to_tuples(
            jobs.profitability(spark, input_dir).selectExpr(
                "product_id", "string(margin_pct)"
            )
        )
        == expected_margins
    )

    summary_df = plans.inventory_batch_run(spark, input_dir, tmp_path / "out")
    assert_same_rows(
        summary_df.filter("movements > 0"),
        [(1, 801, 70, 1, 0, "NORMAL"), (4, None, 42, 1, 0, "NORMAL")],
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert to_tuples(output["fulfilment_outcomes"], "message") == [
        ("SUCCESS: SO #3 fully fulfilled",)
    ]
    assert set(to_tuples(output["sales_orders"], "status")) == {("fulfilled",)}
    movements_df = output["stock_movements"].select(
        "movement_id", "movement_type", "quantity", "notes"
    )
    assert_same_rows(movements_df, [(1, "sale", 10, "SO #3"), (2, "sale", 8, "SO #3")])
    suppliers_df = output["supplier_performance"].drop("supplier_name", "supplier_city")
    assert_same_rows(
        suppliers_df,
        [
            (1, Decimal("4.8"), 2, 1, 250, 250, 100),
            (2, None, 2, 1, 70, 70, 100),
            (3, None, 1, 1, 1000, 0, 0),
        ],
    )
    assert to_tuples(output["slow_movers"], "product_id") == [(5,)]
    assert to_tuples(output["best_seller"], "product_id total_revenue") == [(2, 69990)]
    abc_df = output["abc_analysis"].selectExpr(
        "product_id", "string(cum_pct)", "left(abc_class, 1)"
    )
    expected = [
        (2, "57.20", "A"),
        (1, "83.33", "B"),
        (3, "92.15", "B"),
        (6, "97.06", "C"),
        (4, "100.00", "C"),
    ]
    assert_same_rows(abc_df, expected)
    assert output["reorder_list"].isEmpty()
    assert to_tuples(
        spark.sql("SELECT inventory_value FROM vw_stock_status WHERE product_id = 1")
    ) == [(31500,)]


def test_stock_status_uses_first_matching_rule(spark, extracts):
    status_by_qty = {
        0: "OUT OF STOCK",
        -1: "LOW STOCK",
        10: "LOW STOCK",
        89: "NORMAL",
        90: "OVERSTOCKED",
        None: "NORMAL",
    }
    products = table(
        "product_id stock_qty",
        *enumerate(status_by_qty),
        category_id=1,
        reorder_level=10,
        max_stock=100
    )
    assert (
        dict(
            to_tuples(
                jobs.stock_status(spark, extracts(products=products)),
                "stock_qty stock_status",
            )
        )
        == status_by_qty
    )


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ([80, 15, 5], ["A", "B", "C"]),
        ([90, 10, None], ["B", "C", "C"]),
        ([-20, -30, -50], ["A", "A", "C"]),
        ([5, -5], [None, None]),
    ],
)
def test_abc_class_uses_exact_cumulative_revenue_share(
    spark, extracts, revenues, classes
):
    input_dir = extracts(
        products=table("product_id", *((n,) for n in range(3))),
        order_items=table(
            ORDER_ITEM_COLUMNS,
            *((n, 1, n, 1, revenue) for n, revenue in enumerate(revenues))
        ),
    )
    assert [
        label and label[0]
        for (label,) in to_tuples(jobs.abc_analysis(spark, input_dir), "abc_class")
    ] == classes


@pytest.mark.parametrize(
    ("sales", "best"),
    [
        ([(1, 9), (2, 9), (None, 8)], [1, 2]),
        ([(1, 9), (None, 5), (None, 5)], []),
        ([(1, None)], []),
    ],
)
def test_best_seller_includes_ties_and_is_empty_when_null_product_ranks_first(
    spark, extracts, sales, best
):
    order_items = table("product_id unit_price", *sales, quantity=1)
    result_df = jobs.best_seller(
        spark,
        extracts(products=table("product_id", (1,), (2,)), order_items=order_items),
    )
    assert (
        sorted(product_id for (product_id,) in to_tuples(result_df, "product_id"))
        == best
    )


@pytest.mark.parametrize(
    ("ordered", "slow"), [(datetime(2025, 4, 2), 0), (datetime(2025, 4, 1, 23, 59), 1)]
)
def test_slow_movers_is_empty_when_recent_item_has_null_product_id(
    spark, extracts, ordered, slow
):
    input_dir = extracts(
        products=table("product_id category_id", (1, 1)),
        sales_orders=table("order_id order_date", (1, ordered)),
        order_items=table(ORDER_ITEM_COLUMNS, (1, 1, None, 1, 1)),
    )
    assert jobs.slow_movers(spark, input_dir).count() == slow


def test_shortage_message_is_ordered_and_truncated(spark, extracts):
    order_items = [
        (1, 1, 5, 2, 1),
        (2, 1, 4, 2, 1),
        *((n, 2, None, 1, 1) for n in range(3, 30)),
    ]
    input_dir = extracts(
        products=table("product_id stock_qty", (4, 1), (5, 3)),
        order_items=table(ORDER_ITEM_COLUMNS, *order_items),
        requests=make_requests(
            "fulfil_order", "order_id", (1,), (1,), (2,), (3,), (None,)
        ),
    )
    assert dict(to_tuples(jobs.fulfil_orders(spark, input_dir), "seq message")) == {
        1: "PARTIAL: LOW STOCK: product_id=4 ",
        2: "PARTIAL: LOW STOCK: product_id=5 LOW STOCK: product_id=4 ",
        3: "PARTIAL: " + ("LOW STOCK: product_id= " * 27)[:200],
        4: "SUCCESS: SO #3 fully fulfilled",
    }


def test_alert_triggers_only_when_stock_drops_to_or_below_reorder_level(
    spark, extracts
):
    row_images = [
        {"stock_qty": stock, "reorder_level": 10} for stock in (12, 10, 8, 15, 9)
    ]
    updates = (
        (n, datetime(2025, 7, n), *pair)
        for n, pair in enumerate(zip(row_images, row_images[1:]), 1)
    )
    change_feed = table(
        "seq changed_at old_row new_row",
        *updates,
        table_name="products",
        op="update",
        product_id=1
    )
    input_dir = extracts(row_changes=change_feed)
    alerts_df = jobs.reorder_alerts(spark, input_dir).select(
        "reorder_id", "stock_at_trigger", "reorder_qty"
    )
    assert_same_rows(alerts_df, [(1, 10, 30), (2, 9, 30)])
    periods_df = jobs.low_stock_spells(spark, input_dir).select(
        "seq", "recovered_at", "lowest_stock"
    )
    assert_same_rows(periods_df, [(1, datetime(2025, 7, 3), 8), (4, None, 9)])
