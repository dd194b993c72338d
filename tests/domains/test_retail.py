"""Tests for the retail jobs against hand-computed examples."""

from datetime import datetime
from decimal import Decimal

from tallyhouse.plans import jobs as plans
from tallyhouse.retail import jobs
from tallyhouse.sources.output import OutputFolder
from tests.support.data import assert_same_rows, make_requests, table, to_tuples

ORDER_COLUMNS = "person_id product_id quantity"
JUNE_TIMESTAMP = datetime(2025, 6, 9)


def test_retail_batch_run_end_to_end(spark, extracts, tmp_path):
    products = [
        (1, 1, 18999),
        (2, 1, 24999),
        (3, 2, 1299),
        (4, 3, 499),
        (5, 4, 7999),
        (6, 1, 799),
        (7, 3, 599),
    ]
    orders = [
        (1, 1, "delivered", 19798, [{"status": "completed"}]),
        (2, 2, "shipped", 25798, [{"status": "completed"}]),
        (3, 3, "confirmed", 1898, [{"status": "completed"}]),
        (4, 4, "pending", 7999, [{"status": "pending"}]),
        (5, 1, "delivered", 599, [{"status": "completed"}]),
    ]
    order_items = [
        (1, 1, 1),
        (1, 6, 1),
        (2, 2, 1),
        (2, 4, 2),
        (3, 3, 1),
        (3, 4, 1),
        (4, 5, 1),
        (5, 7, 1),
    ]
    priced_items = [
        (item_id, *item, products[item[1] - 1][2])
        for item_id, item in enumerate(order_items, 1)
    ]
    input_dir = extracts(
        people=table("person_id", *((n,) for n in range(1, 6))),
        products=table("product_id category_id selling_price", *products, stock_qty=50),
        sales_orders=table(
            "order_id customer_id status total_amount payments",
            *orders,
            order_date=JUNE_TIMESTAMP,
        ),
        order_items=table(
            "item_id order_id product_id quantity unit_price", *priced_items
        ),
        requests=make_requests("mark_delivered", "order_id", (2,))
        + make_requests("complete_payment", "order_id", (4,), first_seq=2)
        + make_requests("place_order", ORDER_COLUMNS, (3, 1, 2), first_seq=3),
    )
    summary_df = plans.retail_batch_run(spark, input_dir, tmp_path / "out")
    changed_orders = [
        (2, 2, "delivered", 25798, 2, 0),
        (4, 4, "pending", 7999, 1, 0),
        (6, 3, "confirmed", 37998, 1, 0),
    ]
    assert_same_rows(summary_df.filter("order_id IN (2, 4, 6)"), changed_orders)
    output = OutputFolder(spark, tmp_path / "out")
    prices = dict(to_tuples(output["product_ratings"], "product_id price"))
    assert (prices[3], prices[4], prices[7]) == (
        1299,
        Decimal("449.10"),
        Decimal("539.10"),
    )
    spend_by_customer = dict(
        to_tuples(output["customer_spending"], "customer_id total_spent")
    )
    assert spend_by_customer == {2: 25798, 1: 20397, 4: 7999, 3: 1898}
    assert_same_rows(
        output["monthly_revenue"], [("2025-06", 5, 9, 56191), ("2025-07", 1, 2, 37998)]
    )
    assert_same_rows(
        output["top_customers"].drop("full_name"),
        [(3, 39896, 1), (2, 25798, 2), (1, 20397, 3)],
    )
    assert_same_rows(
        output["above_average_spenders"].select("customer_id"), [(1,), (2,), (3,)]
    )
    assert output["never_ordered"].isEmpty()
    assert to_tuples(output["stock_audit"], "old_stock new_stock action_type") == [
        (50, 48, "STOCK_REDUCED")
    ]
    assert to_tuples(
        spark.sql("SELECT count(*), max(item_id) FROM vw_order_details")
    ) == [(9, 9)]


def test_place_orders_success_and_failure_cases(spark, extracts, tmp_path):
    cases = [
        ((1, 9, 1), ("ERROR: Product not found", 0, None, None)),
        ((7, 1, 6), ("ERROR: Not enough stock", 0, None, 5)),
        ((7, 1, 5), ("ERROR: Invalid request", 0, None, 5)),
        ((1, 1, 5), ("SUCCESS: Order placed", 1, 10, 0)),
        ((1, 1, 0), ("SUCCESS: Order placed", 2, 0, 0)),
        ((1, 1, -1), ("SUCCESS: Order placed", 3, -2, 1)),
        ((1, 1, -50_000_000), ("ERROR: Invalid request", 0, None, 1)),
    ]
    input_dir = extracts(
        people=table("person_id", (1,)),
        products=table("product_id selling_price stock_qty", (1, 2, 5)),
        requests=make_requests(
            "place_order", ORDER_COLUMNS, *(args for args, _ in cases)
        ),
    )
    expected = [(seq, *outcome) for seq, (_, outcome) in enumerate(cases, 1)]
    assert_same_rows(jobs.place_orders(spark, input_dir, tmp_path / "out"), expected)
    output = OutputFolder(spark, tmp_path / "out")
    audit_df = output["stock_audit"].select("audit_id", "action_type")
    assert_same_rows(audit_df, [(1, "STOCK_REDUCED"), (2, "STOCK_ADDED")])
    assert_same_rows(
        output["order_items"].drop("review"),
        [(1, 1, 1, 5, 2), (2, 2, 1, 0, 2), (3, 3, 1, -1, 2)],
    )
    assert to_tuples(output["products"], "stock_qty") == [(1,)]


def test_customer_spending_reports_per_payment_and_distinct_order_totals(
    spark, extracts
):
    payments = [{"status": "failed"}, {"status": "completed"}]
    orders = table("order_id customer_id total_amount payments", (1, 1, 600, payments))
    result_df = jobs.customer_spending(
        spark, extracts(people=table("person_id", (1,)), sales_orders=orders)
    )
    assert to_tuples(result_df) == [(1, None, None, 2, 1200, "failed", 1, 600)]


def test_product_ratings_truncates_avg_rating_but_not_mean_rating(spark, extracts):
    order_items = table(
        "item_id review",
        (1, {"rating": 4}),
        (2, {"rating": 5}),
        (3, {}),
        (4, None),
        product_id=1,
    )
    input_dir = extracts(
        products=table("product_id", (2,), (1,), category_id=1), order_items=order_items
    )
    ratings = to_tuples(
        jobs.product_ratings(spark, input_dir), "avg_rating mean_rating total_reviews"
    )
    assert ratings == [(4, Decimal("4.5"), 3), (None, None, 0)]


def test_purges_only_old_cancelled_orders_without_child_rows(spark, extracts, tmp_path):
    before_cutoff = datetime(2025, 5, 31, 23, 59, 59)
    orders = [
        (1, datetime(2025, 6, 1), None),
        (2, before_cutoff, None),
        (3, before_cutoff, [{}]),
        (4, before_cutoff, []),
        (5, None, None),
    ]
    input_dir = extracts(
        sales_orders=table("order_id order_date payments", *orders, status="cancelled"),
        order_items=table("item_id order_id", (1, 2)),
    )
    outcomes_df = jobs.purge_cancelled(spark, input_dir, tmp_path / "out")
    assert_same_rows(
        outcomes_df, [(2, 1, 0, "blocked"), (3, 0, 1, "blocked"), (4, 0, 0, "deleted")]
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert_same_rows(
        output["sales_orders"].select("order_id"), [(1,), (2,), (3,), (5,)]
    )
    assert to_tuples(output["purge_cancelled_changes"], "op old_row.order_id") == [
        ("delete", 4)
    ]


def test_purged_order_id_is_not_reused(spark, extracts):
    input_dir = extracts(
        people=table("person_id", (1,)),
        products=table(
            "product_id category_id selling_price stock_qty", (1, 3, 100, 5)
        ),
        sales_orders=table(
            "order_id status order_date", (40, "cancelled", datetime(2020, 1, 1))
        ),
        requests=make_requests("place_order", ORDER_COLUMNS, (1, 1, 1)),
    )
    assert to_tuples(plans.retail_batch_run(spark, input_dir)) == [
        (41, 1, "confirmed", 90, 1, 0)
    ]


def test_shared_low_ranked_product_becomes_top_recommendation_when_scores_are_summed(
    spark, extracts
):
    # Products 1 and 2 each have 70 exclusive co-purchased products and share only 999, which ranks last for both.
    pairs = [
        (source, related)
        for source in (1, 2)
        for related in (*range(100 * source, 100 * source + 70), 999)
    ]
    baskets = [(1, 2), *pairs, *pairs, *[(3,)] * 2000]
    order_items = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    orders = ((order_id, None if order_id else 7) for order_id in range(len(baskets)))
    input_dir = extracts(
        people=table("person_id", (7,)),
        products=table(
            "product_id", *{(related,) for _, related in pairs}, stock_qty=1
        ),
        sales_orders=table("order_id customer_id", *orders, status="delivered"),
        order_items=table("order_id product_id", *order_items),
    )
    recommendations_df = jobs.product_recommendations(spark, input_dir).select(
        "rank", "product_id", "because_of"
    )
    assert_same_rows(
        recommendations_df,
        [(1, 999, 2), (2, 100, 1), (3, 101, 1), (4, 102, 1), (5, 103, 1)],
    )
