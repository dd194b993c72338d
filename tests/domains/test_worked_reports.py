"""Test reports and data quality checks on small datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.bank import jobs as bank
from tallyhouse.hospital import jobs as hospital
from tallyhouse.inventory import jobs as inventory
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.retail import jobs as retail
from tests.support.data import assert_same_rows, make_requests, table, to_tuples

MAY = datetime(2025, 5, 10)
JUNE = datetime(2025, 6, 10)


def test_loan_arrears_counts_unpaid_instalments_due_before_as_of_date(spark, extracts):
    instalments = table(
        "due_date amount status",
        (date(2025, 6, 1), 100, "OVERDUE "),
        (date(2025, 6, 30), None, "due"),
        (date(2025, 7, 1), 100, "due"),
        (date(2025, 5, 1), 100, "paid"),
    )
    input_dir = extracts(
        loans=table(
            "loan_id status",
            (1, "active"),
            (2, "closed"),
            cust_id=7,
            emi_payments=instalments,
        ),
        accounts=table(
            "account_no balance status",
            ("A", 50, "active"),
            ("B", -20, "active"),
            ("C", 9, "frozen"),
            cust_id=7,
        ),
    )
    assert to_tuples(bank.loan_arrears(spark, input_dir)) == [(1, 7, 2, 100, 30, 30)]


def test_loan_vintages_counts_unpaid_overdue_instalments_as_late(spark, extracts):
    paid_late, overdue, upcoming = table(
        "due_date paid_date status",
        (date(2025, 5, 1), date(2025, 5, 2), "paid"),
        (date(2025, 6, 1), None, "due"),
        (date(2025, 7, 1), None, "due"),
    )
    loans = [
        (1, "active", [paid_late, overdue]),
        (2, "defaulted", [overdue]),
        (3, "active", [upcoming]),
        (4, "closed", None),
    ]
    input_dir = extracts(
        loans=table(
            "loan_id status emi_payments",
            *loans,
            loan_type="Home",
            principal=10,
            disbursed_on=date(2024, 2, 9)
        )
    )
    assert to_tuples(bank.loan_vintages(spark, input_dir)) == [
        ("home", date(2024, 1, 1), 4, 1, 2, 2, 1, 40, 10, 25)
    ]


def test_compare_snapshots_detects_inserts_updates_and_deletes(spark, extracts):
    old_rows = [
        ("same", None, "active"),
        ("paid", 1, "active"),
        ("cleared", 2, "active"),
        ("case", 3, "active"),
        ("gone", 4, None),
    ]
    new_rows = [
        ("same", None, "active"),
        ("paid", 5, "active"),
        ("cleared", None, "active"),
        ("case", 3, "Active"),
        ("new", 6, None),
    ]
    snapshot_dirs = (
        extracts(accounts=table("account_no balance status", *rows))
        for rows in (old_rows, new_rows)
    )
    expected = [
        ("paid", "update", 1, "active", 5, "active"),
        ("cleared", "update", 2, "active", None, "active"),
        ("case", "update", 3, "active", 3, "Active"),
        ("gone", "delete", 4, None, None, None),
        ("new", "insert", None, None, 6, None),
    ]
    assert_same_rows(bank.compare_snapshots(spark, *snapshot_dirs), expected)


def test_orders_are_reconciled_with_line_items_and_completed_payments(spark, extracts):
    paid, failed, partial = table(
        "amount status", (20, "completed"), (20, "failed"), (10, "Completed")
    )
    orders = [
        (1, 20, None, [paid, failed]),
        (2, 20, None, [partial]),
        (3, 21, "shipped", [failed]),
        (4, 9, "cancelled", None),
        (5, None, None, None),
    ]
    input_dir = extracts(
        sales_orders=table("order_id total_amount status payments", *orders),
        order_items=table(
            "item_id order_id", (1, 1), (2, 2), (3, 3), quantity=4, unit_price=5
        ),
    )
    expected = [
        (2, 20, 20, 10, False, True),
        (3, 21, 20, 0, True, False),
        (5, None, 0, 0, True, False),
    ]
    assert_same_rows(retail.order_reconciliation(spark, input_dir), expected)


def test_payment_method_rate_excludes_pending_attempts(spark, extracts):
    attempts = table(
        "pay_method status amount",
        ("UPI", "completed", 5),
        ("upi ", "failed", 9),
        ("upi", "refunded", 9),
        ("upi", "pending", 9),
        ("cod", "pending", 9),
    )
    input_dir = extracts(
        sales_orders=table(
            "order_id order_date payments", (1, MAY, attempts), (2, JUNE, None)
        )
    )
    expected = [
        ("2025-05", "upi", 4, 1, 1, 1, 5, Decimal("33.33")),
        ("2025-05", "cod", 1, 0, 0, 0, 0, None),
    ]
    assert_same_rows(retail.payment_methods(spark, input_dir), expected)


def test_purchase_orders_are_reconciled_with_line_items_and_expected_dates(
    spark, extracts
):
    exact, short, excess = table(
        "received_qty", (4,), (1,), (6,), quantity=4, unit_cost=5
    )
    orders = [
        (1, "received", 20, [exact]),
        (2, "received", 40, [short, excess]),
        (3, "sent", 20, [short]),
        (4, "sent", 21, [exact]),
        (5, "draft", 1, [short]),
    ]
    input_dir = extracts(
        purchase_orders=table(
            "po_id status total_value po_items",
            *orders,
            expected_date=date(2025, 6, 21)
        )
    )
    discrepancies_df = inventory.purchase_reconciliation(spark, input_dir).select(
        "po_id", "line_value", "units_missing", "units_excess", "days_overdue"
    )
    assert_same_rows(
        discrepancies_df, [(2, 40, 3, 2, 0), (3, 20, 3, 0, 10), (4, 20, 0, 0, 0)]
    )


def test_lookup_conflicts_flags_keys_with_multiple_descriptions(spark, extracts):
    input_dir = extracts(
        products=table(
            "product_id category_id category",
            (1, 1, "Books"),
            (2, 1, "Books"),
            (3, 1, None),
            (4, 2, "Toys"),
            (5, None, "x"),
        ),
        appointments=table("appt_id department", (1, "Eyes"), (2, "eyes"), doctor_id=4),
    )
    assert_same_rows(
        quality.lookup_conflicts(spark, input_dir),
        [("categories", "1", 2, 3), ("doctors", "4", 2, 2)],
    )


def test_receivables_ageing_buckets_open_bills_by_calendar_days(spark, extracts):
    bills = [
        (1, 1, 7, 10, "unpaid", datetime(2025, 6, 1)),
        (2, 1, 7, 5, "partial", datetime(2025, 7, 3)),
        (3, 1, 8, None, "unpaid", datetime(2025, 5, 31, 23)),
        (4, 9, None, 7, "unpaid", None),
        (5, 1, 7, 99, "paid", MAY),
    ]
    input_dir = extracts(
        appointments=table("appt_id department", (1, "Eyes")),
        care_records=table(
            "record_id appt_id patient_id total_amount payment_status billed_at",
            *bills,
            kind="bill"
        ),
    )
    expected = [
        ("Eyes", "0-30", 2, 1, 15),
        ("Eyes", "31-60", 1, 1, 0),
        (None, "unknown", 1, 0, 7),
    ]
    assert_same_rows(hospital.receivables_ageing(spark, input_dir), expected)


def test_doctor_workload_counts_visit_with_multiple_records_once(spark, extracts):
    visits = [(1, 7, "completed"), (2, 7, "completed"), (3, 8, "cancelled")]
    records = [
        (1, "bill", None, 10),
        (2, "bill", None, 5),
        (3, "diagnosis", "severe", None),
        (4, "diagnosis", "mild", None),
    ]
    input_dir = extracts(
        appointments=table(
            "appt_id patient_id status", *visits, doctor_id=4, appt_date=MAY
        ),
        care_records=table("record_id kind severity total_amount", *records, appt_id=1),
    )
    assert to_tuples(hospital.doctor_workload(spark, input_dir)) == [
        (4, "2025-05", 3, 2, 1, 2, 1, 15, 1)
    ]


def test_bill_audit_flags_later_bill_as_duplicate_regardless_of_id(spark, extracts):
    bills = [
        (1, 1, 7, 6, JUNE),
        (2, 1, 7, 6, MAY),
        (3, 2, 8, None, MAY),
        (4, None, 7, 6, MAY),
        (5, 9, 7, 6, MAY),
        (0, 1, 7, 6, None),
    ]
    charges = {"consultation_fee": 1, "medicine_cost": 2, "lab_cost": 3}
    input_dir = extracts(
        appointments=table(
            "appt_id status", (1, "completed"), (2, "cancelled"), patient_id=7
        ),
        care_records=table(
            "record_id appt_id patient_id total_amount billed_at",
            *bills,
            kind="bill",
            **charges
        ),
    )
    expected = [
        (0, "visit was billed before"),
        (1, "visit was billed before"),
        (3, "total differs from its parts"),
        (3, "visit of another patient"),
        (3, "visit was cancelled"),
        (4, "visit is missing"),
        (5, "visit is missing"),
    ]
    assert_same_rows(
        hospital.bill_audit(spark, input_dir).select("bill_id", "finding"), expected
    )


def test_return_visit_rate_requires_complete_30_day_window(spark, extracts):
    visits = [
        (1, 7, datetime(2025, 5, 11)),
        (2, 7, JUNE),
        (3, 8, MAY),
        (4, 8, JUNE),
        (5, 9, datetime(2025, 5, 31)),
    ]
    input_dir = extracts(
        appointments=table(
            "appt_id patient_id appt_date",
            *visits,
            status="completed",
            department="Eyes"
        )
    )
    expected = [
        ("Eyes", "2025-05", 3, 3, 1, Decimal("33.33")),
        ("Eyes", "2025-06", 2, 0, 0, None),
    ]
    assert_same_rows(hospital.return_visits(spark, input_dir), expected)


def test_replenishment_plan_subtracts_quantity_on_order(spark, extracts):
    line_items = table(
        "sku quantity received_qty", ("A", 12, 4), ("A", 5, 9), ("a", 50, 0)
    )
    orders = [
        (1, 5, "sent", JUNE),
        (2, 6, "received", MAY),
        (3, 7, "received", None),
        (4, 8, "draft", JUNE),
    ]
    input_dir = extracts(
        products=table(
            "product_id sku stock_qty",
            (1, "A", 10),
            (2, "A", 11),
            (3, "B", 0),
            reorder_level=10,
            cost_price=2,
        ),
        purchase_orders=table(
            "po_id supplier_id status order_date", *orders, po_items=line_items
        ),
    )
    assert_same_rows(
        inventory.replenishment_plan(spark, input_dir),
        [(1, 8, 22, 44, 6), (3, 0, 30, 60, None)],
    )


def test_stock_cover_uses_last_90_days_of_sales(spark, extracts):
    window_start = datetime(2025, 4, 2)
    orders = [
        (1, "shipped", window_start),
        (2, "shipped", datetime(2025, 4, 1)),
        (3, "cancelled", JUNE),
    ]
    input_dir = extracts(
        products=table(
            "product_id stock_qty cost_price", (1, 10, 3), (2, 4, None), (3, 0, 1)
        ),
        sales_orders=table("order_id status order_date", *orders),
        order_items=table(
            "item_id order_id", (1, 1), (2, 2), (3, 3), product_id=1, quantity=7
        ),
    )
    assert_same_rows(
        inventory.stock_cover(spark, input_dir),
        [(1, window_start, 7, 128, 30), (2, None, 0, None, None)],
    )


def test_change_feed_gaps_detects_missing_change(spark, extracts):
    changes = [
        (seq, {"balance": old}, {"balance": new})
        for seq, old, new in [(1, 9, 10), (2, 10, None), (3, None, 30), (5, 40, 50)]
    ]
    input_dir = extracts(
        row_changes=table(
            "seq old_row new_row",
            *changes,
            *changes,
            table_name="Accounts ",
            op="update",
            account_no="A"
        )
    )
    assert to_tuples(quality.change_feed_gaps(spark, input_dir)) == [
        (5, "accounts", "A", 3, 30, 40)
    ]


def test_child_table_violations_are_reported_by_child_key(spark, extracts):
    first, second = (
        table("payment_id amount", *rows, pay_method="upi")
        for rows in ([(1, None), (2, None)], [(2, 5)])
    )
    input_dir = extracts(
        sales_orders=table("order_id payments", (7, first), (8, second))
    )
    expected = [
        ("payments", "amount", "1", "7", "required"),
        ("payments", "amount", "2", "7", "required"),
        ("payments", "payment_id", "2", "7", "primary_key"),
        ("payments", "payment_id", "2", "8", "primary_key"),
    ]
    assert_same_rows(quality.child_tables(spark, input_dir), expected)


def test_clustered_child_tables_report_counts_by_lookup_column(spark, extracts):
    records = [
        (1, "bill", 7, None),
        (2, "bill", 7, None),
        (3, "bill", None, None),
        (4, "prescription", None, 5),
    ]
    input_dir = extracts(
        care_records=table("record_id kind patient_id appt_id", *records),
        purchase_orders=table("po_id po_items", (1, table("sku", "A", "B"))),
    )
    assert_same_rows(
        plans.write_clustered_children(spark, input_dir),
        [("bills", 3, 1, 2), ("prescriptions", 1, 1, 1), ("po_items", 2, 2, 1)],
    )


@pytest.mark.parametrize(
    ("job", "kind", "payload"),
    [
        (
            bank.load_customers,
            "add_customer",
            '{"full_name":"x","email":"x@mail.example"}',
        ),
        (hospital.load_patients, "add_patient", '{"full_name":"x"}'),
        (inventory.load_products, "add_product", '{"sku":"x"}'),
        (retail.load_reviews, "add_review", '{"rating":"1"}'),
        (
            bank.load_transactions,
            "add_transaction",
            '["T","A",null,"1",null,null,null]',
        ),
    ],
)
def test_json_payload_with_trailing_content_is_malformed(
    spark, extracts, job, kind, payload
):
    input_dir = extracts(requests=make_requests(kind, "payload", (payload + ",null]",)))
    assert to_tuples(job(spark, input_dir), "outcome") == [("malformed",)]
