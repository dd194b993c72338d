"""Tests that one job's output is visible to later jobs and is never lost. All personal data is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.bank import jobs as bank
from tallyhouse.functions.dates import SNAPSHOT_TIME
from tallyhouse.hospital import jobs as hospital
from tallyhouse.inventory import jobs as inventory
from tallyhouse.plans import jobs as plans
from tallyhouse.retail import jobs as retail
from tallyhouse.sources.output import TableOwnershipError, OutputFolder
from tests.support.data import (
    assert_same_rows,
    make_requests,
    sample_dir,
    settings,
    table,
    to_tuples,
)

LATER_TIMESTAMP = datetime(2025, 7, 2)


@pytest.fixture
def folder(extracts) -> str:
    raw_rows = [
        ("add_customer", None, None, {"full_name": "Bo", "email": "bo@mail.example"}),
        ("add_patient", None, None, {"full_name": "Cy"}),
        ("add_product", None, None, {"sku": "NEW"}),
        (
            "add_transaction",
            None,
            None,
            ["T2", "A", "deposit", "5", None, None, "2025-06-02 00:00:00"],
        ),
        ("add_review", 1, 1, {"rating": "2"}),
        ("add_review", 3, 1, {"rating": "1"}),
    ]
    request_rows = [
        (seq, *row[:3], json.dumps(row[3])) for seq, row in enumerate(raw_rows, 1)
    ]
    return extracts(
        people=table("person_id full_name", (1, "Ada")),
        accounts=table("account_no cust_id balance", ("A", 1, 100)),
        bank_transactions=table(
            "txn_id account_no txn_type amount txn_date",
            ("T1", "A", "deposit", 7, datetime(2025, 6, 1)),
        ),
        products=table(
            "product_id sku product_name category_id",
            (1, "OLD", "Crate", 1),
            stock_qty=9,
            reorder_level=5,
            selling_price=1,
        ),
        order_items=table(
            "item_id order_id product_id quantity review",
            (1, 8, 1, 4, {"review_id": 40, "rating": 5}),
        ),
        appointments=table("appt_id patient_id", (1, 1)),
        care_records=table(
            "record_id kind patient_id total_amount", (10, "bill", 1, 30)
        ),
        requests=table("seq kind person_id product_id payload", *request_rows)
        + make_requests("generate_bill", "appt_id", (1,), first_seq=7)
        + make_requests(
            "transfer", "from_account to_account amount", ("A", "A", 10), first_seq=8
        )
        + make_requests(
            "place_order", "person_id product_id quantity", (1, 1, 2), first_seq=9
        )
        + make_requests("fulfil_order", "order_id", (8,), first_seq=10),
        row_changes=table(
            "seq old_row new_row",
            (8, {"balance": 1}, {"balance": 2}),
            table_name="accounts",
            op="update",
            account_no="A",
            changed_at=LATER_TIMESTAMP,
        ),
    )


def test_loaded_transactions_appear_in_reports_and_are_deduplicated_on_reload(
    spark, folder, tmp_path
):
    assert to_tuples(
        bank.load_transactions(spark, folder, tmp_path / "a"), "outcome"
    ) == [("accepted",)]
    assert to_tuples(
        bank.load_transactions(spark, tmp_path / "a", tmp_path / "b"), "outcome"
    ) == [("duplicate",)]
    assert to_tuples(
        bank.monthly_cash_flow(spark, tmp_path / "b"), "txn_count net_flow"
    ) == [(2, 12)]


def test_loaded_reviews_appear_in_ratings_with_stable_ids(spark, folder, tmp_path):
    retail.load_reviews(spark, folder, tmp_path / "a")
    retail.load_reviews(spark, tmp_path / "a", tmp_path / "b")
    assert to_tuples(
        retail.product_ratings(spark, tmp_path / "b"), "total_reviews mean_rating"
    ) == [(3, 3)]
    assert_same_rows(
        plans.run_sql(spark, tmp_path / "b", "SELECT review_id FROM reviews"),
        [(40,), (41,), (42,)],
    )


def test_downstream_jobs_read_generated_bills_as_care_records(spark, folder, tmp_path):
    hospital.generate_bills(spark, folder, tmp_path / "a")
    plans.hospital_batch_run(spark, tmp_path / "a", tmp_path / "b")
    assert to_tuples(
        hospital.generate_bills(spark, tmp_path / "b", tmp_path / "c"), "bill_id"
    ) == [(13,)]
    assert to_tuples(
        hospital.patient_summary(spark, tmp_path / "c"), "billed_once"
    ) == [(1530,)]


def test_job_cannot_overwrite_table_owned_by_another_job(spark, folder, tmp_path):
    bank.load_customers(spark, folder, tmp_path / "out")
    with pytest.raises(TableOwnershipError, match="load_customers did to people"):
        hospital.load_patients(spark, folder, tmp_path / "out")
    assert_same_rows(
        OutputFolder(spark, tmp_path / "out")["people"].select("full_name"),
        [("Ada",), ("Bo",)],
    )


def test_intake_batch_steps_read_output_of_earlier_steps(spark, folder, tmp_path):
    expected = [
        ("bank_monthly_cash_flow", "A", "2025-06", 2, 12),
        ("retail_product_ratings", "1", "Crate", 3, Decimal("2.67")),
        ("hospital_patient_summary", "1", "Ada", 1, 530),
        ("hospital_patient_summary", "2", "Bo", 0, 0),
        ("hospital_patient_summary", "3", "Cy", 0, 0),
        ("inventory_reorder_list", "2", "NEW", 10, None),
    ]
    for _ in range(2):
        assert_same_rows(
            plans.intake_batch_run(spark, folder, tmp_path / "out"), expected
        )
    for load_job in (
        bank.load_customers,
        bank.load_transactions,
        inventory.load_products,
    ):
        assert to_tuples(load_job(spark, tmp_path / "out"), "outcome") == [
            ("duplicate",)
        ]


def test_trigger_logs_combine_requests_and_change_feed_when_seq_collides(
    spark, folder, tmp_path
):
    expected = [
        ("balance_audit", 1, "request", 8, "A", 100, 90, None, None, SNAPSHOT_TIME),
        ("balance_audit", 2, "request", 8, "A", 90, 100, None, None, SNAPSHOT_TIME),
        ("balance_audit", 3, "feed", 8, "A", 1, 2, None, None, LATER_TIMESTAMP),
        (
            "stock_audit",
            1,
            "request",
            9,
            "1",
            9,
            7,
            "STOCK_REDUCED",
            None,
            SNAPSHOT_TIME,
        ),
        (
            "patient_audit",
            1,
            "request",
            2,
            "2",
            None,
            None,
            "NEW_PATIENT_REGISTERED",
            None,
            SNAPSHOT_TIME,
        ),
        ("reorder_log", 1, "request", 10, "1", None, 5, None, 15, SNAPSHOT_TIME),
    ]
    for _ in range(2):
        assert_same_rows(
            plans.publish_trigger_logs(spark, folder, tmp_path / "out"), expected
        )


def test_job_appends_to_audit_log_created_from_change_feed(spark, folder, tmp_path):
    bank.balance_audit(spark, folder, tmp_path / "out")
    bank.transfer_funds(spark, folder, tmp_path / "out")
    audit_df = OutputFolder(spark, tmp_path / "out")["balance_audit"]
    assert_same_rows(
        audit_df.select("audit_id", "source"),
        [(1, "feed"), (2, "request"), (3, "request")],
    )


def test_widened_price_and_stock_types_are_preserved_downstream(
    spark, extracts, tmp_path
):
    input_dir = extracts(
        products=table(
            "product_id category_id cost_price stock_qty", (1, 1, 60_000_000, 2**31 - 1)
        ),
        requests=make_requests("restock", "product_id quantity", (1, 5)),
    )
    inventory.apply_markup(spark, input_dir, tmp_path / "a")
    assert to_tuples(
        inventory.apply_markup(spark, tmp_path / "a", tmp_path / "b"), "selling_price"
    ) == [(106_800_000,)]
    hospital.restock_medicines(spark, tmp_path / "b", tmp_path / "c")
    assert to_tuples(inventory.stock_status(spark, tmp_path / "c"), "stock_qty") == [
        (2**31 + 4,)
    ]


def test_stock_movements_are_clustered_by_product(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        inventory.stock_ledger(spark, sample_dir("sf0.001"), tmp_path)
    ids_by_file = [
        pq.read_table(path)["product_id"].to_pylist()
        for path in sorted(tmp_path.glob("stock_movements/*/*.parquet"))
    ]
    product_ids = [product_id for file_ids in ids_by_file for product_id in file_ids]
    assert len(ids_by_file) > 4 and product_ids == sorted(product_ids)
