"""Tests for the hospital jobs against hand-computed examples."""

from decimal import Decimal

import pytest

from tallyhouse.hospital import jobs
from tallyhouse.plans import jobs as plans
from tallyhouse.sources.output import OutputFolder
from tests.support.data import assert_same_rows, make_requests, table, to_tuples


def with_record_ids(records: list[dict]) -> list[dict]:
    return [
        {**record, "record_id": record_id}
        for record_id, record in enumerate(records, 1)
    ]


@pytest.fixture
def small_hospital() -> dict[str, list[dict]]:
    medicines = [
        (1, 5, 500),
        (2, 12, 300),
        (3, 45, 150),
        (4, Decimal("3.50"), 800),
        (5, 18, 400),
    ]
    prescriptions = [
        (1, 1, 30),
        (1, 2, 30),
        (2, 3, 5),
        (3, 4, 21),
        (4, 4, 10),
        (4, 5, 14),
    ]
    bills = [
        (1, 2310, "paid"),
        (2, 4225, "paid"),
        (3, Decimal("573.50"), "unpaid"),
        (4, 1137, "partial"),
    ]
    return {
        "people": table("person_id", *((n,) for n in range(1, 6))),
        "appointments": table(
            "appt_id patient_id", *((n, n) for n in range(1, 6)), status="scheduled"
        ),
        "products": table("product_id cost_price stock_qty", *medicines),
        "care_records": with_record_ids(
            table("appt_id medicine_id qty", *prescriptions, kind="prescription")
            + table(
                "patient_id test_cost",
                (1, 500),
                (1, 800),
                (2, 3500),
                (4, 350),
                kind="lab_test",
            )
            + table("patient_id total_amount payment_status", *bills, kind="bill")
        ),
    }


def test_hospital_batch_run_end_to_end(spark, extracts, tmp_path, small_hospital):
    requests = (
        make_requests("generate_bill", "appt_id", (1,))
        + make_requests("complete_appointment", "appt_id", (5,), first_seq=2)
        + make_requests("settle_bills", "person_id", (3,), (1,), first_seq=3)
        + make_requests("restock", "product_id quantity", (3, 200), first_seq=5)
    )
    summary_df = plans.hospital_batch_run(
        spark, extracts(**small_hospital, requests=requests), tmp_path / "out"
    )
    assert_same_rows(
        summary_df,
        [
            (1, 0, 2, 4620, 2310, True),
            (2, 0, 1, 4225, 0, True),
            (3, 0, 1, Decimal("573.50"), 0, False),
            (4, 0, 1, 1137, 0, False),
            (5, 1, 0, 0, 0, False),
        ],
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert to_tuples(output["billing_outcomes"]) == [
        (1, 15, 1, 510, 1300, 2310, "Bill generated: Rs.2310.00")
    ]
    assert dict(to_tuples(output["products"], "product_id stock_qty"))[3] == 350
    view_df = spark.sql(
        "SELECT total_billed, billed_once FROM vw_patient_summary WHERE patient_id = 1"
    )
    assert to_tuples(view_df) == [(9240, 4620)]


def test_generates_new_bill_for_each_request(spark, extracts, small_hospital):
    requests = make_requests("generate_bill", "appt_id", (2,), (3,), (4,), (5,), (2,))
    bills_df = jobs.generate_bills(spark, extracts(**small_hospital, requests=requests))
    expected = {15: 4225, 16: Decimal("573.50"), 17: 1137, 18: 500, 19: 4225}
    assert dict(to_tuples(bills_df, "bill_id total_amount")) == expected


def test_rejected_requests_are_written_with_reason_and_consume_no_bill_id(
    spark, extracts, tmp_path
):
    lab_tests = [
        (1, Decimal("999999.99")),
        (1, Decimal("0.01")),
        (2, Decimal("999999.99")),
    ]
    input_dir = extracts(
        appointments=table("appt_id patient_id", (1, 1), (2, 2)),
        care_records=with_record_ids(
            table("patient_id test_cost", *lab_tests, kind="lab_test")
        ),
        requests=make_requests("generate_bill", "appt_id", (None,), (1,), (2,)),
    )
    jobs.generate_bills(spark, input_dir, tmp_path / "out")
    output = OutputFolder(spark, tmp_path / "out")
    assert_same_rows(
        output["refused_bills"],
        [(1, None, "unknown appointment"), (2, 1, "amount out of range")],
    )
    bills = to_tuples(output["generated_bills"], "bill_id total_amount payment_status")
    assert bills == [(4, Decimal("1000499.99"), "unpaid")]


def test_severe_patient_billed_at_threshold_has_null_total(spark, extracts):
    bills = table("patient_id", (1,), (2,), kind="bill", total_amount=3000)
    input_dir = extracts(
        people=table("person_id", (1,), (2,)),
        appointments=table("appt_id patient_id", (1, 1)),
        care_records=with_record_ids(
            bills + table("kind appt_id severity", ("diagnosis", 1, "Severe "))
        ),
    )
    assert to_tuples(
        jobs.high_risk_patients(spark, input_dir),
        "patient_id severe_diagnoses total_bill",
    ) == [(1, 1, None)]
