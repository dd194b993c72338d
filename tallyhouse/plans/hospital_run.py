"""Batch run for the hospital domain."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_or_zero
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import matches_code
from tallyhouse.hospital import billing, maintenance, reports
from tallyhouse.operators.joins import flag_matches
from tallyhouse.plans.batch import BatchRun
from tallyhouse.plans.views import PATIENT_SUMMARY
from tallyhouse.sources.feeds import get_care_records, get_requests
from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.tables import TableSet

_INPUT_TABLES = ("people", "appointments", "care_records", "products", "requests")


def _apply_batch(tables: TableSet, commit: Commit, time: datetime) -> None:
    people, appointments, care_records, products, requests = (
        tables[name] for name in _INPUT_TABLES
    )
    commit.replace(
        "appointments", maintenance.complete_appointments(appointments, requests).table
    )
    commit.replace("products", maintenance.restock(products, requests).table)
    settled_records = maintenance.settle_bills(care_records, requests).table
    # Billing does not depend on anything the steps above change, so bills are priced from the input tables.
    max_bill_id = billing.get_max_bill_id(care_records, commit.folder)
    bill_requests = get_requests(requests, "generate_bill")
    billing_result = billing.generate_bills(
        appointments, care_records, products, bill_requests, max_bill_id
    )
    commit.replace("care_records", billing_result.next_records(settled_records, time))
    billing_result.write_logs(commit, time)

    high_risk_patients = reports.high_risk_patients(
        people, commit["appointments"], commit["care_records"]
    )
    commit.replace("high_risk_patients", high_risk_patients)


def _build_summary(tables: TableSet, published: OutputFolder) -> DataFrame:
    completed_count = F.count_if(matches_code("status", "completed")).alias("completed")
    visit_counts = tables["appointments"].groupBy("patient_id").agg(completed_count)
    bill_totals = (
        get_care_records(tables["care_records"], "bill")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("bills"),
            F.sum("total_amount").alias("billed"),
            F.sum(
                F.when(matches_code("payment_status", "unpaid"), F.col("total_amount"))
            ).alias("unpaid"),
        )
    )
    patients = (
        reports.get_patients(tables["people"])
        .join(visit_counts, "patient_id", "left")
        .join(bill_totals, "patient_id", "left")
        .filter("completed IS NOT NULL OR bills IS NOT NULL")
        .select(
            "patient_id",
            coalesce_zero("completed").alias("completed_visits"),
            coalesce_zero("bills").alias("bill_count"),
            money_or_zero("billed").alias("total_billed"),
            money_or_zero("unpaid").alias("unpaid_amount"),
        )
    )
    return flag_matches(
        patients, published["high_risk_patients"], "patient_id", "high_risk"
    )


HOSPITAL_RUN = BatchRun(
    domain="hospital",
    reads=_INPUT_TABLES,
    kinds=("complete_appointment", "restock", "settle_bills", "generate_bill"),
    replaces=("appointments", "care_records", "products"),
    apply=_apply_batch,
    view=PATIENT_SUMMARY,
    summarise=_build_summary,
)
