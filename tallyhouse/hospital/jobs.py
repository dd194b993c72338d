"""Hospital job entry points. Each job reads a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import SNAPSHOT_TIME
from tallyhouse.hospital import (
    billing,
    cancellations,
    maintenance,
    registration,
    reports,
)
from tallyhouse.operators.mutations import publish_mutation
from tallyhouse.sources.feeds import get_care_records, get_requests
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Tables

PATIENT_TABLES = ("people", "appointments", "care_records")


def patient_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise every patient's visits, lab tests and billed amount."""
    return reports.patient_summary(*Tables(spark, input_dir).read(*PATIENT_TABLES))


def high_risk_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the patients with a severe diagnosis or with bills totalling above 3000."""
    return reports.high_risk_patients(*Tables(spark, input_dir).read(*PATIENT_TABLES))


def receivables_ageing(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report outstanding receivables by department and age."""
    appointments, records = Tables(spark, input_dir).read(
        "appointments", "care_records"
    )
    return reports.compute_receivables_ageing(appointments, records, run_time.date())


def doctor_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each doctor's monthly visits, severe cases, billings and unbilled visits."""
    return reports.compute_doctor_workload(
        *Tables(spark, input_dir).read("appointments", "care_records")
    )


def bill_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find bills that have inconsistent totals, are duplicates or match no visit by the patient."""
    return reports.audit_bills(
        *Tables(spark, input_dir).read("appointments", "care_records")
    )


def return_visits(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report the 30-day return visit rate for each department."""
    return reports.compute_return_visit_rates(
        Tables(spark, input_dir)["appointments"], run_time.date()
    )


def cancellation_risk(
    spark: SparkSession, input_dir: str, learn_before: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Train a cancellation model on earlier appointments and score the later ones."""
    appointments, people = Tables(spark, input_dir).read("appointments", "people")
    return cancellations.predict_cancellation_risk(appointments, people, learn_before)


def complete_appointments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Mark the requested appointments as completed and publish the updated ``appointments`` table."""
    run = Run(spark, "complete_appointments", input_dir, output_dir, run_time)
    update = maintenance.complete_appointments(
        *run.tables.read("appointments", "requests")
    )
    publish_mutation(run, "appointments", update)
    return update.rows.select("appt_id", "status", "updated")


def settle_bills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Mark all bills of the requested patients as paid and publish the updated ``care_records`` table."""
    run = Run(spark, "settle_bills", input_dir, output_dir, run_time)
    update = maintenance.settle_bills(*run.tables.read("care_records", "requests"))
    publish_mutation(run, "care_records", update)
    return get_care_records(update.rows, "bill").selectExpr(
        "record_id AS bill_id",
        "patient_id",
        "total_amount",
        "payment_status",
        "updated",
    )


def restock_medicines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Add the delivered units to stock and publish the updated ``products`` table."""
    run = Run(spark, "restock_medicines", input_dir, output_dir, run_time)
    update = maintenance.restock(*run.tables.read("products", "requests"))
    publish_mutation(run, "products", update)
    return update.rows.selectExpr(
        "product_id",
        "old_row.stock_qty AS old_stock",
        "coalesce(delivered, 0) AS delivered",
        "stock_qty",
    )


def generate_bills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Bill the requested appointments, and return the outcomes.

    Adds the bills to ``care_records``, and appends to ``generated_bills``, ``refused_bills`` and ``billing_outcomes``.
    """
    run = Run(spark, "generate_bills", input_dir, output_dir, run_time)
    if run.pending:
        appointments, records, products = run.tables.read(
            "appointments", "care_records", "products"
        )
        requests = get_requests(run.tables["requests"], "generate_bill")
        max_bill_id = billing.get_max_bill_id(records, run.output)
        result = billing.generate_bills(
            appointments, records, products, requests, max_bill_id
        )
        with run.commit() as commit:
            result.insert(commit, run_time)
    return run.published.last_added("billing_outcomes")


def load_patients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load valid raw patient records into ``people``, audit each insert and quarantine invalid records."""
    run = Run(spark, "load_patients", input_dir, output_dir, run_time)
    outcomes = registration.LOAD_PATIENTS.publish(run, strict)
    audit = run.published.last_added("patient_audit").select(
        "seq", "action", "changed_at"
    )
    return outcomes.withColumnRenamed("person_id", "patient_id").join(
        audit, "seq", "left"
    )


def registration_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new patients from the change feed to ``patient_audit``, skipping those already logged."""
    return registration.PATIENT_AUDIT.catch_up(
        Tables(spark, input_dir, verify=True), output_dir
    )
