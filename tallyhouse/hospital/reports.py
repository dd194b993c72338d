"""Patient, doctor and billing reports. Records are pre-aggregated before joining."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.money import money, money_or_zero, percent
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import matches_code
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import next_value, with_running_measures
from tallyhouse.sources.feeds import get_care_records

# Ageing bucket labels keyed by inclusive upper bound in days, plus the label for all older bills.
AGEING_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90"}
OLDEST_AGEING_BUCKET = "over 90"


def get_patients(people: DataFrame) -> DataFrame:
    """Rename ``person_id`` to ``patient_id``, the join key used by the hospital tables."""
    return people.withColumnRenamed("person_id", "patient_id")


def patient_summary(
    people: DataFrame, appointments: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the visit count, lab test count and billed amount for every person.

    ``total_billed`` follows the hospital's existing definition, which counts each bill once per visit and
    per test. ``billed_once`` is the actual amount billed.
    """
    visit_counts = appointments.groupBy("patient_id").agg(F.count("*").alias("visits"))
    care_totals = (
        records.filter(matches_code("kind", "lab_test", "bill"))
        .groupBy("patient_id")
        .agg(
            F.count_if(matches_code("kind", "lab_test")).alias("tests"),
            F.sum(F.when(matches_code("kind", "bill"), F.col("total_amount"))).alias(
                "billed"
            ),
        )
    )
    billed_with_fanout = F.expr("billed * greatest(visits, 1) * greatest(tests, 1)")
    return (
        get_patients(people)
        .join(visit_counts, "patient_id", "left")
        .join(care_totals, "patient_id", "left")
        .select(
            "patient_id",
            "full_name",
            "blood_group",
            coalesce_zero("visits").alias("total_visits"),
            coalesce_zero("tests").alias("total_lab_tests"),
            money_or_zero(billed_with_fanout).alias("total_billed"),
            money_or_zero("billed").alias("billed_once"),
        )
    )


def high_risk_patients(
    people: DataFrame,
    appointments: DataFrame,
    records: DataFrame,
    min_bill: Decimal = Decimal(3000),
) -> DataFrame:
    """Return patients with a severe diagnosis or a billed total above ``min_bill``.

    ``total_bill`` is null when the total does not exceed ``min_bill``.
    """
    severe_counts = (
        records.filter(_is_severe_diagnosis())
        .groupBy("appt_id")
        .count()
        .join(appointments, "appt_id")
        .groupBy("patient_id")
        .agg(F.sum("count").alias("severe"))
    )
    high_cost_patients = (
        get_care_records(records, "bill")
        .groupBy("patient_id")
        .agg(money(F.sum("total_amount")).alias("total_bill"))
        .filter(F.col("total_bill") > min_bill)
    )
    return (
        get_patients(people)
        .join(severe_counts, "patient_id", "left")
        .join(high_cost_patients, "patient_id", "left")
        .filter("severe IS NOT NULL OR total_bill IS NOT NULL")
        .withColumn("severe_diagnoses", coalesce_zero("severe"))
        .select(
            "patient_id",
            "full_name",
            "phone",
            "blood_group",
            "severe_diagnoses",
            "total_bill",
        )
    )


def compute_receivables_ageing(
    appointments: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate open bills by department and ageing bucket. Partially paid bills count in full."""
    age_days = F.datediff(F.lit(as_of), F.to_date("billed_at"))
    bucket = F.when(age_days.isNull(), "unknown")
    for max_days, label in AGEING_BUCKETS.items():
        bucket = bucket.when(age_days <= max_days, label)
    open_bills = get_care_records(records, "bill").filter(
        matches_code("payment_status", "unpaid", "partial")
    )
    return (
        join_lookup(open_bills, appointments.select("appt_id", "department"), "appt_id")
        .groupBy("department", bucket.otherwise(OLDEST_AGEING_BUCKET).alias("age_band"))
        .agg(
            F.count("*").alias("bill_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            money_or_zero(F.sum("total_amount")).alias("open_amount"),
        )
    )


def compute_doctor_workload(appointments: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate visits, severe diagnoses, billings and unbilled completed visits by doctor and month."""
    is_bill = matches_code("kind", "bill")
    is_completed = matches_code("status", "completed")
    visit_totals = (
        records.filter(is_bill | _is_severe_diagnosis())
        .groupBy("appt_id")
        .agg(
            F.count_if(~is_bill).alias("severe"),
            F.count_if(is_bill).alias("bills"),
            F.sum(F.when(is_bill, F.col("total_amount"))).alias("billed"),
        )
    )
    return (
        appointments.join(visit_totals, "appt_id", "left")
        .groupBy("doctor_id", F.trunc("appt_date", "month").alias("month"))
        .agg(
            F.count("*").alias("appointment_count"),
            F.count_if(is_completed).alias("completed"),
            F.count_if(matches_code("status", "cancelled")).alias("cancelled"),
            F.count_distinct("patient_id").alias("patient_count"),
            coalesce_zero(F.sum("severe")).alias("severe_diagnoses"),
            money_or_zero(F.sum("billed")).alias("billed_amount"),
            F.count_if(is_completed & (coalesce_zero("bills") == 0)).alias(
                "unbilled_visits"
            ),
        )
        .withColumn("month", format_year_month("month"))
    )


def audit_bills(appointments: DataFrame, records: DataFrame) -> DataFrame:
    """Run data quality checks on stored bills and return one row per bill and failed check.

    Billing does not validate the visit's status or check for duplicate bills, so those errors surface only here.
    A visit's first bill is the earliest by ``billed_at`` (nulls last), with ties broken by the lowest id.
    """
    bills = get_care_records(records, "bill")
    first_bill_id = F.min_by(
        "record_id", F.struct(F.isnull("billed_at"), "billed_at", "record_id")
    )
    billed_visits = (
        bills.groupBy("appt_id")
        .agg(first_bill_id.alias("first_bill"))
        .join(appointments.withColumn("is_known", F.lit(True)), "appt_id", "left")
        .selectExpr(
            "appt_id", "first_bill", "is_known", "patient_id AS visitor", "status"
        )
    )
    audit_rules = {
        "total differs from its parts": F.expr(
            "total_amount IS DISTINCT FROM consultation_fee + medicine_cost + lab_cost"
        ),
        "visit is missing": F.isnull("is_known"),
        "visit was billed before": F.expr("record_id != first_bill"),
        "visit of another patient": F.expr("patient_id != visitor"),
        "visit was cancelled": matches_code("status", "cancelled"),
    }
    findings = F.array(
        *(F.when(condition, finding) for finding, condition in audit_rules.items())
    )
    return (
        join_lookup(bills, billed_visits, "appt_id")
        .withColumn("finding", F.explode(findings))
        .filter("finding IS NOT NULL")
        .selectExpr(
            "record_id AS bill_id", "finding", "patient_id", "appt_id", "total_amount"
        )
    )


def compute_return_visit_rates(
    appointments: DataFrame, as_of: date, window_days: int = 30
) -> DataFrame:
    """Compute the return visit rate by department and month.

    A completed visit counts as ``returned`` if the patient completed another within ``window_days``. The rate
    covers only the ``followed_up`` visits, whose follow-up window closed before ``as_of``.
    """
    visits = appointments.filter(matches_code("status", "completed"))
    visits = visits.select("patient_id", "appt_date", "appt_id", "department")
    next_visit_date = next_value(F.col("appt_date"))
    visits_with_next = with_running_measures(
        visits, ["patient_id"], ["appt_date", "appt_id"], next_visit=next_visit_date
    )
    is_window_closed = F.datediff(F.lit(as_of), F.to_date("appt_date")) > window_days
    has_returned = (
        F.datediff(F.to_date("next_visit"), F.to_date("appt_date")) <= window_days
    )
    return (
        visits_with_next.groupBy(
            "department", F.trunc("appt_date", "month").alias("month")
        )
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_window_closed).alias("followed_up"),
            F.count_if(is_window_closed & has_returned).alias("returned"),
        )
        .withColumn("month", format_year_month("month"))
        .withColumn("returned_pct", percent(F.col("returned"), F.col("followed_up")))
    )


def _is_severe_diagnosis() -> Column:
    return matches_code("kind", "diagnosis") & matches_code("severity", "severe")
