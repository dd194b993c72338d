"""Appointment billing. A bill covers the consultation fee, prescribed medicines and lab tests."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.operators.joins import join_lookup, filter_by_keys, append_rows
from tallyhouse.operators.ordered import assign_ids, max_id_subquery
from tallyhouse.sources.feeds import get_care_records
from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.schemas import INSERT_TARGETS
from tallyhouse.sources.scratch import checkpoint, write_scratch_table

CONSULTATION_FEE = Decimal("500.00")
# Data type of each charge on a bill. If a charge overflows it, no bill is generated.
CHARGE_TYPE = "decimal(8,2)"
# Prefix of the message returned to callers. The total is appended with no separator.
BILLED_MESSAGE_PREFIX = "Bill generated: Rs."


@dataclass(frozen=True)
class BillingResult:
    """Result of a billing batch. ``decisions`` has one row per request, with a ``bill_id`` or a rejection ``reason``."""

    decisions: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """Each request's bill details and message, which are all null for a rejected request."""
        output_columns = ("patient_id", "medicine_cost", "lab_cost", "total_amount")
        return self.decisions.selectExpr(
            "seq",
            "bill_id",
            *(
                f"IF(reason IS NULL, {column}, NULL) AS {column}"
                for column in output_columns
            ),
            f"concat('{BILLED_MESSAGE_PREFIX}', total_amount) AS message",
        )

    @property
    def refused(self) -> DataFrame:
        """The rejected requests and their rejection reasons."""
        return self.decisions.filter("reason IS NOT NULL").select(
            "seq", "appt_id", "reason"
        )

    def bills(self, run_time: datetime) -> DataFrame:
        """Return the new bills, marked as unpaid."""
        bills = self.decisions.filter("reason IS NULL").selectExpr(
            "seq",
            "bill_id",
            "* EXCEPT (seq, bill_id, reason)",
            "'unpaid' AS payment_status",
        )
        return bills.withColumn("billed_at", timestamp_ntz_lit(run_time))

    def next_records(self, records: DataFrame, run_time: datetime) -> DataFrame:
        """Return the care records with the new bills appended."""
        return append_rows(records, self._as_records(run_time))

    def insert(self, commit: Commit, run_time: datetime) -> None:
        """Write the logs and append the new bills to the care records without rewriting the table."""
        self.write_logs(commit, run_time)
        commit.append(INSERT_TARGETS["care_records"], self._as_records(run_time))

    def write_logs(self, commit: Commit, run_time: datetime) -> None:
        """Append the new bills, rejected requests and outcomes to their logs."""
        commit.append("generated_bills", self.bills(run_time))
        commit.append("refused_bills", self.refused)
        commit.append("billing_outcomes", self.outcomes)

    def _as_records(self, run_time: datetime) -> DataFrame:
        return self.bills(run_time).selectExpr(
            "bill_id AS record_id", "'bill' AS kind", "* EXCEPT (seq, bill_id)"
        )


def compute_visit_charges(
    appointments: DataFrame,
    records: DataFrame,
    products: DataFrame,
    fee: Decimal = CONSULTATION_FEE,
) -> DataFrame:
    """Compute the charges and total for each appointment. The total is null if a charge overflows.

    Lab tests are not linked to an appointment, so every bill includes all of the patient's tests to date.
    """
    visits = appointments.select("appt_id", "patient_id")
    prescriptions = join_lookup(
        get_care_records(records, "prescription"),
        visits.select("appt_id"),
        "appt_id",
        "semi",
    )
    medicine_costs = (
        prescriptions.join(
            products.selectExpr("product_id AS medicine_id", "cost_price"),
            "medicine_id",
        )
        .groupBy("appt_id")
        .agg(F.expr("sum(qty * cost_price) AS medicines"))
    )
    lab_costs = (
        get_care_records(records, "lab_test")
        .groupBy("patient_id")
        .agg(F.sum("test_cost").alias("tests"))
    )
    return (
        join_lookup(
            visits.join(medicine_costs, "appt_id", "left"), lab_costs, "patient_id"
        )
        .selectExpr(
            "appt_id",
            "patient_id",
            f"CAST({fee} AS {CHARGE_TYPE}) AS consultation_fee",
            f"try_cast(coalesce(medicines, 0) AS {CHARGE_TYPE}) AS medicine_cost",
            f"try_cast(coalesce(tests, 0) AS {CHARGE_TYPE}) AS lab_cost",
        )
        .withColumn(
            "total_amount", F.expr("consultation_fee + medicine_cost + lab_cost")
        )
    )


def bill_visits(
    requests: DataFrame, charges: DataFrame, max_bill_id: Column
) -> BillingResult:
    """Bill ``requests`` (distinct rows of ``seq`` and ``appt_id``), assigning IDs above ``max_bill_id``.

    Appointment status and existing bills are not checked, so a repeated request generates another bill.
    """
    rejection_reason = F.when(F.isnull("consultation_fee"), "unknown appointment").when(
        F.isnull("total_amount"), "amount out of range"
    )
    priced_requests = join_lookup(requests, charges, "appt_id").withColumn(
        "reason", rejection_reason
    )
    return BillingResult(
        checkpoint(
            assign_ids(
                priced_requests, "bill_id", ["seq"], max_bill_id, F.isnull("reason")
            )
        )
    )


def generate_bills(
    appointments: DataFrame,
    records: DataFrame,
    products: DataFrame,
    requests: DataFrame,
    max_bill_id: Column,
) -> BillingResult:
    """Compute charges for only the requested appointments and bill them."""
    requests = write_scratch_table(requests)
    requested_visits = write_scratch_table(
        filter_by_keys(
            appointments.select("appt_id", "patient_id"), requests, "appt_id"
        )
    )
    return bill_visits(
        requests,
        compute_visit_charges(requested_visits, records, products),
        max_bill_id,
    )


def get_max_bill_id(records: DataFrame, output: OutputFolder) -> Column:
    """Return the highest ID across care records and generated bills. New bill IDs start above it."""
    return max_id_subquery(
        "bill_id",
        records.selectExpr("record_id AS bill_id"),
        output.get("generated_bills"),
    )
