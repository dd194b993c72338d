"""Loan arrears, vintage analysis and amortization schedules."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import select_array_fields
from tallyhouse.functions.money import from_cents, money_or_zero, percent, to_cents
from tallyhouse.functions.text import code, matches_code
from tallyhouse.operators.joins import join_lookup

# Converts (balance in cents * annual rate in basis points) to monthly interest in cents.
_RATE_DIVISOR = 100 * 100 * 12


def find_loans_in_arrears(
    loans: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return active loans with past-due instalments, along with the borrower's total active deposits."""
    arrears = (
        loans.filter(matches_code("status", "active"))
        .select(
            "loan_id",
            "cust_id",
            F.inline(
                select_array_fields("emi_payments", "due_date", "amount", "status")
            ),
        )
        .filter(
            matches_code("status", "due", "overdue")
            & (F.col("due_date") < F.lit(as_of))
        )
        .groupBy("loan_id", "cust_id")
        .agg(
            F.count("*").alias("missed_count"),
            money_or_zero(F.sum("amount")).alias("missed_amount"),
            F.datediff(F.lit(as_of), F.min("due_date")).alias("days_past_due"),
        )
    )
    deposits = (
        accounts.filter(matches_code("status", "active"))
        .groupBy("cust_id")
        .agg(F.sum("balance").alias("deposits"))
    )
    return join_lookup(arrears, deposits, "cust_id").withColumn(
        "deposits", money_or_zero("deposits")
    )


def summarize_loan_vintages(loans: DataFrame, as_of: date) -> DataFrame:
    """Summarize loan performance by loan type and disbursement quarter, to compare cohorts over time.

    ``paid_late`` counts loans with an instalment paid after its due date, ``overdue`` counts loans with
    an unpaid past-due instalment, and ``ever_late`` counts loans with either.
    """
    is_defaulted = matches_code("status", "defaulted")
    instalments = select_array_fields("emi_payments", "due_date", "paid_date", "status")
    has_late_payment = F.exists(instalments, lambda x: x["paid_date"] > x["due_date"])
    is_overdue = F.exists(
        instalments,
        lambda x: matches_code(x["status"], "due", "overdue")
        & (x["due_date"] < F.lit(as_of)),
    )
    quarter = F.trunc("disbursed_on", "quarter").alias("quarter")
    return (
        loans.groupBy(code("loan_type").alias("loan_type"), quarter)
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if(has_late_payment).alias("paid_late"),
            F.count_if(is_overdue).alias("overdue"),
            F.count_if(has_late_payment | is_overdue).alias("ever_late"),
            F.count_if(is_defaulted).alias("defaulted"),
            money_or_zero(F.sum("principal")).alias("lent"),
            money_or_zero(F.sum(F.when(is_defaulted, F.col("principal")))).alias(
                "lent_defaulted"
            ),
        )
        .withColumn("default_pct", percent(F.col("defaulted"), F.col("loan_count")))
    )


def build_amortization_schedule(loans: DataFrame) -> DataFrame:
    """Build the monthly amortization schedule for each active loan whose instalment exceeds its interest.

    The final instalment of the tenure pays off the remaining balance. Interest is rounded to cents each
    month, so the balance has no closed form. It is computed iteratively in integer cents, vectorized
    over each batch of loans.
    """
    loan_terms = (
        loans.filter(matches_code("status", "active"))
        .filter("disbursed_on IS NOT NULL AND emi_amount IS NOT NULL")
        .filter("principal > 0 AND tenure_months > 0 AND interest_rate >= 0")
        .select(
            "loan_id",
            F.unix_date("disbursed_on").alias("disbursed"),
            "tenure_months",
            to_cents(F.col("interest_rate")).alias("rate"),
            to_cents(F.col("emi_amount")).alias("emi"),
            to_cents(F.col("principal")).alias("debt"),
        )
    )
    schema = "loan_id long, disbursed long, instalment int, interest long, payment long, remaining long"
    return loan_terms.mapInArrow(_generate_instalment_batches, schema).select(
        "loan_id",
        "instalment",
        F.expr(
            "add_months(date_from_unix_date(int(disbursed)), instalment) AS due_date"
        ),
        *(
            from_cents(F.col(name)).alias(name)
            for name in ("interest", "payment", "remaining")
        ),
    )


def _compute_monthly_interest(
    balance_cents: np.ndarray, annual_rate_bps: np.ndarray
) -> np.ndarray:
    return (balance_cents * annual_rate_bps + _RATE_DIVISOR // 2) // _RATE_DIVISOR


def _generate_instalment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each input batch, yield one batch of instalments per month for the loans still outstanding."""
    for batch in batches:
        loans = {
            name: batch[name].to_numpy().astype(np.int64) for name in batch.schema.names
        }
        active_mask = loans["emi"] > _compute_monthly_interest(
            loans["debt"], loans["rate"]
        )
        month = 0
        while active_mask.any():
            month += 1
            loans = {name: values[active_mask] for name, values in loans.items()}
            interest = _compute_monthly_interest(loans["debt"], loans["rate"])
            total_owed = loans["debt"] + interest
            payment = np.where(
                loans["tenure_months"] == month,
                total_owed,
                np.minimum(loans["emi"], total_owed),
            )
            loans["debt"] = total_owed - payment
            active_mask = loans["debt"] > 0
            yield pa.record_batch(
                {
                    "loan_id": loans["loan_id"],
                    "disbursed": loans["disbursed"],
                    "instalment": np.full(len(total_owed), month, np.int32),
                    "interest": interest,
                    "payment": payment,
                    "remaining": loans["debt"],
                }
            )
