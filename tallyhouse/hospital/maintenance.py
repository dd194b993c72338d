"""Bulk updates of appointments, bills and medicine stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import matches_code
from tallyhouse.operators.mutations import UpdateResult, update_by_keys, update_where
from tallyhouse.sources.feeds import get_requests


def complete_appointments(appointments: DataFrame, requests: DataFrame) -> UpdateResult:
    """Mark the requested appointments as completed, regardless of their date or status."""
    appointment_keys = get_requests(requests, "complete_appointment").select("appt_id")
    return update_by_keys(
        appointments, appointment_keys, {"status": F.lit("completed")}
    )


def settle_bills(records: DataFrame, requests: DataFrame) -> UpdateResult:
    """Mark all bills of the requested patients as paid."""
    patient_keys = get_requests(requests, "settle_bills").selectExpr(
        "person_id AS patient_id"
    )
    return update_by_keys(
        records,
        patient_keys,
        {"payment_status": F.lit("paid")},
        matches_code("kind", "bill"),
    )


def restock(products: DataFrame, requests: DataFrame) -> UpdateResult:
    """Add each product's ``delivered`` units to its stock. A null stock quantity stays null."""
    deliveries = (
        get_requests(requests, "restock")
        .groupBy("product_id")
        .agg(coalesce_zero(F.sum("quantity")).alias("delivered"))
    )
    assignments = {"stock_qty": F.expr("stock_qty + delivered")}
    return update_where(products, F.isnotnull("delivered"), assignments, deliveries)
