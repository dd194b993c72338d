"""Bulk updates and purges of orders, payments and prices."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.text import matches_code
from tallyhouse.operators.mutations import (
    DeleteResult,
    UpdateResult,
    delete_where,
    update_by_keys,
    update_where,
)
from tallyhouse.sources.feeds import get_requests

# Default category and price multiplier for the discount job.
DISCOUNTED_CATEGORY = 3
DISCOUNT_FACTOR = Decimal("0.90")


def mark_delivered(orders: DataFrame, requests: DataFrame) -> UpdateResult:
    """Mark every order with a mark_delivered request as delivered, regardless of its current status."""
    order_ids = get_requests(requests, "mark_delivered").select("order_id")
    return update_by_keys(orders, order_ids, {"status": F.lit("delivered")})


def discount_category(
    products: DataFrame,
    category_id: int = DISCOUNTED_CATEGORY,
    factor: Decimal = DISCOUNT_FACTOR,
) -> UpdateResult:
    """Multiply a category's selling prices by ``factor``, rounding to the nearest cent."""
    new_price = F.round(F.col("selling_price") * factor, 2).cast(
        products.schema["selling_price"].dataType
    )
    return update_where(
        products, F.col("category_id") == category_id, {"selling_price": new_price}
    )


def complete_payments(
    orders: DataFrame, requests: DataFrame, run_time: datetime
) -> UpdateResult:
    """Mark all pending payments of the requested orders as completed at ``run_time``."""

    def is_pending(payment: Column) -> Column:
        return matches_code(payment["status"], "pending")

    def complete_if_pending(payment: Column) -> Column:
        completed = payment.withField("status", F.lit("completed")).withField(
            "paid_at", timestamp_ntz_lit(run_time)
        )
        return F.when(is_pending(payment), completed).otherwise(payment)

    order_ids = get_requests(requests, "complete_payment").select("order_id")
    assignments = {"payments": F.transform("payments", complete_if_pending)}
    return update_by_keys(
        orders, order_ids, assignments, F.exists("payments", is_pending)
    )


def explode_payments(update: UpdateResult) -> DataFrame:
    """Explode the updated orders into one row per payment, flagging payments whose status changed."""
    return update.rows.selectExpr(
        "*", "posexplode(payments) AS (place, payment)"
    ).selectExpr(
        "order_id",
        "place + 1 AS entry_no",
        "payment.payment_id",
        "payment.status",
        "payment.paid_at",
        "payment.status IS DISTINCT FROM old_row.payments[place].status AS updated",
    )


def purge_cancelled(
    orders: DataFrame, items: DataFrame, run_time: datetime, retention_days: int = 30
) -> DeleteResult:
    """Delete cancelled orders older than ``retention_days``, unless they have order lines or payments."""
    is_expired = matches_code("status", "cancelled") & (
        F.col("order_date") < timestamp_ntz_lit(run_time - timedelta(retention_days))
    )
    child_counts = {
        "line_count": F.col("count"),
        "payment_count": F.array_size("payments"),
    }
    return delete_where(
        orders, is_expired, child_counts, items.groupBy("order_id").count()
    )
