"""Bulk updates of prices and supplier ratings, and purges of draft purchase orders."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.text import matches_code
from tallyhouse.operators.mutations import (
    DeleteResult,
    UpdateResult,
    delete_where,
    update_where,
)
from tallyhouse.sources.feeds import get_requests

# The warehouse's default markup category and factor.
MARKUP_CATEGORY_ID = 1
MARKUP_FACTOR = Decimal("1.78")


def apply_markup(
    products: DataFrame,
    category_id: int = MARKUP_CATEGORY_ID,
    factor: Decimal = MARKUP_FACTOR,
) -> UpdateResult:
    """Set a category's selling prices to cost times ``factor``, using a wider decimal type to avoid overflow."""
    new_price = F.round(F.col("cost_price") * factor, 2).cast("decimal(12,2)")
    return update_where(
        products, F.col("category_id") == category_id, {"selling_price": new_price}
    )


def rate_suppliers(purchase_orders: DataFrame, requests: DataFrame) -> UpdateResult:
    """Apply each supplier's latest requested rating, even if null, to all of its purchase orders."""
    latest_ratings = (
        get_requests(requests, "rate_supplier")
        .groupBy("supplier_id")
        .agg(F.max("seq").alias("rated_by"), F.max_by("rating", "seq").alias("rating"))
    )
    assignments = {"supplier_rating": F.col("rating")}
    return update_where(
        purchase_orders, F.isnotnull("rated_by"), assignments, latest_ratings
    )


def purge_drafts(
    purchase_orders: DataFrame, run_time: datetime, retention_days: int = 60
) -> DeleteResult:
    """Delete draft purchase orders older than ``retention_days``, unless they have line items."""
    is_stale_draft = matches_code("status", "draft") & (
        F.col("order_date") < timestamp_ntz_lit(run_time - timedelta(retention_days))
    )
    return delete_where(
        purchase_orders, is_stale_draft, {"line_count": F.array_size("po_items")}
    )
