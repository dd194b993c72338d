"""Batch pipeline for the retail domain."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import matches_code
from tallyhouse.plans.batch import BatchRun
from tallyhouse.plans.views import ORDER_DETAILS
from tallyhouse.retail import maintenance, reports
from tallyhouse.retail.orders import place_orders
from tallyhouse.sources.feeds import get_requests
from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.scratch import write_scratch_table
from tallyhouse.sources.tables import TableSet

_INPUT_TABLES = ("people", "products", "sales_orders", "order_items", "requests")


def _apply_batch(tables: TableSet, commit: Commit, time: datetime) -> None:
    people, products, orders, items, requests = (tables[name] for name in _INPUT_TABLES)
    orders_after_delivery = maintenance.mark_delivered(orders, requests).table
    products = maintenance.discount_category(products).table
    orders_after_payment = write_scratch_table(
        maintenance.complete_payments(orders_after_delivery, requests, time).table
    )
    purge_result = maintenance.purge_cancelled(orders_after_payment, items, time)
    commit.replace(
        "blocked_orders",
        purge_result.blocked.select("order_id", "line_count", "payment_count"),
    )
    # Assign new order IDs based on the input orders so that a purged order's ID is never reused.
    placement_result = place_orders(
        people, products, orders, get_requests(requests, "place_order")
    )
    placement_result.write(commit, products, purge_result.table, items, time)

    products = commit["products"]
    items = commit["order_items"]
    commit.replace(
        "product_ratings",
        reports.product_ratings(products, items, tables["loaded_reviews"]),
    )
    commit.replace("never_ordered", reports.never_ordered(products, items))
    orders = commit["sales_orders"]
    commit.replace("top_customers", lambda: reports.top_customers(people, orders))
    commit.replace("customer_spending", reports.customer_spending(people, orders))
    commit.replace("monthly_revenue", reports.monthly_revenue(orders, items))
    commit.replace(
        "above_average_spenders", reports.above_average_spenders(people, orders)
    )


def _build_summary(tables: TableSet, _: OutputFolder) -> DataFrame:
    pending_payments = F.filter(
        "payments.status", lambda status: matches_code(status, "pending")
    )
    line_counts = tables["order_items"].groupBy("order_id").count()
    return (
        tables["sales_orders"]
        .join(line_counts, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "status",
            "total_amount",
            coalesce_zero("count").alias("line_count"),
            coalesce_zero(F.array_size(pending_payments))
            .cast("bigint")
            .alias("pending_payments"),
        )
    )


RETAIL_RUN = BatchRun(
    domain="retail",
    reads=_INPUT_TABLES,
    kinds=("mark_delivered", "complete_payment", "place_order"),
    replaces=("products", "sales_orders", "order_items"),
    apply=_apply_batch,
    view=ORDER_DETAILS,
    summarise=_build_summary,
)
