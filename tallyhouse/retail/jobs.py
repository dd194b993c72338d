"""Retail job entry points that run on a directory of source extracts."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SNAPSHOT_TIME, timestamp_ntz_lit
from tallyhouse.operators.mutations import publish_mutation
from tallyhouse.retail import (
    baskets,
    cohorts,
    customers,
    loading,
    maintenance,
    orders,
    reports,
    sketches,
)
from tallyhouse.retail.audit import STOCK_AUDIT
from tallyhouse.sources.feeds import get_requests
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Tables

SHOP_TABLES = ("people", "products", "sales_orders", "order_items")


def customer_spending(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise spending for customers whose orders with payments total more than 1000."""
    return reports.customer_spending(
        *Tables(spark, input_dir).read("people", "sales_orders")
    )


def product_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every categorised product with its average rating and review count."""
    return reports.product_ratings(
        *Tables(spark, input_dir).read("products", "order_items", "loaded_reviews")
    )


def monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report order count, units sold and gross revenue per month."""
    return reports.monthly_revenue(
        *Tables(spark, input_dir).read("sales_orders", "order_items")
    )


def above_average_spenders(spark: SparkSession, input_dir: str) -> DataFrame:
    """List customers with at least one order above the mean order value."""
    return reports.above_average_spenders(
        *Tables(spark, input_dir).read("people", "sales_orders")
    )


def never_ordered(spark: SparkSession, input_dir: str) -> DataFrame:
    """List products that have never been ordered."""
    return reports.never_ordered(
        *Tables(spark, input_dir).read("products", "order_items")
    )


def order_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order lines enriched with customer, product, category and line total."""
    return reports.order_details(*Tables(spark, input_dir).read(*SHOP_TABLES))


def top_customers(spark: SparkSession, input_dir: str, places: int = 3) -> DataFrame:
    """Return the top customers by total spend, including ties."""
    return reports.top_customers(
        *Tables(spark, input_dir).read("people", "sales_orders"), places
    )


def order_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders whose total does not match their order lines or payments."""
    tables = Tables(spark, input_dir)
    return reports.order_reconciliation(*tables.read("sales_orders", "order_items"))


def payment_methods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the amount collected and the failure rate per payment method and month."""
    return reports.payment_methods(Tables(spark, input_dir)["sales_orders"])


def monthly_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct buyer and order counts per category, monthly and all-time."""
    tables = Tables(spark, input_dir)
    return sketches.monthly_buyers(
        *tables.read("products", "sales_orders", "order_items")
    )


def hot_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find products that account for a large share of all order lines."""
    return sketches.hot_products(Tables(spark, input_dir)["order_items"])


def product_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find product pairs that are bought together, with their association strength."""
    return baskets.product_pairs(
        *Tables(spark, input_dir).read("sales_orders", "order_items")
    )


def product_recommendations(
    spark: SparkSession, input_dir: str, top_n: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Recommend in-stock products that each customer has not ordered yet.

    Candidates are products that co-occur with an ordered product in at least ``min_baskets`` baskets.
    """
    return baskets.recommend_products(
        *Tables(spark, input_dir).read(*SHOP_TABLES), top_n, min_baskets
    )


def cohort_retention(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report retention and cumulative spend for each monthly cohort of new customers."""
    return cohorts.compute_retention(
        *Tables(spark, input_dir).read("people", "sales_orders"), run_time
    )


def customer_segments(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return customers.segment(
        *Tables(spark, input_dir).read("people", "sales_orders"), run_time
    )


def rating_prediction(
    spark: SparkSession, input_dir: str, learn_before: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Train on reviews before ``learn_before`` and predict the ratings of later reviews."""
    tables = Tables(spark, input_dir)
    return customers.predict_ratings(
        *tables.read("sales_orders", "order_items"), learn_before
    )


def mark_delivered(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Mark the requested orders as delivered and publish the updated ``sales_orders``."""
    run = Run(spark, "mark_delivered", input_dir, output_dir, run_time)
    update = maintenance.mark_delivered(*run.tables.read("sales_orders", "requests"))
    publish_mutation(run, "sales_orders", update)
    return update.rows.select("order_id", "status", "updated")


def discount_category(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    category_id: int = maintenance.DISCOUNTED_CATEGORY,
    factor: Decimal = maintenance.DISCOUNT_FACTOR,
) -> DataFrame:
    """Discount a category's prices (10% by default) and publish the updated ``products``."""
    run = Run(
        spark,
        "discount_category",
        input_dir,
        output_dir,
        run_time,
        category=category_id,
        factor=factor,
    )
    update = maintenance.discount_category(run.tables["products"], category_id, factor)
    publish_mutation(run, "products", update)
    return update.rows.selectExpr(
        "product_id", "old_row.selling_price AS old_price", "selling_price", "updated"
    )


def complete_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Complete the requested orders' pending payments and publish the updated ``sales_orders``."""
    run = Run(spark, "complete_payments", input_dir, output_dir, run_time)
    update = maintenance.complete_payments(
        *run.tables.read("sales_orders", "requests"), run_time
    )
    publish_mutation(run, "sales_orders", update)
    return maintenance.explode_payments(update)


def purge_cancelled(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Delete old cancelled orders, report blocked deletes and publish the updated ``sales_orders``."""
    run = Run(spark, "purge_cancelled", input_dir, output_dir, run_time)
    deletion = maintenance.purge_cancelled(
        *run.tables.read("sales_orders", "order_items"), run_time
    )
    if strict:
        deletion.require_unblocked()
    publish_mutation(run, "sales_orders", deletion)
    return deletion.matches.select("order_id", "line_count", "payment_count", "outcome")


def place_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Process queued order requests in sequence against available stock and return their outcomes.

    Publishes the updated ``sales_orders``, ``order_items`` and ``products`` in the same commit as
    ``stock_audit`` and ``order_outcomes``.
    """
    run = Run(spark, "place_orders", input_dir, output_dir, run_time)
    if run.pending:
        people, products, sales_orders, items = run.tables.read(*SHOP_TABLES)
        requests = get_requests(run.tables["requests"], "place_order")
        placement = orders.place_orders(people, products, sales_orders, requests)
        with run.commit() as commit:
            placement.write(commit, products, sales_orders, items, run_time)
    return run.published.last_added("order_outcomes")


def load_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Append valid raw reviews to ``loaded_reviews`` and quarantine the rest."""
    outcomes = loading.LOAD_REVIEWS.publish(
        Run(spark, "load_reviews", input_dir, output_dir, run_time), strict
    )
    return outcomes.withColumn(
        "reviewed_at", F.when(F.isnotnull("review_id"), timestamp_ntz_lit(run_time))
    )


def stock_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append stock increases and decreases from the change feed to ``stock_audit``, unless already logged."""
    return STOCK_AUDIT.catch_up(Tables(spark, input_dir, verify=True), output_dir)
