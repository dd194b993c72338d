"""Reports on customers, orders and products."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.lists import select_array_fields
from tallyhouse.functions.money import (
    line_total,
    money,
    money_or_zero,
    percent,
    rounded_ratio,
)
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import code, matches_code
from tallyhouse.operators.selection import is_above_mean, top_n_with_ties
from tallyhouse.sources.feeds import filter_uncancelled_orders


def as_customers(people: DataFrame) -> DataFrame:
    """Rename ``person_id`` to ``customer_id`` to match the join key used by orders."""
    return people.withColumnRenamed("person_id", "customer_id")


def customer_spending(
    people: DataFrame, orders: DataFrame, min_spent: Decimal = Decimal(1000)
) -> DataFrame:
    """Return customers whose orders with payments total more than ``min_spent``, highest spend first.

    ``total_orders`` and ``total_spent`` follow the established business definition, which counts an order
    once per payment attempt. ``distinct_orders`` and ``distinct_spent`` count each order once.
    """
    spending = (
        orders.selectExpr(
            "customer_id", "total_amount", "posexplode(payments.status) AS (n, status)"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            money(F.sum("total_amount")).alias("total_spent"),
            F.max(code("status")).alias("payment_status"),
            F.expr("count_if(n = 0) AS distinct_orders"),
            money(F.expr("sum(total_amount) FILTER (WHERE n = 0)")).alias(
                "distinct_spent"
            ),
        )
        .filter(F.col("total_spent") > min_spent)
    )
    customers = as_customers(people).select("customer_id", "full_name", "email")
    return customers.join(spending, "customer_id").orderBy(F.desc("total_spent"))


def product_ratings(
    products: DataFrame, items: DataFrame, loaded_reviews: DataFrame
) -> DataFrame:
    """Return review statistics for every categorised product, highest rated first.

    Reviews come from both order lines and ``loaded_reviews``. ``avg_rating`` is the displayed rating,
    truncated to an integer; ``mean_rating`` is rounded to two decimal places.
    """
    review_stats = (
        items.filter("review IS NOT NULL")
        .select("product_id", "review.rating")
        .unionByName(loaded_reviews.select("product_id", "rating"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("reviews"),
            F.nullif(F.count("rating"), F.lit(0)).alias("ratings"),
            F.sum("rating").alias("stars"),
        )
    )
    return (
        products.filter("category_id IS NOT NULL")
        .join(review_stats, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            F.col("selling_price").alias("price"),
            "stock_qty",
            F.expr("int(stars div ratings) AS avg_rating"),
            rounded_ratio(F.col("stars"), F.col("ratings"))
            .cast("decimal(10,2)")
            .alias("mean_rating"),
            coalesce_zero("reviews").alias("total_reviews"),
        )
        .orderBy(F.desc("avg_rating"))
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order count, units sold and revenue for each month with positive revenue, latest first."""
    order_totals = items.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_total()).alias("revenue")
    )
    return (
        order_totals.join(filter_uncancelled_orders(orders), "order_id")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("orders_placed"),
            F.sum("units").alias("items_sold"),
            money(F.sum("revenue")).alias("gross_revenue"),
        )
        .filter("gross_revenue > 0")
        .withColumn("month", format_year_month("month"))
        .orderBy(F.desc("month"))
    )


def above_average_spenders(people: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with at least one order above the overall mean order value."""
    spender_ids = (
        orders.filter(is_above_mean("total_amount", orders))
        .select("customer_id")
        .distinct()
    )
    customers = as_customers(people).select("customer_id", "full_name", "email")
    return customers.join(spender_ids, "customer_id", "semi")


def never_ordered(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return products that do not appear on any order line."""
    unsold_products = products.join(
        items.select("product_id").distinct(), "product_id", "anti"
    )
    return unsold_products.selectExpr(
        "product_id", "product_name", "selling_price AS price"
    )


def order_details(
    people: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return order lines with their totals, limited to known customers and categorised products."""
    order_headers = orders.join(as_customers(people), "customer_id")
    return (
        items.join(products.filter("category_id IS NOT NULL"), "product_id")
        .join(order_headers, "order_id")
        .select(
            "item_id",
            "order_id",
            F.col("full_name").alias("customer_name"),
            "product_name",
            "category",
            "quantity",
            "unit_price",
            money(line_total()).alias("line_total"),
            "status",
            "order_date",
        )
    )


def top_customers(people: DataFrame, orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` customers by total spend. Ties can produce more than ``top_n`` rows."""
    spending = (
        filter_uncancelled_orders(orders)
        .groupBy("customer_id")
        .agg(money(F.sum("total_amount")).alias("total_spent"))
    )
    customer_totals = (
        as_customers(people)
        .select("customer_id", "full_name")
        .join(spending, "customer_id")
    )
    return top_n_with_ties(customer_totals, "total_spent", top_n, "rnk")


def order_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return uncancelled orders whose total does not match their order lines or completed payments."""
    uncancelled_orders = orders.filter(~code("status").eqNullSafe("cancelled"))
    line_totals = items.groupBy("order_id").agg(F.sum(line_total()).alias("lines"))
    payment_totals = (
        uncancelled_orders.select(
            "order_id", F.inline(select_array_fields("payments", "amount", "status"))
        )
        .filter(matches_code("status", "completed"))
        .groupBy("order_id")
        .agg(coalesce_zero(F.sum("amount")).alias("paid"))
    )
    return (
        uncancelled_orders.join(line_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            money_or_zero("lines").alias("line_total"),
            money_or_zero("paid").alias("paid_total"),
            F.expr("total_amount IS DISTINCT FROM coalesce(lines, 0) AS lines_differ"),
            F.expr(
                "paid IS NOT NULL AND total_amount IS DISTINCT FROM paid AS payments_differ"
            ),
        )
        .filter("lines_differ OR payments_differ")
    )


def payment_methods(orders: DataFrame) -> DataFrame:
    """Aggregate payment attempt outcomes by payment method and order month.

    ``failed_pct`` is the failure rate among attempts with a terminal status (completed, failed or refunded).
    """
    month = F.trunc("order_date", "month").alias("month")
    terminal_statuses = ("completed", "failed", "refunded")
    return (
        orders.select(
            month,
            F.inline(select_array_fields("payments", "pay_method", "status", "amount")),
        )
        .groupBy("month", code("pay_method").alias("pay_method"))
        .agg(
            F.count("*").alias("attempts"),
            *(
                F.count_if(matches_code("status", status)).alias(status)
                for status in terminal_statuses
            ),
            money_or_zero(
                F.sum(F.when(matches_code("status", "completed"), F.col("amount")))
            ).alias("collected"),
        )
        .withColumn("month", format_year_month("month"))
        .withColumn(
            "failed_pct",
            percent(F.col("failed"), F.expr(" + ".join(terminal_statuses))),
        )
    )
