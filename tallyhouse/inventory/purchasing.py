"""Supplier performance, replenishment and purchase order reconciliation reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import select_array_fields
from tallyhouse.functions.money import money, money_or_zero, percent
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import code, matches_code
from tallyhouse.inventory.alerts import REORDER_MULTIPLE
from tallyhouse.operators.joins import join_lookup


def supplier_performance(purchase_orders: DataFrame) -> DataFrame:
    """Return each supplier's fill rate (the share of ordered units delivered), highest first.

    ``total_orders`` follows the warehouse's existing definition, which counts order lines;
    ``distinct_orders`` counts purchase orders.
    """
    return (
        _explode_placed_order_lines(purchase_orders)
        .groupBy("supplier_id", "supplier_name", "supplier_city", "supplier_rating")
        .agg(
            F.count("*").alias("total_orders"),
            F.expr("count_if(place = 0) AS distinct_orders"),
            F.sum("line.quantity").alias("ordered_qty"),
            F.sum("line.received_qty").alias("received_qty"),
        )
        .filter("ordered_qty != 0 AND received_qty IS NOT NULL")
        .withColumn(
            "fulfillment_pct", percent(F.col("received_qty"), F.col("ordered_qty"))
        )
        .orderBy(F.desc("fulfillment_pct"))
    )


def build_replenishment_plan(
    products: DataFrame, purchase_orders: DataFrame
) -> DataFrame:
    """Return each low-stock product's order quantity, net of open orders, and the supplier that last delivered it."""
    outstanding_qty_sql = "greatest(coalesce(bigint(line.quantity), 0) - coalesce(line.received_qty, 0), 0)"
    purchase_history = (
        _explode_placed_order_lines(purchase_orders)
        .withColumn("open", matches_code("status", "sent"))
        .groupBy("line.sku")
        .agg(
            F.expr(f"sum({outstanding_qty_sql}) FILTER (WHERE open) AS outstanding"),
            F.expr(
                "max(struct(order_date, po_id, supplier_id)) FILTER (WHERE NOT open) AS latest"
            ),
        )
    )
    on_order_qty = coalesce_zero("outstanding")
    order_qty = F.greatest(
        F.expr(f"bigint(reorder_level) * {REORDER_MULTIPLE}") - on_order_qty, F.lit(0)
    )
    return join_lookup(
        products.filter("stock_qty <= reorder_level"), purchase_history, "sku"
    ).select(
        "product_id",
        on_order_qty.alias("on_order"),
        order_qty.alias("order_qty"),
        money(order_qty * F.col("cost_price")).alias("order_cost"),
        "latest.supplier_id",
    )


def reconcile_purchase_orders(purchase_orders: DataFrame, as_of: date) -> DataFrame:
    """Return placed purchase orders with discrepancies that need supplier follow-up.

    These are orders whose total value differs from the sum of their lines, received orders with missing
    or excess units, and sent orders past their expected date with units still outstanding.
    """
    qty_variance_sql = (
        "coalesce(bigint(line.quantity), 0) - coalesce(line.received_qty, 0)"
    )
    lines = select_array_fields("po_items", "quantity", "unit_cost", "received_qty")
    is_awaiting_delivery = F.expr("status = 'sent' AND units_missing > 0")
    days_overdue = F.greatest(F.datediff(F.lit(as_of), "expected_date"), F.lit(0))
    return (
        purchase_orders.withColumn("status", code("status"))
        .filter("status IN ('sent', 'received')")
        .withColumn("line", F.explode_outer(lines))
        .groupBy("po_id", "supplier_id", "status", "expected_date", "total_value")
        .agg(
            money_or_zero(F.expr("sum(line.quantity * line.unit_cost)")).alias(
                "line_value"
            ),
            F.expr(f"sum(greatest({qty_variance_sql}, 0)) AS units_missing"),
            F.expr(f"-sum(least({qty_variance_sql}, 0)) AS units_excess"),
        )
        .withColumn(
            "days_overdue", F.when(is_awaiting_delivery, days_overdue).otherwise(0)
        )
        .filter("""
            total_value IS DISTINCT FROM line_value OR days_overdue > 0
            OR status = 'received' AND units_missing + units_excess > 0""")
    )


def _explode_placed_order_lines(purchase_orders: DataFrame) -> DataFrame:
    placed_orders = purchase_orders.filter(matches_code("status", "sent", "received"))
    lines = select_array_fields("po_items", "sku", "quantity", "received_qty")
    return placed_orders.select("*", F.posexplode(lines).alias("place", "line"))
