"""First-in, first-out (FIFO) cost of goods sold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import select_array_fields
from tallyhouse.functions.money import money_or_zero
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import matches_code
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import (
    previous_value,
    running_total,
    with_running_measures,
)

# Tie-break order for a product's events at the same cumulative quantity: sale end, lot start, sale start.
SALE_END, LOT_START, SALE_START = range(3)


def compute_fifo_costs(
    products: DataFrame, purchase_orders: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the lot count, FIFO cost and quantity not covered by any lot for each fulfilled order line.

    A product's n-th unit sold is its n-th unit purchased. Lot and sale events are unioned and ordered by
    cumulative quantity, and a sale's cost is the cumulative purchase cost at its end minus that at its start.
    This avoids joining lots to sales, regardless of how many a product has.
    """
    sale_events = _get_cumulative_sales(products, orders, items).selectExpr(
        "product_id",
        "item_id",
        "quantity",
        f"stack(2, sold - quantity, {SALE_START}, sold, {SALE_END}) AS (position, event)",
    )
    events = sale_events.unionByName(
        _build_lot_events(products, purchase_orders), allowMissingColumns=True
    )
    events_with_lot = with_running_measures(
        events,
        ["product_id"],
        ["position", "event"],
        current=previous_value(F.col("lot")),
    )
    covered_qty_sql = "least(position, coalesce(current.bought, 0))"
    # At a sale's end, the count includes the current lot. At its start, it includes only fully consumed lots.
    lot_count_sql = (
        f"current.number - int(event = {SALE_START} AND position < current.bought)"
    )
    return (
        events_with_lot.filter(f"event != {LOT_START}")
        .groupBy("item_id", "product_id", "quantity")
        .agg(
            coalesce_zero(F.sum(_sign_by_event(lot_count_sql))).alias("lot_count"),
            money_or_zero(
                F.sum(
                    _sign_by_event(
                        f"current.spent - current.cost * (current.bought - {covered_qty_sql})"
                    )
                )
            ).alias("fifo_cost"),
            F.sum(_sign_by_event(f"position - {covered_qty_sql}")).alias(
                "uncovered_qty"
            ),
        )
    )


def _sign_by_event(amount_sql: str) -> Column:
    """Return ``amount_sql`` as is for a sale end event and negated for a sale start event."""
    return F.expr(f"IF(event = {SALE_END}, {amount_sql}, -({amount_sql}))")


def _get_cumulative_sales(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    fulfilled_orders = orders.filter(matches_code("status", "fulfilled")).select(
        "order_id", "order_date"
    )
    order_lines = join_lookup(
        items.filter("quantity > 0"), fulfilled_orders, "order_id", "inner"
    ).select("item_id", "product_id", "quantity", "order_date")
    matched_lines = join_lookup(
        order_lines, products.select("product_id"), "product_id", "semi"
    )
    return with_running_measures(
        matched_lines,
        ["product_id"],
        ["order_date", "item_id"],
        sold=running_total(F.col("quantity")),
    )


def _build_lot_events(products: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    exploded_lines = F.posexplode(
        select_array_fields("po_items", "sku", "unit_cost", "received_qty")
    ).alias("place", "line")
    received_lines = (
        purchase_orders.filter(matches_code("status", "sent", "received"))
        .select("order_date", "po_id", exploded_lines)
        .select("order_date", "po_id", "place", "line.*")
        .filter("received_qty > 0")
    )
    lots = join_lookup(
        received_lines,
        products.select("sku", "product_id", "cost_price"),
        "sku",
        "inner",
    ).selectExpr(
        "product_id",
        "order_date",
        "po_id",
        "place",
        "received_qty",
        "coalesce(unit_cost, cost_price, 0.00) AS cost",
    )
    cumulative_lots = with_running_measures(
        lots,
        ["product_id"],
        ["order_date", "po_id", "place"],
        number=running_total(F.lit(1)),
        bought=running_total(F.col("received_qty")),
        spent=running_total(F.expr("cost * received_qty")),
    )
    return cumulative_lots.selectExpr(
        "product_id",
        "bought - received_qty AS position",
        f"{LOT_START} AS event",
        "struct(number, bought, spent, cost) AS lot",
    )
