"""Book goods receipts against purchase orders, with the same result as processing them sequentially by ``seq``.

An order accepts receipts while its status is 'sent', and becomes 'received' with the booking that leaves no SKU
outstanding. Received quantities only increase, so running totals identify that booking without a sequential replay.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import select_array_fields
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import matches_code
from tallyhouse.inventory.fulfilment import (
    FulfilmentResult,
    get_requested_lines,
    update_order_statuses,
)
from tallyhouse.inventory.movements import (
    QUEUE_ORDER_COLUMNS,
    log_movements,
    build_stock_movements,
)
from tallyhouse.operators.allocation import allocate, deduct_stock
from tallyhouse.operators.joins import flag_matches, join_lookup
from tallyhouse.operators.ordered import running_total, with_running_measures
from tallyhouse.sources.output import Commit
from tallyhouse.sources.scratch import checkpoint

BOOKED_CONDITION = "outcome = 'booked'"


@dataclass(frozen=True)
class ReceivingResult:
    """Validated receipts. ``decisions`` has one row per receipt, with its ``outcome`` and ``outstanding`` quantity."""

    decisions: DataFrame

    @property
    def bookings(self) -> DataFrame:
        """The booked receipts, each with its product and that product's opening ``stock_qty``."""
        return self.decisions.filter(BOOKED_CONDITION).withColumn(
            "item_id", F.expr("bigint(NULL)")
        )

    def next_purchase_orders(self, purchase_orders: DataFrame) -> DataFrame:
        """Return the orders with updated statuses and each SKU's booked units added to its first line."""
        sku_totals = self.bookings.groupBy("po_id", "sku").agg(
            F.sum("quantity").alias("units"),
            F.expr("bool_or(po_status = 'received') AS is_complete"),
        )
        order_totals = sku_totals.groupBy("po_id").agg(
            F.expr("map_from_entries(collect_list(struct(sku, units))) AS booked"),
            F.expr("bool_or(is_complete) AS is_complete"),
        )

        def update_line(line: Column, index: Column) -> Column:
            units = F.try_element_at("booked", line["sku"])
            is_first = F.array_position("po_items.sku", line["sku"]) == index + 1
            received_qty = F.when(
                units.isNotNull() & is_first,
                coalesce_zero(line["received_qty"]) + units,
            )
            return line.withField(
                "received_qty", received_qty.otherwise(line["received_qty"])
            )

        updates = {
            "status": F.expr("IF(is_complete, 'received', status)"),
            "po_items": F.transform("po_items", update_line),
        }
        return (
            purchase_orders.join(order_totals, "po_id", "left")
            .withColumns(updates)
            .select(purchase_orders.columns)
        )

    def write_orders(self, commit: Commit, purchase_orders: DataFrame) -> None:
        """Write the updated purchase orders, and append the rejected receipts with their reasons."""
        commit.replace("purchase_orders", self.next_purchase_orders(purchase_orders))
        rejected = self.decisions.filter(f"NOT {BOOKED_CONDITION}")
        commit.append(
            "refused_receipts",
            rejected.selectExpr("seq", "po_id", "sku", "quantity", "outcome AS reason"),
        )


def validate_receipts(
    receipts: DataFrame, purchase_orders: DataFrame, products: DataFrame
) -> ReceivingResult:
    """Deduplicate receipts and book or reject each. SKUs match exactly and resolve to their lowest ``product_id``."""
    open_orders = purchase_orders.filter(matches_code("status", "sent"))
    open_quantities = checkpoint(
        open_orders.select(
            "po_id",
            F.inline(
                select_array_fields("po_items", "sku", "quantity", "received_qty")
            ),
        )
        .filter("sku IS NOT NULL")
        .groupBy("po_id", "sku")
        .agg(
            F.expr("sum(coalesce(quantity, 0L) - coalesce(received_qty, 0)) AS awaited")
        )
    )
    sku_lookup = products.groupBy("sku").agg(
        F.min("product_id").alias("product_id"),
        F.min_by("stock_qty", "product_id").alias("stock_qty"),
    )
    flagged = flag_matches(
        receipts.drop("received_at").distinct(), open_orders, "po_id", "is_sent"
    )
    rejection_reason = (
        F.when(F.expr("(quantity >= 1) IS NOT TRUE"), "invalid")
        .when(~F.col("is_sent"), "not_open")
        .when(F.isnull("awaited"), "not_ordered")
        .when(F.isnull("product_id"), "unknown_product")
    )
    validated = join_lookup(
        join_lookup(flagged, open_quantities, ["po_id", "sku"]), sku_lookup, "sku"
    ).withColumn("refusal", rejection_reason)
    with_totals = with_running_measures(
        validated,
        ["po_id", "sku"],
        ["seq"],
        delivered=running_total(F.expr("IF(refusal IS NULL, quantity, 0)")),
    )
    with_totals = checkpoint(
        with_totals.withColumn("outstanding", F.expr("awaited - delivered"))
    )

    outcome = "IF(quantity >= 1 AND seq > closing_seq, 'not_open', coalesce(refusal, 'booked')) AS outcome"
    decisions = join_lookup(
        with_totals,
        _find_closing_receipts(with_totals.filter("refusal IS NULL"), open_quantities),
        "po_id",
    ).selectExpr(
        "seq",
        "po_id",
        "sku",
        "quantity",
        outcome,
        "product_id",
        "stock_qty",
        "outstanding",
        "IF(seq = closing_seq, 'received', 'sent') AS po_status",
    )
    return ReceivingResult(checkpoint(decisions))


def receive_goods(
    commit: Commit,
    receipts: DataFrame,
    purchase_orders: DataFrame,
    products: DataFrame,
    time: datetime,
) -> None:
    """Write the updated products and purchase orders, the purchase movements and ``receipt_outcomes``."""
    receiving = validate_receipts(receipts, purchase_orders, products)
    receiving.write_orders(commit, purchase_orders)
    commit.replace(
        "products",
        deduct_stock(
            products,
            receiving.bookings.selectExpr(
                "product_id", "true AS accepted", "-quantity AS quantity"
            ),
        ),
    )
    with_totals = with_running_measures(
        receiving.bookings,
        ["product_id"],
        ["seq"],
        added=running_total(F.col("quantity")),
    )
    booked = checkpoint(
        with_totals.withColumn("stock_after", F.expr("stock_qty + added"))
    )
    log_movements(commit, build_stock_movements(booked, "purchase", "po_id", time))
    booked_outcomes = booked.select(
        "seq", "outcome", "product_id", "stock_after", "outstanding", "po_status"
    )
    rejected_outcomes = receiving.decisions.filter(f"NOT {BOOKED_CONDITION}").select(
        "seq", "outcome"
    )
    commit.append(
        "receipt_outcomes",
        booked_outcomes.unionByName(rejected_outcomes, allowMissingColumns=True),
    )


def receive_and_fulfil(
    commit: Commit,
    receiving: ReceivingResult,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    time: datetime,
) -> None:
    """Process bookings and fulfilment ``requests`` as one queue, so delivered stock is only available to later lines.

    Writes the updated products and sales orders, and the ``FulfilmentResult`` logs including the purchase movements.
    """
    requests, lines = get_requested_lines(products, items, requests)
    deliveries = receiving.bookings.select(
        *QUEUE_ORDER_COLUMNS, "po_id", "product_id", "quantity", "stock_qty"
    )
    is_delivery = F.isnull("item_id")
    queue = lines.unionByName(deliveries, allowMissingColumns=True).withColumn(
        "taken", F.expr("IF(item_id IS NULL, -quantity, quantity)")
    )
    allocations = checkpoint(
        allocate(queue, QUEUE_ORDER_COLUMNS, "taken", unconditional=is_delivery)
    )
    purchases = build_stock_movements(
        allocations.filter(is_delivery), "purchase", "po_id", time
    )
    FulfilmentResult(requests, allocations.filter(~is_delivery)).write_logs(
        commit, time, purchases
    )
    commit.replace(
        "products",
        deduct_stock(products, allocations.withColumn("quantity", F.col("taken"))),
    )
    commit.replace(
        "sales_orders",
        lambda: update_order_statuses(orders, commit.added("fulfilment_outcomes")),
    )


def _find_closing_receipts(
    valid_receipts: DataFrame, open_quantities: DataFrame
) -> DataFrame:
    """Return each fully received order with ``closing_seq``, the ``seq`` of the receipt that completes it."""
    sku_progress = valid_receipts.groupBy("po_id", "sku").agg(
        F.min("seq").alias("first_seq"),
        F.expr(
            "min(seq) FILTER (WHERE outstanding <= 0 AND awaited > 0) AS filled_seq"
        ),
    )
    return (
        open_quantities.join(sku_progress, ["po_id", "sku"], "left")
        .groupBy("po_id")
        .agg(
            F.expr("greatest(min(first_seq), max(filled_seq)) AS closing_seq"),
            F.expr("bool_and(awaited <= 0 OR filled_seq IS NOT NULL) AS is_complete"),
        )
        .filter("is_complete")
    )
