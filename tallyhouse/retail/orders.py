"""Batch order placement, equivalent to processing the requests sequentially in ``seq`` order."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.operators.allocation import allocate, deduct_stock
from tallyhouse.operators.joins import flag_matches, join_lookup, append_rows
from tallyhouse.operators.ordered import assign_ids, max_id_subquery
from tallyhouse.retail.audit import STOCK_AUDIT
from tallyhouse.sources.output import Commit
from tallyhouse.sources.scratch import checkpoint

# Exclusive upper bound on the absolute value of a retail order total.
ORDER_TOTAL_LIMIT = 10**8

# Outcome messages returned to callers.
MSG_PRODUCT_NOT_FOUND = "ERROR: Product not found"
MSG_INSUFFICIENT_STOCK = "ERROR: Not enough stock"
MSG_INVALID_REQUEST = "ERROR: Invalid request"
MSG_ORDER_PLACED = "SUCCESS: Order placed"


@dataclass(frozen=True)
class PlacementResult:
    """Result of order placement. ``decisions`` has one row per request, with a new ``order_id`` if accepted."""

    decisions: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """The outcome message, order ID (0 if rejected), total and remaining stock for each request."""
        message = (
            F.when(F.isnull("stock_before"), MSG_PRODUCT_NOT_FOUND)
            .when(F.expr("stock_before < quantity"), MSG_INSUFFICIENT_STOCK)
            .when(F.col("accepted"), MSG_ORDER_PLACED)
            .otherwise(MSG_INVALID_REQUEST)
        )
        return self.decisions.withColumn("message", message).selectExpr(
            "seq",
            "message",
            "coalesce(order_id, 0) AS order_id",
            "total_amount",
            "stock_after",
        )

    def next_orders(self, orders: DataFrame, run_time: datetime) -> DataFrame:
        """Return ``orders`` with a confirmed order, without payments, appended for each accepted request."""
        new_orders = self.decisions.filter("accepted").selectExpr(
            "order_id",
            "person_id AS customer_id",
            "'confirmed' AS status",
            "total_amount",
        )
        empty_payments = F.array().cast(orders.schema["payments"].dataType)
        return append_rows(
            orders,
            new_orders.withColumns(
                {"order_date": timestamp_ntz_lit(run_time), "payments": empty_payments}
            ),
        )

    def next_items(self, items: DataFrame) -> DataFrame:
        """Return ``items`` with one line appended per new order, at the current selling price."""
        new_items = self.decisions.filter("accepted").withColumns(
            {
                "item_id": F.col("number") + max_id_subquery("item_id", items),
                "unit_price": F.col("selling_price"),
            }
        )
        return append_rows(items, new_items)

    def next_products(self, products: DataFrame) -> DataFrame:
        """Return ``products`` with the ordered quantities deducted from stock."""
        return deduct_stock(products, self.decisions)

    def changes(self, run_time: datetime) -> DataFrame:
        """Return the change set for the products table, with one update per placed order."""
        updates = self.decisions.filter("accepted").selectExpr(
            "seq",
            "product_id",
            "'update' AS op",
            "struct(stock_before AS stock_qty) AS old_row",
            "struct(stock_after AS stock_qty) AS new_row",
        )
        return updates.withColumn("changed_at", timestamp_ntz_lit(run_time))

    def write(
        self,
        commit: Commit,
        products: DataFrame,
        orders: DataFrame,
        items: DataFrame,
        run_time: datetime,
    ) -> None:
        """Overwrite the order, item and product tables, and append the outcomes and stock audit records."""
        STOCK_AUDIT.record(commit, self.changes(run_time))
        commit.append("order_outcomes", self.outcomes)
        commit.replace("sales_orders", self.next_orders(orders, run_time))
        commit.replace("order_items", self.next_items(items))
        commit.replace("products", self.next_products(products))


def place_orders(
    people: DataFrame, products: DataFrame, orders: DataFrame, requests: DataFrame
) -> PlacementResult:
    """Validate order requests and allocate stock to them.

    ``requests`` must contain distinct rows of ``seq``, ``person_id``, ``product_id`` and ``quantity``.
    Invalid requests (unknown customer, missing price or quantity, or total out of range) are rejected
    without consuming stock. New order IDs continue from the maximum ID in ``orders``.
    """
    product_lookup = products.select("product_id", "stock_qty", "selling_price")
    enriched = flag_matches(
        join_lookup(requests, product_lookup, "product_id"),
        people,
        "person_id",
        "known",
    )
    is_valid_sql = f"known AND abs(selling_price * quantity) < {ORDER_TOTAL_LIMIT}"
    demands = enriched.withColumn(
        "demanded", F.expr(f"IF({is_valid_sql}, quantity, NULL)")
    )
    allocations = allocate(demands, ["seq"], "demanded").drop("known", "demanded")
    decisions = assign_ids(
        allocations, "number", ["seq"], where=F.col("accepted")
    ).withColumns(
        {
            "order_id": F.col("number") + max_id_subquery("order_id", orders),
            "total_amount": F.expr("IF(accepted, selling_price * quantity, NULL)").cast(
                "decimal(12,2)"
            ),
        }
    )
    return PlacementResult(checkpoint(decisions))
