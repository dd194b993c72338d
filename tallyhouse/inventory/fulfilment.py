"""Batch order fulfilment, equivalent to processing requests sequentially in ``seq`` order.

Each line is fulfilled or rejected for insufficient stock individually, with no rollback. Order status
is not checked, so a duplicate request ships the order again.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.text import matches_code
from tallyhouse.inventory.alerts import REORDER_LOG
from tallyhouse.inventory.movements import (
    QUEUE_ORDER_COLUMNS,
    log_movements,
    build_stock_movements,
)
from tallyhouse.operators.allocation import allocate, deduct_stock
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.mutations import update_where
from tallyhouse.sources.output import Commit
from tallyhouse.sources.scratch import checkpoint, write_scratch_table

# Templates for the messages returned to callers, and the length at which shortage messages are truncated.
FULFILLED_MESSAGE = "SUCCESS: SO #%s fully fulfilled"
PARTIAL = "PARTIAL: %s"
SHORTAGE_MESSAGE = "LOW STOCK: product_id=%s "
MAX_SHORTAGE_MESSAGE_LENGTH = 200


@dataclass(frozen=True)
class FulfilmentResult:
    """Result of a fulfilment batch. ``lines`` holds one allocation decision per order line of each request."""

    requests: DataFrame
    lines: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """Fulfilled and unfulfilled line counts, status and message for each request."""
        line_counts = self.lines.groupBy("seq").agg(
            F.count_if("accepted").alias("served"),
            F.expr("count_if(NOT accepted) AS short"),
        )
        message = F.when(
            F.isnull("shortages"), F.format_string(FULFILLED_MESSAGE, "order_id")
        ).otherwise(F.format_string(PARTIAL, "shortages"))
        return (
            self.requests.join(line_counts, "seq", "left")
            .join(self._shortage_texts(), "seq", "left")
            .withColumn("message", message)
            .selectExpr(
                "seq",
                "order_id",
                "coalesce(served, 0) AS lines_served",
                "coalesce(short, 0) AS lines_short",
                "IF(short > 0, 'partial', 'fulfilled') AS status",
                "message",
            )
        )

    def movements(self, run_time: datetime) -> DataFrame:
        """Return a sale movement for each fulfilled line."""
        return build_stock_movements(
            self.lines.filter("accepted"), "sale", "order_id", run_time
        )

    def changes(self, run_time: datetime) -> DataFrame:
        """Return the change set for the products table, with one update per fulfilled line."""
        updates = self.lines.filter("accepted").selectExpr(
            *QUEUE_ORDER_COLUMNS,
            "product_id",
            "'update' AS op",
            "struct(stock_before AS stock_qty, reorder_level) AS old_row",
            "struct(stock_after AS stock_qty, reorder_level) AS new_row",
        )
        return updates.withColumn("changed_at", timestamp_ntz_lit(run_time))

    def write_logs(
        self, commit: Commit, run_time: datetime, *other_movements: DataFrame
    ) -> None:
        """Append the outcomes, reorder alerts and stock movements, including ``other_movements`` from the same queue."""
        commit.append("fulfilment_outcomes", self.outcomes)
        log_movements(commit, self.movements(run_time), *other_movements)
        REORDER_LOG.record(commit, self.changes(run_time))

    def write(
        self, commit: Commit, products: DataFrame, orders: DataFrame, run_time: datetime
    ) -> None:
        """Append the logs and write the updated products and sales orders."""
        self.write_logs(commit, run_time)
        commit.replace("products", deduct_stock(products, self.lines))
        commit.replace(
            "sales_orders",
            lambda: update_order_statuses(orders, commit.added("fulfilment_outcomes")),
        )

    def _shortage_texts(self) -> DataFrame:
        # Any shortage beyond this count would start after the truncation point.
        max_shortages = MAX_SHORTAGE_MESSAGE_LENGTH // len(SHORTAGE_MESSAGE % "") + 1
        row_number = F.row_number().over(Window.partitionBy("seq").orderBy("item_id"))
        message = F.format_string(
            SHORTAGE_MESSAGE, F.expr("coalesce(string(product_id), '')")
        )
        sorted_messages = F.sort_array(
            F.collect_list(F.struct("place", message.alias("text")))
        )["text"]
        return (
            self.lines.filter("NOT accepted")
            .withColumn("place", row_number)
            .filter(f"place <= {max_shortages}")
            .groupBy("seq")
            .agg(
                F.substring(
                    F.array_join(sorted_messages, ""), 1, MAX_SHORTAGE_MESSAGE_LENGTH
                ).alias("shortages")
            )
        )


def fulfil_orders(
    products: DataFrame, items: DataFrame, requests: DataFrame
) -> FulfilmentResult:
    """Allocate stock to each requested order line. ``requests`` must hold distinct ``seq``, ``order_id`` rows."""
    requests, lines = get_requested_lines(products, items, requests)
    return FulfilmentResult(requests, checkpoint(allocate(lines, QUEUE_ORDER_COLUMNS)))


def get_requested_lines(
    products: DataFrame, items: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with a non-null ``order_id``, and their order lines enriched with stock and reorder level."""
    requests = write_scratch_table(requests.filter("order_id IS NOT NULL"))
    lines = items.select("order_id", "item_id", "product_id", "quantity").join(
        requests, "order_id"
    )
    return requests, join_lookup(
        lines, products.select("product_id", "stock_qty", "reorder_level"), "product_id"
    )


def update_order_statuses(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set each order's status from its latest outcome, leaving orders without an outcome unchanged."""
    latest_statuses = outcomes.groupBy("order_id").agg(
        F.max_by("status", "seq").alias("last_status")
    )
    return update_where(
        orders,
        F.isnotnull("last_status"),
        {"status": F.col("last_status")},
        latest_statuses,
    ).table


def allocate_pending_orders(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Allocate current stock to pending order lines, oldest order first."""
    pending_orders = orders.filter(matches_code("status", "pending"))
    lines = items.join(pending_orders, "order_id").select(
        "item_id", "product_id", "quantity", "order_date"
    )
    lines_with_stock = join_lookup(
        lines, products.select("product_id", "stock_qty"), "product_id"
    )
    return allocate(lines_with_stock, ["order_date", "item_id"]).drop("order_date")
