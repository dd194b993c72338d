"""Batch run for the inventory domain."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.inventory import maintenance, purchasing, sales, stock
from tallyhouse.inventory.fulfilment import fulfil_orders
from tallyhouse.plans.batch import BatchRun
from tallyhouse.plans.views import STOCK_STATUS
from tallyhouse.sources.feeds import get_requests
from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.tables import TableSet

_INPUT_TABLES = (
    "products",
    "sales_orders",
    "order_items",
    "purchase_orders",
    "requests",
)


def _apply_batch(tables: TableSet, commit: Commit, time: datetime) -> None:
    products, orders, order_items, purchase_orders, requests = (
        tables[name] for name in _INPUT_TABLES
    )
    # The purge does not depend on ratings, so they are applied afterwards, in the same pass that writes the table.
    purge_result = maintenance.purge_drafts(purchase_orders, time)
    commit.replace(
        "purchase_orders",
        lambda: maintenance.rate_suppliers(purge_result.table, requests).table,
    )
    commit.replace(
        "blocked_purchase_orders", purge_result.blocked.select("po_id", "line_count")
    )
    products = maintenance.apply_markup(products).table
    fulfilment = fulfil_orders(
        products, order_items, get_requests(requests, "fulfil_order")
    )
    fulfilment.write(commit, products, orders, time)

    commit.replace(
        "supplier_performance",
        purchasing.supplier_performance(commit["purchase_orders"]),
    )
    products = commit["products"]
    commit.replace("abc_analysis", lambda: sales.abc_analysis(products, order_items))
    commit.replace("best_seller", lambda: sales.best_seller(products, order_items))
    commit.replace("reorder_list", stock.reorder_list(products))
    orders = commit["sales_orders"]
    commit.replace("profitability", sales.profitability(products, orders, order_items))
    commit.replace(
        "slow_movers", stock.slow_movers(products, orders, order_items, time)
    )


def _build_summary(tables: TableSet, published: OutputFolder) -> DataFrame:
    def count_log_entries(log_table: str, count_col: str) -> DataFrame:
        return (
            published.last_added(log_table)
            .groupBy("product_id")
            .agg(F.count("*").alias(count_col))
        )

    return (
        tables["products"]
        .join(count_log_entries("stock_movements", "movements"), "product_id", "left")
        .join(count_log_entries("reorder_log", "alerts"), "product_id", "left")
        .withColumn("stock_status", stock.classify_stock_level())
        .select(
            "product_id",
            "selling_price",
            "stock_qty",
            "movements",
            "alerts",
            "stock_status",
        )
        .fillna(0, ["movements", "alerts"])
    )


INVENTORY_RUN = BatchRun(
    domain="inventory",
    reads=_INPUT_TABLES,
    kinds=("rate_supplier", "fulfil_order"),
    replaces=("products", "sales_orders", "purchase_orders"),
    apply=_apply_batch,
    view=STOCK_STATUS,
    summarise=_build_summary,
)
