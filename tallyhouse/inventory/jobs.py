"""Entry points for inventory jobs, which read from a directory of extracts."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import SNAPSHOT_TIME
from tallyhouse.inventory import (
    alerts,
    costing,
    forecast,
    fulfilment,
    loading,
    maintenance,
    purchasing,
    receiving,
    sales,
    stock,
)
from tallyhouse.operators.changes import merge_changes
from tallyhouse.operators.mutations import publish_mutation
from tallyhouse.sources.feeds import get_table_changes, get_requests
from tallyhouse.sources.runs import Run, open_output
from tallyhouse.sources.tables import Tables

SALES_TABLES = ("products", "sales_orders", "order_items")
RECEIVING_TABLES = ("goods_receipts", "purchase_orders", "products")


def profitability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report units, cost, revenue, profit and margin per product."""
    return sales.profitability(*Tables(spark, input_dir).read(*SALES_TABLES))


def fifo_costing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the FIFO cost of goods sold for each fulfilled order line."""
    return costing.compute_fifo_costs(
        *Tables(spark, input_dir).read(
            "products", "purchase_orders", "sales_orders", "order_items"
        )
    )


def best_seller(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the products with the highest all-time revenue."""
    return sales.best_seller(*Tables(spark, input_dir).read("products", "order_items"))


def abc_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify sold products as A, B or C by cumulative revenue share."""
    return sales.abc_analysis(*Tables(spark, input_dir).read("products", "order_items"))


def stock_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the stock status and value at cost of each categorised product."""
    return stock.stock_status(Tables(spark, input_dir)["products"])


def reorder_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the products at or below their reorder level."""
    return stock.reorder_list(Tables(spark, input_dir)["products"])


def slow_movers(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List the categorised products with no orders in the last 90 days."""
    return stock.slow_movers(*Tables(spark, input_dir).read(*SALES_TABLES), run_time)


def stock_cover(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report stock cover and inventory value per product to identify dead stock."""
    return stock.compute_stock_cover(
        *Tables(spark, input_dir).read(*SALES_TABLES), run_time
    )


def supplier_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each supplier's fill rate, the share of ordered units delivered."""
    return purchasing.supplier_performance(Tables(spark, input_dir)["purchase_orders"])


def replenishment_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose a purchase for each low-stock product, net of the quantity on order."""
    tables = Tables(spark, input_dir)
    return purchasing.build_replenishment_plan(
        *tables.read("products", "purchase_orders")
    )


def purchase_reconciliation(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find purchase orders that have value or quantity discrepancies or are overdue."""
    return purchasing.reconcile_purchase_orders(
        Tables(spark, input_dir)["purchase_orders"], run_time.date()
    )


def demand_forecast(
    spark: SparkSession, input_dir: str, start: date = date(2025, 6, 3)
) -> DataFrame:
    """Forecast four weeks of demand per product, alongside actual demand for the same period."""
    return forecast.forecast_demand(
        *Tables(spark, input_dir).read(*SALES_TABLES), start
    )


def allocate_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate stock to pending order lines, oldest order first."""
    return fulfilment.allocate_pending_orders(
        *Tables(spark, input_dir).read(*SALES_TABLES)
    )


def low_stock_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the low-stock period from each reorder alert in the change feed until stock recovers."""
    return alerts.find_low_stock_periods(
        get_table_changes(Tables(spark, input_dir)["row_changes"], "products")
    )


def apply_markup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    category_id: int = maintenance.MARKUP_CATEGORY_ID,
    factor: Decimal = maintenance.MARKUP_FACTOR,
) -> DataFrame:
    """Reprice a category at cost plus a markup (78% by default) and publish the updated ``products``."""
    run = Run(
        spark,
        "apply_markup",
        input_dir,
        output_dir,
        run_time,
        category=category_id,
        factor=factor,
    )
    update_result = maintenance.apply_markup(
        run.tables["products"], category_id, factor
    )
    publish_mutation(run, "products", update_result)
    return update_result.rows.selectExpr(
        "product_id", "old_row.selling_price AS old_price", "selling_price", "updated"
    )


def rate_suppliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Apply each supplier's latest requested rating and publish the updated ``purchase_orders``."""
    run = Run(spark, "rate_suppliers", input_dir, output_dir, run_time)
    update_result = maintenance.rate_suppliers(
        *run.tables.read("purchase_orders", "requests")
    )
    publish_mutation(run, "purchase_orders", update_result)
    return update_result.rows.select(
        "po_id", "supplier_id", "supplier_rating", "updated"
    )


def purge_drafts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Delete stale draft purchase orders, report blocked deletes, and publish the updated table."""
    run = Run(spark, "purge_drafts", input_dir, output_dir, run_time)
    delete_result = maintenance.purge_drafts(run.tables["purchase_orders"], run_time)
    if strict:
        delete_result.require_unblocked()
    publish_mutation(run, "purchase_orders", delete_result)
    return delete_result.matches.select("po_id", "supplier_id", "line_count", "outcome")


def fulfil_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Fulfil queued sales orders from stock in sequence and return their outcomes.

    Publishes the updated ``products`` and ``sales_orders`` together with ``stock_movements``,
    ``reorder_log`` and ``fulfilment_outcomes``.
    """
    run = Run(spark, "fulfil_orders", input_dir, output_dir, run_time)
    if run.pending:
        products, orders, items = run.tables.read(*SALES_TABLES)
        requests = get_requests(run.tables["requests"], "fulfil_order")
        fulfilment_result = fulfilment.fulfil_orders(products, items, requests)
        with run.commit() as commit:
            fulfilment_result.write(commit, products, orders, run_time)
    return run.published.last_added("fulfilment_outcomes")


def receive_goods(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Apply goods receipts to sent purchase orders in sequence and return their outcomes.

    Publishes the updated ``products`` and ``purchase_orders`` together with ``stock_movements``,
    ``receipt_outcomes`` and ``refused_receipts``.
    """
    run = Run(spark, "receive_goods", input_dir, output_dir, run_time)
    if run.pending:
        receipts, purchase_orders, products = run.tables.read(*RECEIVING_TABLES)
        with run.commit() as commit:
            receiving.receive_goods(
                commit, receipts, purchase_orders, products, run_time
            )
    return run.published.last_added("receipt_outcomes")


def stock_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Process receipts and fulfilment requests as one queue and return their movements with running stock balances.

    Publishes the updated ``products``, ``purchase_orders`` and ``sales_orders`` together with ``reorder_log``
    and ``stock_movements``, which is clustered for lookups by product.
    """
    run = Run(spark, "stock_ledger", input_dir, output_dir, run_time)
    if run.pending:
        validated_receipts = receiving.validate_receipts(
            *run.tables.read(*RECEIVING_TABLES)
        )
        products, orders, items = run.tables.read(*SALES_TABLES)
        requests = get_requests(run.tables["requests"], "fulfil_order")
        with run.commit() as commit:
            validated_receipts.write_orders(commit, run.tables["purchase_orders"])
            receiving.receive_and_fulfil(
                commit, validated_receipts, products, orders, items, requests, run_time
            )
    return run.published.last_added("stock_movements").drop("item_id", "moved_at")


def load_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load valid raw product records into ``products`` and quarantine the rest."""
    return loading.LOAD_PRODUCTS.publish(
        Run(spark, "load_products", input_dir, output_dir, run_time), strict
    )


def merge_product_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into ``products`` and publish a new snapshot."""
    tables = Tables(spark, input_dir, verify=True)
    output = open_output(tables, output_dir, "merge_product_changes")
    changes = get_table_changes(tables["row_changes"], "products")
    with output.commit(source=tables.folder) as commit:
        commit.replace(
            "products", merge_changes(tables["products"], changes, "product_id")
        )
    return output["products"].select(
        "product_id", "sku", "stock_qty", "reorder_level", "selling_price", "last_seq"
    )


def reorder_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append reorder alerts from the change feed to ``reorder_log``, skipping those already logged."""
    return alerts.REORDER_LOG.catch_up(
        Tables(spark, input_dir, verify=True), output_dir
    )
