"""Cluster the large tables for fast lookups on the columns indexed in the source systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.layout import TableLayout
from tallyhouse.sources.flat_tables import build_flat_tables
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import Tables

EXTRACT_LAYOUTS = (
    TableLayout("bank_transactions", "account_no", "txn_id", monthly_by="txn_date"),
    TableLayout("loans", "cust_id", "loan_id"),
    TableLayout("sales_orders", "customer_id", "order_id"),
    TableLayout("order_items", "product_id", "item_id", also_by="order_id"),
    TableLayout("products", "category_id", "product_id"),
    TableLayout("appointments", "patient_id", "appt_id", also_by="doctor_id"),
)

CHILD_LAYOUTS = (
    TableLayout("prescriptions", "appt_id", "record_id"),
    TableLayout("bills", "patient_id", "record_id"),
    TableLayout("po_items", "sku", "po_id"),
)


def write_clustered(
    tables: Tables, output: OutputFolder, layouts: Sequence[TableLayout]
) -> DataFrame:
    """Publish each table in its layout and return control totals computed from the written data."""
    flat_tables = build_flat_tables(tables, [layout.table for layout in layouts])
    with output.commit(source=tables.folder) as commit:
        for layout in layouts:
            layout.write(commit, flat_tables[layout.table])
    return union_all([layout.totals(output[layout.table]) for layout in layouts])
