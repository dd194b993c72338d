"""Constraint checks for child tables that the extracts store only as arrays, structs or denormalised columns."""

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import find_violations
from tallyhouse.quality.rules import CHILD_TABLE_CONSTRAINTS
from tallyhouse.sources.flat_tables import build_flat_tables
from tallyhouse.sources.tables import TableSet

# Maps each nested table to its (primary key, parent key) columns.
NESTED_KEYS = {
    "emi_payments": ("emi_id", "loan_id"),
    "payments": ("payment_id", "order_id"),
    "po_items": ("po_item_id", "po_id"),
    "reviews": ("review_id", "item_id"),
}


def find_child_violations(tables: TableSet) -> DataFrame:
    """Return child table violations, with the child's own key as ``row_key``.

    An invalid key is reported under every parent that contains it.
    """
    child_tables = build_flat_tables(
        tables, {rule.table for rule in CHILD_TABLE_CONSTRAINTS}
    )
    for name, (key, _) in NESTED_KEYS.items():
        child_tables[name] = child_tables[name].selectExpr(key, f"* EXCEPT ({key})")
    parent_keys = {name: parent_key for name, (_, parent_key) in NESTED_KEYS.items()}
    return find_violations(child_tables, CHILD_TABLE_CONSTRAINTS, parent_keys)
