"""Audit log for stock quantity changes."""

from pyspark.sql import DataFrame

from tallyhouse.operators.logs import ChangeLog
from tallyhouse.sources.schemas import TIMESTAMP_TYPE


def stock_audit(changes: DataFrame) -> DataFrame:
    """Return one audit entry per update where the old and new stock quantities are non-null and differ."""
    return changes.filter(
        "op = 'update' AND old_row.stock_qty != new_row.stock_qty"
    ).selectExpr(
        "* EXCEPT (op, old_row, new_row, changed_at)",
        "old_row.stock_qty AS old_stock",
        "new_row.stock_qty AS new_stock",
        "IF(new_row.stock_qty < old_row.stock_qty, 'STOCK_REDUCED', 'STOCK_ADDED') AS action_type",
        "changed_at",
    )


STOCK_AUDIT = ChangeLog(
    "stock_audit",
    "audit_id",
    "products",
    stock_audit,
    {
        "product_id": "bigint",
        "old_stock": "bigint",
        "new_stock": "bigint",
        "action_type": "string",
        "changed_at": TIMESTAMP_TYPE,
    },
)
