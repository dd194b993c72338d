"""The shared stock movement log, clustered for lookups by product."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.logs import append_entries
from tallyhouse.sources.output import Commit

# Note template per movement type, formatted with the referenced order id.
NOTE_TEMPLATES = {"purchase": "PO #%s", "sale": "SO #%s"}
# Purchases have a null ``item_id``, so they sort before sales with the same ``seq``.
QUEUE_ORDER_COLUMNS = ("seq", "item_id")


def build_stock_movements(
    df: DataFrame, movement_type: str, reference_col: str, run_time: datetime
) -> DataFrame:
    """Convert accepted receipts or fulfilled lines to stock movements. ``reference_col`` is the order id column."""
    return df.select(
        *QUEUE_ORDER_COLUMNS,
        "product_id",
        F.lit(movement_type).alias("movement_type"),
        "quantity",
        F.col(reference_col).alias("reference_id"),
        F.format_string(NOTE_TEMPLATES[movement_type], reference_col).alias("notes"),
        "stock_after",
        timestamp_ntz_lit(run_time).alias("moved_at"),
    )


def log_movements(commit: Commit, *movements: DataFrame) -> None:
    """Append movements to ``stock_movements``, assigning ids in queue order."""
    append_entries(
        commit,
        "stock_movements",
        union_all(movements),
        "movement_id",
        QUEUE_ORDER_COLUMNS,
        cluster_by="product_id",
    )
