"""Reorder alerts and low-stock periods derived from product changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import coalesce_false
from tallyhouse.operators.logs import ChangeLog
from tallyhouse.operators.ordered import (
    next_value,
    remaining_minimum,
    with_running_measures,
)
from tallyhouse.sources.schemas import TIMESTAMP_TYPE

# Reorder quantity as a multiple of the reorder level.
REORDER_MULTIPLE = 3

_REORDER_TRIGGER_CONDITION = "old_row.stock_qty > old_row.reorder_level AND new_row.stock_qty <= new_row.reorder_level"


def reorder_alerts(changes: DataFrame) -> DataFrame:
    """Return an alert for each update that takes a product from above its reorder level to at or below it.

    Stock that stays low triggers no further alerts, but increasing the reorder level alone can trigger one.
    """
    return changes.filter(f"op = 'update' AND {_REORDER_TRIGGER_CONDITION}").selectExpr(
        "* EXCEPT (op, old_row, new_row, changed_at)",
        "new_row.stock_qty AS stock_at_trigger",
        f"bigint(new_row.reorder_level) * {REORDER_MULTIPLE} AS reorder_qty",
        "changed_at AS triggered_at",
    )


REORDER_LOG = ChangeLog(
    "reorder_log",
    "reorder_id",
    "products",
    reorder_alerts,
    {
        "item_id": "bigint",
        "product_id": "bigint",
        "stock_at_trigger": "bigint",
        "reorder_qty": "bigint",
        "triggered_at": TIMESTAMP_TYPE,
    },
    step="item_id",
)


def find_low_stock_periods(changes: DataFrame) -> DataFrame:
    """For each alert, return when stock next exceeded the reorder level and the minimum stock until then."""
    updates = (
        changes.filter("op = 'update' AND product_id IS NOT NULL")
        .select(
            "seq",
            "product_id",
            "changed_at",
            "new_row.stock_qty",
            F.expr(_REORDER_TRIGGER_CONDITION).alias("alert"),
            coalesce_false(F.expr("new_row.stock_qty > new_row.reorder_level")).alias(
                "ample"
            ),
        )
        .distinct()
    )
    next_recovery = next_value(F.expr("IF(ample, struct(seq, changed_at), NULL)"))
    low_stock_updates = (
        with_running_measures(updates, ["product_id"], ["seq"], recovery=next_recovery)
        .filter("NOT ample")
        .withColumn("spell", F.col("recovery.seq"))
    )
    min_stock = remaining_minimum(F.col("stock_qty"))
    periods = with_running_measures(
        low_stock_updates, ["product_id", "spell"], ["seq"], lowest_stock=min_stock
    )
    return periods.filter("alert").selectExpr(
        "seq",
        "product_id",
        "changed_at AS started_at",
        "recovery.changed_at AS recovered_at",
        "lowest_stock",
    )
