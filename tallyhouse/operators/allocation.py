"""First-come, first-served stock allocation without partial fills.

This cannot be computed as a running sum because a rejected demand consumes no stock: a stock of 10
accepts 7, rejects 5 and then accepts 3. Products are independent, and their demands are streamed
through sorted partitions. A skewed product is split into slices, whose opening stock is resolved
first by replaying the slices in parallel.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.levels import (
    TRIAL_COLUMNS,
    UNLIMITED,
    LevelBounds,
    propagate_opening_levels,
)
from tallyhouse.operators.replay import get_min_replay_rows, replay_slices
from tallyhouse.operators.slices import (
    CUT_COL,
    GROUP_COL,
    SLICE_COL,
    SlicedRows,
    slice_rows,
)
from tallyhouse.sources.scratch import checkpoint


def allocate(
    demands: DataFrame,
    order_by: Sequence[str],
    quantity: str = "quantity",
    unconditional: Column | None = None,
) -> DataFrame:
    """Accept or reject each demand, processing each product's demands in ascending ``order_by`` order.

    A demand is accepted when the remaining stock is at least its quantity, which is then deducted;
    a negative quantity is a return. Demands with a null quantity or null stock are rejected.
    ``unconditional`` marks rows, such as deliveries, that are accepted at any non-null stock level.

    Each row of ``demands`` has a ``product_id`` and that product's opening ``stock_qty``. In the
    result, ``accepted``, ``stock_before`` and ``stock_after`` replace ``stock_qty``.
    """
    # Minimum stock required to accept a row. A null quantity maps to UNLIMITED, so the row is rejected.
    min_stock = (
        F.col(quantity)
        if unconditional is None
        else F.when(unconditional, -UNLIMITED).otherwise(F.col(quantity))
    )
    initial_cols = {
        "stock_before": F.col("stock_qty").cast("bigint"),
        "_needs": F.coalesce(min_stock, F.lit(UNLIMITED)),
    }
    prepared_df = demands.withColumns(initial_cols).drop("stock_qty")
    slices = slice_rows(
        prepared_df, ["product_id"], order_by, get_min_replay_rows(demands.sparkSession)
    )
    sliced_df = (
        _with_slice_opening_stock(slices, quantity) if slices.any_cut else slices.rows
    )
    slice_window = Window.partitionBy("product_id", SLICE_COL).orderBy(*order_by)
    ordered_df = sliced_df.withColumn("_first", F.row_number().over(slice_window) == 1)
    ordered_df = ordered_df.sortWithinPartitions(
        "product_id", SLICE_COL, *order_by
    ).drop(GROUP_COL, SLICE_COL, CUT_COL)
    allocated_df = ordered_df.mapInArrow(
        lambda batches: _allocate_batches(batches, quantity), ordered_df.schema
    )
    accepted_sql = "(stock_before >= _needs) IS TRUE"
    return allocated_df.selectExpr(
        "* EXCEPT (_first, _needs, stock_before)",
        f"{accepted_sql} AS accepted",
        "stock_before",
        f"stock_before - IF({accepted_sql}, {quantity}, 0) AS stock_after",
    )


def deduct_stock(
    stock_df: DataFrame, decisions_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Deduct accepted quantities from the stock. ``how="inner"`` keeps only products with an accepted demand."""
    allocated_df = (
        decisions_df.filter("accepted")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_taken"))
    )
    remaining_qty = F.expr("stock_qty - coalesce(_taken, 0)")
    return (
        stock_df.join(allocated_df, "product_id", how)
        .withColumn("stock_qty", remaining_qty)
        .drop("_taken")
    )


def _compute_stock_levels(
    stock: int, quantities: list[int], min_stocks: list[int]
) -> list[int]:
    """Return the stock level before each demand, followed by the closing level."""
    levels = [stock]
    for quantity, min_stock in zip(quantities, min_stocks):
        if min_stock <= stock:
            stock -= quantity
        levels.append(stock)
    return levels


def _to_int64_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(0).to_numpy()


def _allocate_batches(
    batches: Iterator[pa.RecordBatch], quantity: str
) -> Iterator[pa.RecordBatch]:
    """Replace each slice's opening stock in ``stock_before`` with the stock level before each row."""
    stock = 0
    for batch in batches:
        opening_stock = batch["stock_before"]
        levels = opening_stock.fill_null(0).to_numpy().tolist()
        quantities, min_stocks = (
            _to_int64_array(batch[name]).tolist() for name in (quantity, "_needs")
        )
        is_slice_start = batch["_first"].to_numpy(zero_copy_only=False)
        boundaries = np.union1d(
            np.flatnonzero(is_slice_start), [0, batch.num_rows]
        ).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            stock = levels[start] if is_slice_start[start] else stock
            *levels[start:end], stock = _compute_stock_levels(
                stock, quantities[start:end], min_stocks[start:end]
            )
        null_mask = opening_stock.is_null().to_numpy(zero_copy_only=False)
        stock_before = pa.array(np.array(levels, dtype=np.int64), mask=null_mask)
        yield batch.set_column(
            batch.schema.get_field_index("stock_before"), "stock_before", stock_before
        )


def _with_slice_opening_stock(slices: SlicedRows, quantity: str) -> DataFrame:
    """Return the sliced demands with ``stock_before`` set to each slice's actual opening stock."""
    keys = ["product_id", SLICE_COL]
    skewed_df = slices.rows.filter(f"{CUT_COL} AND stock_before IS NOT NULL")
    skewed_df = checkpoint(
        skewed_df.select(*keys, *slices.order, quantity, "_needs", "stock_before")
    )
    replay_result = replay_slices(
        replace(slices, rows=skewed_df),
        guess=skewed_df.selectExpr(*keys, "stock_before AS opening").distinct(),
        replay=partial(_run_allocation_trial, quantity),
        schema=f"product_id long, {TRIAL_COLUMNS}",
        carry=lambda _, trials_df: propagate_opening_levels(trials_df, "product_id"),
    )
    # There is one row per slice of a skewed product, so the slice limit bounds the broadcast size.
    return (
        join_lookup(slices.rows, F.broadcast(replay_result.openings), keys)
        .withColumn("stock_before", F.coalesce("opening", "stock_before"))
        .drop("opening")
    )


def _run_allocation_trial(
    quantity: str, demands: pa.Table, opening: pa.Table, memory: dict
) -> pa.Table:
    (estimate,) = opening.to_pylist()
    quantities = _to_int64_array(demands[quantity])
    min_stocks = _to_int64_array(demands["_needs"])
    stock = memory.get("stock", estimate["opening"])
    *stock_before, memory["stock"] = _compute_stock_levels(
        stock, quantities.tolist(), min_stocks.tolist()
    )
    trial = LevelBounds(floor=min_stocks - quantities).trial(
        stock, -quantities, min_stocks <= stock_before
    )
    return pa.Table.from_pylist([{"product_id": estimate["product_id"], **trial}])
