"""Running totals, lag/lead values, ranks and sequential ids over ordered groups of any size.

A plain window processes each group in a single task, and an unpartitioned window does so for the
whole table. Here the window is computed per slice. Each slice of a split group is also aggregated to
one summary row, and a second window over those few rows gives each slice its carry-in value from
the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.slices import (
    CUT_COL,
    GROUP_COL,
    SLICE_COL,
    TARGET_MAX_ROWS,
    SlicedRows,
    get_min_slice_rows,
    slice_rows,
)
from tallyhouse.sources.scratch import checkpoint


@dataclass(frozen=True)
class Measure:
    """An associative running aggregate of ``value`` over an ordered group."""

    value: Column
    # Aggregates the values in a window frame.
    fold: Callable[[Column], Column]
    # Aggregates a whole slice, given each value and its sort key.
    summarise: Callable[[Column, Column], Column]
    # Merges the aggregate within the row's slice with that slice's carry-in value.
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool
    backwards: bool = False


def running_total(value: Column) -> Measure:
    """Return a measure for the cumulative sum of ``value`` through the current row, treating nulls as 0."""
    return Measure(
        coalesce_zero(value),
        fold=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda slice_total, carry_in: slice_total + coalesce_zero(carry_in),
        includes_own_row=True,
    )


def previous_value(value: Column) -> Measure:
    """Return a measure for the last non-null ``value`` before the current row.

    Wrap the value in a struct to include nulls.
    """
    return _nearest_non_null(value, F.max_by, backwards=False)


def next_value(value: Column) -> Measure:
    """Return a measure for the first non-null ``value`` after the current row."""
    return _nearest_non_null(value, F.min_by, backwards=True)


def remaining_minimum(value: Column) -> Measure:
    """Return a measure for the minimum non-null ``value`` from the current row to the end of its group."""
    return Measure(
        value,
        fold=F.min,
        summarise=lambda values, _: F.min(values),
        combine=F.least,
        includes_own_row=True,
        backwards=True,
    )


def with_running_measures(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    in_key_order: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed in ``order_by`` order.

    Within a group, only exact duplicate rows may tie on ``order_by``.

    By default each task sorts its groups by hash, which is fastest. With ``in_key_order`` it sorts by
    the ``partition_by`` columns, so a downstream aggregation on those columns can skip its own sort.
    """
    return scan_slices(
        slice_rows(rows, partition_by, order_by), in_key_order, **measures
    )


def scan_slices(
    slices: SlicedRows, in_key_order: bool = False, **measures: Measure
) -> DataFrame:
    """Like ``with_running_measures``, but takes already sliced rows so the caller can reuse them."""
    group_cols = slices.by if in_key_order else [GROUP_COL, *slices.by]
    df = _repartition_for_window(slices, in_key_order) if slices.by else slices.rows
    df = df.withColumns(
        {
            name: measure.fold(measure.value).over(
                _build_window_spec(
                    [*group_cols, SLICE_COL],
                    slices.order,
                    measure.backwards,
                    measure.includes_own_row,
                )
            )
            for name, measure in measures.items()
        }
    )
    if slices.any_cut:
        # There is one row per slice of a split group, so the slice limit bounds the broadcast size.
        carry_in_df = F.broadcast(_compute_slice_carry_in(slices, group_cols, measures))
        df = join_lookup(
            df, carry_in_df, [*group_cols, SLICE_COL], match_nulls=True
        ).withColumns(
            {
                name: measure.combine(F.col(name), F.col(f"_carried.{name}"))
                for name, measure in measures.items()
            }
        )
    return df.drop(GROUP_COL, SLICE_COL, CUT_COL, "_carried")


def assign_ids(
    rows: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    after: Column | int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Assign gapless sequential ids in ``order_by`` order, starting at ``after`` + 1.

    If ``where`` is given, only matching rows get an id and the rest get null.
    """
    needs_id = F.lit(True) if where is None else where
    numbered_df = with_running_measures(
        rows, [], order_by, _number=running_total(needs_id.cast("int"))
    )
    return numbered_df.withColumn(
        id_col, F.when(needs_id, F.col("_number") + after)
    ).drop("_number")


def max_id_subquery(id_col: str, *tables: DataFrame | None) -> Column:
    """Return a scalar subquery for the maximum ``id_col`` across the non-None tables, defaulting to 0."""
    ids_df = union_all([table.select(id_col) for table in tables if table is not None])
    return ids_df.agg(coalesce_zero(F.max(id_col))).scalar()


def rank_descending(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank all rows by a non-null numeric column, as 1 plus the number of rows with a higher ``value_col``."""
    rows = checkpoint(rows)
    value_counts_df = (
        rows.groupBy(value_col)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_order", -F.col(value_col))
    )
    cumulative_df = with_running_measures(
        value_counts_df, [], ["_order"], _reached=running_total(F.col("_tied"))
    )
    return join_lookup(
        rows,
        cumulative_df.selectExpr(value_col, f"_reached - _tied + 1 AS {rank_col}"),
        value_col,
    )


def _nearest_non_null(
    value: Column, min_or_max_by: Callable[[Column, Column], Column], backwards: bool
) -> Measure:
    return Measure(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarise=lambda values, sort_key: min_or_max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
        includes_own_row=False,
        backwards=backwards,
    )


def _repartition_for_window(slices: SlicedRows, in_key_order: bool) -> DataFrame:
    """Repartition up front, as the window's own shuffle would also include GROUP_COL and every measure's value."""
    spark = slices.rows.sparkSession
    group_hash = F.xxhash64(*slices.by)
    partition_keys = list(slices.by) if in_key_order else [group_hash]
    # If no group is split, SLICE_COL is a constant, which Spark drops from the window's partition keys.
    if slices.any_cut:
        partition_keys.append(SLICE_COL)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if slices.row_count < shuffle_partitions * get_min_slice_rows(spark):
        df = slices.rows.repartition(*partition_keys)
    else:
        # Without an explicit count, Spark coalesces partitions by compressed size, so narrow rows mean larger sorts.
        df = slices.rows.repartition(
            max(shuffle_partitions, slices.row_count // TARGET_MAX_ROWS),
            *partition_keys,
        )
    return df.withColumn(GROUP_COL, group_hash)


def _build_window_spec(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    backwards: bool,
    includes_own_row: bool,
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_own_row else -1)


def _compute_slice_carry_in(
    slices: SlicedRows, group_cols: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    sort_key = F.struct(*slices.order)
    summaries_df = (
        slices.rows.filter(CUT_COL)
        .groupBy(*group_cols, SLICE_COL)
        .agg(
            *(
                m.summarise(m.value, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
    )
    carry_in_cols = (
        measure.fold(F.col(name))
        .over(
            _build_window_spec(
                group_cols, [SLICE_COL], measure.backwards, includes_own_row=False
            )
        )
        .alias(name)
        for name, measure in measures.items()
    )
    return summaries_df.select(
        *group_cols, SLICE_COL, F.struct(*carry_in_cols).alias("_carried")
    )
