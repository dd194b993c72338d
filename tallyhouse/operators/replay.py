"""Parallel evaluation of stateful, order-dependent rules over sliced events.

Each slice is replayed speculatively from an estimated opening state. The results yield corrected
opening states, and slices whose opening state changed are replayed until a fixed point is reached.
The first slice always has the correct opening state and each pass finalises at least one more slice,
so the output is identical to a single sequential replay. It usually converges in two or three passes,
because few decisions depend on the estimate.

If convergence is slow, each group's unconverged slices are replayed once, sequentially, with one slice
in memory at a time. This keeps the work linear even when every decision depends on the previous one.
Independent chains of events are replayed in parallel, in separate tasks.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.slices import SLICE_COL, SlicedRows, get_min_slice_rows
from tallyhouse.sources.scratch import write_scratch_and_count, write_scratch_table

logger = logging.getLogger(__name__)

# Each pass costs several Spark jobs, so replays use larger slices than windows do.
COARSENESS = 5
# After this many correction passes, iterate only while each pass at least halves the incorrect opening rows.
FREE_CORRECTIONS = 2

CHAIN = "_chain"
_LANE = "_lane"

ReplayFunction = Callable[[pa.Table, pa.Table, dict], pa.Table]


@dataclass(frozen=True)
class ReplayResult:
    """The correct opening state of each slice and the results of replaying from that state."""

    openings: DataFrame
    results: DataFrame


def get_min_replay_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a slice that a task processes in memory."""
    return COARSENESS * get_min_slice_rows(spark)


def replay_slices(
    events: SlicedRows,
    guess: DataFrame,
    replay: ReplayFunction,
    schema: str,
    carry: Callable[[DataFrame, DataFrame], DataFrame],
    narrow: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    chains: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]] | None = None,
) -> ReplayResult:
    """Replay all slices of ``events`` until each opening state is consistent with the preceding slices.

    Args:
        events: sliced events whose ``by`` columns are never null.
        guess: initial estimate of the opening states, with the ``by`` columns and SLICE_COL. It must be
            correct for the first slice of each group.
        replay: takes one slice's sorted events, its opening rows and a state dict, and returns its results.
            It stores its closing state in the dict, which takes precedence over the opening rows. The
            dict is empty unless it has just been used to replay the previous slice.
        schema: DDL schema of those results. SLICE_COL is appended to it.
        carry: given the events and results, derives each slice's opening state from the results of the
            preceding slices. An opening row may change in a later pass, but may only be dropped together
            with its events.
        narrow: given the events and the results so far, filters to the events that can still affect the output.
        chains: given the events left to replay sequentially and their opening states, adds CHAIN to both so
            that events in different chains are independent. It may drop events that have no effect.
    """
    slice_keys = [*events.by, SLICE_COL]
    sort_keys = [(column, "ascending") for column in events.order]
    result_type = StructType.fromDDL(f"{schema}, {SLICE_COL} int")
    empty_results = to_arrow_schema(result_type).empty_table()

    def replay_slice(rows: pa.Table, opening: pa.Table, state: dict) -> pa.Table:
        if not rows.num_rows:
            return empty_results
        results = replay(
            rows.sort_by(sort_keys, null_placement="at_start"), opening, state
        )
        return results.append_column(
            SLICE_COL, pa.repeat(rows[SLICE_COL][0], results.num_rows)
        ).select(empty_results.column_names)

    def replay_in_parallel(rows: DataFrame, openings_df: DataFrame) -> DataFrame:
        cogrouped = rows.groupBy(*slice_keys).cogroup(
            openings_df.toDF(*openings_df.columns).groupBy(*slice_keys)
        )
        return cogrouped.applyInArrow(
            lambda slice_events, opening: replay_slice(slice_events, opening, {}),
            result_type,
        )

    if not events.any_cut:
        return ReplayResult(guess, replay_in_parallel(events.rows, guess))

    logger.info("trying %d slices from guessed openings", events.count)
    events_df, openings_df, prev_changed_count = (
        events.rows,
        write_scratch_table(guess),
        math.inf,
    )
    results_df = write_scratch_table(replay_in_parallel(events_df, openings_df))
    for iteration in count():
        events_df = narrow(events_df, results_df) if narrow else events_df
        new_openings_df = write_scratch_table(
            carry(events_df, results_df).select(openings_df.columns)
        )
        changed_df, changed_count = write_scratch_and_count(
            new_openings_df.join(openings_df, openings_df.columns, "anti")
        )
        if not changed_count:
            return ReplayResult(openings_df, results_df)
        # Safe to collect because the number of slices is bounded.
        stale_slice_ids = changed_df.agg(F.collect_set(SLICE_COL)).first()[0]
        if iteration >= FREE_CORRECTIONS and 2 * changed_count > prev_changed_count:
            break
        logger.info(
            "replaying %d slices whose opening has changed", len(stale_slice_ids)
        )
        is_stale = F.expr(f"{SLICE_COL} IN ({', '.join(map(str, stale_slice_ids))})")
        recomputed_df = write_scratch_table(
            replay_in_parallel(
                events_df.where(is_stale), new_openings_df.where(is_stale)
            )
        )
        openings_df, results_df, prev_changed_count = (
            new_openings_df,
            results_df.where(~is_stale).unionByName(recomputed_df),
            changed_count,
        )

    later_slices_df = (
        events_df.where(F.col(SLICE_COL) >= min(stale_slice_ids))
        .select(slice_keys)
        .distinct()
    )
    unconverged_df, unconverged_count = write_scratch_and_count(
        join_lookup(later_slices_df, changed_df.select(*events.by), events.by, "semi")
        if events.by
        else later_slices_df
    )
    logger.info("walking %d slices in order", unconverged_count)
    input_dfs, group_cols = [
        join_lookup(df, unconverged_df, slice_keys, "semi")
        for df in (events_df, new_openings_df)
    ], events.by
    if chains:
        # Sequential replay has a fixed cost per slice, so hash short chains into buckets of about one slice's size.
        bucket = F.pmod(F.xxhash64(CHAIN), F.lit(events.count))
        input_dfs, group_cols = [
            df.withColumn(_LANE, bucket) for df in chains(*input_dfs)
        ], [*group_cols, _LANE]
    sequential_results_df = _walk(*input_dfs, group_cols, replay_slice, result_type)
    results_df = join_lookup(
        results_df, unconverged_df, slice_keys, "anti"
    ).unionByName(write_scratch_table(sequential_results_df))
    return ReplayResult(
        carry(events_df, results_df).select(openings_df.columns), results_df
    )


def _walk(
    rows: DataFrame,
    openings: DataFrame,
    by: Sequence[str],
    replay: ReplayFunction,
    result_type: StructType,
) -> DataFrame:
    """Replay each group's slices sequentially, sharing one state dict per group."""
    slice_keys = [*by, SLICE_COL]

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [
                batch[key].to_numpy(zero_copy_only=False) for key in slice_keys
            ]
            starts = [
                0,
                *np.flatnonzero(
                    np.any([column[1:] != column[:-1] for column in key_arrays], axis=0)
                )
                + 1,
            ]
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield tuple(column[start] for column in key_arrays), batch[start:stop]

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_chunks in groupby(
            split_by_key(batches), key=lambda chunk: chunk[0][:-1]
        ):
            state = {}
            for _, slice_chunks in groupby(group_chunks, key=lambda chunk: chunk[0]):
                slice_table = pa.Table.from_batches(batch for _, batch in slice_chunks)
                events, opening = (
                    pa.Table.from_struct_array(
                        slice_table[struct_col].combine_chunks().drop_null()
                    )
                    for struct_col in struct_cols
                )
                yield from replay(events, opening, state).to_batches()

    struct_cols = ("event", "opening")
    combined_df = union_all(
        [
            df.select(*slice_keys, F.struct("*").alias(struct_col))
            for struct_col, df in zip(struct_cols, (rows, openings))
        ]
    )
    partitioned_df = combined_df.repartition(*by) if by else combined_df.repartition(1)
    return partitioned_df.sortWithinPartitions(*slice_keys).mapInArrow(
        replay_partition, result_type
    )
