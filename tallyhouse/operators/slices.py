"""Range-partition ordered groups into slices of bounded size, so no task processes an entire skewed group.

Slice boundaries come from a bounded sample and are embedded in the query plan as literals. A row's
slice is therefore a pure function of its values and is stable across task retries. The sample only
affects how evenly the work is distributed, never the results.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.sources.scratch import checkpoint_and_count

GROUP_COL = "_group"
SLICE_COL = "_slice"
CUT_COL = "_cut"

MIN_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_ROWS = 10_000
TARGET_MAX_ROWS = 2_000_000
MAX_SLICES = 32_768
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SlicedRows:
    """Checkpointed rows with a slice number that is non-decreasing in ``order`` within each group.

    ``rows`` has three extra columns: GROUP_COL, a hash of the ``by`` columns; SLICE_COL; and CUT_COL,
    which is true for groups that may span multiple slices. ``count`` is the number of slice numbers,
    and ``row_count`` is the number of input rows.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    count: int
    row_count: int

    @property
    def any_cut(self) -> bool:
        """Whether any group spans multiple slices."""
        return self.count > 1


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a slice justifies its own task."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def slice_rows(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    min_rows: int | None = None,
) -> SlicedRows:
    """Split the large groups in ``rows`` into slices by ``order_by``, ascending with nulls first.

    If ``partition_by`` is empty, all rows form one group. Rows that tie on ``order_by`` share a slice.
    """
    spark = rows.sparkSession
    group_hash = F.xxhash64(*partition_by) if partition_by else F.lit(0)
    checkpointed_df, row_count = checkpoint_and_count(
        rows.withColumn(GROUP_COL, group_hash)
    )
    slice_size = _rows_per_slice(
        spark, row_count, min_rows or get_min_slice_rows(spark)
    )
    boundaries = (
        _sample_slice_boundaries(checkpointed_df, order_by, slice_size)
        if row_count >= 2 * slice_size
        else []
    )
    if not boundaries:
        return SlicedRows(
            checkpointed_df.withColumns({SLICE_COL: F.lit(0), CUT_COL: F.lit(False)}),
            partition_by,
            order_by,
            1,
            row_count,
        )
    return SlicedRows(
        _with_slice_numbers(checkpointed_df, order_by, boundaries),
        partition_by,
        order_by,
        len(boundaries) + 1,
        row_count,
    )


def detect_large_groups(
    rows: DataFrame, partition_by: Sequence[str]
) -> tuple[Column | None, int]:
    """Return a predicate matching groups larger than one slice, and the number of slices ``rows`` would fill.

    The predicate is None if sampling finds no such groups.
    """
    spark, row_count = rows.sparkSession, rows.count()
    slice_size = _rows_per_slice(spark, row_count, get_min_slice_rows(spark))
    if row_count <= slice_size:
        return None, 1
    hash_expr = f"xxhash64({', '.join(partition_by)})"
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_size)
    sample_counts = Counter(
        group_hash
        for (group_hash,) in rows.selectExpr(hash_expr)
        .sample(samples_per_slice / slice_size, seed=0)
        .collect()
    )
    large_group_hashes = ", ".join(
        str(group_hash)
        for group_hash, frequency in sample_counts.items()
        if frequency >= samples_per_slice
    )
    return (
        F.expr(f"{hash_expr} IN ({large_group_hashes})") if large_group_hashes else None
    ), math.ceil(row_count / slice_size)


def _rows_per_slice(spark: SparkSession, count: int, min_rows: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(
        SLICES_PER_PARTITION * shuffle_partitions, count // TARGET_MAX_ROWS
    )
    return max(min_rows, math.ceil(count / min(target_slices, MAX_SLICES)))


def _sample_slice_boundaries(
    rows: DataFrame, order_by: Sequence[str], size: int
) -> list[Row]:
    """Return sorted boundaries, about ``size`` rows apart, for each group that fills at least two slices.

    The sample holds about SAMPLES_PER_SLICE rows per slice, for at most MAX_SLICES slices.
    """
    samples_per_slice = min(SAMPLES_PER_SLICE, size)
    sample = (
        rows.select(GROUP_COL, *order_by)
        .sample(samples_per_slice / size, seed=0)
        .collect()
    )
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    boundaries = []
    for _, group_rows in groupby(sample, key=lambda row: row[GROUP_COL]):
        group_sample = list(group_rows)
        boundaries += [
            group_sample[i]
            for i in range(
                samples_per_slice,
                len(group_sample) - samples_per_slice + 1,
                samples_per_slice,
            )
        ]
    return boundaries


def _with_slice_numbers(
    rows: DataFrame, order_by: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Set each row's slice number to the count of boundaries at or before it, via binary search in generated code."""
    boundaries_json = json.dumps(
        [boundary.asDict() for boundary in boundaries], default=str
    )
    boundary_array = F.from_json(
        F.lit(boundaries_json), ArrayType(rows.select(GROUP_COL, *order_by).schema)
    )
    sort_key = F.struct(GROUP_COL, *order_by)
    split_group_hashes = ", ".join(
        map(str, sorted({boundary[GROUP_COL] for boundary in boundaries}))
    )
    rows = rows.withColumns(
        {SLICE_COL: F.lit(0), CUT_COL: F.expr(f"{GROUP_COL} IN ({split_group_hashes})")}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        probe_index = F.expr(f"{SLICE_COL} + {1 << bit}")
        reaches_boundary = F.try_element_at(boundary_array, probe_index) <= sort_key
        # explode() stops the optimiser from inlining the column, which would triple the plan size at every step.
        rows = rows.withColumn(
            SLICE_COL,
            F.explode(
                F.array(
                    F.when(reaches_boundary, probe_index).otherwise(F.col(SLICE_COL))
                )
            ),
        )
    return rows
