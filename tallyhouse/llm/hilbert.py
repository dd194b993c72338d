"""Sharding along a Hilbert curve through several metadata dimensions, in built-in functions only.

Each dimension is quantised by rank, so cells keep the order of the values and hold similar numbers of
rows. Rows are sorted by the index of their cell on the curve, and the sorted sequence is cut into runs.
A run of a Hilbert curve is compact in every dimension, so the minimum and maximum that Parquet keeps for
each file let a filter on any of the dimensions skip most files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import (
    running_total,
    with_running_measures,
    scan_slices,
)
from tallyhouse.operators.slices import slice_rows
from tallyhouse.sources.scratch import write_scratch_table

MAX_DIMENSIONS = 5
MAX_BITS = 12
MIN_SLICE_ROWS = 500


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    key: str = "doc_id",
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0, without gaps).

    Without ``weight``, the shards' row counts are at most one apart. With it, each shard's total weight is
    within one row's weight of the mean; null and negative weights count as 0.

    Null is the lowest value of a dimension. Rows in one cell are ordered by ``key``, so a hot cell is cut
    like any other run, and repeated rows get neighbouring slots. Columns named like the three new ones are
    replaced. An empty table stays empty.
    """
    if (
        shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= MAX_BITS
    ):
        raise ValueError(
            f"need at least one shard, 1 to {MAX_DIMENSIONS} dimensions and 1 to {MAX_BITS} bits"
        )
    placed = rows.select(
        F.struct("*").alias("row"),
        curve_index(
            [compute_rank_bucket(rows, name, bits) for name in dimensions], bits
        ).alias("curve_index"),
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("copy"),
        (F.lit(1) if weight is None else F.greatest(weight, F.lit(0)))
        .cast("long")
        .alias("weight"),
    )
    # Slicing checkpoints the rows, which also fixes the numbers that tell repeated rows apart.
    slices = slice_rows(placed, [], ["curve_index", "key", "copy"], MIN_SLICE_ROWS)
    total = slices.rows.agg(F.sum("weight")).first()[0] or 1
    ordered = scan_slices(
        slices, place=running_total(F.lit(1)), reached=running_total(F.col("weight"))
    )
    shard = F.expr(
        f"int(least(CAST(reached - weight AS decimal(19)) * {shards} div {total}, {shards - 1}))"
    )
    cut = write_scratch_table(
        ordered.select("row", "curve_index", "place", shard.alias("shard"))
    )
    openings = cut.groupBy("shard").agg(F.min("place").alias("opening"))
    row = (
        F.col("row")
        .withField("curve_index", F.col("curve_index"))
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("place") - F.col("opening"))
    )
    # The broadcast has one row for each of the shards asked for.
    return (
        join_lookup(cut, F.broadcast(openings), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` as one folder per shard. Each file holds one run of the curve."""
    runs = sharded.repartition(
        "shard", F.expr(f"slot div {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    runs.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(
        path
    )


def compute_rank_bucket(rows: DataFrame, name: str, bits: int) -> Column:
    """The share of all rows that have a lower value of the column, scaled to ``bits`` bits.

    Only the lowest value of each cell, at most ``2 ** bits`` values, becomes part of the plan.
    """
    counts = rows.groupBy(F.col(name).alias("value")).count()
    ranked = with_running_measures(
        counts, [], ["value"], reached=running_total(F.col("count"))
    )
    total = ranked.agg(F.sum("count")).scalar()
    cell = F.floor((F.col("reached") - F.col("count")) / total * (1 << bits)).cast(
        "int"
    )
    lowest = (
        ranked.filter("value IS NOT NULL")
        .select("value", cell.alias("cell"))
        .groupBy("cell")
        .agg(F.min("value"))
    )
    bounds = sorted(lowest.collect())
    if not bounds:
        return F.lit(0)
    cells, values = map(list, zip(*bounds))
    return F.lit([0, *cells])[
        F.size(F.filter(F.lit(values), lambda bound: bound <= F.col(name)))
    ]


def curve_index(cells: Sequence[Column], bits: int) -> Column:
    """The place on the Hilbert curve of the cell with these coordinates, each of ``bits`` bits.

    From the highest bit down, the coordinates' bits pick a corner of the current cube. A table gives the
    rank at which the curve visits that corner, and how the curve is turned inside it.
    """
    width = len(cells)
    table = F.split(
        F.lit(",".join(map(str, _build_transition_table(width)))), ","
    ).cast("array<int>")

    def index_of(point: Column) -> Column:
        def descend(walk: Column, level: Column) -> Column:
            corner = sum(
                F.bit_get(point[axis], level) * (1 << axis) for axis in range(width)
            )
            step = table[walk["state"] * (1 << width) + corner]
            index = F.shiftleft(walk["index"], width) + step % (1 << width)
            return F.struct(
                F.shiftright(step, width).alias("state"), index.alias("index")
            )

        start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
        return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, descend)[
            "index"
        ]

    # Passing the point through a lambda computes its coordinates once instead of once per level.
    return F.transform(F.array(F.array(*cells)), index_of)[0]


def _build_transition_table(width: int) -> list[int]:
    """For every state and corner, the next state and the corner's rank, packed as ``state << width | rank``.

    A state is the corner by which the curve enters a cube and the axis along which it leaves (Hamilton,
    Compact Hilbert Indices, 2006). Within a cube the corners are visited in Gray-code order.
    """
    corners = 1 << width

    def gray(rank: int) -> int:
        return rank ^ rank >> 1

    def turned(corner: int, axis: int) -> int:
        return (corner << axis + 1 | corner >> width - axis - 1) % corners

    table = [0] * (width * corners * corners)
    for state in range(width * corners):
        axis, entry = divmod(state, corners)
        for rank in range(corners):
            inner_entry = gray((rank - 1) & ~1) if rank else 0
            odd_rank = (rank - 1) | 1 if rank else 0
            inner_axis = (odd_rank ^ odd_rank + 1).bit_length() - 1
            following = (axis + inner_axis + 1) % width * corners + (
                entry ^ turned(inner_entry, axis)
            )
            table[state * corners + (entry ^ turned(gray(rank), axis))] = (
                following << width | rank
            )
    return table
