"""Helpers for running Arrow functions over size-bounded batches of text and materializing the results."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.ragged import iter_bounded_slices, get_list_lengths
from tallyhouse.sources.scratch import write_scratch_table

MAX_BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Built = TypeVar("Built")


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts``, each covering at most MAX_BATCH_BYTES or a single larger text."""
    yield from iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), MAX_BATCH_BYTES
    )
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory indefinitely.
    pa.default_memory_pool().release_unused()


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones, bounded by the byte size of their ``text`` column."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            yield batch[batch_slice]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded batches of whole texts. Nulls are passed as empty texts."""
    return _map_in_batches(
        text,
        func,
        return_type,
        lambda texts: (texts[part].fill_null("") for part in iter_batch_slices(texts)),
    )


def map_token_ids(
    ids: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded batches of token id arrays. Nulls are passed as empty arrays."""

    def split_batch(id_lists: pa.Array) -> Iterator[pa.Array]:
        id_lists = id_lists.fill_null([]) if id_lists.null_count else id_lists
        return (
            id_lists[part]
            for part in iter_bounded_slices(
                get_list_lengths(id_lists), MAX_BATCH_BYTES // 4
            )
        )

    return _map_in_batches(ids, func, return_type, split_batch)


def aggregate_slot_counts(
    df: DataFrame,
    text: Column,
    num_slots: int,
    extract_counts: Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray | int]]],
) -> np.ndarray:
    """Sum counts over all rows into an array of length ``num_slots``.

    ``extract_counts`` returns (slot indices, increments) pairs for a batch of non-null texts.
    Each task pre-aggregates its own partition, so frequent slots do not cause skew.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int64)
        for batch in rebatch_by_text_size(batches):
            for slots, increments in extract_counts(batch["text"]):
                np.add.at(counts, slots, increments)
        nonzero_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_slots, "amount": counts[nonzero_slots]})

    partial_counts = df.select(text.alias("text")).mapInArrow(
        aggregate_partition, "slot long, amount long"
    )
    aggregated = (
        partial_counts.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    totals = np.zeros(num_slots, np.int64)
    totals[aggregated["slot"].to_numpy()] = aggregated["amount"].to_numpy()
    return totals


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily builds ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return it, freeing shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_scratch_table(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _map_in_batches(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    split_batch: Callable[[pa.Array], Iterable[pa.Array]],
) -> Column:
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in split_batch(batch):
                yield func(sub_batch).cast(arrow_type)

    return F.arrow_udf(apply_to_batches, spark_type)(column)
