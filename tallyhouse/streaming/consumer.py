"""Base class for consuming a feed with one atomic commit per micro-batch.

A consumer stores its state in tables in the output folder and commits them atomically with its logs.
The logs also record which rows have been processed, so each row is applied exactly once even if the feed
redelivers it, Spark replays a batch after a crash, or the streaming checkpoint is lost. State never
expires and there is no watermark: late rows are processed on arrival.

Each micro-batch runs the same operators as the batch jobs. Unlike per-key streaming state, they spread
a hot key across many tasks. State and logs are sorted by key, so a batch reads only the Parquet
pages that cover its keys instead of the full history.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import filter_by_keys_with_pushdown
from tallyhouse.sources.output import Commit
from tallyhouse.sources.runs import open_output
from tallyhouse.sources.scratch import checkpoint, short_lived_tables
from tallyhouse.sources.tables import Tables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per micro-batch; defaults to all available files.
        interval: processing-time trigger interval, such as "30 seconds". If set, the query runs until
            it is stopped. Otherwise it processes the available files and terminates.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class Consumer(ABC):
    """Applies micro-batches from one ``feed`` to the tables of an output folder."""

    name: ClassVar[str]
    feed: ClassVar[str]

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str | None):
        self.tables = Tables(spark, input_dir, verify=True)
        self.output = open_output(self.tables, output_dir, self.name)

    @abstractmethod
    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        """Process one micro-batch and write the results to ``commit``."""

    def seed(self, table: str, initial_df: DataFrame, key: str) -> None:
        """Initialize a state table from ``initial_df`` if it does not exist yet."""
        if table not in self.output:
            with self.output.commit() as commit:
                commit.upsert(table, initial_df.orderBy(key), [key])

    def touched(self, table: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Checkpoint and return the rows of a state table whose key appears in ``keys_df``.

        ``keys_df`` should already be materialized. Predicate pushdown skips most of the other rows.
        """
        return checkpoint(
            filter_by_keys_with_pushdown(self.output[table], keys_df, key)
        )

    def follow(
        self, trigger_config: TriggerConfig, run_time: datetime | None = None
    ) -> None:
        """Run the streaming query, resuming from the last checkpoint.

        New rows are timestamped with ``run_time``, if given, in available-now mode, and the current time otherwise.
        """

        def commit_batch(batch_df: DataFrame) -> None:
            batch_time = (
                run_time if run_time and not trigger_config.interval else datetime.now()
            )
            with short_lived_tables(self.tables.spark), self.output.commit(
                self.name, self.tables.folder
            ) as commit:
                self.apply(commit, batch_df, batch_time)

        stream_df = self.tables.stream(self.feed, trigger_config.files_per_batch)
        trigger = (
            {"processingTime": trigger_config.interval}
            if trigger_config.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: commit_batch(batch_df)
            )
            .option("checkpointLocation", f"{self.output.path}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.name not in self.output.manifest.runs:
            # No data has arrived yet. Commit an empty batch so that the tables exist for downstream readers.
            commit_batch(self.tables.spark.createDataFrame([], stream_df.schema))
