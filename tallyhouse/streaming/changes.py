"""Consumers of the change data capture (CDC) feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.changes import get_latest_changes, overlay_changes
from tallyhouse.operators.joins import filter_by_keys_with_pushdown
from tallyhouse.plans.trigger_logs import LOG_COLUMN_MAPPINGS
from tallyhouse.sources.feeds import get_table_changes
from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.scratch import write_scratch_table
from tallyhouse.streaming.consumer import Consumer


class ChangeLogConsumer(Consumer):
    """Appends to ``balance_audit``, ``stock_audit``, ``patient_audit`` and ``reorder_log``."""

    name = "stream_change_logs"
    feed = "row_changes"

    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        for log in LOG_COLUMN_MAPPINGS:
            log.extend(commit, batch_df)


class ReplicaConsumer(Consumer):
    """Maintains ``accounts_replica`` by upserting the change with the highest ``seq`` for each account.

    A deleted account stays in the table as a tombstone, flagged ``deleted``, so that a late-arriving
    change from before the deletion cannot restore it.
    """

    name = "stream_merge_accounts"
    feed = "row_changes"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str | None):
        super().__init__(spark, input_dir, output_dir)
        initial_df = self.tables["accounts"].selectExpr(
            "*", "bigint(NULL) AS last_seq", "false AS deleted"
        )
        self.seed("accounts_replica", initial_df, "account_no")

    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        latest_df = write_scratch_table(
            get_latest_changes(get_table_changes(batch_df, "accounts"), "account_no")
        )
        existing_df = filter_by_keys_with_pushdown(
            self.output["accounts_replica"], latest_df, "account_no"
        )
        existing_df = existing_df.drop("deleted").withColumnRenamed(
            "last_seq", "applied"
        )
        merged_df = overlay_changes(existing_df, latest_df, "account_no", "right")
        updates_df = merged_df.filter("applied IS NULL OR last_seq > applied").drop(
            "applied"
        )
        commit.upsert("accounts_replica", updates_df, ["account_no"])


def read_live_accounts(output: OutputFolder) -> DataFrame:
    """Read the accounts replica, excluding deleted accounts."""
    return output["accounts_replica"].filter("NOT deleted").drop("deleted")
