"""Consumer of the ledger feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank.ledger import compute_cash_flow
from tallyhouse.operators.joins import filter_by_keys_with_pushdown
from tallyhouse.operators.logs import filter_unlogged_rows
from tallyhouse.sources.output import Commit
from tallyhouse.sources.scratch import checkpoint, write_scratch_table
from tallyhouse.streaming.consumer import Consumer

_ACCOUNT_DAY_KEY = ["txn_day", "account_no"]


class CashFlowConsumer(Consumer):
    """Maintains ``daily_cash_flow``, updating past days when transactions arrive late.

    Processed transaction IDs are recorded in ``counted_transactions`` for deduplication. Transactions
    without a date are quarantined in ``undated_transactions``.
    """

    name = "stream_daily_cash_flow"
    feed = "bank_transactions"

    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        # Only quarantined rows need the long description, so null it out on the others to reduce shuffle size.
        deduped_df = batch_df.withColumn(
            "description", F.expr("IF(txn_date IS NULL, description, NULL)")
        ).distinct()
        new_df = checkpoint(
            filter_unlogged_rows(
                deduped_df, self.output.get("counted_transactions"), "txn_id"
            )
        )
        commit.append("counted_transactions", new_df.select("txn_id"))
        commit.append("undated_transactions", new_df.filter("txn_date IS NULL"))
        dated_df = new_df.filter("txn_date IS NOT NULL").withColumn(
            "txn_day", F.to_date("txn_date")
        )
        totals_df = compute_cash_flow(dated_df, "txn_day")
        if "daily_cash_flow" in self.output:
            totals_df = write_scratch_table(totals_df)
            existing_df = filter_by_keys_with_pushdown(
                self.output["daily_cash_flow"], totals_df, *_ACCOUNT_DAY_KEY
            )
            sum_exprs = (
                F.sum(column).alias(column)
                for column in totals_df.columns
                if column not in _ACCOUNT_DAY_KEY
            )
            totals_df = (
                totals_df.unionByName(existing_df)
                .groupBy(_ACCOUNT_DAY_KEY)
                .agg(*sum_exprs)
            )
        commit.upsert("daily_cash_flow", totals_df, _ACCOUNT_DAY_KEY)
