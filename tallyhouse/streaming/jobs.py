"""Entry points for the streaming jobs, which read a folder of extracts.

Each job resumes its feed from the checkpoint in ``output_dir`` and, once it has caught up, returns
the table that it maintains.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import SNAPSHOT_TIME
from tallyhouse.plans.trigger_logs import read_combined_logs
from tallyhouse.sources.schemas import ROW_IMAGE
from tallyhouse.streaming import changes, ledger, procedures
from tallyhouse.streaming.consumer import AVAILABLE_NOW, TriggerConfig


def change_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Populate the balance, stock and patient audit logs and the reorder log from the change feed."""
    consumer = changes.ChangeLogConsumer(spark, input_dir, output_dir)
    consumer.follow(pace)
    logs_df = (
        read_combined_logs(consumer.output)
        .filter("source = 'feed'")
        .drop("log_id", "source")
    )
    return logs_df.withColumns(
        {
            name: logs_df[name].cast(ROW_IMAGE["balance"])
            for name in ("old_value", "new_value")
        }
    )


def merge_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge the change feed into the accounts replica, handling late and duplicate changes."""
    consumer = changes.ReplicaConsumer(spark, input_dir, output_dir)
    consumer.follow(pace)
    replica_df = changes.read_live_accounts(consumer.output)
    return replica_df.select("account_no", "cust_id", "balance", "status", "last_seq")


def daily_cash_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate daily credits and debits per account from the ledger feed."""
    consumer = ledger.CashFlowConsumer(spark, input_dir, output_dir)
    consumer.follow(pace)
    return consumer.output["daily_cash_flow"]


def allocate_stock(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Allocate the remaining stock to incoming order requests."""
    consumer = procedures.AllocationConsumer(spark, input_dir, output_dir)
    consumer.follow(pace)
    return consumer.output["allocations"].drop("person_id", "quantity")


def transfer_funds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply incoming transfers to the balances table and record an audit trail."""
    consumer = procedures.TransferConsumer(spark, input_dir, output_dir)
    consumer.follow(pace, run_time)
    return consumer.output["balances"]


def fulfil_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Fulfil incoming sales orders and return the reorder alerts triggered by their order lines."""
    consumer = procedures.FulfilmentConsumer(spark, input_dir, output_dir)
    consumer.follow(pace, run_time)
    return (
        consumer.output["reorder_log"]
        .filter("source = 'request'")
        .drop("reorder_id", "source", "triggered_at")
    )


def generate_bills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Bill appointments as billing requests arrive, exactly once per request."""
    consumer = procedures.BillingConsumer(spark, input_dir, output_dir)
    consumer.follow(pace, run_time)
    return consumer.output["generated_bills"].select(
        "seq", "bill_id", "appt_id", "patient_id", "total_amount", "payment_status"
    )
