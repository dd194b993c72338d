"""Entry points for the bank jobs, which read from a directory of extracts."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank import (
    audit,
    ledger,
    loading,
    loans,
    maintenance,
    network,
    reports,
    risk,
    transfers,
)
from tallyhouse.functions.dates import SNAPSHOT_TIME
from tallyhouse.operators.mutations import publish_mutation
from tallyhouse.sources.feeds import get_table_changes, get_requests
from tallyhouse.sources.runs import Run, open_output
from tallyhouse.sources.tables import Tables


def net_worth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report verified customers' balances net of their active loans."""
    return reports.net_worth(
        *Tables(spark, input_dir).read("people", "accounts", "loans")
    )


def customer_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank verified customers by total balance minus active loan principal."""
    return reports.compute_customer_positions(
        *Tables(spark, input_dir).read("people", "accounts", "loans")
    )


def above_average_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List accounts whose balance exceeds the mean balance of active accounts."""
    return reports.above_average_accounts(Tables(spark, input_dir)["accounts"])


def savers_with_loans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the customers who have both a savings account and an active loan."""
    return reports.savers_with_loans(
        *Tables(spark, input_dir).read("people", "accounts", "loans")
    )


def account_dashboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each account with its owner, terms, balance and transaction count."""
    tables = Tables(spark, input_dir)
    return reports.account_dashboard(
        *tables.read("people", "accounts", "bank_transactions")
    )


def monthly_cash_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report credits, debits and net flow per account and month."""
    return ledger.monthly_cash_flow(Tables(spark, input_dir)["bank_transactions"])


def ledger_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find running balance breaks and mismatches between the final ledger balance and the account balance."""
    return ledger.reconcile_balances(
        *Tables(spark, input_dir).read("accounts", "bank_transactions")
    )


def interest_accrual(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each account's interest for the previous quarter from its daily closing balances."""
    accounts, transactions = Tables(spark, input_dir).read(
        "accounts", "bank_transactions"
    )
    return ledger.accrue_interest(
        accounts, transactions, *ledger.get_previous_quarter_bounds(run_time.date())
    )


def transaction_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per transaction type and month."""
    return ledger.estimate_amount_quantiles(
        Tables(spark, input_dir)["bank_transactions"]
    )


def unusual_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag transactions whose amount is an outlier for their account, for audit review."""
    return risk.find_unusual_transactions(
        *Tables(spark, input_dir).read("accounts", "bank_transactions")
    )


def loan_arrears(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List active loans with missed instalments, along with each borrower's total deposits."""
    return loans.find_loans_in_arrears(
        *Tables(spark, input_dir).read("loans", "accounts"), run_time.date()
    )


def loan_vintages(
    spark: SparkSession, input_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize late payments and defaults by loan type and disbursement quarter."""
    return loans.summarize_loan_vintages(
        Tables(spark, input_dir)["loans"], run_time.date()
    )


def loan_amortization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the monthly amortization schedule for each active loan."""
    return loans.build_amortization_schedule(Tables(spark, input_dir)["loans"])


def loan_default_risk(
    spark: SparkSession, input_dir: str, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Train a default risk model on loans that have ended, and score newer loans."""
    return risk.predict_default_risk(
        *Tables(spark, input_dir).read("loans", "people"), learn_before
    )


def transfer_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into the connected components of the queued transfer graph."""
    accounts, requests = Tables(spark, input_dir).read("accounts", "requests")
    return network.find_transfer_groups(accounts, get_requests(requests, "transfer"))


def trace_funds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts that funds from frozen accounts could reach through queued transfers."""
    accounts, requests = Tables(spark, input_dir).read("accounts", "requests")
    return network.trace_funds(accounts, get_requests(requests, "transfer"))


def compare_snapshots(spark: SparkSession, input_dir: str, later_dir: str) -> DataFrame:
    """List accounts that were inserted, deleted or updated between two snapshot directories."""
    old_snapshot, new_snapshot = (
        Tables(spark, path)["accounts"] for path in (input_dir, later_dir)
    )
    return audit.diff_account_snapshots(old_snapshot, new_snapshot)


def verify_kyc(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Mark the requested customers as KYC-verified and publish the updated ``people`` table."""
    run = Run(spark, "verify_kyc", input_dir, output_dir, run_time)
    update = maintenance.verify_kyc(*run.tables.read("people", "requests"))
    publish_mutation(run, "people", update)
    return update.rows.select("person_id", "kyc_status", "updated")


def freeze_low_balance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    below: Decimal = maintenance.FREEZE_BALANCE_THRESHOLD,
) -> DataFrame:
    """Freeze savings accounts below the balance threshold and publish the updated ``accounts`` table."""
    run = Run(spark, "freeze_low_balance", input_dir, output_dir, run_time, below=below)
    update = maintenance.freeze_low_balance(run.tables["accounts"], below)
    publish_mutation(run, "accounts", update)
    return update.rows.select("account_no", "balance", "status", "updated")


def transfer_funds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Apply the queued transfers in order and return their outcomes.

    Publishes the updated ``accounts`` table, ``balance_audit`` and ``transfer_outcomes`` in one commit.
    """
    run = Run(spark, "transfer_funds", input_dir, output_dir, run_time)
    if run.pending:
        accounts, requests = run.tables.read("accounts", "requests")
        result = transfers.transfer_funds(accounts, get_requests(requests, "transfer"))
        with run.commit() as commit:
            result.write_logs(commit, run_time)
            commit.replace("accounts", result.next_accounts(accounts))
    return run.published.last_added("transfer_outcomes")


def load_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load valid raw customer records into ``people`` and quarantine invalid ones."""
    return loading.LOAD_CUSTOMERS.publish(
        Run(spark, "load_customers", input_dir, output_dir, run_time), strict
    )


def load_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load valid raw transactions into the ledger and quarantine invalid ones."""
    return loading.LOAD_TRANSACTIONS.publish(
        Run(spark, "load_transactions", input_dir, output_dir, run_time), strict
    )


def balance_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally append new balance changes from the change feed to ``balance_audit``."""
    return audit.BALANCE_AUDIT.catch_up(
        Tables(spark, input_dir, verify=True), output_dir
    )


def balance_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``balance_history``, the SCD Type 2 history of changed accounts used for audits."""
    tables = Tables(spark, input_dir, verify=True)
    output = open_output(tables, output_dir, "balance_history")
    history = audit.balance_history(
        get_table_changes(tables["row_changes"], "accounts")
    )
    with output.commit() as commit:
        commit.replace("balance_history", history)
    return output["balance_history"]
