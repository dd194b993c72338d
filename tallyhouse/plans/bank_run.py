"""Batch run for the bank domain."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ledger, maintenance, reports
from tallyhouse.bank.transfers import transfer_funds
from tallyhouse.plans.batch import BatchRun
from tallyhouse.plans.views import ACCOUNT_DASHBOARD
from tallyhouse.sources.feeds import get_requests
from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.tables import TableSet

_INPUT_TABLES = ("people", "accounts", "bank_transactions", "loans", "requests")


def _apply_batch(tables: TableSet, commit: Commit, time: datetime) -> None:
    people, accounts, transactions, loans, requests = (
        tables[name] for name in _INPUT_TABLES
    )
    commit.replace("monthly_cash_flow", ledger.monthly_cash_flow(transactions))
    commit.replace("people", maintenance.verify_kyc(people, requests).table)
    accounts = maintenance.freeze_low_balance(accounts).table
    transfers = transfer_funds(accounts, get_requests(requests, "transfer"))
    commit.replace("accounts", transfers.next_accounts(accounts))
    transfers.write_logs(commit, time)

    people = commit["people"]
    accounts = commit["accounts"]
    commit.replace("net_worth", reports.net_worth(people, accounts, loans))
    commit.replace("above_average_accounts", reports.above_average_accounts(accounts))
    commit.replace(
        "savers_with_loans", reports.savers_with_loans(people, accounts, loans)
    )


def _build_summary(tables: TableSet, published: OutputFolder) -> DataFrame:
    customers = tables["people"].selectExpr("person_id AS cust_id", "kyc_status")
    audit_by_account = published.last_added("balance_audit").groupBy("account_no")
    return (
        tables["accounts"]
        .join(customers, "cust_id")
        .join(
            reports.count_transactions_per_account(tables["bank_transactions"]),
            "account_no",
            "left",
        )
        .join(
            audit_by_account.agg(F.count("*").alias("audit_rows")), "account_no", "left"
        )
        .select(
            "account_no",
            "kyc_status",
            "status",
            "balance",
            "total_transactions",
            "audit_rows",
        )
        .fillna(0, ["total_transactions", "audit_rows"])
    )


BANK_RUN = BatchRun(
    domain="bank",
    reads=_INPUT_TABLES,
    kinds=("verify_kyc", "transfer"),
    replaces=("people", "accounts"),
    apply=_apply_batch,
    view=ACCOUNT_DASHBOARD,
    summarise=_build_summary,
)
