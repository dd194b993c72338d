"""Reports on customers and their accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money, money_or_zero
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import matches_code
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import rank_descending
from tallyhouse.operators.selection import is_above_mean
from tallyhouse.sources.codes import SAVINGS_TYPE_ID


def net_worth(people: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Return verified customers' balances net of their active loans, sorted by net worth descending.

    This preserves the bank's legacy calculation: the owner's full loan total is subtracted from every account,
    and accounts with the same type and balance collapse into one row that subtracts it once per account.
    Use ``compute_customer_positions`` to avoid double counting.
    """
    holdings = accounts.groupBy("cust_id", "account_type", "balance").count()
    verified_holdings = join_lookup(
        holdings,
        _get_verified_customers(people).select("cust_id", "full_name"),
        "cust_id",
        "inner",
    )
    total_loans = money_or_zero(F.expr("total_loans * count"))
    return (
        join_lookup(verified_holdings, _aggregate_active_loans(loans), "cust_id")
        .select(
            "cust_id",
            "full_name",
            "account_type",
            "balance",
            total_loans.alias("total_loans"),
            money(F.col("balance") - total_loans).alias("net_worth"),
        )
        .orderBy(F.desc("net_worth"))
    )


def compute_customer_positions(
    people: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute and rank each verified customer's net worth: total balance minus active loan principal."""
    account_totals = accounts.groupBy("cust_id").agg(
        F.count("*").alias("account_count"), F.sum("balance").alias("total_balance")
    )
    positions = (
        _get_verified_customers(people)
        .join(account_totals, "cust_id", "left")
        .join(_aggregate_active_loans(loans), "cust_id", "left")
        .filter("account_count > 0 OR active_loans > 0")
        .select(
            "cust_id",
            coalesce_zero("account_count").alias("account_count"),
            money_or_zero("total_balance").alias("total_balance"),
            coalesce_zero("active_loans").alias("active_loans"),
            money_or_zero("total_loans").alias("total_loans"),
        )
        .withColumn("net_worth", money(F.expr("total_balance - total_loans")))
    )
    return rank_descending(positions, "net_worth", "worth_rank")


def above_average_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts of any status whose balance exceeds the mean of active accounts, highest balance first."""
    active_accounts = accounts.filter(matches_code("status", "active"))
    return (
        accounts.filter(is_above_mean("balance", active_accounts))
        .select("account_no", "balance")
        .orderBy(F.desc("balance"))
    )


def savers_with_loans(
    people: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
    type_id: int = SAVINGS_TYPE_ID,
) -> DataFrame:
    """Return one row per customer who has both a savings account and an active loan."""
    savers = accounts.filter(F.col("type_id") == type_id).select("cust_id").distinct()
    return (
        _get_customers(people)
        .join(savers, "cust_id", "semi")
        .join(_aggregate_active_loans(loans), "cust_id", "semi")
        .select("cust_id", "full_name", "email")
    )


def account_dashboard(
    people: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each account that has a matching customer, with its distinct transaction count."""
    return (
        accounts.join(_get_customers(people), "cust_id")
        .join(count_transactions_per_account(ledger), "account_no", "left")
        .select(
            "account_no",
            "full_name",
            "email",
            "account_type",
            "balance",
            "status",
            "interest_rate",
            coalesce_zero("total_transactions").alias("total_transactions"),
        )
    )


def count_transactions_per_account(ledger: DataFrame) -> DataFrame:
    """Count distinct transactions per account. Accounts with no transactions are omitted."""
    return ledger.groupBy("account_no").agg(
        F.count_distinct("txn_id").alias("total_transactions")
    )


def _get_customers(people: DataFrame) -> DataFrame:
    return people.withColumnRenamed("person_id", "cust_id")


def _get_verified_customers(people: DataFrame) -> DataFrame:
    return _get_customers(people).filter(matches_code("kyc_status", "verified"))


def _aggregate_active_loans(loans: DataFrame) -> DataFrame:
    return (
        loans.filter(matches_code("status", "active"))
        .groupBy("cust_id")
        .agg(
            F.count("*").alias("active_loans"), F.sum("principal").alias("total_loans")
        )
    )
