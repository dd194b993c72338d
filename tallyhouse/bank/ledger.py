"""Ledger reports. The ledger feed contains duplicate rows, but each transaction is counted only once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.money import money, money_or_zero, rounded_ratio
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.functions.text import code
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import previous_value, with_running_measures
from tallyhouse.operators.slices import detect_large_groups

# Transaction types that count as cash inflows and outflows. Interest increases the balance but is
# excluded from cash flow.
CREDIT_TYPES = ("deposit", "transfer_in")
DEBIT_TYPES = ("withdrawal", "transfer_out")

DAYS_PER_YEAR = 365
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 10_000


def compute_cash_flow(
    transactions: DataFrame, period_col: str, weight_col: str | None = None
) -> DataFrame:
    """Aggregate deduplicated transactions into count, credits, debits and net flow per account and period.

    For pre-aggregated input, ``weight_col`` names the column holding each row's transaction count.
    """
    txn_count = coalesce_zero(F.sum(weight_col)) if weight_col else F.count("*")
    return (
        transactions.withColumn("direction", _transaction_sign(CREDIT_TYPES))
        .groupBy("account_no", period_col)
        .agg(
            txn_count.alias("txn_count"),
            money_or_zero(F.expr("sum(amount) FILTER (WHERE direction > 0)")).alias(
                "credits"
            ),
            money_or_zero(F.expr("sum(amount) FILTER (WHERE direction < 0)")).alias(
                "debits"
            ),
        )
        .withColumn("net_flow", money(F.expr("credits - debits")))
    )


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Return cash flow grouped and sorted by account and month. Rows with a null date get a null month.

    Deduplication, aggregation and sorting share one shuffle, range-partitioned by account and month.
    Skewed account-months that are too large for one task are pre-aggregated by transaction type.
    """
    keys = ["account_no", "month"]
    month = format_year_month(F.trunc("txn_date", "month")).alias("month")
    df = ledger.select(
        "txn_id", "account_no", month, "txn_type", "amount", F.lit(1).alias("weight")
    )
    is_skewed, num_partitions = detect_large_groups(df, keys)
    if is_skewed is not None:
        sums = (F.sum(column).alias(column) for column in ("amount", "weight"))
        df = union_all(
            [
                df.filter(~is_skewed),
                df.filter(is_skewed).distinct().groupBy(*keys, "txn_type").agg(*sums),
            ]
        )
    # Duplicates have the same rank. This needs one sort, whereas distinct() would add two hash tables per task.
    window = Window.partitionBy(*keys).orderBy("txn_id", "txn_type", "amount")
    transactions = (
        df.repartitionByRange(num_partitions, *keys)
        .withColumn("is_copy", F.row_number().over(window) > F.rank().over(window))
        .filter("NOT is_copy")
    )
    return compute_cash_flow(transactions, "month", "weight").orderBy(*keys)


def reconcile_balances(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each account's running balance breaks and the difference between its stored and ledger balances.

    A break is a transaction whose ``balance_after`` differs from the previous balance plus its signed
    amount. This is how missing rows are detected.
    """
    # Cast to tinyint: multiplying by an int would widen the amount to a decimal that no longer fits in a long.
    signed_amount = _transaction_sign((*CREDIT_TYPES, "interest")).cast(
        "tinyint"
    ) * F.col("amount")
    entry_cols = ["txn_date", "txn_id", "balance_after", "signed"]
    entries = (
        ledger.filter("txn_date IS NOT NULL")
        .withColumn("signed", signed_amount)
        .select("account_no", *entry_cols, F.spark_partition_id().alias("part"))
    )
    prev_entry = previous_value(F.struct(*entry_cols))
    # Duplicates are adjacent in sort order, so deduplication needs no extra shuffle. Using the input
    # partition ID as a tiebreaker lets a heavily duplicated row be split across slices.
    account_summary = (
        with_running_measures(
            entries,
            ["account_no"],
            [*entry_cols, "part"],
            in_key_order=True,
            before=prev_entry,
        )
        .filter(~F.struct(*entry_cols).eqNullSafe(F.col("before")))
        .withColumn("broken", F.expr("balance_after != before.balance_after + signed"))
        .withColumn("place", F.struct("txn_date", "txn_id"))
        .groupBy("account_no")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if("broken").alias("breaks"),
            F.expr("min_by(txn_id, IF(broken, place, NULL)) AS first_break"),
            F.expr(
                "max_by(balance_after, nvl2(balance_after, place, NULL)) AS ledger_balance"
            ),
        )
    )
    return accounts.join(account_summary, "account_no", "left").select(
        "account_no",
        coalesce_zero("txn_count").alias("txn_count"),
        coalesce_zero("breaks").alias("breaks"),
        "first_break",
        "ledger_balance",
        money(F.expr("balance - ledger_balance")).alias("difference"),
    )


def get_previous_quarter_bounds(as_of: date) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) of the quarter before the one containing ``as_of``."""
    quarter_start_month = as_of.month - (as_of.month - 1) % 3
    end = date(as_of.year, quarter_start_month, 1)
    start = (
        date(as_of.year - 1, 10, 1)
        if quarter_start_month == 1
        else date(as_of.year, quarter_start_month - 3, 1)
    )
    return start, end


def accrue_interest(
    accounts: DataFrame, ledger: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each account's average balance, interest and days below minimum balance over ``[start, end)``.

    The daily closing balance is the latest ``balance_after`` as of that day, or 0 if there is none. Each
    balance is weighted by its duration in days, which avoids exploding to one row per account and day.
    """
    num_days = (end - start).days
    day_offset = F.greatest(
        F.datediff(F.to_date("txn_date"), F.lit(start)), F.lit(0)
    ).alias("day")
    closing_balances = (
        ledger.filter(f"balance_after IS NOT NULL AND txn_date < TIMESTAMP_NTZ '{end}'")
        .groupBy("account_no", day_offset)
        .agg(F.expr("max_by(balance_after, struct(txn_date, txn_id)) AS closing"))
    )
    # Skew is not a concern for this window: each account now has at most one row per day of the period.
    next_day = F.lead("day", default=num_days).over(
        Window.partitionBy("account_no").orderBy("day")
    )
    balance_intervals = closing_balances.withColumn("days", next_day - F.col("day"))
    balance_days = coalesce_zero(F.expr("sum(closing * days)"))
    positive_balance_days = coalesce_zero(F.expr("sum(greatest(closing, 0) * days)"))
    days_below_minimum = F.expr(f"""
        sum(IF(closing < min_balance, days, 0))
        + IF(0 < min_balance, {num_days} - coalesce(sum(days), 0), 0)""")
    return (
        accounts.join(balance_intervals, "account_no", "left")
        .groupBy("account_no", "interest_rate", "min_balance")
        .agg(
            rounded_ratio(balance_days, F.lit(num_days)).alias("average_balance"),
            rounded_ratio(
                positive_balance_days * F.col("interest_rate"),
                F.lit(100 * DAYS_PER_YEAR),
            ).alias("interest"),
            days_below_minimum.cast("int").alias("days_below_minimum"),
        )
        .drop("interest_rate", "min_balance")
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Return approximate p50, p95 and p99 amounts per transaction type and month."""
    txn_type = code("txn_type").alias("txn_type")
    month = F.trunc("txn_date", "month").alias("month")
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ledger.select("txn_id", txn_type, month, "amount")
        .distinct()
        .groupBy("txn_type", "month")
        .agg(F.count("*").alias("txn_count"), estimates.alias("estimates"))
        .select(
            "txn_type",
            format_year_month("month").alias("month"),
            "txn_count",
            *(
                F.get("estimates", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def _transaction_sign(credit_types: tuple[str, ...]) -> Column:
    """Return 1 for credit types, -1 for debit types and null otherwise."""
    txn_type = code("txn_type")
    return F.when(txn_type.isin(*credit_types), 1).when(txn_type.isin(*DEBIT_TYPES), -1)
