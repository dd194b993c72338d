"""Audit logging, snapshot diffs and change history for accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import code
from tallyhouse.operators.changes import capture_changes
from tallyhouse.operators.logs import ChangeLog
from tallyhouse.operators.ordered import (
    next_value,
    previous_value,
    running_total,
    with_running_measures,
)
from tallyhouse.sources.schemas import TIMESTAMP_TYPE


def balance_audit(changes: DataFrame) -> DataFrame:
    """Return one audit record per update where the old and new balances are non-null and differ."""
    return changes.filter(
        "op = 'update' AND old_row.balance != new_row.balance"
    ).selectExpr(
        "* EXCEPT (op, old_row, new_row, changed_at)",
        "old_row.balance AS old_balance",
        "new_row.balance AS new_balance",
        "changed_at",
    )


BALANCE_AUDIT = ChangeLog(
    "balance_audit",
    "audit_id",
    "accounts",
    balance_audit,
    {
        "leg": "int",
        "account_no": "string",
        "old_balance": "decimal(12,2)",
        "new_balance": "decimal(12,2)",
        "changed_at": TIMESTAMP_TYPE,
    },
    step="leg",
)


def diff_account_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Return accounts that were inserted, deleted, or changed balance or status between two snapshots."""
    diff_cols = ["account_no", "balance", "status"]
    return capture_changes(
        old_snapshot.select(diff_cols), new_snapshot.select(diff_cols), "account_no"
    ).selectExpr(
        "account_no",
        "op",
        "old_row.balance AS old_balance",
        "old_row.status AS old_status",
        "new_row.balance AS new_balance",
        "new_row.status AS new_status",
    )


def balance_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of balance and status for each changed account.

    Changes that affect neither column create no new version. A delete only closes the current version.
    """
    state = F.struct(
        F.expr("op = 'delete'").alias("deleted"),
        F.col("new_row.balance").alias("balance"),
        code("new_row.status").alias("status"),
    )
    events = (
        changes.filter("account_no IS NOT NULL")
        .select("account_no", "seq", "changed_at", state.alias("state"))
        .distinct()
    )
    with_prev_state = with_running_measures(
        events, ["account_no"], ["seq"], before=previous_value(F.col("state"))
    )
    state_changes = with_prev_state.filter("state IS DISTINCT FROM before").drop(
        "before"
    )
    versions = with_running_measures(
        state_changes,
        ["account_no"],
        ["seq"],
        version=running_total(F.expr("IF(state.deleted, 0, 1)")),
        valid_to=next_value(F.col("changed_at")),
    )
    return versions.filter("NOT state.deleted").selectExpr(
        "account_no",
        "version",
        "state.balance",
        "state.status",
        "changed_at AS valid_from",
        "valid_to",
    )
