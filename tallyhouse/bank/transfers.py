"""Fund transfers, with the same result as applying them sequentially in ``seq`` order.

A transfer is a debit leg followed by a credit leg. Funds, sign and account status are not validated, and
a leg with an unknown account or null balance is skipped. A transfer fails atomically, and only if its
amount is null or it would overflow a balance.

Once the failures are known, balances are running totals. Failures depend on each other, but only
through accounts that overflow. The running totals identify those accounts, and only their legs are
replayed sequentially. The resulting failures may cause other accounts to overflow; those are added to
the replay until none remain. A failure only affects the totals of its own two accounts, so the rest
reuse their initial totals.
"""

from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.bank.audit import BALANCE_AUDIT
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.money import to_cents
from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.levels import (
    TRIAL_COLUMNS,
    LevelBounds,
    propagate_opening_levels,
)
from tallyhouse.operators.ordered import running_total, scan_slices
from tallyhouse.operators.replay import CHAIN, get_min_replay_rows, replay_slices
from tallyhouse.operators.slices import SLICE_COL, SlicedRows, slice_rows
from tallyhouse.sources.output import Commit
from tallyhouse.sources.schemas import EXTRACT_SCHEMAS
from tallyhouse.sources.scratch import checkpoint, write_scratch_table

BALANCE_TYPE = EXTRACT_SCHEMAS["accounts"]["balance"]
# Smallest absolute value that overflows the balance column.
BALANCE_LIMIT = 10**10
# Maximum number of rounds that add only the accounts observed to overflow to the replay.
MAX_INCREMENTAL_ROUNDS = 3
# Totals are recomputed by account hash bucket, which bounds the IN list regardless of how many transfers fail.
ACCOUNT_BUCKETS = 65_536
_BALANCE_LIMITS_CENTS = LevelBounds(
    floor=1 - 100 * BALANCE_LIMIT, ceiling=100 * BALANCE_LIMIT - 1
)


@dataclass(frozen=True)
class TransferResult:
    """Result of a transfer batch. ``legs`` has two rows per transfer, each with its account's old and new balance."""

    legs: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """Each transfer's status message and the resulting balances of its two accounts."""
        return self.legs.groupBy("seq").agg(
            F.expr(
                "IF(bool_or(failed), 'Transfer Failed', 'Transfer Successful') AS message"
            ),
            F.expr(
                "max(IF(to_itself, old_balance, new_balance)) FILTER (WHERE leg = 0) AS from_balance"
            ),
            F.expr("max(new_balance) FILTER (WHERE leg = 1) AS to_balance"),
        )

    @property
    def account_totals(self) -> DataFrame:
        """The ``closing_balance``, number of ``changes`` and latest ``seq`` of each changed account."""
        return (
            self.legs.filter("old_balance != new_balance")
            .groupBy("account_no")
            .agg(
                F.expr("max(opening) + sum(delta)")
                .cast(BALANCE_TYPE)
                .alias("closing_balance"),
                F.count("*").alias("changes"),
                F.max("seq").alias("closing_seq"),
            )
        )

    def next_accounts(self, accounts: DataFrame) -> DataFrame:
        """Return the accounts table with all transfers applied."""
        return (
            accounts.join(self.account_totals, "account_no", "left")
            .withColumn("balance", F.coalesce("closing_balance", "balance"))
            .select(accounts.columns)
        )

    def changes(self, run_time: datetime) -> DataFrame:
        """Return the change set for the accounts table, with one update per leg."""
        return self.legs.selectExpr(
            "seq",
            "leg",
            "account_no",
            "'update' AS op",
            "struct(old_balance AS balance) AS old_row",
            "struct(new_balance AS balance) AS new_row",
        ).withColumn("changed_at", timestamp_ntz_lit(run_time))

    def write_logs(self, commit: Commit, run_time: datetime) -> None:
        """Append the outcomes and the balance audit trail."""
        BALANCE_AUDIT.record(commit, self.changes(run_time))
        commit.append("transfer_outcomes", self.outcomes)


def transfer_funds(accounts: DataFrame, transfers: DataFrame) -> TransferResult:
    """Apply ``transfers``, given as distinct rows of ``seq``, ``from_account``, ``to_account`` and ``amount``."""
    raw_legs = transfers.selectExpr(
        "seq",
        "from_account <=> to_account AS to_itself",
        "stack(2, 0, from_account, -amount, 1, to_account, amount) AS (leg, account_no, delta)",
    )
    openings = accounts.selectExpr("account_no", "balance AS opening")
    legs = slice_rows(
        join_lookup(raw_legs, openings, "account_no"), ["account_no"], ["seq", "leg"]
    )
    initial_posted, out_of_range_legs = _checkpoint_posted_legs(_post_legs(legs, None))
    posted, replay_account_dfs = initial_posted, []
    while out_of_range_legs is not None:
        # Cut a long cascade of failures short by replaying every account that could possibly overflow.
        candidates = (
            out_of_range_legs
            if len(replay_account_dfs) < MAX_INCREMENTAL_ROUNDS
            else _find_overflow_candidates(legs.rows)
        )
        replay_account_dfs.append(candidates.select("account_no"))
        overflows = _find_overflowing_transfers(
            legs.rows, write_scratch_table(union_all(replay_account_dfs).distinct())
        )
        is_stale = _is_in_affected_bucket(legs.rows, overflows)
        recomputed, out_of_range_legs = _checkpoint_posted_legs(
            _post_legs(replace(legs, rows=legs.rows.filter(is_stale)), overflows)
        )
        posted = initial_posted.filter(~is_stale).unionByName(recomputed)
    balance_columns = {
        "old_balance": F.expr("opening + moved - delta").cast(BALANCE_TYPE),
        "new_balance": F.expr("opening + moved").cast(BALANCE_TYPE),
    }
    return TransferResult(posted.withColumns(balance_columns).drop("moved"))


def _post_legs(legs: SlicedRows, overflows: DataFrame | None) -> DataFrame:
    """Add each account's running total as ``moved``, treating the transfers in ``overflows`` as failed."""
    flagged = (
        legs.rows.withColumn("overflows", F.lit(False))
        if overflows is None
        else legs.rows.join(overflows, "seq", "left")
    )
    effective_legs = (
        flagged.withColumn("failed", F.expr("overflows IS TRUE OR delta IS NULL"))
        .withColumn("delta", F.expr("IF(failed, 0, delta)"))
        .drop("overflows")
    )
    return scan_slices(
        replace(legs, rows=effective_legs), moved=running_total(F.col("delta"))
    )


def _checkpoint_posted_legs(posted: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Checkpoint the posted legs and return them with the out-of-range subset, or None if that is empty."""
    observation = Observation()
    is_out_of_range = F.expr(f"abs(opening + moved) >= {BALANCE_LIMIT}")
    checkpointed = checkpoint(
        posted.observe(observation, F.count_if(is_out_of_range).alias("legs"))
    )
    return checkpointed, (
        checkpointed.filter(is_out_of_range) if observation.get["legs"] else None
    )


def _is_in_affected_bucket(legs: DataFrame, overflows: DataFrame) -> Column:
    """Build a predicate for legs whose account shares a hash bucket with an account of a transfer in ``overflows``."""
    bucket_sql = f"pmod(xxhash64(account_no), {ACCOUNT_BUCKETS})"
    affected_buckets = (
        legs.join(overflows, "seq", "semi")
        .agg(F.collect_set(F.expr(bucket_sql)))
        .first()[0]
    )
    return F.expr(f"{bucket_sql} IN ({', '.join(map(str, affected_buckets))})")


def _find_overflow_candidates(legs: DataFrame) -> DataFrame:
    """Return the accounts that would reach the balance limit if only their credits, or only their debits, applied."""
    max_abs_balance_sql = (
        "greatest(opening + sum(greatest(delta, 0)), -opening - sum(least(delta, 0)))"
    )
    return (
        legs.groupBy("account_no", "opening")
        .agg(F.expr(max_abs_balance_sql).alias("reach"))
        .filter(F.col("reach") >= BALANCE_LIMIT)
    )


def _find_overflowing_transfers(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``seq`` of every transfer that would overflow one of the ``accounts`` when applied in order."""
    valid_legs = legs.filter("opening IS NOT NULL AND delta IS NOT NULL")
    legs_to_replay = join_lookup(valid_legs, accounts, "account_no", "semi").select(
        "seq",
        "leg",
        "account_no",
        to_cents(F.col("opening")).alias("opening"),
        to_cents(F.col("delta")).alias("delta"),
    )
    slices = slice_rows(
        legs_to_replay, [], ["seq"], get_min_replay_rows(legs.sparkSession)
    )
    replayed = replay_slices(
        slices,
        guess=slices.rows.select("account_no", SLICE_COL, "opening").filter("false"),
        replay=_replay_legs,
        schema=f"failed_seq long, account_no string, {TRIAL_COLUMNS}",
        carry=lambda _, results: propagate_opening_levels(
            results.filter("failed_seq IS NULL"), "account_no"
        ),
        chains=_partition_by_component,
    )
    return write_scratch_table(
        replayed.results.selectExpr("failed_seq AS seq", "true AS overflows").filter(
            "seq IS NOT NULL"
        )
    )


def _partition_by_component(
    legs: DataFrame, openings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Label legs and openings by connected component. Only transfers between two replayed accounts link them."""
    edges = (
        legs.groupBy("seq").agg(F.min("account_no"), F.max("account_no")).drop("seq")
    )
    components = write_scratch_table(connected_components(edges))
    return tuple(
        with_component(df, components, "account_no", CHAIN) for df in (legs, openings)
    )


def _replay_legs(
    legs: pa.Table, openings: pa.Table, memory: dict[str, int]
) -> pa.Table:
    """Replay one slice, falling back to the stored balance for accounts with no other opening balance.

    Returns one row per failed transfer and one trial row per account.
    """
    legs = legs.sort_by([("seq", "ascending"), ("leg", "ascending")])
    estimated_openings = _get_opening_balances(legs) | _get_opening_balances(openings)
    opening_balances = {
        account: memory.get(account, balance)
        for account, balance in estimated_openings.items()
    }
    balances = dict(opening_balances)
    failed_seqs = []
    steps_by_account = defaultdict(list)
    rows = zip(*(legs[name].to_pylist() for name in ("seq", "account_no", "delta")))
    for seq, group in groupby(rows, key=itemgetter(0)):
        transfer_legs = list(group)
        new_balances = {}
        in_range = True
        for _, account, delta in transfer_legs:
            new_balances[account] = new_balances.get(account, balances[account]) + delta
            in_range &= (
                _BALANCE_LIMITS_CENTS.floor
                <= new_balances[account]
                <= _BALANCE_LIMITS_CENTS.ceiling
            )
        if in_range:
            balances.update(new_balances)
        else:
            failed_seqs.append(seq)
        for _, account, delta in transfer_legs:
            steps_by_account[account].append((delta, in_range))
    memory.update(balances)
    trials = [
        {
            "account_no": account,
            **_BALANCE_LIMITS_CENTS.trial(
                opening_balances[account], *map(np.array, zip(*steps))
            ),
        }
        for account, steps in steps_by_account.items()
    ]
    failures = pa.table({"failed_seq": pa.array(failed_seqs, pa.int64())})
    return pa.concat_tables(
        [failures, pa.Table.from_pylist(trials)], promote_options="default"
    )


def _get_opening_balances(rows: pa.Table) -> dict[str, int]:
    return dict(zip(rows["account_no"].to_pylist(), rows["opening"].to_pylist()))
