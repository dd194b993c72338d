"""Graph analysis of transfers between accounts."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import matches_code
from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.joins import flag_matches, join_lookup
from tallyhouse.operators.replay import CHAIN, get_min_replay_rows, replay_slices
from tallyhouse.operators.slices import SLICE_COL, slice_rows
from tallyhouse.sources.scratch import write_scratch_and_count, write_scratch_table

_TRACE_SCHEMA = pa.schema(
    {
        "account_no": pa.string(),
        "first_seq": pa.int64(),
        "via_account": pa.string(),
        "hops": pa.int32(),
    }
)


def find_transfer_groups(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each account with the ID and size of its connected component in the undirected transfer graph."""
    edges = _get_valid_payments(accounts, transfers).select(
        "from_account", "to_account"
    )
    components = connected_components(edges).withColumnRenamed("node", "account_no")
    return accounts.join(components, "account_no", "left").selectExpr(
        "account_no",
        "coalesce(component, account_no) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def trace_funds(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the accounts reachable from frozen accounts through transfers with increasing ``seq``.

    Each row includes the first transfer to reach the account, its sender and the hop count. All slices
    of the queue are replayed in parallel, and a slice is rerun when an earlier slice reaches one of its
    senders, so a long path within one slice needs no extra pass. After each pass, transfers into accounts
    already reached at a lower ``seq`` are pruned, which keeps later passes cheap.
    """
    payments = (
        _get_valid_payments(accounts, transfers)
        .filter("NOT to_frozen")
        .drop("to_frozen")
    )
    slices = slice_rows(
        payments, [], ["seq"], get_min_replay_rows(accounts.sparkSession)
    )

    def prune_redundant_payments(df: DataFrame, traces: DataFrame) -> DataFrame:
        reached = traces.groupBy(F.col("account_no").alias("to_account")).agg(
            F.min("first_seq").alias("reached")
        )
        return write_scratch_table(
            join_lookup(df, reached, "to_account")
            .filter("(reached < seq) IS NOT TRUE")
            .drop("reached")
        )

    def get_traced_senders(df: DataFrame, traces: DataFrame) -> DataFrame:
        earliest_traces = _get_earliest_traces(traces).withColumnRenamed(
            SLICE_COL, "marked_in"
        )
        senders = df.selectExpr(SLICE_COL, "from_account AS account_no").distinct()
        return senders.join(earliest_traces, "account_no").filter(
            f"marked_in < {SLICE_COL}"
        )

    converged = replay_slices(
        slices,
        guess=slices.rows.selectExpr(
            SLICE_COL, "from_account AS account_no", "0 AS hops"
        ).filter("false"),
        replay=_propagate_traces,
        schema="account_no string, first_seq long, via_account string, hops int",
        carry=get_traced_senders,
        narrow=prune_redundant_payments,
        chains=_partition_traceable_payments,
    )
    return _get_earliest_traces(converged.results).drop(SLICE_COL)


def _get_valid_payments(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return positive-amount transfers between existing accounts, with a frozen flag for each side."""
    frozen_flags = accounts.select(
        "account_no", matches_code("status", "frozen").eqNullSafe(True)
    )
    payments = transfers.filter("amount > 0").drop("amount")
    for side in ("from", "to"):
        join_key = f"{side}_account"
        payments = join_lookup(
            payments, frozen_flags.toDF(join_key, f"{side}_frozen"), join_key, "inner"
        )
    return payments


def _partition_traceable_payments(
    payments: DataFrame, marked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return payments that may carry traced funds and their senders' traces, labelled by connected component.

    A payment counts as an edge only if its sender received an earlier payment. The trace state of any other
    sender is final, so a frozen account can fund many components without merging them.
    """
    flagged = flag_matches(
        payments,
        marked.selectExpr("account_no AS from_account"),
        "from_account",
        "from_marked",
    )
    candidates = _prune_unreachable_payments(flagged)
    components = connected_components(
        candidates.filter("paid_before").select("from_account", "to_account")
    )
    labelled = write_scratch_table(
        with_component(candidates, components, "to_account", CHAIN)
    )
    traceable = join_lookup(
        labelled,
        labelled.filter("from_frozen OR from_marked").select(CHAIN).distinct(),
        CHAIN,
        "semi",
    )
    senders = traceable.selectExpr(
        CHAIN, SLICE_COL, "from_account AS account_no"
    ).distinct()
    return traceable, join_lookup(senders, marked, [SLICE_COL, "account_no"], "inner")


def _prune_unreachable_payments(payments: DataFrame) -> DataFrame:
    """Iteratively drop payments whose sender is not frozen, already traced or ``paid_before``.

    Stops once an iteration removes 25% of the rows or fewer. This is only an optimization: the replay
    determines reachability for the remaining payments.
    """
    prev_count = math.inf
    while True:
        first_incoming = payments.groupBy(
            F.col("to_account").alias("from_account")
        ).agg(F.min("seq").alias("first_paid"))
        flagged = join_lookup(payments, first_incoming, "from_account").withColumn(
            "paid_before", F.expr("first_paid < seq")
        )
        payments, row_count = write_scratch_and_count(
            flagged.filter("from_frozen OR from_marked OR paid_before").drop(
                "first_paid"
            )
        )
        if 4 * row_count >= 3 * prev_count:
            return payments
        prev_count = row_count


def _propagate_traces(
    payments: pa.Table, marked: pa.Table, hops: dict[str, int]
) -> pa.Table:
    for account, initial_hops in zip(
        marked["account_no"].to_pylist(), marked["hops"].to_pylist()
    ):
        hops.setdefault(account, initial_hops)
    columns = ("seq", "from_account", "from_frozen", "to_account")
    traces = []
    for seq, sender, is_sender_frozen, receiver in zip(
        *(payments[name].to_pylist() for name in columns)
    ):
        if (is_sender_frozen or sender in hops) and receiver not in hops:
            hops[receiver] = hops.get(sender, 0) + 1
            traces.append(
                dict(zip(_TRACE_SCHEMA.names, (receiver, seq, sender, hops[receiver])))
            )
    return pa.Table.from_pylist(traces, _TRACE_SCHEMA)


def _get_earliest_traces(traces: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("first_seq", "via_account", "hops", SLICE_COL))
    return (
        traces.groupBy("account_no")
        .agg(earliest.alias("first"))
        .select("account_no", "first.*")
    )
