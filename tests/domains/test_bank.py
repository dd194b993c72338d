"""Tests for the bank jobs against hand-computed examples. All personal data is fictional."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.bank import jobs, ledger, transfers
from tallyhouse.operators import ordered, replay
from tallyhouse.operators import slices as slicing
from tallyhouse.plans import jobs as plans
from tallyhouse.sources.output import OutputFolder
from tests.support.data import (
    assert_same_rows,
    make_requests,
    settings,
    table,
    to_tuples,
)
from tests.support.one_by_one import Bank, trace_funds

TRANSFER_COLUMNS = "from_account to_account amount"
POSTING_COLUMNS = "txn_id account_no txn_date txn_type amount balance_after"
MAX_AMOUNT = Decimal("9999999999.99")
DONE = "Transfer Successful"
FAILED = "Transfer Failed"


def test_bank_batch_run_end_to_end(spark, extracts, tmp_path):
    accounts = [
        ("A1", 1, 1, 85000),
        ("A2", 2, 1, 42000),
        ("A3", 3, 2, 250000),
        ("A4", 4, 1, 5000),
    ]
    postings = [
        ("T1", "A1", "deposit", 50000),
        ("T2", "A1", "withdrawal", 10000),
        ("T3", "A2", "deposit", 42000),
        ("T4", "A1", "transfer_out", 5000),
        ("T5", "A2", "transfer_in", 5000),
    ]
    loans = [(1, 1, 5000000), (2, 2, 200000), (3, 3, 800000)]
    input_dir = extracts(
        people=table(
            "person_id kyc_status",
            *((n, "pending" if n == 4 else "verified") for n in range(1, 6)),
        ),
        accounts=table(
            "account_no cust_id type_id balance",
            *accounts,
            ("A5", 5, 3, 100000),
            status="active",
        ),
        bank_transactions=table(
            "txn_id account_no txn_type amount",
            *postings,
            txn_date=datetime(2025, 6, 9),
        ),
        loans=table("loan_id cust_id principal", *loans, status="active"),
        requests=make_requests("verify_kyc", "person_id", (4,))
        + make_requests("transfer", TRANSFER_COLUMNS, ("A1", "A2", 5000), first_seq=2),
    )
    plans.bank_batch_run(spark, input_dir, tmp_path / "out")
    output = OutputFolder(spark, tmp_path / "out")
    expected_net_worth = {5: 100000, 4: 5000, 2: -153000, 3: -550000, 1: -4920000}
    assert (
        dict(to_tuples(output["net_worth"], "cust_id net_worth")) == expected_net_worth
    )
    assert_same_rows(output["above_average_accounts"], [("A3", 250000), ("A5", 100000)])
    assert_same_rows(output["savers_with_loans"].select("cust_id"), [(1,), (2,)])
    expected_cash_flow = [
        ("A1", "2025-06", 3, 50000, 15000, 35000),
        ("A2", "2025-06", 2, 47000, 0, 47000),
    ]
    assert_same_rows(output["monthly_cash_flow"], expected_cash_flow)
    audit_df = output["balance_audit"].select("audit_id", "old_balance", "new_balance")
    assert_same_rows(audit_df, [(1, 85000, 80000), (2, 42000, 47000)])
    counts_df = spark.sql(
        "SELECT total_transactions FROM vw_account_dashboard ORDER BY account_no"
    )
    assert to_tuples(counts_df) == [(3,), (2,), (0,), (0,), (0,)]
    assert (
        output["bank_violations"]
        .filter("rule = 'required' AND column_name = 'email'")
        .count()
        == 5
    )


def test_identical_accounts_double_count_loans_in_net_worth_but_not_customer_position(
    spark, extracts
):
    input_dir = extracts(
        people=table("person_id kyc_status", (1, "verified")),
        accounts=table(
            "account_no", ("A",), ("B",), cust_id=1, account_type="Saver", balance=100
        ),
        loans=table("loan_id cust_id principal status", (1, 1, 30, "active")),
    )
    assert to_tuples(jobs.net_worth(spark, input_dir), "total_loans net_worth") == [
        (60, 40)
    ]
    assert to_tuples(jobs.customer_position(spark, input_dir)) == [
        (1, 2, 200, 1, 30, 170, 1)
    ]


def test_transfer_funds_success_and_failure_cases(spark, extracts):
    cases = [
        (("A", "B", 150), (DONE, -50, 150)),
        (("A", "nobody", 10), (DONE, -60, None)),
        (("unset", "B", -10), (DONE, None, 140)),
        (("B", "B", 7), (DONE, 140, 140)),
        (("A", "B", None), (FAILED, -60, 140)),
        (("B", "A", -MAX_AMOUNT), (FAILED, 140, -60)),
        (("A", "A", MAX_AMOUNT), (FAILED, -60, -60)),
        (("B", "A", MAX_AMOUNT), (DONE, 140 - MAX_AMOUNT, MAX_AMOUNT - 60)),
        (("B", "A", 61), (FAILED, 140 - MAX_AMOUNT, MAX_AMOUNT - 60)),
        (("B", "A", 60), (DONE, 80 - MAX_AMOUNT, MAX_AMOUNT)),
    ]
    input_dir = extracts(
        accounts=table("account_no balance", ("A", 100), ("B", 0), ("unset", None)),
        requests=make_requests(
            "transfer", TRANSFER_COLUMNS, *(args for args, _ in cases)
        ),
    )
    expected = [(seq, *outcome) for seq, (_, outcome) in enumerate(cases, 1)]
    assert_same_rows(jobs.transfer_funds(spark, input_dir), expected)


def test_interdependent_failures_preserve_total_balance(spark, extracts, tmp_path):
    rng = random.Random(2)
    accounts = table("account_no", *"ABCDE", balance=0)
    large_transfers = (
        (*rng.choices("ABCDE", k=2), rng.randrange(-(10**10) + 1, 10**10))
        for _ in range(2000)
    )
    requests = make_requests("transfer", TRANSFER_COLUMNS, *large_transfers)
    outcomes_df = jobs.transfer_funds(
        spark, extracts(accounts=accounts, requests=requests), tmp_path / "out"
    )
    assert_same_rows(outcomes_df, Bank.after(accounts, requests).outcomes)
    assert to_tuples(
        OutputFolder(spark, tmp_path / "out")["accounts"].selectExpr("sum(balance)")
    ) == [(0,)]


@pytest.mark.parametrize(
    ("opening", "amounts"),
    [
        pytest.param(5000 - MAX_AMOUNT, [10, 20, 50, -20], id="pinned at the limit"),
        pytest.param(
            -(10**6),
            [Decimal("10.01"), 7, -12, MAX_AMOUNT],
            id="overflows in every slice",
        ),
    ],
)
def test_hot_account_converges_within_three_replay_passes(
    spark, extracts, tiny_slices, caplog, opening, amounts
):
    accounts = table("account_no balance", ("clearing", opening), ("B", 0))
    sampled_amounts = random.Random(6).choices(amounts, k=4000)
    requests = make_requests(
        "transfer",
        TRANSFER_COLUMNS,
        *(("clearing", "B", amount) for amount in sampled_amounts),
    )
    with caplog.at_level("INFO", "tallyhouse.operators.replay"):
        outcomes_df = jobs.transfer_funds(
            spark, extracts(accounts=accounts, requests=requests)
        )
    assert_same_rows(outcomes_df, Bank.after(accounts, requests).outcomes)
    assert 1 <= sum("replaying" in message for message in caplog.messages) <= 3


def count_slice_replays(messages: list[str]) -> int:
    """Return the total number of slice replays logged across all passes and sequential replays."""
    return sum(
        int(message.split()[1])
        for message in messages
        if message.startswith(("trying", "replaying", "walking"))
    )


@pytest.mark.parametrize("slices", [16, 128])
def test_replay_scales_linearly_for_account_at_limit(
    spark, extracts, tiny_slices, caplog, monkeypatch, slices
):
    monkeypatch.setattr(slicing, "SLICES_PER_PARTITION", slices // 8)
    rng = random.Random(7)
    accounts = table("account_no balance", ("clearing", 50 - MAX_AMOUNT), ("B", 0))
    amounts = (Decimal(rng.randrange(-9000, 10_000)).scaleb(-2) for _ in range(4000))
    requests = make_requests(
        "transfer", TRANSFER_COLUMNS, *(("clearing", "B", amount) for amount in amounts)
    )
    with caplog.at_level("INFO", "tallyhouse.operators.replay"):
        outcomes_df = jobs.transfer_funds(
            spark, extracts(accounts=accounts, requests=requests)
        )
    assert_same_rows(outcomes_df, Bank.after(accounts, requests).outcomes)
    assert (
        slices / 2 < count_slice_replays(caplog.messages) <= 5 * slices
        and len(caplog.messages) <= 6
    )


def test_hot_account_without_overflow_skips_replay(spark, extracts, monkeypatch):
    monkeypatch.delattr(transfers, "replay_slices")
    accounts = table("account_no", *"AB", balance=0)
    requests = make_requests(
        "transfer", TRANSFER_COLUMNS, *[("A", "B", 10**9), ("B", "A", 10**9)] * 50
    )
    outcomes_df = jobs.transfer_funds(
        spark, extracts(accounts=accounts, requests=requests)
    )
    assert_same_rows(outcomes_df, Bank.after(accounts, requests).outcomes)


def test_recomputes_balances_only_for_accounts_in_failed_transfers(
    spark, extracts, monkeypatch
):
    scanned_accounts = []

    def spy_scan_slices(legs, **measures):
        scanned_accounts.append(
            {account for (account,) in to_tuples(legs.rows, "account_no")}
        )
        return ordered.scan_slices(legs, **measures)

    monkeypatch.setattr(transfers, "scan_slices", spy_scan_slices)
    accounts = table("account_no", *"ABCD", balance=100)
    requests = make_requests(
        "transfer",
        TRANSFER_COLUMNS,
        ("C", "A", 1),
        ("A", "B", MAX_AMOUNT),
        ("B", "D", 2),
        ("C", "D", 3),
    )
    outcomes_df = jobs.transfer_funds(
        spark, extracts(accounts=accounts, requests=requests)
    )
    assert_same_rows(outcomes_df, Bank.after(accounts, requests).outcomes)
    assert scanned_accounts == [set("ABCD"), set("AB")]


@pytest.mark.parametrize("buckets", [1, 3, 1000])
def test_failures_with_edge_case_and_duplicate_requests(
    spark, extracts, tiny_slices, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(transfers, "ACCOUNT_BUCKETS", buckets)
    rng = random.Random(4)
    accounts = table(
        "account_no balance",
        ("full", MAX_AMOUNT),
        ("unset", None),
        *((name, 100) for name in "ABCD"),
    )
    failing_transfers = [
        (sender, "full", 5) for sender in (None, "nobody", "unset", "A")
    ]
    account_nos = [None, "nobody", "unset", *"ABCD"]
    random_transfers = [
        (*rng.choices(account_nos, k=2), rng.choice([None, 0, -3, 7]))
        for _ in range(300)
    ]
    requests = make_requests(
        "transfer",
        TRANSFER_COLUMNS,
        *random_transfers[:150],
        *failing_transfers,
        *random_transfers[150:],
    )
    outcomes_df = jobs.transfer_funds(
        spark, extracts(accounts=accounts, requests=requests * 2), tmp_path / "out"
    )
    expected = Bank.after(accounts, requests)
    output = OutputFolder(spark, tmp_path / "out")
    assert_same_rows(outcomes_df, expected.outcomes)
    assert_same_rows(
        output["accounts"].select("account_no", "balance"), expected.balances.items()
    )
    audit_df = output["balance_audit"].orderBy("audit_id")
    assert (
        to_tuples(audit_df, "seq account_no old_balance new_balance") == expected.audit
    )


def test_transfer_failures_cascade(spark, extracts):
    accounts = table("account_no", *"ABCDEFG", balance=-MAX_AMOUNT)
    requests = make_requests(
        "transfer",
        TRANSFER_COLUMNS,
        *((sender, receiver, 1) for sender, receiver in zip("ABCDEF", "BCDEFG")),
    )
    assert (
        to_tuples(
            jobs.transfer_funds(spark, extracts(accounts=accounts, requests=requests)),
            "message",
        )
        == [(FAILED,)] * 6
    )


@pytest.mark.parametrize("slices", [16, 128])
def test_replay_scales_linearly_for_chain_across_all_slices(
    spark, extracts, tiny_slices, caplog, monkeypatch, slices
):
    monkeypatch.setattr(slicing, "SLICES_PER_PARTITION", slices // 8)
    rng = random.Random(8)
    accounts = table(
        "account_no status",
        *((f"A{n}", "active" if n else "frozen") for n in range(1100)),
    )
    chain_transfers = (
        (f"A{max(n // 4 - rng.randrange(9), 0)}", f"A{n // 4 + rng.randrange(3)}", 1)
        for n in range(4000)
    )
    requests = make_requests("transfer", TRANSFER_COLUMNS, *chain_transfers)
    expected = trace_funds(accounts, requests)
    with caplog.at_level("INFO", "tallyhouse.operators.replay"):
        assert_same_rows(
            jobs.trace_funds(spark, extracts(accounts=accounts, requests=requests)),
            expected,
        )
    assert (
        len(expected) > 900
        and slices / 2 < count_slice_replays(caplog.messages) <= 3 * slices
    )


@pytest.fixture
def walks(monkeypatch) -> list[list]:
    """Capture the events of each group that is replayed sequentially."""
    captured_groups, original_walk = [], replay._walk

    def spy_walk(df, initial_states, group_cols, *args):
        groups_df = df.groupBy(*group_cols).agg(
            F.collect_list(F.struct(*df.columns)).alias("events")
        )
        captured_groups.extend(group.events for group in groups_df.collect())
        return original_walk(df, initial_states, group_cols, *args)

    monkeypatch.setattr(replay, "_walk", spy_walk)
    return captured_groups


def test_chains_from_same_frozen_account_are_replayed_separately(
    spark, extracts, tiny_slices, walks
):
    # Traced funds never reach chain X or the "clean" account that pays into every chain.
    account_nos = [f"{chain}{n}" for chain in "ABCDX" for n in range(61)]
    accounts = table(
        "account_no status",
        ("source", "frozen"),
        *((name, "active") for name in ["clean", *account_nos]),
    )
    seed_transfers = [("source", f"{chain}0", 1) for chain in "ABCD"]
    chain_transfers = [
        (f"{chain}{n}", f"{chain}{n + 1}", 1) for n in range(60) for chain in "ABCDX"
    ]
    requests = make_requests(
        "transfer",
        TRANSFER_COLUMNS,
        *seed_transfers,
        *chain_transfers,
        *(("clean", f"{chain}60", 1) for chain in "ABCDX"),
    )
    traced_df = jobs.trace_funds(spark, extracts(accounts=accounts, requests=requests))
    assert_same_rows(traced_df, trace_funds(accounts, requests))
    chains_per_group = [{event.to_account[0] for event in events} for events in walks]
    assert len(chains_per_group) > 1 and sorted(
        chain for chains in chains_per_group for chain in chains
    ) == list("ABCD")


def test_unrelated_accounts_at_limit_are_replayed_separately(
    spark, extracts, tiny_slices, walks
):
    rng = random.Random(9)
    near_limit_accounts = [
        (f"{pair}{side}", sign * (MAX_AMOUNT - 50))
        for pair in "ABCD"
        for side, sign in enumerate((-1, 1))
    ]
    accounts = table("account_no balance", *near_limit_accounts, ("hub", 0))
    routes = [
        (f"{pair}0", receiver) for pair in "ABCD" for receiver in (f"{pair}1", "hub")
    ]
    random_transfers = (
        (*rng.choice(routes), Decimal(rng.randrange(-9000, 10_000)).scaleb(-2))
        for _ in range(4000)
    )
    requests = make_requests(
        "transfer",
        TRANSFER_COLUMNS,
        *((f"{pair}0", f"{pair}1", 100) for pair in "ABCD"),
        *random_transfers,
    )
    outcomes_df = jobs.transfer_funds(
        spark, extracts(accounts=accounts, requests=requests)
    )
    assert_same_rows(outcomes_df, Bank.after(accounts, requests).outcomes)
    pairs_per_group = [{event.account_no[0] for event in events} for events in walks]
    assert len(pairs_per_group) > 1 and sorted(
        pair for pairs in pairs_per_group for pair in pairs
    ) == list("ABCD")


def test_trace_funds_follows_long_chain_and_ignores_earlier_transfers(spark, extracts):
    account_nos = [f"A{n}" for n in range(500)]
    chain_transfers = [
        (sender, receiver, 1) for sender, receiver in zip(account_nos, account_nos[1:])
    ]
    input_dir = extracts(
        accounts=table(
            "account_no status",
            ("A0", "frozen"),
            ("early", None),
            *((n, None) for n in account_nos[1:]),
        ),
        requests=make_requests(
            "transfer", TRANSFER_COLUMNS, ("A3", "early", 1), *chain_transfers
        ),
    )
    expected = [(f"A{hops}", hops + 1, f"A{hops - 1}", hops) for hops in range(1, 500)]
    assert_same_rows(jobs.trace_funds(spark, input_dir), expected)


@pytest.mark.parametrize("copies", [1, 40])
def test_reconciliation_deduplicates_postings_with_nulls(
    spark, extracts, tiny_slices, copies
):
    june_1, june_2, june_3 = (datetime(2025, 6, day) for day in (1, 2, 3))
    postings = [
        (None, "A", june_1, "deposit", 100, 100),
        ("T1", "A", june_1, "Withdrawal ", 30, 70),
        ("T2", "A", june_2, "interest", 1, 75),
        ("T3", "A", june_2, None, 5, 90),
        ("T4", "A", june_3, "deposit", 5, None),
        ("T5", "A", None, "deposit", 5, 999),
        # Rows with the same txn_id but different amounts are not duplicates.
        ("T6", "B", june_1, "deposit", 1, 10),
        ("T6", "B", june_1, "deposit", 2, 10),
        ("T6", "B", june_1, "DEPOSIT", 1, 10),
        ("T7", "C", june_1, "deposit", 1, MAX_AMOUNT),
        ("T8", "C", june_2, "deposit", MAX_AMOUNT, -MAX_AMOUNT),
        ("T9", None, june_1, "deposit", 1, 1),
        ("T10", "unknown", june_1, "deposit", 1, 1),
    ]
    input_dir = extracts(
        accounts=table(
            "account_no balance",
            ("A", 100),
            ("B", None),
            ("C", 0),
            ("idle", 5),
            ("idle", 5),
            (None, 1),
        ),
        bank_transactions=table(POSTING_COLUMNS, *postings * copies),
    )
    expected = [
        ("A", 5, 1, "T2", 90, 10),
        ("B", 2, 1, "T6", 10, None),
        ("C", 2, 1, "T8", -MAX_AMOUNT, MAX_AMOUNT),
    ]
    expected_without_postings = [
        (account, 0, 0, None, None, None) for account in ("idle", "idle", None)
    ]
    assert_same_rows(
        jobs.ledger_reconciliation(spark, input_dir),
        expected + expected_without_postings,
    )


def test_skewed_duplicates_are_sliced_without_shuffle_and_counted_once(
    spark, tiny_slices, monkeypatch, capsys
):
    slice_results = []

    def spy_slice_rows(df, *args):
        df.explain()
        slice_results.append(slicing.slice_rows(df, *args))
        return slice_results[-1]

    monkeypatch.setattr(ordered, "slice_rows", spy_slice_rows)
    postings_df = spark.range(4000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, id div 2, 1000) AS n",
        "format_string('T%04d', n) AS txn_id",
        "'A' AS account_no",
        "TIMESTAMP_NTZ '2025-06-01' AS txn_date",
        "'deposit' AS txn_type",
        "1.00 AS amount",
        "CAST(n AS decimal(12,2)) AS balance_after",
    )
    result_df = ledger.reconcile_balances(
        spark.sql("SELECT 'A' AS account_no, 2000.00 AS balance"), postings_df
    )
    assert to_tuples(result_df) == [("A", 2000, 0, None, 1999, 1)]
    assert "Exchange" not in capsys.readouterr().out
    assert (
        slice_results[0]
        .rows.groupBy(slicing.SLICE_COL)
        .count()
        .filter("count > 500")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "min_rows", ["2", "10000"], ids=["busy months summed first", "no busy month"]
)
def test_cash_flow_deduplicates_postings_with_nulls(spark, extracts, min_rows):
    may = datetime(2025, 5, 31, 23, 59)
    june = datetime(2025, 6, 1)
    edge_cases = [
        (None, "deposit", 1),
        (None, "deposit", 2),
        ("T", "deposit", None),
        ("U", None, 9),
        ("V", "interest", 9),
    ]
    # Rows with the same txn_id but different types or amounts are not duplicates.
    edge_cases += [
        ("W", "withdrawal", -4),
        ("W", "Withdrawal ", -4),
        ("W", "withdrawal", 1),
    ]
    account_months = [(None, june), ("A", None), ("A", may), ("A", june), ("B", june)]
    postings = [
        (*account_month, *posting)
        for account_month in account_months
        for posting in edge_cases
    ]
    postings += [
        ("A", day, f"T{n}", "deposit", MAX_AMOUNT)
        for day in (None, june)
        for n in range(200)
    ]
    input_dir = extracts(
        bank_transactions=table(
            "account_no txn_date txn_id txn_type amount", *postings * 2
        )
    )
    normal_totals = (8, 3, -7, 10)
    skewed_totals = (208, 200 * MAX_AMOUNT + 3, -7, 200 * MAX_AMOUNT + 10)
    with settings(spark, {slicing.MIN_ROWS_SETTING: min_rows}):
        assert to_tuples(jobs.monthly_cash_flow(spark, input_dir)) == [
            (None, "2025-06", *normal_totals),
            ("A", None, *skewed_totals),
            ("A", "2025-05", *normal_totals),
            ("A", "2025-06", *skewed_totals),
            ("B", "2025-06", *normal_totals),
        ]


def test_interest_accrues_on_daily_closing_balance(spark, extracts):
    postings = [
        ("T1", datetime(2025, 4, 11, 9), 999),
        ("T2", datetime(2025, 4, 11, 9), 3650),
        ("T3", datetime(2025, 6, 30, 23, 59), -100),
        ("T4", datetime(2025, 7, 1), 10**6),
    ]
    input_dir = extracts(
        accounts=table("account_no interest_rate min_balance", ("A", 10, 1000)),
        bank_transactions=table(
            "txn_id txn_date balance_after", *postings, account_no="A"
        ),
    )
    # The closing balance is 0 for 10 days, 3650 for 80 days and -100 for 1 day.
    assert to_tuples(jobs.interest_accrual(spark, input_dir)) == [
        ("A", Decimal("3207.69"), 80, 11)
    ]


@pytest.mark.parametrize(
    ("day", "start", "end"),
    [
        (date(2025, 7, 1), date(2025, 4, 1), date(2025, 7, 1)),
        (date(2025, 3, 31), date(2024, 10, 1), date(2025, 1, 1)),
    ],
)
def test_previous_quarter_bounds_cover_last_completed_quarter(day, start, end):
    assert ledger.get_previous_quarter_bounds(day) == (start, end)


def test_final_instalment_pays_off_remaining_balance(spark, extracts):
    loan_columns = "loan_id principal interest_rate tenure_months emi_amount"
    loans = table(
        loan_columns,
        (1, 1000, 12, 2, 300),
        (2, 1000, 12, 9, 10),
        status="active",
        disbursed_on=date(2024, 1, 31),
    )
    assert_same_rows(
        jobs.loan_amortization(spark, extracts(loans=loans)),
        [
            (1, 1, date(2024, 2, 29), 10, 300, 710),
            (1, 2, date(2024, 3, 31), Decimal("7.1"), Decimal("717.1"), 0),
        ],
    )


def test_load_customers_defaults_missing_status_and_preserves_explicit_null(
    spark, extracts, tmp_path
):
    payloads = [
        {"full_name": "Ada", "email": "a@mail.example"},
        {"full_name": "Bo", "email": "b@mail.example", "kyc_status": None},
        {"full_name": "Ada again", "email": "A@mail.example "},
    ]
    requests = make_requests(
        "add_customer", "payload", *((json.dumps(payload),) for payload in payloads)
    )
    jobs.load_customers(
        spark,
        extracts(people=table("person_id", (8,)), requests=requests),
        tmp_path / "out",
    )
    output = OutputFolder(spark, tmp_path / "out")
    now = datetime(2025, 7, 1)
    people_df = output["people"].select("person_id", "kyc_status", "created_at")
    assert_same_rows(people_df, [(8, None, None), (9, "pending", now), (10, None, now)])
    assert to_tuples(output["load_customers_quarantine"]) == [
        (3, json.dumps(payloads[2]), "duplicate")
    ]
