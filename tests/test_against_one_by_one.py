"""Check jobs that have no SQL equivalent against row-by-row reference models."""

from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.bank import jobs as bank
from tallyhouse.hospital import jobs as hospital
from tallyhouse.inventory import jobs as inventory
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.quality.duplicates import IDENTIFIER_COLUMNS, PERSON_REFERENCES
from tallyhouse.retail import jobs as retail
from tallyhouse.sources.output import OutputFolder
from tallyhouse.streaming import jobs as streaming
from tests.support import one_by_one
from tests.support.data import assert_same_rows, read_rows, to_tuples
from tests.support.one_by_one import Bank, Warehouse, code, get_ordered_feed_rows

JOBS_WITH_REFERENCE_MODEL = [
    (bank.trace_funds, one_by_one.trace_funds, "accounts requests"),
    (bank.balance_history, one_by_one.balance_history, "row_changes"),
    (bank.load_customers, one_by_one.load_customers, "requests people"),
    (
        bank.load_transactions,
        one_by_one.load_transactions,
        "requests accounts bank_transactions",
    ),
    (hospital.load_patients, one_by_one.load_patients, "requests people"),
    (inventory.load_products, one_by_one.load_products, "requests products"),
    (
        retail.load_reviews,
        one_by_one.load_reviews,
        "requests people products order_items",
    ),
]


def replay_bank_transfers(data_dir: str) -> Bank:
    return Bank.after(
        read_rows(data_dir, "accounts"),
        get_ordered_feed_rows(read_rows(data_dir, "requests"), kind="transfer"),
    )


@pytest.mark.parametrize(
    ("job", "model", "tables"),
    JOBS_WITH_REFERENCE_MODEL,
    ids=[job[0].__name__ for job in JOBS_WITH_REFERENCE_MODEL],
)
def test_job_matches_reference_model(spark, dataset, job, model, tables):
    assert_same_rows(
        job(spark, dataset),
        model(*(read_rows(dataset, name) for name in tables.split())),
    )


def test_transfer_outcomes_balances_and_audit_match_model(spark, dataset, tmp_path):
    expected = replay_bank_transfers(dataset)
    assert_same_rows(
        bank.transfer_funds(spark, dataset, tmp_path / "out"), expected.outcomes
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert (
        dict(to_tuples(output["accounts"], "account_no balance")) == expected.balances
    )
    audit_df = output["balance_audit"].select(
        "audit_id", "seq", "account_no", "old_balance", "new_balance"
    )
    assert_same_rows(
        audit_df,
        [(audit_id, *entry) for audit_id, entry in enumerate(expected.audit, 1)],
    )


def test_streaming_transfer_balances_match_model(spark, dataset):
    model = replay_bank_transfers(dataset)
    expected = [
        (
            account_no,
            balance,
            len(model.audited(account_no)),
            max(model.audited(account_no), default=None),
        )
        for account_no, balance in model.balances.items()
    ]
    assert_same_rows(streaming.transfer_funds(spark, dataset), expected)


def test_bank_batch_run_verifies_kyc_and_freezes_accounts_before_transfers(
    spark, dataset
):
    model = replay_bank_transfers(dataset)
    verified_ids = {
        request["person_id"]
        for request in get_ordered_feed_rows(
            read_rows(dataset, "requests"), kind="verify_kyc"
        )
    }
    kyc_statuses = {
        person["person_id"]: person["kyc_status"]
        for person in read_rows(dataset, "people")
    }
    txn_accounts = list(
        {
            t["txn_id"]: t["account_no"]
            for t in read_rows(dataset, "bank_transactions")
        }.values()
    )

    def build_expected_row(account: dict) -> tuple:
        account_no = account["account_no"]
        cust_id = account["cust_id"]
        balance = account["balance"]
        should_freeze = (
            account["type_id"] == 1 and balance is not None and balance < 1000
        )
        return (
            account_no,
            "verified" if cust_id in verified_ids else kyc_statuses[cust_id],
            "frozen" if should_freeze else account["status"],
            model.balances[account_no],
            txn_accounts.count(account_no),
            len(model.audited(account_no)),
        )

    matched_accounts = (
        account
        for account in read_rows(dataset, "accounts")
        if account["cust_id"] in kyc_statuses
    )
    assert_same_rows(
        plans.bank_batch_run(spark, dataset), map(build_expected_row, matched_accounts)
    )


def test_transfer_groups_match_connected_components(spark, dataset):
    accounts = read_rows(dataset, "accounts")
    payments = one_by_one.payments(accounts, read_rows(dataset, "requests"))
    edges = [(t["from_account"], t["to_account"]) for t in payments]
    components = one_by_one.find_connected_components(
        edges + [(a["account_no"], a["account_no"]) for a in accounts]
    )
    expected = [
        (account_no, min(component), len(component))
        for account_no, component in components.items()
    ]
    assert_same_rows(bank.transfer_groups(spark, dataset), expected)


def test_duplicate_people_match_pairwise_comparison(spark, dataset):
    match_keys = {
        person["person_id"]: {
            (c, code(person[c]))
            for c in ("email", "pan_number", "phone")
            if code(person[c])
        }
        for person in read_rows(dataset, "people")
    }
    components = one_by_one.find_connected_components(
        (a, b) for a, b in combinations(match_keys, 2) if match_keys[a] & match_keys[b]
    )
    expected = [
        (person_id, min(component), len(component))
        for person_id, component in components.items()
    ]
    assert_same_rows(quality.duplicate_people(spark, dataset), expected)


def assert_warehouse_tables(output: OutputFolder, model: Warehouse) -> None:
    assert dict(to_tuples(output["products"], "product_id stock_qty")) == model.stock
    orders = output["purchase_orders"].toArrow().to_pylist()
    assert {order["po_id"]: order["status"] for order in orders} == model.statuses
    assert {
        order["po_id"]: one_by_one.get_outstanding_quantities(order) for order in orders
    } == model.outstanding
    movements = [
        (movement_id, *movement)
        for movement_id, movement in enumerate(model.movements, 1)
    ]
    assert_same_rows(output["stock_movements"].drop("item_id", "moved_at"), movements)


def test_receipt_outcomes_stock_and_orders_match_model(spark, dataset, tmp_path):
    model = Warehouse(
        read_rows(dataset, "products"), read_rows(dataset, "purchase_orders")
    )
    outcomes = [
        model.receive(receipt)
        for receipt in get_ordered_feed_rows(read_rows(dataset, "goods_receipts"))
    ]
    assert_same_rows(
        inventory.receive_goods(spark, dataset, tmp_path / "out"), outcomes
    )
    assert_warehouse_tables(OutputFolder(spark, tmp_path / "out"), model)


def test_stock_ledger_interleaves_receipts_and_sales_by_seq(spark, dataset, tmp_path):
    model = Warehouse(
        read_rows(dataset, "products"), read_rows(dataset, "purchase_orders")
    )
    items = read_rows(dataset, "order_items")
    events = get_ordered_feed_rows(
        read_rows(dataset, "goods_receipts")
    ) + get_ordered_feed_rows(read_rows(dataset, "requests"), kind="fulfil_order")
    for event in sorted(events, key=lambda event: event["seq"]):
        if "kind" in event:
            model.fulfil(event, items)
        else:
            model.receive(event)
    assert inventory.stock_ledger(spark, dataset, tmp_path / "out").count() == len(
        model.movements
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert_warehouse_tables(output, model)
    assert_same_rows(
        output["reorder_log"].select(
            "seq", "product_id", "stock_at_trigger", "reorder_qty"
        ),
        model.alerts,
    )


def test_merge_duplicate_people_remaps_foreign_keys_to_master_id(
    spark, dataset, tmp_path
):
    master_ids = dict(
        to_tuples(quality.duplicate_people(spark, dataset), "person_id master_id")
    )
    groups = {}
    for person in sorted(
        read_rows(dataset, "people"), key=lambda person: person["person_id"]
    ):
        groups.setdefault(
            master_ids.get(person["person_id"], person["person_id"]), []
        ).append(person)
    reference_counts = [
        Counter(
            master_ids.get(row[column], row[column])
            for row in read_rows(dataset, table)
        )
        for table, (column, _) in PERSON_REFERENCES.items()
    ]

    def build_expected_row(master_id: int, registration_count: int) -> tuple:
        identifiers = (
            next((p[name] for p in groups[master_id] if p[name] is not None), None)
            for name in IDENTIFIER_COLUMNS
        )
        return (
            master_id,
            *identifiers,
            registration_count,
            *(counts[master_id] for counts in reference_counts),
        )

    merged_df = quality.merge_duplicate_people(spark, dataset, tmp_path / "out")
    assert_same_rows(
        merged_df,
        [
            build_expected_row(master_id, len(group))
            for master_id, group in groups.items()
        ],
    )
    assert_same_rows(
        quality.merge_duplicate_people(spark, tmp_path / "out"),
        [build_expected_row(master_id, 1) for master_id in groups],
    )
