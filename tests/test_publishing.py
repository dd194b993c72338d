"""Tests that write jobs are idempotent, fail atomically in strict mode, and produce the documented sort order."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.bank import jobs as bank
from tallyhouse.hospital import jobs as hospital
from tallyhouse.inventory import jobs as inventory
from tallyhouse.operators.intake import RejectedRowsError
from tallyhouse.operators.mutations import BlockedDeleteError
from tallyhouse.plans import jobs as plans
from tallyhouse.plans.clustering import EXTRACT_LAYOUTS
from tallyhouse.retail import jobs as retail
from tallyhouse.sources.files import FolderFileSystem
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import Tables
from tests.support.data import (
    assert_same_rows,
    make_requests,
    sample_dir,
    settings,
    table,
    to_tuples,
)


def get_row_counts(spark, output_dir: Path) -> dict[str, int]:
    output = OutputFolder(spark, output_dir)
    return {name: output[name].count() for name in output.manifest.tables}


@pytest.mark.parametrize(
    "job",
    [
        plans.inventory_batch_run,
        plans.write_clustered_tables,
        bank.transfer_funds,
        bank.balance_audit,
        bank.load_transactions,
        retail.discount_category,
        retail.place_orders,
        hospital.restock_medicines,
        hospital.generate_bills,
        hospital.load_patients,
        inventory.merge_product_changes,
        inventory.receive_goods,
    ],
)
def test_failed_run_commits_nothing_and_reruns_are_idempotent(
    spark, awkward, tmp_path, monkeypatch, job
):
    def fail_write(*_):
        raise OSError("power cut")

    input_bytes = {path: path.read_bytes() for path in Path(awkward).iterdir()}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FolderFileSystem, "create_text", fail_write)
        job(spark, awkward, tmp_path)
    assert get_row_counts(spark, tmp_path) == {}

    result = to_tuples(job(spark, awkward, tmp_path))
    row_counts = get_row_counts(spark, tmp_path)
    assert_same_rows(job(spark, awkward, tmp_path), result)
    assert get_row_counts(spark, tmp_path) == row_counts
    assert {path: path.read_bytes() for path in Path(awkward).iterdir()} == input_bytes


@pytest.mark.parametrize(
    ("job", "error"),
    [
        (bank.load_customers, RejectedRowsError),
        (bank.load_transactions, RejectedRowsError),
        (hospital.load_patients, RejectedRowsError),
        (inventory.load_products, RejectedRowsError),
        (retail.load_reviews, RejectedRowsError),
        (retail.purge_cancelled, BlockedDeleteError),
        (inventory.purge_drafts, BlockedDeleteError),
    ],
)
def test_strict_mode_raises_and_writes_nothing(spark, awkward, tmp_path, job, error):
    with pytest.raises(error):
        job(spark, awkward, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())


def test_rerun_with_different_parameters_commits_new_version(spark, extracts, tmp_path):
    input_dir = extracts(
        products=table("product_id category_id selling_price", (1, 3, 100))
    )
    for factor in ("0.9", "0.5", "0.5"):
        retail.discount_category(
            spark, input_dir, tmp_path / "out", factor=Decimal(factor)
        )
    output = OutputFolder(spark, tmp_path / "out")
    assert (output.version, to_tuples(output["products"], "selling_price")) == (
        2,
        [(50,)],
    )


def test_audit_log_continues_id_sequence_for_new_change_feed_rows(
    spark, extracts, tmp_path
):
    for seqs in ([5, 7], [7, 9, 5, 2]):
        change_feed = table(
            "seq", *((seq,) for seq in seqs), table_name="people", op="insert"
        )
        audit_df = hospital.registration_audit(
            spark, extracts(row_changes=change_feed), tmp_path / "out"
        )
    assert_same_rows(audit_df.select("log_id", "seq"), [(1, 5), (2, 7), (3, 2), (4, 9)])


def test_load_transactions_deduplicates_against_earlier_loads(
    spark, extracts, tmp_path
):
    def run_load(*txn_ids: str) -> list[tuple]:
        payloads = (
            (json.dumps([txn_id, "A", None, "1", None, None, None]),)
            for txn_id in txn_ids
        )
        input_dir = extracts(
            accounts=table("account_no", "A"),
            requests=make_requests("add_transaction", "payload", *payloads),
        )
        return sorted(
            to_tuples(
                bank.load_transactions(spark, input_dir, tmp_path / "out"),
                "seq outcome",
            )
        )

    assert run_load("T1") == [(1, "accepted")]
    assert run_load("T1", "T2") == [(1, "duplicate"), (2, "accepted")]
    assert get_row_counts(spark, tmp_path / "out")["loaded_transactions"] == 2


def test_clustered_tables_round_trip_with_disjoint_file_ranges(spark, tmp_path):
    input_dir = sample_dir("sf0.001")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plans.write_clustered_tables(spark, input_dir, tmp_path)
    for name, column in ((layout.table, layout.column) for layout in EXTRACT_LAYOUTS):
        written_df = Tables(spark, tmp_path)[name]
        source_df = Tables(spark, input_dir)[name].distinct()
        assert (
            written_df.exceptAll(source_df)
            .union(source_df.exceptAll(written_df))
            .isEmpty()
        )
        for partition_dir in {
            path.parent for path in (tmp_path / name).rglob("*.parquet")
        }:
            file_tables = (
                pq.ParquetFile(path).read([column])
                for path in sorted(partition_dir.glob("*.parquet"))
            )
            values = [
                value
                for file_table in file_tables
                for value in file_table[column].drop_null().to_pylist()
            ]
            assert values == sorted(values)
    assert list((tmp_path / "bank_transactions").glob("*/month=2025-06"))


def test_lookup_tables_resolve_conflicts_by_lowest_key(spark, extracts, tmp_path):
    products = table(
        "product_id category_id category",
        (9, 1, "late"),
        (2, 1, None),
        (3, 2, "Books"),
        (1, None, "x"),
    )
    loans = table(
        "loan_id emi_payments", (4, [{"emi_id": 1}, {"emi_id": 1}]), (5, None)
    )
    plans.build_domain_databases(
        spark, extracts(products=products, loans=loans), tmp_path / "out"
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert_same_rows(output["categories"], [(1, None), (2, "Books")])
    assert to_tuples(output["emi_payments"], "loan_id emi_id") == [(4, 1), (4, 1)]


@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (bank.net_worth, "net_worth", True),
        (bank.above_average_accounts, "balance", True),
        (bank.monthly_cash_flow, "account_no month", False),
        (retail.customer_spending, "total_spent", True),
        (retail.product_ratings, "avg_rating", True),
        (retail.monthly_revenue, "month", True),
        (inventory.profitability, "gross_profit", True),
        (inventory.slow_movers, "stock_qty", True),
        (inventory.supplier_performance, "fulfillment_pct", True),
        (inventory.reorder_list, "units_to_reorder", True),
        (inventory.abc_analysis, "revenue", True),
    ],
)
def test_reports_are_sorted_with_null_as_the_lowest_value(
    spark, job, columns, descending
):
    rows = to_tuples(job(spark, sample_dir("sf0.01")).toArrow(), columns)
    sort_keys = [[(value is not None, value) for value in row] for row in rows]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)
