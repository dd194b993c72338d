"""Streaming jobs match their batch results across micro-batches, duplicates, restarts and crashes."""

import os
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.files import FolderFileSystem
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.schemas import get_key_column
from tallyhouse.sources.scratch import get_scratch_dir
from tallyhouse.streaming import jobs
from tallyhouse.streaming.consumer import Consumer, TriggerConfig
from tests.support.awkward import generate_edge_case_tables
from tests.support.data import (
    assert_same_rows,
    make_requests,
    table,
    to_tuples,
    write_extracts,
    write_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class IncrementalFileSource:
    """An input directory of extracts in which one table's files are added incrementally."""

    def __init__(self, root: Path, table_name: str, **tables: list[dict]):
        self.input_dir = write_extracts(root / "in", tables, leave_out=table_name)
        self.output_dir = root / "out"
        self._name = table_name
        self._files = 0
        Path(self.input_dir, f"{table_name}.parquet").mkdir()

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            self._files += 1
            path = Path(
                self.input_dir, f"{self._name}.parquet", f"{self._files}.parquet"
            )
            write_rows(path, self._name, rows)
            os.utime(path, (10**9 + self._files,) * 2)

    def run(self, spark, job):
        return job(spark, self.input_dir, self.output_dir, pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.change_logs, "row_changes"),
        (jobs.merge_accounts, "row_changes"),
        (jobs.daily_cash_flow, "bank_transactions"),
        (jobs.allocate_stock, "requests"),
        (jobs.transfer_funds, "requests"),
        (jobs.fulfil_orders, "requests"),
        (jobs.generate_bills, "requests"),
    ],
)
def test_stream_matches_batch_across_micro_batches_duplicates_and_restarts(
    spark, tmp_path, extracts, job, name
):
    tables = generate_edge_case_tables(seed=2)
    # Requests must arrive in order; the other source tables stay shuffled.
    rows = (
        sorted(tables[name], key=lambda row: row[get_key_column(name)])
        if name == "requests"
        else tables[name]
    )
    chunk_size = len(rows) // 3
    source = IncrementalFileSource(tmp_path, name, **tables)
    assert_same_rows(
        source.run(spark, job), to_tuples(job(spark, extracts(**tables | {name: []})))
    )
    source.deliver(rows[:chunk_size], rows[chunk_size // 2 : 2 * chunk_size])
    source.run(spark, job)
    source.deliver(rows[2 * chunk_size :] + rows[:chunk_size])
    assert_same_rows(source.run(spark, job), to_tuples(job(spark, extracts(**tables))))


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_crash_recovery_applies_requests_exactly_once(
    spark, tmp_path, monkeypatch, committed
):
    source = IncrementalFileSource(
        tmp_path, "requests", accounts=table("account_no balance", ("A", 100), ("B", 0))
    )
    source.deliver(
        make_requests("transfer", "from_account to_account amount", ("A", "B", 10))
    )
    source.run(spark, jobs.transfer_funds)
    source.deliver(
        make_requests(
            "transfer", "from_account to_account amount", ("A", "B", 5), first_seq=2
        )
    )
    original_create_text = FolderFileSystem.create_text

    def failing_create_text(fs, name, text):
        if committed:
            original_create_text(fs, name, text)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FolderFileSystem, "create_text", failing_create_text)
        source.run(spark, jobs.transfer_funds)
    balances = dict(
        to_tuples(
            OutputFolder(spark, source.output_dir)["balances"], "account_no balance"
        )
    )
    assert balances == ({"A": 85, "B": 15} if committed else {"A": 90, "B": 10})

    assert_same_rows(
        source.run(spark, jobs.transfer_funds), [("A", 85, 2, 2), ("B", 15, 2, 2)]
    )
    audit_df = OutputFolder(spark, source.output_dir)["balance_audit"]
    assert_same_rows(
        audit_df.select("audit_id", "new_balance"), [(1, 90), (2, 10), (3, 85), (4, 15)]
    )


def test_late_request_is_evaluated_against_current_stock(spark, tmp_path):
    source = IncrementalFileSource(
        tmp_path, "requests", products=table("product_id stock_qty", (1, 10))
    )
    on_time_requests, late_requests = (
        make_requests(
            "place_order", "product_id quantity", (1, 7), (1, 2), first_seq=seq
        )
        for seq in (5, 1)
    )
    source.deliver(on_time_requests, late_requests)
    expected = [
        (5, 1, True, 10, 3),
        (6, 1, True, 3, 1),
        (1, 1, False, 1, 1),
        (2, 1, False, 1, 1),
    ]
    assert_same_rows(source.run(spark, jobs.allocate_stock), expected)


def test_late_change_does_not_restore_deleted_account(spark, tmp_path):
    source = IncrementalFileSource(
        tmp_path,
        "row_changes",
        accounts=table("account_no cust_id balance", ("A", 7, 1), ("B", 8, 1)),
    )
    columns = "seq op account_no"
    common_fields = {"table_name": "accounts", "new_row": {"balance": 2}}
    source.deliver(
        table(columns, (5, "delete", "A"), (6, "delete", "B"), **common_fields),
        table(columns, (4, "update", "A"), (7, "insert", "B"), **common_fields),
    )
    assert to_tuples(source.run(spark, jobs.merge_accounts)) == [("B", 8, 2, None, 7)]


def test_late_transactions_update_past_days_and_undated_transactions_are_quarantined(
    spark, tmp_path
):
    source = IncrementalFileSource(tmp_path, "bank_transactions")
    columns = "txn_id txn_type amount txn_date"
    past_date = datetime(2020, 1, 1)
    recent_txn = ("T2", "interest", 1, datetime(2025, 1, 1))
    undated_txn = ("T3", "deposit", 1, None)
    source.deliver(
        table(
            columns,
            ("T1", "deposit", 9, past_date),
            recent_txn,
            undated_txn,
            account_no="A",
        ),
        table(columns, ("T0", "withdrawal", 4, past_date), undated_txn, account_no="A"),
    )
    expected = [
        ("A", date(2020, 1, 1), 2, 9, 4, 5),
        ("A", date(2025, 1, 1), 1, 0, 0, 0),
    ]
    assert_same_rows(source.run(spark, jobs.daily_cash_flow), expected)
    assert to_tuples(
        OutputFolder(spark, source.output_dir)["undated_transactions"], "txn_id"
    ) == [("T3",)]


def test_micro_batches_enable_aqe_for_skewed_joins(spark, extracts):
    aqe_settings = []

    class ConfigRecordingConsumer(Consumer):
        name, feed = "probe", "requests"

        def apply(self, commit, batch_df, batch_time):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    ConfigRecordingConsumer(spark, extracts(), None).follow(TriggerConfig())
    assert aqe_settings == ["true"]


def test_micro_batches_clean_up_scratch_tables(spark, tmp_path):
    source = IncrementalFileSource(
        tmp_path, "requests", accounts=table("account_no balance", ("A", 100), ("B", 0))
    )
    source.deliver(
        *(
            make_requests(
                "transfer",
                "from_account to_account amount",
                ("A", "B", 1),
                first_seq=seq,
            )
            for seq in (1, 2)
        )
    )
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    tables_before = set(scratch_dir.glob("**/table-*"))
    source.run(spark, jobs.transfer_funds)
    assert set(scratch_dir.glob("**/table-*")) == tables_before
