"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tallyhouse.catalog import GROUPS, get_jobs
from tallyhouse.cli import main
from tallyhouse.sources.output import OutputFolder
from tests.support.data import make_requests, sample_dir, table, to_tuples


def test_report_is_printed_to_stdout(spark, capsys):
    main(
        [
            "retail",
            "top_customers",
            "--input-dir",
            sample_dir("sf0.001"),
            "--places",
            "1",
        ]
    )
    assert "total_spent" in capsys.readouterr().out


def test_job_stamps_changes_with_run_time_and_writes_result(spark, extracts, tmp_path):
    input_dir = extracts(
        people=table("person_id", (1,)),
        requests=make_requests("verify_kyc", "person_id", (1,)),
    )
    output_dir = f"{tmp_path}/out"
    result_dir = f"{tmp_path}/result"
    dir_args = [
        "--input-dir",
        input_dir,
        "--output-dir",
        output_dir,
        "--result-dir",
        result_dir,
    ]
    main(["bank", "verify_kyc", *dir_args, "--run-time", "2026-02-03T04:05"])
    assert to_tuples(spark.read.parquet(result_dir)) == [(1, "verified", True)]
    changes_df = OutputFolder(spark, output_dir)["verify_kyc_changes"]
    assert to_tuples(changes_df, "new_row.kyc_status changed_at") == [
        ("verified", datetime(2026, 2, 3, 4, 5))
    ]


def test_run_sql_joins_flattened_tables_and_views(spark, extracts, tmp_path):
    input_dir = extracts(
        products=table("product_id category_id stock_qty", (1, 1, 0)),
        order_items=table(
            "item_id product_id review", (1, 1, {"rating": 4}), (2, 1, None)
        ),
    )
    statement = "SELECT stock_status, rating FROM vw_stock_status JOIN reviews USING (product_id)"
    main(
        [
            "plans",
            "run_sql",
            "--input-dir",
            input_dir,
            "--statement",
            statement,
            "--result-dir",
            f"{tmp_path}/r",
        ]
    )
    assert to_tuples(spark.read.parquet(f"{tmp_path}/r")) == [("OUT OF STOCK", 4)]


def test_streaming_job_processes_available_input(spark, tmp_path):
    dir_args = ["--input-dir", sample_dir("sf0.001"), "--output-dir", str(tmp_path)]
    main(["streaming", "daily_cash_flow", *dir_args, "--files-per-batch", "1"])
    assert not OutputFolder(spark, tmp_path)["daily_cash_flow"].isEmpty()


@pytest.mark.parametrize("group", GROUPS)
def test_help_lists_every_job(capsys, group):
    with pytest.raises(SystemExit):
        main([group, "--help"])
    help_text = capsys.readouterr().out
    assert get_jobs(group) and all(name in help_text for name in get_jobs(group))
