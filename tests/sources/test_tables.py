"""Test reading extract directories and resolving the shared scratch directory for intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.bank import jobs as bank
from tallyhouse.plans import jobs as plans
from tallyhouse.sources.schemas import EXTRACT_SCHEMAS
from tallyhouse.sources.scratch import get_scratch_dir
from tallyhouse.sources.tables import SchemaError, Tables
from tests.support.data import make_requests, sample_dir, table, to_tuples


def test_sample_tables_match_declared_schemas(spark):
    tables = Tables(spark, sample_dir("sf0.001"), verify=True)
    assert {
        name: dict(tables[name].dtypes) for name in EXTRACT_SCHEMAS
    } == EXTRACT_SCHEMAS


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda loans: loans.drop_columns("principal"), "principal is missing"),
        (
            lambda loans: loans.set_column(0, "loan_id", pa.array([], pa.string())),
            "loan_id is string",
        ),
    ],
)
def test_schema_mismatch_fails_job_before_writing(
    spark, extracts, tmp_path, damage, message
):
    input_dir = extracts()
    path = Path(input_dir, "loans.parquet")
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaError, match=message):
        plans.build_domain_databases(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_job_output_can_be_used_as_downstream_input(spark, extracts, tmp_path):
    input_dir = extracts(
        people=table("person_id full_name kyc_status", (1, "Ada", "pending")),
        accounts=table(
            "account_no cust_id type_id balance status", ("A", 1, 1, 50, "active")
        ),
        requests=make_requests("verify_kyc", "person_id", (1,)),
    )
    bank.verify_kyc(spark, input_dir, tmp_path / "first")
    bank.freeze_low_balance(spark, tmp_path / "first", tmp_path / "second")
    assert bank.net_worth(spark, input_dir).isEmpty()
    assert to_tuples(bank.net_worth(spark, tmp_path / "second"), "net_worth") == [(50,)]
    changes_df = bank.compare_snapshots(spark, input_dir, tmp_path / "second")
    assert to_tuples(changes_df) == [("A", "update", 50, "active", 50, "frozen")]
    with pytest.raises(ValueError, match="leaves its input untouched"):
        bank.verify_kyc(spark, tmp_path / "second", input_dir)


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("/shared/checkpoints")
    get_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session(None))
