"""Test that an output folder is modified only through atomic commits."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.sources import output as output_module
from tallyhouse.sources.output import OutputFolder
from tests.support.data import assert_same_rows


def test_tables_are_visible_to_readers_only_after_commit(spark, tmp_path):
    with OutputFolder(spark, tmp_path).commit() as commit:
        commit.replace("state", spark.range(2))
        commit.append("log", lambda: spark.range(3))
        assert commit["state"].count() == 2
        assert "state" not in OutputFolder(spark, tmp_path)
    reader = OutputFolder(spark, tmp_path)
    assert (reader["state"].count(), reader["log"].count(), reader.get("other")) == (
        2,
        3,
        None,
    )


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with output.commit() as commit:
        commit.append("log", spark.range(1))
    with pytest.raises(PySparkException), output.commit() as commit:
        commit.append("log", spark.range(5))
        commit.replace(
            "state", spark.range(1).select(F.raise_error("stop").cast("int").alias("x"))
        )
    reader = OutputFolder(spark, tmp_path)
    assert (reader.version, reader["log"].count(), "state" in reader) == (1, 1, False)


def test_previous_versions_remain_readable(spark, tmp_path):
    for size in range(1, 6):
        with OutputFolder(spark, tmp_path).commit() as commit:
            commit.replace("state", spark.range(size))
            commit.append("log", spark.range(size))
    latest = OutputFolder(spark, tmp_path)
    version_2 = OutputFolder(spark, tmp_path, version=2)
    assert (
        latest["state"].count(),
        latest["log"].count(),
        latest.last_added("log").count(),
    ) == (5, 15, 5)
    assert (version_2["state"].count(), version_2["log"].count()) == (2, 3)


def test_upserts_replace_rows_by_key_and_are_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(output_module, "PARTS_PER_MERGE", 2)
    output = OutputFolder(spark, tmp_path)
    expected = {}
    for step in range(6):
        changes = {step: step, step // 2: -step, 99: None}
        expected |= changes
        with output.commit() as commit:
            commit.upsert(
                "state", spark.createDataFrame(changes.items(), "k int, v int"), ["k"]
            )
        assert_same_rows(output["state"], expected.items())
        assert len(output.manifest.tables["state"].parts) <= 3


def test_appends_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(output_module, "PARTS_PER_MERGE", 3)
    output = OutputFolder(spark, tmp_path)
    for step in range(13):
        with output.commit() as commit:
            commit.append("log", spark.range(2 * step, 2 * step + 2, numPartitions=1))
    # Compaction leaves three parts, holding 9, 3 and 1 appends respectively.
    assert (len(output.manifest.tables["log"].parts), output.added_rows("log")) == (
        3,
        26,
    )
    assert_same_rows(output["log"], [(i,) for i in range(26)])
    assert_same_rows(output.last_added("log"), [(24,), (25,)])


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_writer = OutputFolder(spark, tmp_path)
    first_writer = OutputFolder(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.replace("state", spark.range(1))
    with pytest.raises(FileExistsError), stale_writer.commit() as commit:
        commit.replace("state", spark.range(2))
    assert OutputFolder(spark, tmp_path)["state"].count() == 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with output.commit() as commit:
        commit.append("log", spark.range(1))
    with pytest.raises(ValueError, match="don't fit log"), output.commit() as commit:
        commit.append("log", spark.range(1).toDF("other"))
