"""Helpers for writing, reading and comparing small test tables."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import EXTRACT_SCHEMAS, to_ddl


def sample_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(columns: str, *rows: tuple, **common_values: object) -> list[dict]:
    """Build row dicts from space-separated column names, value tuples and values common to all rows."""
    return [
        dict(zip(columns.split(), row, strict=True), **common_values) for row in rows
    ]


def make_requests(
    kind: str, columns: str, *rows: tuple, first_seq: int = 1
) -> list[dict]:
    """Build requests of one kind, assigning consecutive ``seq`` values in input order."""
    numbered_requests = enumerate(table(columns, *rows, kind=kind), first_seq)
    return [{**request, "seq": seq} for seq, request in numbered_requests]


@cache
def arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(EXTRACT_SCHEMAS[name])))


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(name)), path)


def write_extracts(
    data_dir: Path, tables: Mapping[str, list[dict]], leave_out: str | None = None
) -> str:
    for name in EXTRACT_SCHEMAS.keys() - {leave_out}:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of extracts."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table, columns: str | None = None) -> list[tuple]:
    """Collect rows as tuples, preserving order and selecting only the space-separated ``columns`` if given."""
    rows = rows.select(columns.split()) if columns else rows
    arrow_table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to 12 significant digits."""

    def count_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_counts = count_rows(to_tuples(actual))
    expected_counts = count_rows(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}, missing: {list(expected_counts - actual_counts)[:5]}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, to_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
