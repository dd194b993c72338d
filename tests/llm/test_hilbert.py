import itertools
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.hilbert import assign_shards, curve_index, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus
from tests.support.data import to_tuples


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            rng.random(),
            "hot" if doc_id % 3 == 0 else f"s{rng.randrange(200):03}",
            rng.randrange(1, 50),
        )
        for doc_id in range(4001)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, x double, source string, bytes int"
    )


@pytest.mark.parametrize("width, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, width, bits):
    grid_df = spark.createDataFrame(
        list(itertools.product(range(1 << bits), repeat=width))
    )
    cells = sorted(
        to_tuples(
            grid_df.select(
                curve_index([F.col(name) for name in grid_df.columns], bits), "*"
            )
        )
    )
    assert [index for index, *_ in cells] == list(range(1 << width * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in itertools.pairwise(cells)
    )


def test_shards_are_balanced_contiguous_curve_ranges(points):
    rows = sorted(
        to_tuples(
            assign_shards(points, ["x", "source"], 16), "shard slot curve_index doc_id"
        )
    )
    assert [row[2:] for row in rows] == sorted(row[2:] for row in rows)
    for _, shard_rows in itertools.groupby(rows, key=lambda row: row[0]):
        assert [row[1] for row in shard_rows] in (list(range(250)), list(range(251)))


def test_shard_weights_are_within_one_row_of_mean(points):
    totals = dict(
        assign_shards(points, ["x"], 7, weight=F.col("bytes"))
        .groupBy("shard")
        .sum("bytes")
        .collect()
    )
    assert sorted(totals) == list(range(7))
    assert all(abs(total - sum(totals.values()) / 7) < 50 for total in totals.values())


def test_filter_on_either_dimension_skips_most_files(points, tmp_path):
    write_shards(
        assign_shards(points, ["x", "source"], 16),
        str(tmp_path / "shards"),
        rows_per_file=64,
    )
    files = [
        pq.read_table(path).to_pydict() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sum(len(file["x"]) for file in files) == 4001 and len(files) == 64
    for column, value in (
        ("x", 0.3),
        ("x", 0.8),
        ("source", "s050"),
        ("source", "s170"),
    ):
        assert (
            sum(min(file[column]) <= value <= max(file[column]) for file in files)
            < len(files) / 3
        )


def test_assign_shards_preserves_duplicates_nulls_and_extra_columns(spark):
    df = with_conflicting_columns(
        spark.createDataFrame(
            [(1, None)] * 5 + [(None, "a")], "doc_id long, lang string"
        )
    )
    sharded_df = assign_shards(df, ["lang"], 2)
    assert set(sharded_df.columns) == {*df.columns, "curve_index"}
    assert sorted(to_tuples(sharded_df, "shard slot row")) == [
        (shard, slot, "extra") for shard in (0, 1) for slot in range(3)
    ]


def test_job_reports_size_checksum_and_shard_per_document(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 3
    slots_by_shard = defaultdict(list)
    for row in jobs.hilbert_shards(spark, write_corpus(tmp_path, texts)).collect():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 1,
            zlib.crc32(data),
            "rows",
            None,
        )
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(16)) and all(
        sorted(slots) in ([0, 1], [0, 1, 2]) for slots in slots_by_shard.values()
    )
