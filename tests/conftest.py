"""Shared fixtures for the Spark session and test datasets."""

from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.slices import MIN_ROWS_SETTING
from tallyhouse.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.data import sample_dir, settings, write_extracts


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with settings(spark, {MIN_ROWS_SETTING: "2"}):
        yield


@pytest.fixture
def extracts(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given rows to a new extracts folder; omitted tables are empty."""
    counter = count()
    return lambda **tables: write_extracts(
        tmp_path / f"extracts-{next(counter)}", tables
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request, extracts) -> str:
    """Parametrize over realistic sample data, edge-case data with a low hot-key threshold, and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
        return request.getfixturevalue("awkward")
    return sample_dir("sf0.01") if request.param == "sample" else extracts()
