"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import FolderFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE_KEY = "tallyhouse.scratchScope"

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tallyhouse-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    observed_df, get_count = observe_row_count(df)
    return checkpoint(observed_df), get_count()


def write_scratch_table(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that Spark plans with accurate size statistics.

    A checkpoint is cheaper but keeps the size estimate of its plan. Iterative jobs need the actual size
    because every join inflates that estimate. So does the small side of a join: Spark then broadcasts
    it if it is under the threshold, whereas adaptive execution would first shuffle the large side.
    The table is partitioned by ``partition_cols``, if given.
    """
    spark = df.sparkSession
    scope = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    path = new_scratch_path(spark, f"{scope}/table" if scope else "table")
    df.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Scope the scratch tables of this thread, and of the writes it starts, to a directory deleted on exit."""
    scope = f"scope-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        FolderFileSystem(spark, get_scratch_dir(spark)).remove_folder(scope)


def write_scratch_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` as a scratch table and count its rows in the same pass."""
    observed_df, get_count = observe_row_count(df)
    return write_scratch_table(observed_df), get_count()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``df`` with an observation attached, and a callable that returns its row count after an action."""
    observation = Observation()
    return (
        df.observe(observation, F.expr("count(*) AS rows")),
        lambda: observation.get["rows"],
    )
