"""Idempotent job runs that read an input folder and publish to an output folder."""

import logging
from collections import ChainMap
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.schemas import INSERT_TARGETS
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Tables

logger = logging.getLogger(__name__)


def open_output(tables: Tables, output_dir: str | None, job: str) -> OutputFolder:
    """Open a job's output folder, defaulting to a new scratch path if ``output_dir`` is not given."""
    path = (
        str(output_dir).rstrip("/")
        if output_dir
        else new_scratch_path(tables.spark, job)
    )
    if path in tables.folders():
        raise ValueError(
            f"{job} reads {path} and leaves its input untouched; choose another output"
        )
    return OutputFolder(tables.spark, path, writer=job)


class Run:
    """A job run, identified by its job, input folder, run time and parameters, and committed at most once.

    A job executes only while the run is ``pending``. Repeating a committed run is therefore
    a no-op, and retrying a failed run restarts it from the beginning.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        input_dir: str,
        output_dir: str | None,
        time: datetime,
        **parameters: object,
    ):
        self.job = job
        self.time = time
        self.tables = Tables(spark, input_dir, verify=True)
        self.output = open_output(self.tables, output_dir, job)
        arguments = ", ".join(f"{name}={value}" for name, value in parameters.items())
        self._identity = (
            f"{job}({arguments}) at {time.isoformat()} on {self.tables.folder}"
        )
        if not self.pending:
            logger.warning(
                "%s has been published before and is not applied again", self._identity
            )

    @property
    def pending(self) -> bool:
        """Whether this run has yet to be committed."""
        return self._identity not in self.output.manifest.runs

    def with_inserted_rows(self) -> ChainMap[str, DataFrame]:
        """Return the input tables unioned with the rows that earlier runs inserted in the output folder.

        Those rows persist regardless of this run, so it must not reuse their keys.
        """
        combined_tables = {
            table: self.tables[table].unionByName(
                self.output[insert_table], allowMissingColumns=True
            )
            for table, insert_table in INSERT_TARGETS.items()
            if insert_table in self.output
        }
        return ChainMap(combined_tables, self.tables)

    def commit(self) -> AbstractContextManager[Commit]:
        """Open a commit that atomically publishes the run's tables and records the run in the manifest."""
        return self.output.commit(self._identity, self.tables.folder)

    @property
    def published(self) -> OutputFolder:
        """The output folder at the version this run committed, even if later runs have committed since."""
        version = self.output.manifest.runs[self._identity]
        if version == self.output.version:
            return self.output
        return OutputFolder(self.output.spark, self.output.path, version)
