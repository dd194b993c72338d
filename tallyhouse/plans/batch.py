"""Shared orchestration for the batch runs of the four domains."""

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import find_violations
from tallyhouse.plans.views import View
from tallyhouse.quality.rules import get_constraints_for_tables
from tallyhouse.sources.feeds import partition_requests_by_kind
from tallyhouse.sources.output import Commit, OutputFolder
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import TableSet


@dataclass(frozen=True)
class BatchRun:
    """A domain's end-to-end batch job, published in a single commit.

    Attributes:
        reads: the input tables. Their schemas are validated and constraint violations are reported.
        kinds: the request kinds to process. The request queue is scanned once for all of them.
        replaces: the input tables that ``apply`` writes a new version of.
        apply: writes the updated tables, logs and reports.
        view: the view to publish over the updated tables.
        summarise: builds the run summary from the updated tables and the other published outputs.
    """

    domain: str
    reads: tuple[str, ...]
    kinds: tuple[str, ...]
    replaces: tuple[str, ...]
    apply: Callable[[TableSet, Commit, datetime], None]
    view: View
    summarise: Callable[[TableSet, OutputFolder], DataFrame]

    def execute(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        time: datetime,
    ) -> DataFrame:
        """Run the batch unless it has already been committed, and return its summary."""
        run = Run(spark, f"{self.domain}_batch_run", input_dir, output_dir, time)
        input_tables = dict(zip(self.reads, run.tables.read(*self.reads)))
        if run.pending:
            with run.commit() as commit:
                constraints = get_constraints_for_tables(self.reads)
                commit.replace(
                    f"{self.domain}_violations",
                    lambda: find_violations(input_tables, constraints),
                )
                self.apply(
                    ChainMap(
                        {
                            "requests": partition_requests_by_kind(
                                input_tables["requests"], self.kinds
                            )
                        },
                        run.tables,
                    ),
                    commit,
                    time,
                )
        published = run.published
        current_tables = input_tables | {
            name: published[name] for name in self.replaces
        }
        self.view.publish(current_tables)
        return self.summarise(current_tables, published)
