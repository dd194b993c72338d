"""Bulk updates and deletes. Tables are immutable, so each operation returns a new snapshot and its changes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.nulls import coalesce_false, coalesce_zero
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import write_scratch_and_count, write_scratch_table

# Maximum row count at which an update's source is small enough for Spark to broadcast.
SMALL_SOURCE_ROWS = 500_000


class BlockedDeleteError(RuntimeError):
    """Raised when a strict delete matches rows that still have child rows."""


@dataclass(frozen=True)
class UpdateResult:
    """An update's result. ``rows`` holds all rows after the update, plus source columns, ``old_row`` and ``updated``."""

    rows: DataFrame
    columns: Sequence[str]

    @property
    def table(self) -> DataFrame:
        """The table snapshot after the update."""
        return self.rows.select(*self.columns)

    @property
    def changes(self) -> DataFrame:
        """The key and the before and after images of every updated row."""
        updated_df = self.rows.filter("updated").withColumn(
            "new_row", _build_row_image(self.columns)
        )
        return updated_df.selectExpr(
            self.columns[0], "'update' AS op", "old_row", "new_row"
        )


@dataclass(frozen=True)
class DeleteResult:
    """A delete's result. ``matches`` holds the ``rows`` that met the condition, with ``outcome`` 'deleted' or 'blocked'."""

    rows: DataFrame
    matches: DataFrame

    @property
    def blocked(self) -> DataFrame:
        """The matched rows that were not deleted because they have child rows."""
        return self.matches.filter("outcome = 'blocked'")

    @property
    def table(self) -> DataFrame:
        """The table snapshot after the delete."""
        key = self.rows.columns[0]
        return self.rows.join(
            self.matches.filter("outcome = 'deleted'").select(key), key, "anti"
        )

    @property
    def changes(self) -> DataFrame:
        """The key and the before image of every deleted row."""
        columns = self.rows.columns
        deleted_df = self.matches.filter("outcome = 'deleted'").withColumn(
            "old_row", _build_row_image(columns)
        )
        return deleted_df.selectExpr(columns[0], "'delete' AS op", "old_row")

    def require_unblocked(self) -> None:
        """Raise BlockedDeleteError if any matched row has child rows."""
        if blocked_count := self.blocked.count():
            raise BlockedDeleteError(
                f"{blocked_count} rows to delete still have children"
            )


def update_where(
    target_df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    source: DataFrame | None = None,
) -> UpdateResult:
    """Update the rows where ``condition`` is true. All expressions are evaluated against the pre-update row.

    Expressions can also reference the columns of ``source``. Its first column is the join key, which
    must be unique and have the same name as a column of ``target_df``.
    """
    df = target_df if source is None else _join_source(target_df, source)
    flagged_df = df.withColumns(
        {
            "updated": coalesce_false(condition),
            "old_row": _build_row_image(target_df.columns),
        }
    )
    new_values = {
        name: F.when(F.col("updated"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return UpdateResult(flagged_df.withColumns(new_values), target_df.columns)


def update_by_keys(
    target_df: DataFrame,
    keys_df: DataFrame,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> UpdateResult:
    """Update the rows whose key is in ``keys_df`` and that satisfy ``condition``.

    ``keys_df`` has a single column, named after the join key in ``target_df``, and may contain duplicates.
    """
    should_update = (
        F.col("_listed") if condition is None else F.col("_listed") & condition
    )
    return update_where(
        target_df,
        should_update,
        assignments,
        keys_df.distinct().withColumn("_listed", F.lit(True)),
    )


def delete_where(
    target_df: DataFrame,
    condition: Column,
    children: Mapping[str, Column],
    source: DataFrame | None = None,
) -> DeleteResult:
    """Delete the rows where ``condition`` is true, unless they have child rows. The first column is the key.

    ``children`` maps a column name to a count expression for each type of child. The expressions can
    reference the columns of ``source``, which is joined as in ``update_where``, but only to the matched
    rows. Deletes do not cascade.
    """
    matches_df = target_df.filter(condition)
    if source is not None:
        matches_df = join_lookup(matches_df, source, source.columns[0])
    has_no_children = " AND ".join(f"{name} = 0" for name in children) or "true"
    child_counts = {
        name: coalesce_zero(count).cast("bigint") for name, count in children.items()
    }
    outcome = F.expr(f"IF({has_no_children}, 'deleted', 'blocked')")
    return DeleteResult(
        target_df,
        write_scratch_table(
            matches_df.withColumns(child_counts).withColumn("outcome", outcome)
        ),
    )


def publish_mutation(
    run: Run, table_name: str, mutation: UpdateResult | DeleteResult
) -> None:
    """Publish the table's new snapshot and append the row images to ``<job>_changes``, once per run."""
    if run.pending:
        with run.commit() as commit:
            commit.replace(table_name, mutation.table)
            changes_df = mutation.changes.withColumn(
                "changed_at", timestamp_ntz_lit(run.time)
            )
            commit.append(f"{run.job}_changes", changes_df)


def _join_source(target_df: DataFrame, source: DataFrame) -> DataFrame:
    """Join ``source`` to the target, materialising the result if the join would shuffle the target.

    The new snapshot, its change log and the report all read this join.
    """
    materialized_df, row_count = write_scratch_and_count(source)
    joined_df = join_lookup(target_df, materialized_df, source.columns[0])
    return (
        joined_df if row_count <= SMALL_SOURCE_ROWS else write_scratch_table(joined_df)
    )


def _build_row_image(columns: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(columns)})")
