"""Append-only logs with gapless sequential IDs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import filter_by_keys_with_pushdown
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.sources.feeds import get_table_changes
from tallyhouse.sources.output import Commit, RowSource
from tallyhouse.sources.runs import open_output
from tallyhouse.sources.schemas import Columns
from tallyhouse.sources.scratch import write_scratch_table
from tallyhouse.sources.tables import Tables, conform_to_schema


def filter_unlogged_rows(
    df: DataFrame, log_df: DataFrame | None, key: str
) -> DataFrame:
    """Return the rows whose ``key`` does not appear anywhere in the full history of ``log_df``.

    Keys increase over time, so Parquet statistics let the scan skip nearly all of a long log. The
    remaining entries are filtered to the keys in ``df`` before the anti join.
    """
    if log_df is None:
        return df
    df = write_scratch_table(df)
    return df.join(
        filter_by_keys_with_pushdown(log_df.select(key), df, key), key, "anti"
    ).select(df.columns)


def append_entries(
    commit: Commit,
    log_name: str,
    entries: RowSource,
    id_column: str,
    order_by: Sequence[str],
    cluster_by: str | None = None,
) -> None:
    """Append ``entries`` to a log, with a leading ID column that continues its sequence in ``order_by`` order.

    With ``cluster_by``, each new file covers one narrow range of that column, so lookups on it skip most files.
    """

    def build_numbered_entries() -> DataFrame:
        df = entries if isinstance(entries, DataFrame) else entries()
        df = assign_ids(
            df, id_column, order_by, commit.folder.added_rows(log_name)
        ).select(id_column, *df.columns)
        return df.orderBy(cluster_by, id_column) if cluster_by else df

    commit.append(log_name, build_numbered_entries)


@dataclass(frozen=True)
class ChangeLog:
    """A log of the entries that ``rule`` derives from changes to ``table``, regardless of their source.

    An entry's ``source`` is 'request' if a job made the change, and 'feed' if it came from the change feed.
    ``step`` optionally names the column that orders the entries within one request.
    """

    name: str
    id_column: str
    table: str
    rule: Callable[[DataFrame], DataFrame]
    columns: Columns = field(hash=False)
    step: str | None = None

    def record(self, commit: Commit, changes: RowSource) -> None:
        """Append the entries for the changes that a job makes in this commit."""

        def build_entries() -> DataFrame:
            return self._stored(
                self.rule(changes if isinstance(changes, DataFrame) else changes()),
                "request",
            )

        append_entries(
            commit,
            self.name,
            build_entries,
            self.id_column,
            ["seq", self.step] if self.step else ["seq"],
        )

    def extend(self, commit: Commit, feed_df: DataFrame) -> None:
        """Append an entry for each change in the feed that requires one and has not been logged yet."""

        def build_new_entries() -> DataFrame:
            logged_df = (
                commit.folder[self.name].filter("source = 'feed'")
                if self.name in commit.folder
                else None
            )
            entries_df = filter_unlogged_rows(
                self._from_feed(feed_df).distinct(), logged_df, "seq"
            )
            return self._stored(
                (
                    entries_df.withColumn(self.step, F.lit(None))
                    if self.step
                    else entries_df
                ),
                "feed",
            )

        append_entries(commit, self.name, build_new_entries, self.id_column, ["seq"])

    def catch_up(self, tables: Tables, output_dir: str | None) -> DataFrame:
        """Sync the log in ``output_dir`` with the change feed, and return all entries sourced from the feed."""
        output = open_output(tables, output_dir, self.name)
        with output.commit() as commit:
            self.extend(commit, tables["row_changes"])
        feed_schema = {
            self.id_column: "bigint",
            **dict(self._from_feed(tables["row_changes"]).dtypes),
        }
        return conform_to_schema(
            output[self.name].filter("source = 'feed'"), feed_schema
        )

    def _from_feed(self, feed_df: DataFrame) -> DataFrame:
        return self.rule(get_table_changes(feed_df, self.table))

    def _stored(self, entries_df: DataFrame, source: str) -> DataFrame:
        return conform_to_schema(
            entries_df.withColumn("source", F.lit(source)),
            {"source": "string", "seq": "bigint", **self.columns},
        )
