"""An output folder with atomic multi-table commits.

Every write goes to a new Parquet folder, ``<table>/<id>``, and becomes visible when a versioned
manifest in ``_commits`` lists it. Nothing is overwritten or deleted, so a job that fails midway
leaves the previous commit intact and can safely be rerun.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import FolderFileSystem
from tallyhouse.sources.schemas import to_ddl
from tallyhouse.sources.scratch import observe_row_count

# Rows to write. Pass a callable if building the DataFrame triggers Spark jobs; it runs in a background thread.
RowSource = DataFrame | Callable[[], DataFrame]

MAX_CONCURRENT_WRITES = 8
# Number of small parts a table accumulates before they are compacted into one.
PARTS_PER_MERGE = 16


class TableOwnershipError(RuntimeError):
    """Raised when a job would overwrite a table that another job published in the same folder."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and part locations. With a ``key``, rows in later parts supersede those in earlier ones."""

    columns: dict[str, str]
    parts: list[str]
    key: list[str] = field(default_factory=list)
    additions: int = 0
    added_rows: int = 0
    writer: str | None = None

    def last_parts(self, count: int = 1) -> "StoredTable":
        """Return a table containing only the ``count`` most recently written parts."""
        return StoredTable(self.columns, self.parts[-count:], self.key)

    def parts_to_merge(self) -> int:
        """Return the number of trailing parts to compact, which keeps streaming tables fast to read.

        Compaction is tiered, so each row is rewritten only a logarithmic number of times.
        """
        num_parts, additions = 1, self.additions
        while additions and additions % PARTS_PER_MERGE == 0:
            num_parts = num_parts + PARTS_PER_MERGE - 1
            additions = additions // PARTS_PER_MERGE
        return num_parts


@dataclass(frozen=True)
class Manifest:
    """Metadata for one commit: the tables, the runs applied so far and their input folder."""

    tables: dict[str, StoredTable] = field(default_factory=dict)
    runs: dict[str, int] = field(default_factory=dict)
    source: str | None = None


class OutputFolder:
    """A snapshot of an output folder at ``version`` (the latest by default), opened by the job ``writer``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int | None = None,
        writer: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.writer = writer
        self._commits = FolderFileSystem(spark, f"{path}/_commits")
        self.version = self._latest_version() if version is None else version
        self.manifest = self._read_manifest() if self.version else Manifest()

    def __contains__(self, table: str) -> bool:
        return table in self.manifest.tables

    def __getitem__(self, table: str) -> DataFrame:
        return self.load(self.manifest.tables[table])

    def get(self, table: str) -> DataFrame | None:
        """Return the table, or None if it has never been written."""
        return self[table] if table in self else None

    def last_added(self, table: str) -> DataFrame:
        """Return the rows from the most recent append to the table."""
        return self.load(self.manifest.tables[table].last_parts())

    def added_rows(self, table: str) -> int:
        """Return the total number of rows ever appended to the table, without scanning it."""
        return self.manifest.tables[table].added_rows if table in self else 0

    def load(self, stored_table: StoredTable) -> DataFrame:
        """Read a stored table, keeping the latest row per key if it has a key."""
        if not stored_table.key or len(stored_table.parts) == 1:
            return self._read(stored_table, stored_table.parts)
        base_df, *update_dfs = (
            self._read(stored_table, [part]) for part in stored_table.parts
        )
        indexed_dfs = (
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(update_dfs)
        )
        latest_df = (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*stored_table.key)
            .agg(F.max_by(F.struct(*stored_table.columns), "_part").alias("_row"))
            .select(
                *(
                    column if column in stored_table.key else f"_row.{column}"
                    for column in stored_table.columns
                )
            )
        )
        return latest_df.unionByName(
            base_df.join(latest_df, stored_table.key, "left_anti")
        )

    @contextmanager
    def commit(
        self, run_id: str | None = None, source: str | None = None
    ) -> Iterator["Commit"]:
        """Open a commit whose writes are published atomically if the block exits without an error.

        Raises FileExistsError if another writer has committed since this folder was opened.
        """
        pool = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        try:
            commit = Commit(self, pool)
            yield commit
            written_tables = commit.finish()
        finally:
            pool.shutdown(cancel_futures=True)
        version = self.version + 1
        manifest = Manifest(
            tables=self.manifest.tables | written_tables,
            runs=self.manifest.runs | ({run_id: version} if run_id else {}),
            source=source or self.manifest.source,
        )
        self._commits.create_text(
            _manifest_name(version), json.dumps(asdict(manifest), indent=1)
        )
        self.version, self.manifest = version, manifest

    def _read(self, stored_table: StoredTable, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(stored_table.columns))
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _read_manifest(self) -> Manifest:
        content = json.loads(self._commits.read_text(_manifest_name(self.version)))
        tables = {
            name: StoredTable(**table) for name, table in content["tables"].items()
        }
        return Manifest(tables, content["runs"], content["source"])

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are consecutive, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._commits.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Commit:
    """A set of writes published atomically. Writes are submitted immediately and run concurrently."""

    def __init__(self, folder: OutputFolder, pool: ThreadPoolExecutor):
        self.folder = folder
        self._pool = pool
        self._writes: dict[str, Future[StoredTable]] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table as this commit will publish it. Blocks until its write completes."""
        return self.folder.load(self._writes[table].result())

    def added(self, table: str) -> DataFrame:
        """Return the rows this commit appends to a table. Blocks until the write completes."""
        return self.folder.load(self._writes[table].result().last_parts())

    def replace(
        self,
        table: str,
        rows: RowSource,
        partition_cols: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, partitioned by ``partition_cols`` and written with Parquet ``options``.

        Raises TableOwnershipError if another job has published the table here, since its rows would be lost.
        """
        existing = self.folder.manifest.tables.get(table)
        if existing and existing.writer != self.folder.writer:
            raise TableOwnershipError(
                f"{self.folder.writer} would drop what {existing.writer} did to {table}; "
                f"give it {self.folder.path} as its input, and another output"
            )

        def write_table(df: DataFrame) -> StoredTable:
            writer = df.write.partitionBy(*partition_cols).options(**options or {})
            return StoredTable(
                dict(df.dtypes),
                [self._write_part(table, writer)],
                writer=self.folder.writer,
            )

        self._start(table, rows, write_table)

    def append(self, table: str, rows: RowSource) -> None:
        """Append ``rows`` to the table, creating it if it does not exist."""
        self._start(table, rows, lambda df: self._extend(table, df, key=[]))

    def upsert(self, table: str, rows: RowSource, key: Sequence[str]) -> None:
        """Upsert ``rows`` by ``key``, which must be non-null and unique within ``rows``."""
        self._start(table, rows, lambda df: self._extend(table, df, list(key)))

    def finish(self) -> dict[str, StoredTable]:
        """Wait for all writes and return the metadata of each written table."""
        return {table: future.result() for table, future in self._writes.items()}

    def _start(
        self, table: str, rows: RowSource, write_fn: Callable[[DataFrame], StoredTable]
    ) -> None:
        if table in self._writes:
            raise ValueError(f"{table} is written twice in one commit")

        @inheritable_thread_target(self.folder.spark)
        def run_write() -> StoredTable:
            return write_fn(rows if isinstance(rows, DataFrame) else rows())

        self._writes[table] = self._pool.submit(run_write)

    def _extend(self, table: str, rows: DataFrame, key: list[str]) -> StoredTable:
        columns = dict(rows.dtypes)
        existing = self.folder.manifest.tables.get(table, StoredTable(columns, [], key))
        if (columns, key) != (existing.columns, existing.key):
            raise ValueError(
                f"rows with columns {columns} and key {key} don't fit {table}"
            )
        parts = list(existing.parts)
        if (num_parts := existing.parts_to_merge()) > 1:
            parts[-num_parts:] = [
                self._write_part(
                    table,
                    _sort_within_partitions(
                        self.folder.load(existing.last_parts(num_parts)), key
                    ).write,
                )
            ]
        observed_df, get_count = observe_row_count(rows)
        parts.append(
            self._write_part(table, _sort_within_partitions(observed_df, key).write)
        )
        return StoredTable(
            existing.columns,
            parts,
            key,
            existing.additions + 1,
            existing.added_rows + get_count(),
            self.folder.writer,
        )

    def _write_part(self, table: str, writer: DataFrameWriter) -> str:
        part = f"{table}/{self.folder.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        writer.parquet(f"{self.folder.path}/{part}")
        return part


def _sort_within_partitions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.sortWithinPartitions(*key) if key else rows


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"
