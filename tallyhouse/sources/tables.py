"""Read and validate the tables in a job's input folder."""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.schemas import (
    EXTRACT_SCHEMAS,
    INSERT_TARGETS,
    LOADED_REVIEWS,
    Columns,
    to_ddl,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class TableSet(Protocol):
    """Any object that looks up tables by name, such as a dict or an input folder."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Tables:
    """Reads the ``<name>.parquet`` extracts in a folder using their declared schemas.

    The folder can also be another job's output: its published tables override the extracts, and the
    remaining tables come from that job's input folder. Rows that the job inserted are included.

    With ``verify``, each table's stored schema is first validated against the declared one. Without it,
    a missing column reads as nulls and a type mismatch fails only at scan time.
    """

    def __init__(self, spark: SparkSession, folder: str, verify: bool = False):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._verify = verify
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def read(self, *names: str) -> list[DataFrame]:
        """Return the named tables in the order given."""
        return [self[name] for name in names]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a file stream, oldest files first."""
        if self._source:
            return self._source.stream(name, files_per_batch)
        reader = self.spark.readStream.schema(to_ddl(EXTRACT_SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob. This glob matches either a directory or a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def folders(self) -> list[str]:
        """Return this folder and all upstream folders that it reads tables from."""
        return [self.folder, *(self._source.folders() if self._source else [])]

    @cached_property
    def _published(self) -> OutputFolder:
        return OutputFolder(self.spark, self.folder)

    @cached_property
    def _source(self) -> "Tables | None":
        source_dir = self._published.manifest.source
        return Tables(self.spark, source_dir, self._verify) if source_dir else None

    def _open(self, name: str) -> DataFrame:
        base_df = self._stored(name)
        inserted_df = (
            self._published.get(INSERT_TARGETS[name])
            if name in INSERT_TARGETS
            else None
        )
        return (
            base_df
            if inserted_df is None
            else base_df.unionByName(inserted_df, allowMissingColumns=True)
        )

    def _stored(self, name: str) -> DataFrame:
        if name in EXTRACT_SCHEMAS and name in self._published:
            # Keep the published types, since a job may have widened a column to fit its results.
            return self._published[name].select(*EXTRACT_SCHEMAS[name])
        if self._source:
            return self._source[name]
        if name == "loaded_reviews":
            return conform_to_schema(
                self.spark.range(0).withColumns(
                    dict.fromkeys(LOADED_REVIEWS, F.lit(None))
                ),
                LOADED_REVIEWS,
            ).limit(0)
        expected_schema = EXTRACT_SCHEMAS[name]
        path = f"{self.folder}/{name}.parquet"
        if self._verify:
            _validate_schema(
                name, dict(self.spark.read.parquet(path).dtypes), expected_schema
            )
        return self.spark.read.schema(to_ddl(expected_schema)).parquet(path)


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the declared columns from ``df`` in order, casting each to its declared type."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def _validate_schema(
    table: str, actual_schema: Columns, expected_schema: Columns
) -> None:
    mismatches = [
        f"{name} is {actual_schema.get(name, 'missing')} but declared as {data_type}"
        for name, data_type in expected_schema.items()
        if actual_schema.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
