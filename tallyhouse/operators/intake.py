"""Raw row ingestion: parsing, defaults, validation, key generation and quarantine of rejected rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.parsing import (
    parse_json_array,
    parse_json_object,
    parse_value,
)
from tallyhouse.functions.text import code
from tallyhouse.operators.changes import as_inserts
from tallyhouse.operators.joins import flag_matches, join_lookup, append_rows
from tallyhouse.operators.logs import ChangeLog
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.sources.output import Commit
from tallyhouse.sources.runs import Run
from tallyhouse.sources.schemas import INSERT_TARGETS
from tallyhouse.sources.scratch import checkpoint, write_scratch_table
from tallyhouse.sources.tables import TableSet

ACCEPTED = "outcome = 'accepted'"


class RejectedRowsError(RuntimeError):
    """Raised when a strict load contains rows that fail validation."""


@dataclass(frozen=True)
class Field:
    """A field of a raw row and its validation rules.

    ``default`` is the raw text used when the field is omitted; an explicit null stays null. Values are
    matched against ``allowed`` ignoring case and trailing spaces, and stored with the listed spelling.
    """

    name: str
    data_type: str = "string"
    required: bool = False
    max_length: int | None = None
    allowed: Sequence[str] = ()
    default: str | None = None

    def value(self, raw_value: Column) -> Column:
        """Return the value to store, or null if ``raw_value`` cannot be parsed or is not allowed."""
        if not self.allowed:
            return parse_value(raw_value, self.data_type)
        normalized_values = [allowed_value.lower() for allowed_value in self.allowed]
        canonical_map = F.map_from_arrays(
            F.lit(normalized_values), F.lit(list(self.allowed))
        )
        return F.try_element_at(canonical_map, code(raw_value))


@dataclass(frozen=True)
class Intake:
    """A batch of raw rows, unique by ``seq``, whose ``outcome`` is 'accepted' or the first failed check."""

    rows: DataFrame

    @classmethod
    def from_objects(cls, requests_df: DataFrame, fields: Sequence[Field]) -> "Intake":
        """Parse each ``payload`` as a JSON object, matching fields by name and ignoring unknown keys."""

        def get_raw_value(field: Field) -> Column:
            raw_value = F.try_element_at("_parsed", F.lit(field.name))
            if field.default is None:
                return raw_value
            return F.when(
                F.map_contains_key("_parsed", field.name), raw_value
            ).otherwise(field.default)

        parsed_df = requests_df.withColumn("_parsed", parse_json_object("payload"))
        return cls._validate(
            parsed_df,
            F.isnull("_parsed"),
            {field: get_raw_value(field) for field in fields},
        )

    @classmethod
    def from_arrays(cls, requests_df: DataFrame, fields: Sequence[Field]) -> "Intake":
        """Parse each ``payload`` as a JSON array of exactly these fields, matched by position."""
        parsed_df = requests_df.withColumn("_parsed", parse_json_array("payload"))
        is_malformed = F.expr(f"_parsed IS NULL OR size(_parsed) != {len(fields)}")
        raw_values = {
            field: F.get("_parsed", index) for index, field in enumerate(fields)
        }
        return cls._validate(parsed_df, is_malformed, raw_values)

    @classmethod
    def _validate(
        cls, parsed_df: DataFrame, is_malformed: Column, raw_values: dict[Field, Column]
    ) -> "Intake":
        def conversion_failed(field: Field) -> Column:
            return raw_values[field].isNotNull() & F.isnull(field.name)

        is_missing = _any_of(raw_values[f].isNull() for f in raw_values if f.required)
        is_too_long = _any_of(
            F.length(raw_values[f]) > f.max_length for f in raw_values if f.max_length
        )
        is_unparseable = _any_of(
            conversion_failed(f) for f in raw_values if f.data_type != "string"
        )
        outcome = (
            F.when(is_malformed, "malformed")
            .when(is_missing, "required")
            .when(is_too_long | is_unparseable, "type")
            .when(
                _any_of(conversion_failed(f) for f in raw_values if f.allowed),
                "allowed",
            )
            .otherwise("accepted")
        )
        typed_df = parsed_df.withColumns(
            {field.name: field.value(raw_values[field]) for field in raw_values}
        )
        return cls(typed_df.withColumn("outcome", outcome).drop("_parsed"))

    def refuse(self, reason: str, condition: Column) -> "Intake":
        """Reject the currently accepted rows for which ``condition`` is true."""
        outcome = F.when(F.expr(ACCEPTED) & condition, reason).otherwise(
            F.col("outcome")
        )
        return Intake(self.rows.withColumn("outcome", outcome))

    def refuse_orphans(self, parent_df: DataFrame, key: str) -> "Intake":
        """Reject rows whose ``key`` is not in ``parent_df``."""
        flagged = Intake(flag_matches(self.rows, parent_df, key, "_known"))
        return Intake(
            flagged.refuse("orphan", F.expr("NOT _known")).rows.drop("_known")
        )

    def refuse_duplicates(
        self, existing_df: DataFrame, *unique_keys: Column
    ) -> "Intake":
        """Reject rows that share any of ``unique_keys`` with ``existing_df`` or an earlier accepted row.

        Each expression must be valid for both these rows and ``existing_df``. Nulls never count as duplicates.
        """
        df = checkpoint(self.rows)
        flagged_df, duplicate_conditions = df, []
        for index, key in enumerate(unique_keys):
            candidates_df = df.filter(F.expr(ACCEPTED) & key.isNotNull())
            first_df = write_scratch_table(
                candidates_df.groupBy(key.alias("_value")).agg(
                    F.min("seq").alias("seq")
                )
            )
            conflicts_df = join_lookup(
                existing_df.select(key.alias("_value")), first_df, "_value", "semi"
            ).distinct()
            flag_col = f"_first_{index}"
            flagged_df = flag_matches(
                flagged_df,
                first_df.join(conflicts_df, "_value", "anti"),
                "seq",
                flag_col,
            )
            duplicate_conditions.append(key.isNotNull() & ~F.col(flag_col))
        return Intake(
            Intake(flagged_df)
            .refuse("duplicate", _any_of(duplicate_conditions))
            .rows.select(df.columns)
        )

    def with_new_keys(self, key: str, max_key: Column) -> "Intake":
        """Assign consecutive keys to the accepted rows in ``seq`` order, starting after ``max_key``.

        Rows that already have a key keep it, and generated keys also start after those.
        """
        if key not in self.rows.columns:
            return Intake(
                assign_ids(self.rows, key, ["seq"], max_key, F.expr(ACCEPTED))
            )
        df = checkpoint(self.rows)
        max_key = F.greatest(max_key, df.filter(ACCEPTED).agg(F.max(key)).scalar())
        keyed_df = assign_ids(
            df, "_new", ["seq"], max_key, F.expr(f"{ACCEPTED} AND {key} IS NULL")
        )
        return Intake(keyed_df.withColumn(key, F.coalesce(key, "_new")).drop("_new"))

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed every check."""
        return self.rows.filter(ACCEPTED).drop("outcome", "payload")

    @property
    def refused(self) -> DataFrame:
        """The ``seq``, ``payload`` and ``reason`` of the rejected rows."""
        return self.rows.filter(f"NOT {ACCEPTED}").selectExpr(
            "seq", "payload", "outcome AS reason"
        )

    def outcomes(self, *output_cols: str) -> DataFrame:
        """Return each row's ``seq``, ``outcome`` and ``output_cols``, which are null for rejected rows."""
        output_exprs = (
            f"IF({ACCEPTED}, {column}, NULL) AS {column}" for column in output_cols
        )
        return self.rows.selectExpr("seq", "outcome", *output_exprs)


@dataclass(frozen=True)
class LoadJob:
    """A job that validates raw rows and loads them into one ``table``.

    Attributes:
        judge: reads the requests and validates them against the relevant tables.
        shown: the columns included in the outcome of an accepted row.
        dated: an optional column to set to the run timestamp.
        audit: an optional change log that records the inserts.
    """

    name: str
    table: str
    judge: Callable[[TableSet], Intake]
    shown: tuple[str, ...]
    dated: str | None = None
    audit: ChangeLog | None = None

    def insert(
        self, commit: Commit, intake: Intake, existing_df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Write ``<name>_outcomes``, ``<name>_quarantine`` and the audit log; return ``existing_df`` plus new rows.

        New rows for append-only tables are written here. The caller must overwrite any other table.
        """
        commit.append(f"{self.name}_quarantine", intake.refused)
        commit.append(f"{self.name}_outcomes", intake.outcomes(*self.shown))
        new_df = (
            intake.accepted.withColumn(self.dated, timestamp_ntz_lit(run_time))
            if self.dated
            else intake.accepted
        )
        if self.audit:
            self.audit.record(commit, as_inserts(new_df, run_time))
        if self.table in INSERT_TARGETS:
            commit.append(
                INSERT_TARGETS[self.table], new_df.select(existing_df.columns)
            )
        return append_rows(existing_df, new_df)

    def publish(self, run: Run, strict: bool) -> DataFrame:
        """Execute the load as a standalone run, unless it has already completed, and return its outcomes.

        A ``strict`` load raises RejectedRowsError and writes nothing if any row is rejected.
        """
        if run.pending:
            tables = run.with_inserted_rows()
            intake = Intake(checkpoint(self.judge(tables).rows))
            if strict and (rejected_count := intake.refused.count()):
                raise RejectedRowsError(f"{self.name} refused {rejected_count} rows")
            with run.commit() as commit:
                updated_df = self.insert(commit, intake, tables[self.table], run.time)
                if self.table not in INSERT_TARGETS:
                    commit.replace(self.table, updated_df)
        return run.published.last_added(f"{self.name}_outcomes")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
