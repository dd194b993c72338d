"""Table constraint checks. Parquet does not enforce constraints, so violations are reported as rows.

Every check returns the columns ``table_name``, ``rule``, ``column_name``, ``row_key`` (the violating
row's first column as a string), ``parent_key``, ``bad_value``, ``observed`` (a length or a row
count) and ``allowed_max`` (the limit on ``observed``).
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.text import code, normalize_code_sql
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.sources.tables import TableSet


@dataclass(frozen=True)
class Constraint:
    """A constraint on a column. ``column`` can be a nested field (``a.b``) of a struct or an array of structs."""

    rule: ClassVar[str]
    table: str
    column: str

    def report(self, observed: str = "NULL", allowed_max: int | str = "NULL") -> str:
        """Return the SQL expression that builds the violation struct for the current row."""
        return f"""named_struct(
            'table_name', '{self.table}', 'rule', '{self.rule}', 'column_name', '{self.column}',
            'row_key', CAST(_key AS string), 'parent_key', _holder, 'bad_value', CAST({self.column} AS string),
            'observed', CAST({observed} AS bigint), 'allowed_max', CAST({allowed_max} AS bigint))"""


@dataclass(frozen=True)
class ValueConstraint(Constraint, ABC):
    """A constraint checked on each value independently. Value constraints on the same table share a scan."""

    @abstractmethod
    def broken(self) -> str:
        """Return a SQL predicate that is true for rows that violate the constraint."""

    def violation(self) -> str:
        """Return the SQL expression for a violating row's violation struct."""
        return self.report()


@dataclass(frozen=True)
class Required(ValueConstraint):
    """The value must not be null. If ``kinds`` is set, only rows of those kinds are checked."""

    rule = "required"
    kinds: Sequence[str] = ()

    def broken(self) -> str:
        kind_filter = (
            f"{normalize_code_sql('kind')} IN ({_to_sql_literals(self.kinds)})"
            if self.kinds
            else "true"
        )
        return f"{self.column} IS NULL AND {kind_filter}"


@dataclass(frozen=True)
class Allowed(ValueConstraint):
    """The value must be null or one of ``codes``, ignoring case and trailing spaces."""

    rule = "allowed"
    codes: Sequence[str]

    def broken(self) -> str:
        return (
            f"{normalize_code_sql(self.column)} NOT IN ({_to_sql_literals(self.codes)})"
        )


@dataclass(frozen=True)
class InRange(ValueConstraint):
    """The value must be null or between ``lowest`` and ``highest`` inclusive."""

    rule = "range"
    lowest: int
    highest: int

    def broken(self) -> str:
        return f"{self.column} NOT BETWEEN {self.lowest} AND {self.highest}"


@dataclass(frozen=True)
class MaxLength(ValueConstraint):
    """The value must be null or have at most ``size`` code points."""

    rule = "length"
    size: int

    def broken(self) -> str:
        return f"length({self.column}) > {self.size}"

    def violation(self) -> str:
        return self.report(f"length({self.column})", self.size)


@dataclass(frozen=True)
class RelationalConstraint(Constraint, ABC):
    """A constraint that compares rows with each other."""

    @abstractmethod
    def violations(self, df: DataFrame, tables: TableSet) -> DataFrame:
        """Return the violations in ``df``, which holds the table's rows or its exploded array elements."""


@dataclass(frozen=True)
class PrimaryKey(RelationalConstraint):
    """The value must be non-null and unique. Each violating value is reported once."""

    rule = "primary_key"

    def violations(self, df: DataFrame, tables: TableSet) -> DataFrame:
        invalid_keys_df = self._broken(df).withColumns(
            {"_key": F.col(self.column), "_holder": F.expr("string(NULL)")}
        )
        return invalid_keys_df.selectExpr(f"inline(array({self.report('count', 1)}))")

    def _broken(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(self.column)
            .count()
            .filter(f"count > 1 OR {self.column} IS NULL")
        )


@dataclass(frozen=True)
class NestedKey(PrimaryKey):
    """The primary key of a nested table. Each violating value is reported once per parent row that contains it."""

    def violations(self, df: DataFrame, tables: TableSet) -> DataFrame:
        invalid_df = join_lookup(
            df, self._broken(df), self.column, "inner", match_nulls=True
        )
        return invalid_df.selectExpr(f"inline(array({self.report('count', 1)}))")


@dataclass(frozen=True)
class Unique(RelationalConstraint):
    """The value must be unique, ignoring case and trailing spaces. Multiple nulls count as duplicates."""

    rule = "unique"

    def violations(self, df: DataFrame, tables: TableSet) -> DataFrame:
        normalized_df = df.withColumn("_compared", code(self.column))
        duplicate_values_df = (
            normalized_df.groupBy("_compared").count().filter("count > 1")
        )
        duplicates_df = join_lookup(
            normalized_df, duplicate_values_df, "_compared", "inner", match_nulls=True
        )
        return duplicates_df.selectExpr(f"inline(array({self.report('count', 1)}))")


@dataclass(frozen=True)
class ForeignKey(RelationalConstraint):
    """The value must be null or exactly match a value in ``parent_column`` of the ``parent`` table."""

    rule = "foreign_key"
    parent: str
    parent_column: str

    def violations(self, df: DataFrame, tables: TableSet) -> DataFrame:
        child_df = df.withColumn("_parent", F.col(self.column)).filter(
            "_parent IS NOT NULL"
        )
        parent_df = tables[self.parent]
        parent_keys_df = parent_df.selectExpr(f"{self.parent_column} AS _parent")
        if self.parent_column != parent_df.columns[0]:
            parent_keys_df = parent_keys_df.distinct()
        orphans_df = join_lookup(child_df, parent_keys_df, "_parent", "anti")
        return orphans_df.selectExpr(f"inline(array({self.report()}))")


def find_violations(
    tables: TableSet,
    constraints: Iterable[Constraint],
    parent_key_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return all constraint violations. Duplicate rows and array elements are reported once.

    ``parent_key_cols`` maps a table name to the column to report as ``parent_key``, for tables that have one.
    """
    constraints_by_scope = defaultdict(list)
    for constraint in constraints:
        constraints_by_scope[
            constraint.table, _get_array_column(tables, constraint)
        ].append(constraint)
    violation_dfs = []
    for (table, array_col), scope_constraints in constraints_by_scope.items():
        parent_key = (parent_key_cols or {}).get(table, "NULL")
        df = tables[table].selectExpr(
            "*",
            f"{tables[table].columns[0]} AS _key",
            f"string({parent_key}) AS _holder",
        )
        if array_col:
            df = df.select("_key", "_holder", F.explode(array_col).alias(array_col))
        if value_constraints := [
            c for c in scope_constraints if isinstance(c, ValueConstraint)
        ]:
            violation_dfs.append(_find_value_violations(df, value_constraints))
        violation_dfs += [
            c.violations(df, tables)
            for c in scope_constraints
            if isinstance(c, RelationalConstraint)
        ]
    return union_all(violation_dfs).distinct()


def _get_array_column(tables: TableSet, constraint: Constraint) -> str | None:
    root_col = constraint.column.partition(".")[0]
    return (
        root_col
        if isinstance(tables[constraint.table].schema[root_col].dataType, ArrayType)
        else None
    )


def _find_value_violations(
    df: DataFrame, constraints: Sequence[ValueConstraint]
) -> DataFrame:
    any_violated = " OR ".join(f"({c.broken()})" for c in constraints)
    violations_sql = ", ".join(
        f"IF({c.broken()}, {c.violation()}, NULL)" for c in constraints
    )
    return (
        df.filter(any_violated)
        .selectExpr(f"inline(array({violations_sql}))")
        .filter("rule IS NOT NULL")
    )


def _to_sql_literals(codes: Sequence[str]) -> str:
    escaped = (text.lower().replace("\\", "\\\\").replace("'", "\\'") for text in codes)
    return ", ".join(f"'{text}'" for text in escaped)
