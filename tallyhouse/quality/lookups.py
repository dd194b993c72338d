"""Consistency checks for lookup tables that are denormalised into the extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.sources.flat_tables import LOOKUP_TABLES
from tallyhouse.sources.tables import TableSet


def find_lookup_conflicts(tables: TableSet) -> DataFrame:
    """Return account types, categories, suppliers and doctors with conflicting attributes for the same key."""
    conflicts = []
    for name, table_spec in LOOKUP_TABLES.items():
        key, *attribute_columns = table_spec.columns
        conflicts.append(
            tables[table_spec.source]
            .filter(F.isnotnull(key))
            .groupBy(key, *attribute_columns)
            .count()
            .groupBy(key)
            .agg(F.count("*").alias("variants"), F.sum("count").alias("row_count"))
            .filter("variants > 1")
            .selectExpr(
                f"'{name}' AS table_name",
                f"string({key}) AS row_key",
                "variants",
                "row_count",
            )
        )
    return union_all(conflicts)
