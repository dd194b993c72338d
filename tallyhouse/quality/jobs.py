"""Data quality jobs that run on a directory of extracts. Only ``merge_duplicate_people`` modifies tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import SNAPSHOT_TIME
from tallyhouse.operators.constraints import find_violations
from tallyhouse.quality import children, duplicates, feed, lookups, rules
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Tables

_LOCATION_COLUMNS = ("table_name", "column_name", "row_key")


def required_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return find_violations(Tables(spark, input_dir), rules.REQUIRED_VALUES).select(
        *_LOCATION_COLUMNS
    )


def primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find null or duplicate primary keys."""
    violations = find_violations(Tables(spark, input_dir), rules.PRIMARY_KEYS)
    return violations.selectExpr("table_name", "row_key", "observed AS row_count")


def unique_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rows with a duplicate email, PAN (tax ID) or SKU."""
    violations = find_violations(Tables(spark, input_dir), rules.UNIQUE_VALUES)
    return violations.selectExpr(*_LOCATION_COLUMNS, "observed AS shared_by")


def foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned rows whose foreign key has no matching parent."""
    violations = find_violations(Tables(spark, input_dir), rules.FOREIGN_KEYS)
    return violations.selectExpr(*_LOCATION_COLUMNS, "bad_value AS missing_value")


def allowed_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find invalid codes and out-of-range ratings."""
    return find_violations(Tables(spark, input_dir), rules.ALLOWED_VALUES).select(
        *_LOCATION_COLUMNS, "bad_value"
    )


def text_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    violations = find_violations(Tables(spark, input_dir), rules.TEXT_LENGTHS)
    return violations.selectExpr(
        *_LOCATION_COLUMNS,
        "int(observed) AS text_length",
        "int(allowed_max) AS max_length"
    )


def child_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find invalid keys, missing values and length violations in the nested and denormalised tables.

    ``row_key`` is the child's own key. For nested tables, ``parent_key`` is the key of the parent row.
    """
    return children.find_child_violations(Tables(spark, input_dir)).select(
        *_LOCATION_COLUMNS, "parent_key", "rule"
    )


def lookup_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find account types, categories, suppliers and doctors with conflicting attributes across rows."""
    return lookups.find_lookup_conflicts(Tables(spark, input_dir))


def change_feed_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps where a record is missing from the change feed."""
    return feed.find_feed_gaps(Tables(spark, input_dir)["row_changes"])


def duplicate_people(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group duplicate records that belong to the same person."""
    return duplicates.find_duplicate_people(Tables(spark, input_dir)["people"])


def merge_duplicate_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Deduplicate people and remap their accounts, loans, orders, appointments and care records to the master ID.

    Publishes all six tables in one commit, and returns per-table row counts for each remaining person.
    """
    run = Run(spark, "merge_duplicate_people", input_dir, output_dir, run_time)
    if run.pending:
        with run.commit() as commit:
            duplicates.merge_people(commit, run.tables)
    return duplicates.summarise_merged_people(
        run.published, run.published.last_added("merged_registrations")
    )
