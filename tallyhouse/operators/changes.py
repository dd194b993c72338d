"""Change data capture (CDC). A change row has a key, an ``op`` and the ``old_row`` and ``new_row`` structs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit


def capture_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots with the same columns.

    Values are compared exactly, using null-safe equality.
    """
    row_image = F.struct(*(column for column in old_df.columns if column != key))
    op_sql = "CASE WHEN old_row IS NULL THEN 'insert' WHEN new_row IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old_df.select(key, row_image.alias("old_row"))
        .join(new_df.select(key, row_image.alias("new_row")), key, "full")
        .filter("old_row IS DISTINCT FROM new_row")
        .selectExpr(key, f"{op_sql} AS op", "old_row", "new_row")
    )


def as_inserts(df: DataFrame, changed_at: datetime) -> DataFrame:
    """Convert new rows to insert changes, without row images."""
    return df.withColumns(
        {"op": F.lit("insert"), "changed_at": timestamp_ntz_lit(changed_at)}
    )


def get_latest_changes(changes_df: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``seq`` per non-null key, as ``last_seq``, ``deleted`` and ``new_row``."""
    latest_change = F.expr(
        "max_by(struct(seq AS last_seq, op = 'delete' AS deleted, new_row), seq)"
    )
    keyed_df = changes_df.filter(F.col(key).isNotNull())
    return (
        keyed_df.groupBy(key).agg(latest_change.alias("latest")).select(key, "latest.*")
    )


def overlay_changes(
    target_df: DataFrame, latest_df: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Apply each latest change's ``new_row`` fields to ``target_df``, and add ``last_seq`` and ``deleted``."""
    tracked_cols = latest_df.schema["new_row"].dataType.names
    new_values = {
        name: F.expr(f"IF(last_seq IS NULL, {name}, new_row.{name})")
        for name in tracked_cols
    }
    merged_df = target_df.join(latest_df, key, how).withColumns(new_values)
    return merged_df.selectExpr(
        *target_df.columns, "last_seq", "coalesce(deleted, false) AS deleted"
    )


def merge_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Merge changes into ``target_df``, recording the ``seq`` of each row's applied change in ``last_seq``.

    Only the change with the highest ``seq`` per key is applied, so duplicates and arrival order do
    not affect the result. A delete removes the row. Any other change upserts the tracked columns;
    an inserted row has nulls in the remaining columns.
    """
    merged_df = overlay_changes(target_df, get_latest_changes(changes_df, key), key)
    return merged_df.filter("NOT deleted").drop("deleted")
