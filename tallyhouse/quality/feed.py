"""Gap detection for the change feed. Audit logs are reliable only where the feed has no gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import code
from tallyhouse.operators.ordered import previous_value, with_running_measures
from tallyhouse.sources.schemas import get_key_column

# For each checked table, the column whose before image must match the previous change's after image.
MONITORED_COLUMNS = {"accounts": "balance", "products": "stock_qty"}


def find_feed_gaps(row_changes: DataFrame) -> DataFrame:
    """Return changes whose old value differs from the new value of the previous change to the same row."""

    def get_monitored_value(image: str) -> Column:
        columns = {
            table: f"{image}.{column}" for table, column in MONITORED_COLUMNS.items()
        }
        return _case_by_table(columns, "decimal(12,2)")

    changes = (
        row_changes.withColumn("table_name", code("table_name"))
        .select(
            "seq",
            "table_name",
            _case_by_table(
                {table: get_key_column(table) for table in MONITORED_COLUMNS}, "string"
            ).alias("row_key"),
            get_monitored_value("old_row").alias("found"),
            get_monitored_value("new_row").alias("value"),
        )
        .filter("row_key IS NOT NULL")
        .distinct()
    )
    previous_change = previous_value(F.struct("seq", "value"))
    return (
        with_running_measures(
            changes, ["table_name", "row_key"], ["seq"], before=previous_change
        )
        .filter("before IS NOT NULL AND found IS DISTINCT FROM before.value")
        .selectExpr(
            "seq",
            "table_name",
            "row_key",
            "before.seq AS previous_seq",
            "before.value AS expected",
            "found",
        )
    )


def _case_by_table(columns: dict[str, str], data_type: str) -> Column:
    cases = (
        f"WHEN '{table}' THEN CAST({name} AS {data_type})"
        for table, name in columns.items()
    )
    return F.expr(f"CASE table_name {' '.join(cases)} END")
