"""Filters and projections for tables that contain multiple record types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import code, matches_code
from tallyhouse.sources.schemas import get_key_column
from tallyhouse.sources.scratch import write_scratch_table

# Argument columns populated by each request kind.
REQUEST_ARGUMENTS = {
    "transfer": ("from_account", "to_account", "amount"),
    "verify_kyc": ("person_id",),
    "place_order": ("person_id", "product_id", "quantity"),
    "mark_delivered": ("order_id",),
    "complete_payment": ("order_id",),
    "generate_bill": ("appt_id",),
    "complete_appointment": ("appt_id",),
    "settle_bills": ("person_id",),
    "restock": ("product_id", "quantity"),
    "fulfil_order": ("order_id",),
    "rate_supplier": ("supplier_id", "rating"),
    "add_customer": ("payload",),
    "add_patient": ("payload",),
    "add_product": ("product_id", "payload"),
    "add_review": ("person_id", "product_id", "payload"),
    "add_transaction": ("payload",),
}

# Columns tracked by the change feed, per table.
TRACKED_COLUMNS = {
    "accounts": ("balance", "status"),
    "products": ("stock_qty", "reorder_level", "selling_price"),
    "people": ("full_name", "phone"),
}


def get_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated requests of one kind, with ``seq`` and their argument columns."""
    return (
        requests.filter(matches_code("kind", kind))
        .select("seq", *REQUEST_ARGUMENTS[kind])
        .distinct()
    )


def partition_requests_by_kind(requests: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Materialise requests of the given kinds, partitioned by kind so ``get_requests`` can prune partitions."""
    argument_columns = dict.fromkeys(
        column for kind in kinds for column in REQUEST_ARGUMENTS[kind]
    )
    filtered = requests.filter(matches_code("kind", *kinds)).select(
        "seq", *argument_columns, code("kind").alias("kind")
    )
    return write_scratch_table(filtered, "kind")


def get_table_changes(row_changes: DataFrame, table: str) -> DataFrame:
    """Extract one table's change set from the change feed. Rows are not deduplicated.

    A change set has the columns ``seq``, the table's key, ``op``, ``old_row``, ``new_row`` and
    ``changed_at``.
    """

    def build_row_image_sql(image_column: str) -> str:
        fields = ", ".join(
            f"{image_column}.{column}" for column in TRACKED_COLUMNS[table]
        )
        return f"struct({fields}) AS {image_column}"

    return row_changes.filter(matches_code("table_name", table)).select(
        "seq",
        get_key_column(table),
        code("op").alias("op"),
        F.expr(build_row_image_sql("old_row")),
        F.expr(build_row_image_sql("new_row")),
        "changed_at",
    )


def get_care_records(care_records: DataFrame, kind: str) -> DataFrame:
    """Return the care records of one kind: diagnosis, prescription, lab_test or bill."""
    return care_records.filter(matches_code("kind", kind))


def filter_uncancelled_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count as sales: those with a status other than cancelled."""
    return orders.filter(~matches_code("status", "cancelled"))
