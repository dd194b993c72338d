"""Flat tables for the four domains, derived from the denormalised and nested extracts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources import schemas
from tallyhouse.sources.feeds import get_care_records
from tallyhouse.sources.schemas import EXTRACT_SCHEMAS, FEEDS, Columns, get_key_column
from tallyhouse.sources.tables import TableSet, conform_to_schema


@dataclass(frozen=True)
class FlatTable:
    """A table with schema ``columns``, built by applying ``derive`` to the ``source`` extract.

    ``loaded`` optionally names a table to union in, whose rows were loaded without a parent row in the extract.
    """

    source: str
    columns: Columns
    derive: Callable[[DataFrame], DataFrame]
    loaded: str | None = None

    def build(self, tables: TableSet) -> DataFrame:
        """Build the table and conform it to the declared schema."""
        df = conform_to_schema(self.derive(tables[self.source]), self.columns)
        if self.loaded:
            df = df.unionByName(tables[self.loaded], allowMissingColumns=True).select(
                *self.columns
            )
        return df


def _get_column_types(source: str, *column_names: str) -> dict[str, str]:
    return {name: EXTRACT_SCHEMAS[source][name] for name in column_names}


def _copied_table(source: str) -> FlatTable:
    return FlatTable(
        source,
        EXTRACT_SCHEMAS[source],
        lambda df: df.distinct() if source in FEEDS else df,
    )


def _exploded_table(
    source: str, array_column: str, element_schema: Columns
) -> FlatTable:
    parent_key = get_key_column(source)
    columns = {**_get_column_types(source, parent_key), **element_schema}
    return FlatTable(
        source, columns, lambda df: df.select(parent_key, F.inline(array_column))
    )


def _care_record_table(kind: str, *column_names: str) -> FlatTable:
    columns = _get_column_types("care_records", "record_id", *column_names)
    return FlatTable("care_records", columns, lambda df: get_care_records(df, kind))


def _lookup_table(source: str, key: str, *attribute_columns: str) -> FlatTable:
    """Define a lookup table by deduplicating on ``key``, keeping the source row with the lowest primary key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        first_attributes = F.min_by(
            F.struct(*attribute_columns), get_key_column(source)
        ).alias("first")
        return (
            df.filter(F.isnotnull(key))
            .groupBy(key)
            .agg(first_attributes)
            .select(key, "first.*")
        )

    return FlatTable(
        source, _get_column_types(source, key, *attribute_columns), deduplicate
    )


LOOKUP_TABLES = {
    "account_types": _lookup_table(
        "accounts", "type_id", "account_type", "interest_rate", "min_balance"
    ),
    "categories": _lookup_table("products", "category_id", "category"),
    "suppliers": _lookup_table(
        "purchase_orders",
        "supplier_id",
        "supplier_name",
        "supplier_city",
        "supplier_rating",
    ),
    "doctors": _lookup_table("appointments", "doctor_id", "department"),
}

FLAT_TABLES = {
    "people": _copied_table("people"),
    "accounts": _copied_table("accounts"),
    "bank_transactions": _copied_table("bank_transactions"),
    "loans": _copied_table("loans"),
    "emi_payments": _exploded_table("loans", "emi_payments", schemas.EMI_PAYMENT),
    "products": _copied_table("products"),
    "sales_orders": _copied_table("sales_orders"),
    "payments": _exploded_table("sales_orders", "payments", schemas.PAYMENT),
    "order_items": _copied_table("order_items"),
    "reviews": FlatTable(
        "order_items",
        {
            **schemas.REVIEW,
            **_get_column_types("order_items", "item_id", "order_id", "product_id"),
        },
        lambda df: df.filter("review IS NOT NULL").select("*", "review.*"),
        loaded="loaded_reviews",
    ),
    "purchase_orders": _copied_table("purchase_orders"),
    "po_items": _exploded_table("purchase_orders", "po_items", schemas.PURCHASE_LINE),
    "appointments": _copied_table("appointments"),
    "diagnoses": _care_record_table(
        "diagnosis", "appt_id", "icd_code", "description", "severity"
    ),
    "prescriptions": _care_record_table(
        "prescription", "appt_id", "medicine_id", "dosage", "days_supply", "qty"
    ),
    "lab_tests": _care_record_table(
        "lab_test", "patient_id", "test_name", "test_date", "test_result", "test_cost"
    ),
    "bills": _care_record_table(
        "bill",
        "patient_id",
        "appt_id",
        "consultation_fee",
        "medicine_cost",
        "lab_cost",
        "total_amount",
        "payment_status",
        "billed_at",
    ),
    **LOOKUP_TABLES,
}


def build_flat_tables(
    tables: TableSet, table_names: Iterable[str] = FLAT_TABLES
) -> dict[str, DataFrame]:
    """Build the given flat tables (all by default) and return them keyed by name."""
    return {name: FLAT_TABLES[name].build(tables) for name in table_names}
