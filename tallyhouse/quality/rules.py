"""Constraints declared by the source systems. Where they differ, the strictest applies."""

from collections.abc import Collection

from tallyhouse.operators.constraints import (
    Allowed,
    Constraint,
    ForeignKey,
    InRange,
    MaxLength,
    NestedKey,
    PrimaryKey,
    Required,
    Unique,
)
from tallyhouse.sources import codes
from tallyhouse.sources.schemas import EXTRACT_SCHEMAS, get_key_column

# Goods receipts originate outside the source systems, so they have no declared constraints.
PRIMARY_KEYS = tuple(
    PrimaryKey(table, get_key_column(table))
    for table in EXTRACT_SCHEMAS
    if table != "goods_receipts"
)

REQUIRED_VALUES = (
    Required("people", "full_name"),
    Required("people", "email"),
    Required("products", "sku"),
    Required("products", "product_name"),
    Required("products", "selling_price"),
    Required("sales_orders", "customer_id"),
    Required("order_items", "order_id"),
    Required("order_items", "product_id"),
    Required("order_items", "quantity"),
    Required("order_items", "unit_price"),
    Required("care_records", "appt_id", kinds=("diagnosis", "prescription")),
    Required("care_records", "description", kinds=("diagnosis",)),
    Required("care_records", "medicine_id", kinds=("prescription",)),
    Required("care_records", "patient_id", kinds=("lab_test", "bill")),
)

UNIQUE_VALUES = (
    Unique("people", "email"),
    Unique("people", "pan_number"),
    Unique("products", "sku"),
)

FOREIGN_KEYS = (
    ForeignKey("accounts", "cust_id", "people", "person_id"),
    ForeignKey("loans", "cust_id", "people", "person_id"),
    ForeignKey("bank_transactions", "account_no", "accounts", "account_no"),
    ForeignKey("sales_orders", "customer_id", "people", "person_id"),
    ForeignKey("order_items", "order_id", "sales_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("purchase_orders", "po_items.sku", "products", "sku"),
    ForeignKey("appointments", "patient_id", "people", "person_id"),
    ForeignKey("care_records", "patient_id", "people", "person_id"),
    ForeignKey("care_records", "appt_id", "appointments", "appt_id"),
    ForeignKey("care_records", "medicine_id", "products", "product_id"),
)

ALLOWED_VALUES = (
    Allowed("people", "kyc_status", codes.KYC_STATUSES),
    Allowed("people", "gender", codes.GENDERS),
    Allowed("accounts", "status", codes.ACCOUNT_STATUSES),
    Allowed("bank_transactions", "txn_type", codes.TRANSACTION_TYPES),
    Allowed("loans", "loan_type", codes.LOAN_TYPES),
    Allowed("loans", "status", codes.LOAN_STATUSES),
    Allowed("loans", "emi_payments.status", codes.INSTALMENT_STATUSES),
    Allowed(
        "sales_orders",
        "status",
        codes.SHOP_ORDER_STATUSES + codes.WAREHOUSE_ORDER_STATUSES,
    ),
    Allowed("sales_orders", "payments.pay_method", codes.PAYMENT_METHODS),
    Allowed("sales_orders", "payments.status", codes.PAYMENT_STATUSES),
    InRange("order_items", "review.rating", codes.LOWEST_RATING, codes.HIGHEST_RATING),
    Allowed("purchase_orders", "status", codes.PURCHASE_ORDER_STATUSES),
    Allowed("appointments", "status", codes.APPOINTMENT_STATUSES),
    Allowed("care_records", "severity", codes.SEVERITIES),
    Allowed("care_records", "payment_status", codes.BILL_STATUSES),
)

TEXT_LENGTHS = tuple(
    MaxLength(table, column, max_length)
    for table, max_lengths in codes.MAX_TEXT_LENGTHS.items()
    for column, max_length in max_lengths.items()
)

ALL_CONSTRAINTS = (
    PRIMARY_KEYS
    + REQUIRED_VALUES
    + UNIQUE_VALUES
    + FOREIGN_KEYS
    + ALLOWED_VALUES
    + TEXT_LENGTHS
)

# Constraints on the flattened tables that the extracts store only as arrays, structs or denormalised columns.
CHILD_TABLE_CONSTRAINTS = (
    NestedKey("emi_payments", "emi_id"),
    NestedKey("payments", "payment_id"),
    NestedKey("po_items", "po_item_id"),
    NestedKey("reviews", "review_id"),
    Required("payments", "amount"),
    Required("payments", "pay_method"),
    Required("reviews", "product_id"),
    Required("categories", "category"),
    MaxLength("account_types", "account_type", 50),
    MaxLength("categories", "category", 50),
    MaxLength("doctors", "department", 100),
)


def get_constraints_for_tables(tables: Collection[str]) -> list[Constraint]:
    """Return the constraints that can be checked by reading only ``tables``."""
    return [
        constraint
        for constraint in ALL_CONSTRAINTS
        if constraint.table in tables
        and (not isinstance(constraint, ForeignKey) or constraint.parent in tables)
    ]
