"""Declared schemas of the extracts. The first column of each table is its key."""

from collections.abc import Mapping

Columns = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"


def to_struct_type(columns: Columns) -> str:
    """Format the columns as a struct type string, in the notation of ``DataFrame.dtypes``."""
    fields = ",".join(f"{name}:{data_type}" for name, data_type in columns.items())
    return f"struct<{fields}>"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


EMI_PAYMENT: Columns = {
    "emi_id": "bigint",
    "due_date": "date",
    "paid_date": "date",
    "amount": "decimal(10,2)",
    "status": "string",
}

PAYMENT: Columns = {
    "payment_id": "bigint",
    "amount": "decimal(10,2)",
    "pay_method": "string",
    "status": "string",
    "paid_at": TIMESTAMP_TYPE,
}

REVIEW: Columns = {
    "review_id": "bigint",
    "rating": "smallint",
    "review_text": "string",
    "reviewed_at": TIMESTAMP_TYPE,
}

PURCHASE_LINE: Columns = {
    "po_item_id": "bigint",
    "sku": "string",
    "quantity": "int",
    "unit_cost": "decimal(10,2)",
    "received_qty": "int",
}

ROW_IMAGE: Columns = {
    "balance": "decimal(12,2)",
    "status": "string",
    "stock_qty": "int",
    "reorder_level": "int",
    "selling_price": "decimal(10,2)",
    "full_name": "string",
    "phone": "string",
}

EXTRACT_SCHEMAS: Mapping[str, Columns] = {
    "people": {
        "person_id": "bigint",
        "full_name": "string",
        "dob": "date",
        "gender": "string",
        "blood_group": "string",
        "pan_number": "string",
        "email": "string",
        "phone": "string",
        "address": "string",
        "kyc_status": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    "accounts": {
        "account_no": "string",
        "cust_id": "bigint",
        "type_id": "int",
        "account_type": "string",
        "interest_rate": "decimal(5,2)",
        "min_balance": "decimal(10,2)",
        "balance": "decimal(12,2)",
        "status": "string",
        "opened_at": TIMESTAMP_TYPE,
    },
    "bank_transactions": {
        "txn_id": "string",
        "account_no": "string",
        "txn_type": "string",
        "amount": "decimal(12,2)",
        "balance_after": "decimal(12,2)",
        "description": "string",
        "txn_date": TIMESTAMP_TYPE,
    },
    "loans": {
        "loan_id": "bigint",
        "cust_id": "bigint",
        "loan_type": "string",
        "principal": "decimal(12,2)",
        "interest_rate": "decimal(5,2)",
        "tenure_months": "int",
        "emi_amount": "decimal(10,2)",
        "disbursed_on": "date",
        "status": "string",
        "emi_payments": f"array<{to_struct_type(EMI_PAYMENT)}>",
    },
    "products": {
        "product_id": "bigint",
        "sku": "string",
        "product_name": "string",
        "category_id": "int",
        "category": "string",
        "unit": "string",
        "cost_price": "decimal(10,2)",
        "selling_price": "decimal(10,2)",
        "stock_qty": "int",
        "reorder_level": "int",
        "max_stock": "int",
        "description": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    "sales_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": TIMESTAMP_TYPE,
        "status": "string",
        "total_amount": "decimal(12,2)",
        "payments": f"array<{to_struct_type(PAYMENT)}>",
    },
    "order_items": {
        "item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "review": to_struct_type(REVIEW),
    },
    "purchase_orders": {
        "po_id": "bigint",
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_city": "string",
        "supplier_rating": "decimal(3,1)",
        "order_date": TIMESTAMP_TYPE,
        "expected_date": "date",
        "status": "string",
        "total_value": "decimal(12,2)",
        "po_items": f"array<{to_struct_type(PURCHASE_LINE)}>",
    },
    "appointments": {
        "appt_id": "bigint",
        "patient_id": "bigint",
        "doctor_id": "bigint",
        "department": "string",
        "appt_date": TIMESTAMP_TYPE,
        "status": "string",
        "notes": "string",
    },
    "care_records": {
        "record_id": "bigint",
        "kind": "string",
        "patient_id": "bigint",
        "appt_id": "bigint",
        "icd_code": "string",
        "description": "string",
        "severity": "string",
        "medicine_id": "bigint",
        "dosage": "string",
        "days_supply": "int",
        "qty": "int",
        "test_name": "string",
        "test_date": "date",
        "test_result": "string",
        "test_cost": "decimal(8,2)",
        "consultation_fee": "decimal(8,2)",
        "medicine_cost": "decimal(8,2)",
        "lab_cost": "decimal(8,2)",
        "total_amount": "decimal(10,2)",
        "payment_status": "string",
        "billed_at": TIMESTAMP_TYPE,
    },
    "requests": {
        "seq": "bigint",
        "kind": "string",
        "requested_at": TIMESTAMP_TYPE,
        "from_account": "string",
        "to_account": "string",
        "amount": "decimal(12,2)",
        "person_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "order_id": "bigint",
        "appt_id": "bigint",
        "supplier_id": "bigint",
        "rating": "decimal(3,1)",
        "payload": "string",
    },
    "row_changes": {
        "seq": "bigint",
        "table_name": "string",
        "op": "string",
        "changed_at": TIMESTAMP_TYPE,
        "account_no": "string",
        "product_id": "bigint",
        "person_id": "bigint",
        "old_row": to_struct_type(ROW_IMAGE),
        "new_row": to_struct_type(ROW_IMAGE),
    },
    "goods_receipts": {
        "seq": "bigint",
        "received_at": TIMESTAMP_TYPE,
        "po_id": "bigint",
        "sku": "string",
        "quantity": "int",
    },
}

# Separately loaded reviews. They are not linked to an order line, so no extract contains them.
LOADED_REVIEWS: Columns = {**REVIEW, "product_id": "bigint", "person_id": "bigint"}

# Maps each append-only table to the output table that stores its inserted rows.
INSERT_TARGETS = {
    "bank_transactions": "loaded_transactions",
    "care_records": "added_care_records",
    "loaded_reviews": "loaded_reviews",
}

# Tables with at-least-once delivery. Rows that share a key are exact duplicates.
FEEDS = ("bank_transactions", "requests", "row_changes", "goods_receipts")


def get_key_column(table: str) -> str:
    """Return the name of an extract's key column."""
    return next(iter(EXTRACT_SCHEMAS[table]))
