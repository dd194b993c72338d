"""Allowed values and text length limits defined by the source systems."""

KYC_STATUSES = ("pending", "verified", "rejected")
GENDERS = ("Male", "Female", "Other")
ACCOUNT_STATUSES = ("active", "inactive", "frozen", "closed")
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer_in", "transfer_out", "interest")
LOAN_TYPES = ("home", "personal", "vehicle", "education")
LOAN_STATUSES = ("active", "closed", "defaulted")
INSTALMENT_STATUSES = ("paid", "due", "overdue")
SHOP_ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
WAREHOUSE_ORDER_STATUSES = ("pending", "fulfilled", "partial", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "upi", "cod", "netbanking")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
PURCHASE_ORDER_STATUSES = ("draft", "sent", "received", "cancelled")
APPOINTMENT_STATUSES = ("scheduled", "completed", "cancelled")
SEVERITIES = ("mild", "moderate", "severe")
BILL_STATUSES = ("unpaid", "paid", "partial")

LOWEST_RATING, HIGHEST_RATING = 1, 5
SAVINGS_TYPE_ID = 1

# Maximum length of each text column, in Unicode code points.
MAX_TEXT_LENGTHS = {
    "people": {
        "full_name": 100,
        "email": 100,
        "phone": 15,
        "pan_number": 10,
        "blood_group": 5,
    },
    "accounts": {"account_no": 20},
    "bank_transactions": {"txn_id": 30, "description": 200},
    "products": {"sku": 30, "product_name": 150, "unit": 20},
    "purchase_orders": {"supplier_name": 150, "supplier_city": 50},
    "care_records": {"icd_code": 10, "dosage": 50, "test_name": 100},
}
