"""Validation rules and load jobs for raw customer and transaction records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import code
from tallyhouse.operators.intake import Field, Intake, LoadJob
from tallyhouse.operators.ordered import max_id_subquery
from tallyhouse.sources.codes import KYC_STATUSES, MAX_TEXT_LENGTHS, TRANSACTION_TYPES
from tallyhouse.sources.feeds import get_requests

CUSTOMER_FIELDS = (
    Field(
        "full_name", required=True, max_length=MAX_TEXT_LENGTHS["people"]["full_name"]
    ),
    Field("dob", "date"),
    Field("phone", max_length=MAX_TEXT_LENGTHS["people"]["phone"]),
    Field("email", required=True, max_length=MAX_TEXT_LENGTHS["people"]["email"]),
    Field("kyc_status", allowed=KYC_STATUSES, default="pending"),
)

TRANSACTION_FIELDS = (
    Field(
        "txn_id",
        required=True,
        max_length=MAX_TEXT_LENGTHS["bank_transactions"]["txn_id"],
    ),
    Field("account_no", required=True),
    Field("txn_type", allowed=TRANSACTION_TYPES),
    Field("amount", "decimal(12,2)", required=True),
    Field("balance_after", "decimal(12,2)"),
    Field(
        "description", max_length=MAX_TEXT_LENGTHS["bank_transactions"]["description"]
    ),
    Field("txn_date", "timestamp_ntz"),
)


def validate_customer_requests(requests: DataFrame, people: DataFrame) -> Intake:
    """Validate add_customer requests. Emails must be unique, ignoring case."""
    return (
        Intake.from_objects(get_requests(requests, "add_customer"), CUSTOMER_FIELDS)
        .refuse_duplicates(people, code("email"))
        .with_new_keys("person_id", max_id_subquery("person_id", people))
    )


def validate_transaction_requests(
    requests: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> Intake:
    """Validate add_transaction requests. Each must reference an existing account and have a unique ``txn_id``."""
    return (
        Intake.from_arrays(
            get_requests(requests, "add_transaction"), TRANSACTION_FIELDS
        )
        .refuse_orphans(accounts, "account_no")
        .refuse_duplicates(ledger, F.col("txn_id"))
    )


LOAD_CUSTOMERS = LoadJob(
    "load_customers",
    "people",
    lambda tables: validate_customer_requests(tables["requests"], tables["people"]),
    shown=("person_id", "email", "dob", "kyc_status"),
    dated="created_at",
)

LOAD_TRANSACTIONS = LoadJob(
    "load_transactions",
    "bank_transactions",
    lambda tables: validate_transaction_requests(
        tables["requests"], tables["accounts"], tables["bank_transactions"]
    ),
    shown=("txn_id", "account_no", "txn_type", "amount", "txn_date"),
)
