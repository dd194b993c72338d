"""Bulk updates of customers and accounts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.mutations import UpdateResult, update_by_keys, update_where
from tallyhouse.sources.codes import SAVINGS_TYPE_ID
from tallyhouse.sources.feeds import get_requests

FREEZE_BALANCE_THRESHOLD = Decimal(1000)


def verify_kyc(people: DataFrame, requests: DataFrame) -> UpdateResult:
    """Mark every person with a verify_kyc request as verified, regardless of current KYC status."""
    requested_ids = get_requests(requests, "verify_kyc").select("person_id")
    return update_by_keys(people, requested_ids, {"kyc_status": F.lit("verified")})


def freeze_low_balance(
    accounts: DataFrame,
    threshold: Decimal = FREEZE_BALANCE_THRESHOLD,
    type_id: int = SAVINGS_TYPE_ID,
) -> UpdateResult:
    """Freeze savings accounts with a balance below ``threshold``, regardless of current status."""
    should_freeze = (F.col("type_id") == type_id) & (F.col("balance") < threshold)
    return update_where(accounts, should_freeze, {"status": F.lit("frozen")})
