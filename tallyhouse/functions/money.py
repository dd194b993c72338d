"""Exact decimal arithmetic. Money never passes through a floating-point type."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import coalesce_zero

MONEY_TYPE = "decimal(38,2)"


def money(amount: Column) -> Column:
    """``amount`` in the type of all computed amounts, which is wide enough for any sum."""
    return amount.cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """``amount`` as computed money, with 0 in place of null."""
    return money(coalesce_zero(amount))


def to_cents(amount: Column) -> Column:
    """A decimal with two places as a whole number of hundredths."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """A whole number of hundredths as computed money."""
    return money(cents * F.lit(Decimal("0.01")))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """The exact quotient rounded to two places, half away from zero; null when dividing by 0.

    A wide decimal quotient is rounded to six places, and rounding that again can be a cent off. Taking
    off the remainder first cuts the quotient after three places, which is exact and is nearest to the
    same cent as the whole quotient.
    """
    divisor = F.nullif(denominator, F.lit(0))
    remainder = numerator % (divisor * F.lit(Decimal("0.001")))
    return money(F.round((numerator - remainder) / divisor, 2))


def percent(part: Column, whole: Column) -> Column:
    """``part`` as an exactly rounded percentage of ``whole``; null when ``whole`` is 0."""
    return rounded_ratio(part * 100, whole)


def line_total() -> Column:
    """The value of an order line; null without a quantity or a price."""
    return F.expr("quantity * unit_price")
