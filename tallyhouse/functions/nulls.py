"""Default values for nulls produced by outer joins, empty aggregations and three-valued logic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_false(condition: Column | str) -> Column:
    """Return ``condition``, replacing null with false."""
    return F.coalesce(condition, F.lit(False))
