"""Date and timestamp helpers. Timestamps are timezone-naive, as in the source systems."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot time of the current extracts, and the default run time. Jobs take their run time as a
# parameter instead of reading the system clock, so that reruns are deterministic.
SNAPSHOT_TIME = datetime(2025, 7, 1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_year_month(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age in fractional years on the ``as_of`` date."""
    return F.datediff(F.to_date(as_of), birth_date) / 365.25
