"""Normalization and comparison of codes, which the source systems send with inconsistent case and padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def code(text: Column | str) -> Column:
    """Normalize a code or unique value for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def matches_code(text: Column | str, *codes: str) -> Column:
    """Check whether the normalized ``text`` is one of the lowercase ``codes``. Returns null for null input."""
    return code(text).isin(*codes)


def normalize_code_sql(column: str) -> str:
    """Return the SQL expression equivalent to ``code``."""
    return f"lower(rtrim({column}))"
