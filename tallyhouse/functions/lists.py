"""Helpers for child tables that are nested in the extracts as arrays of structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_array_fields(array_column: str, *fields: str) -> Column:
    """Project an array of structs down to the given fields.

    Exploding the full array reads every nested field from Parquet, regardless of which are used downstream.
    """
    return F.arrays_zip(
        *(F.col(f"{array_column}.{field}").alias(field) for field in fields)
    )
