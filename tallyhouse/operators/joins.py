"""Join helpers that tolerate data skew, where one key accounts for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PUSHDOWN_VALUES = 64


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle and nothing downstream relies on their partitioning. A plain join to an
    aggregate, or one followed by an aggregation on the join key, is therefore never split. A null-safe
    join partitions on its own expressions, so AQE can always split it, or convert it to a broadcast
    join when the lookup table turns out to be small.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
        )
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def flag_matches(
    df: DataFrame, other_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``key`` exists in ``other_df``."""
    keys_df = other_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(df, keys_df, key).withColumn(
        flag_col, F.expr(f"{flag_col} IS NOT NULL")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter a large ``df`` to the rows whose keys exist in ``keys_df``.

    An outer join must shuffle the whole table even for a few rows, because its preserved side cannot
    be broadcast. With a semi join, Spark can broadcast a small key set and only scan the table.
    """
    return df.join(keys_df.select(*keys).distinct(), list(keys), "semi").select(
        df.columns
    )


def filter_by_keys_with_pushdown(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> DataFrame:
    """Like ``filter_by_keys``, for a ``df`` stored sorted by the first key and a materialised ``keys_df``.

    The key values are pushed down to the scan, so it skips files and pages that do not contain them.
    The lowest values get individual equality predicates, since a few late-arriving rows would otherwise
    widen the range filter to the table's full history.
    """
    sort_key = F.col(keys[0])
    values_df = keys_df.filter(sort_key.isNotNull()).select(sort_key).distinct()
    lowest_values = [
        value for (value,) in values_df.orderBy(sort_key).take(MAX_PUSHDOWN_VALUES)
    ]
    predicates = [sort_key == value for value in lowest_values]
    if len(lowest_values) == MAX_PUSHDOWN_VALUES:
        predicates.append(sort_key > lowest_values[-1])
    return filter_by_keys(
        df.filter(reduce(or_, predicates, F.lit(False))), keys_df, *keys
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def append_rows(target_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append ``new_df`` to ``target_df``, dropping its extra columns and filling missing ones with nulls."""
    common_cols = [column for column in target_df.columns if column in new_df.columns]
    return target_df.unionByName(new_df.select(common_cols), allowMissingColumns=True)
