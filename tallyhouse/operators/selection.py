"""Row filters based on table-wide aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint


def is_above_mean(column: str, population_df: DataFrame) -> Column:
    """Return whether a decimal ``column`` of scale 2 exceeds its exact mean over ``population_df``.

    A whole number of cents exceeds the mean if and only if it exceeds the mean floored to cents, so
    rows are compared with a single constant and rounding in the division cannot change the result.
    """
    total_cents = F.sum(column) * 100
    count = F.nullif(F.count(column), F.lit(0))
    floored_mean = ((total_cents - F.pmod(total_cents, count)) / (count * 100)).cast(
        population_df.schema[column].dataType
    )
    return F.col(column) > population_df.agg(floored_mean).scalar()


def top_n_with_ties(df: DataFrame, value_col: str, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows by ``value_col``, including ties, with their rank in ``rank_col``.

    Nulls tie with each other and rank last. Only the ``n`` highest values are collected, so any
    number of rows can tie without being shuffled to a single task.
    """
    df = checkpoint(df)
    # Wrap the value in a struct, which sorts a null field lowest and is never null itself.
    sort_key = F.struct(value_col)
    top_values_df = df.select(value_col).orderBy(F.desc(value_col)).limit(n)
    higher_values = F.filter("_highest", lambda x: x > sort_key)
    return (
        df.withColumn("_highest", top_values_df.agg(F.collect_list(sort_key)).scalar())
        .filter(sort_key >= F.array_min("_highest"))
        .withColumn(rank_col, (F.size(higher_values) + 1).cast("bigint"))
        .drop("_highest")
    )
