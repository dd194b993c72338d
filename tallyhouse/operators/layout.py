"""File layouts that use data skipping in place of indexes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.sources.output import Commit


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and clustering, chosen so that lookups skip nearly all files and row groups.

    Attributes:
        column: the clustering column. Each file covers one narrow, sorted range of it.
        spread_by: a high-cardinality column that spreads a skewed value across as many files as needed.
        monthly_by: a timestamp column used to partition the table by month.
        also_by: a secondary lookup column, written with Bloom filters.
    """

    table: str
    column: str
    spread_by: str
    monthly_by: str | None = None
    also_by: str | None = None

    def write(self, commit: Commit, df: DataFrame) -> None:
        """Overwrite the table with ``df`` using this layout."""
        if self.monthly_by:
            df = df.withColumn("month", format_year_month(self.monthly_by))
        sort_cols = [*self._folders, self.column, self.spread_by]
        options = (
            {f"parquet.bloom.filter.enabled#{self.also_by}": "true"}
            if self.also_by
            else {}
        )
        clustered_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        commit.replace(self.table, clustered_df, self._folders, options)

    def totals(self, written_df: DataFrame) -> DataFrame:
        """Return the row count, distinct lookup value count and largest group size, per month if partitioned."""
        largest_group_sql = f"max(count) FILTER (WHERE {self.column} IS NOT NULL)"
        return (
            written_df.groupBy(*self._folders, self.column)
            .count()
            .groupBy(*self._folders)
            .agg(
                F.expr("coalesce(sum(count), 0) AS row_count"),
                F.count(self.column).alias("lookup_values"),
                F.expr(f"coalesce({largest_group_sql}, 0) AS largest_group"),
            )
            .selectExpr(f"'{self.table}' AS table_name", "*")
        )

    @property
    def _folders(self) -> list[str]:
        return ["month"] if self.monthly_by else []
