"""Cohort analysis of customers by first order month."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit, format_year_month
from tallyhouse.functions.money import money_or_zero, percent
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.retail.reports import as_customers
from tallyhouse.sources.feeds import filter_uncancelled_orders


def compute_retention(
    people: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, from its first month up to ``as_of``.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    monthly_metrics = (
        filter_uncancelled_orders(orders)
        .filter(F.col("order_date") < timestamp_ntz_lit(as_of))
        .groupBy(
            "customer_id", F.trunc(F.to_date("order_date"), "month").alias("month")
        )
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("spent"))
        .join(as_customers(people), "customer_id", "semi")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("age"))
        .agg(
            F.struct(
                F.count("*").alias("active"),
                F.sum("orders").alias("orders"),
                F.sum("spent").alias("spent"),
            ).alias("figures")
        )
    )
    last_month = (as_of - timedelta.resolution).date().replace(day=1)
    month_offsets = F.sequence(
        F.lit(0), F.months_between(F.lit(last_month), "cohort").cast("int")
    )
    cohort_months = (
        monthly_metrics.groupBy("cohort")
        .agg(F.expr("map_from_entries(collect_list(struct(age, figures))) AS by_age"))
        .withColumn("months_since", F.explode(month_offsets))
        .selectExpr(
            "cohort",
            "months_since",
            "by_age[0].active AS cohort_size",
            "try_element_at(by_age, months_since) AS figures",
        )
    )
    active_customers = coalesce_zero("figures.active")
    cumulative_window = Window.partitionBy("cohort").orderBy("months_since")
    return cohort_months.withColumn(
        "cumulative_revenue",
        money_or_zero(F.sum("figures.spent").over(cumulative_window)),
    ).select(
        format_year_month("cohort").alias("cohort"),
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        coalesce_zero("figures.orders").alias("order_count"),
        money_or_zero("figures.spent").alias("revenue"),
        percent(active_customers, F.col("cohort_size"))
        .cast("decimal(5,2)")
        .alias("retention_pct"),
        "cumulative_revenue",
    )
