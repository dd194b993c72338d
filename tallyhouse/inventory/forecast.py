"""Demand forecasting to inform reorder levels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.feeds import filter_uncancelled_orders
from tallyhouse.sources.scratch import checkpoint

# Half-life in days of a sale's weight in its product's share of demand.
SHARE_HALF_LIFE = 180
# Length in days of each of the two periods used to estimate the level and trend of total demand.
TREND_DAYS = 56
# Fraction of the latest period's growth that is expected to continue.
TREND_DAMPING = 0.5


def forecast_demand(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    start: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual units per product for the ``horizon_days`` beginning at ``start``.

    Most products have sales too sparse to fit an individual trend, so the forecast is top-down.
    Total demand is projected with a damped trend, then allocated in proportion to each product's
    exponentially weighted past sales. Only orders before ``start`` are used for training.
    """
    order_ages = filter_uncancelled_orders(orders).select(
        "order_id", F.datediff(F.lit(start), F.to_date("order_date")).alias("age")
    )
    demand = checkpoint(
        items.filter("quantity > 0 AND product_id IS NOT NULL")
        .join(order_ages.filter(f"age > -{horizon_days}"), "order_id")
        .groupBy("product_id")
        .agg(
            F.expr(
                f"sum(IF(age > 0, quantity * pow(0.5, age / {SHARE_HALF_LIFE}), 0)) AS weight"
            ),
            F.expr(f"sum(IF(age BETWEEN 1 AND {TREND_DAYS}, quantity, 0)) AS recent"),
            F.expr(
                f"sum(IF(age - {TREND_DAYS} BETWEEN 1 AND {TREND_DAYS}, quantity, 0)) AS earlier"
            ),
            F.expr("sum(IF(age <= 0, quantity, 0)) AS actual"),
        )
    )
    # Number of trend periods between the midpoints of the recent period and the forecast horizon.
    periods_ahead = (TREND_DAYS + horizon_days) / (2 * TREND_DAYS)
    projected_demand_sql = f"greatest(sum(recent) + {TREND_DAMPING * periods_ahead}D * sum(recent - earlier), 0)"
    units_per_weight = F.expr(
        f"try_divide({projected_demand_sql} * {horizon_days} / {TREND_DAYS}, sum(weight))"
    )
    return (
        products.join(demand, "product_id", "left")
        .withColumn("forecast", F.col("weight") * demand.agg(units_per_weight).scalar())
        .selectExpr(
            "product_id",
            "round(coalesce(forecast, 0), 4) AS forecast_units",
            "coalesce(actual, 0) AS actual_units",
        )
    )
