"""Reports on stock on hand."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.money import money
from tallyhouse.functions.nulls import coalesce_zero
from tallyhouse.sources.feeds import filter_uncancelled_orders


def classify_stock_level(overstock_ratio: Decimal = Decimal("0.9")) -> Column:
    """Return a product's stock status label. A null ``stock_qty`` is classified as normal."""
    stock_qty = F.col("stock_qty")
    return (
        F.when(stock_qty == 0, "OUT OF STOCK")
        .when(stock_qty <= F.col("reorder_level"), "LOW STOCK")
        .when(stock_qty >= F.col("max_stock") * overstock_ratio, "OVERSTOCKED")
        .otherwise("NORMAL")
    )


def stock_status(products: DataFrame) -> DataFrame:
    """Return every categorised product with its stock status and inventory value at cost."""
    return products.filter("category_id IS NOT NULL").select(
        "product_id",
        "sku",
        "product_name",
        "category",
        "stock_qty",
        "reorder_level",
        "max_stock",
        classify_stock_level().alias("stock_status"),
        _inventory_value(),
    )


def reorder_list(products: DataFrame) -> DataFrame:
    """Return products at or below their reorder level, largest shortfall first."""
    return (
        products.filter("stock_qty <= reorder_level")
        .select("product_id", "sku", "product_name", "stock_qty", "reorder_level")
        .withColumn("units_to_reorder", F.expr("bigint(reorder_level) - stock_qty"))
        .orderBy(F.desc("units_to_reorder"))
    )


def slow_movers(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: datetime,
    days: int = 90,
) -> DataFrame:
    """Return categorised products with no orders in the last ``days`` days, by descending stock quantity.

    As with SQL ``NOT IN``, the result is empty if any recent line has a null ``product_id``, since it could
    refer to any product. ``compute_stock_cover`` ignores those lines instead.
    """
    recent_orders = orders.filter(
        F.col("order_date") >= timestamp_ntz_lit(as_of - timedelta(days))
    )
    recent_product_ids = items.join(recent_orders, "order_id", "semi").select(
        "product_id"
    )
    null_product_count = (
        recent_product_ids.filter("product_id IS NULL").agg(F.count("*")).scalar()
    )
    return (
        products.filter("category_id IS NOT NULL")
        .filter(null_product_count == 0)
        .join(recent_product_ids.distinct(), "product_id", "anti")
        .select(
            "product_id",
            "sku",
            "product_name",
            "stock_qty",
            "reorder_level",
            "category",
        )
        .orderBy(F.desc("stock_qty"))
    )


def compute_stock_cover(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: datetime,
    days: int = 90,
) -> DataFrame:
    """Compute days of cover for each in-stock product, based on its sales rate over the last ``days`` days."""
    past_orders = filter_uncancelled_orders(orders).filter(
        F.col("order_date") < timestamp_ntz_lit(as_of)
    )
    is_recent = F.col("order_date") >= timestamp_ntz_lit(as_of - timedelta(days))
    sales = (
        items.join(past_orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_sold_at"),
            F.sum(F.when(is_recent, F.col("quantity"))).alias("units"),
        )
    )
    return (
        products.filter("stock_qty > 0")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "last_sold_at",
            coalesce_zero("units").alias("recent_units"),
            F.expr(
                f"IF(units > 0, bigint(stock_qty) * {days} div units, NULL) AS days_of_cover"
            ),
            _inventory_value(),
        )
    )


def _inventory_value() -> Column:
    return money(F.expr("stock_qty * cost_price")).alias("inventory_value")
