"""Product revenue and profitability reports. Order lines are aggregated per product before joining to products."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_total, money, percent
from tallyhouse.functions.text import matches_code
from tallyhouse.operators.ordered import running_total, scan_slices
from tallyhouse.operators.selection import top_n_with_ties
from tallyhouse.operators.slices import slice_rows

# Labels for the three ABC revenue classes.
CLASS_A = "A - High Value"
CLASS_B = "B - Medium Value"
CLASS_C = "C - Low Value"


def profitability(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return units, cost, revenue, profit and margin per product for fulfilled orders, by descending profit.

    Costs use the current ``cost_price``. A line with a null price contributes to cost but not to revenue or profit.
    """
    product_sales = (
        items.join(
            orders.filter(matches_code("status", "fulfilled")), "order_id", "semi"
        )
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.expr(
                "sum(quantity) FILTER (WHERE unit_price IS NOT NULL) AS priced_units"
            ),
            money(F.sum(line_total())).alias("total_revenue"),
        )
    )
    return (
        products.filter("category_id IS NOT NULL")
        .join(product_sales, "product_id")
        .select(
            "product_id",
            "sku",
            "product_name",
            "category",
            "units_sold",
            money(F.expr("units_sold * cost_price")).alias("total_cost"),
            "total_revenue",
            money(F.expr("total_revenue - priced_units * cost_price")).alias(
                "gross_profit"
            ),
        )
        .withColumn(
            "margin_pct", percent(F.col("gross_profit"), F.col("total_revenue"))
        )
        .orderBy(F.desc("gross_profit"))
    )


def best_seller(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return the products tied for the highest revenue, or no rows if a null or unknown product ranks higher."""
    top_revenue = top_n_with_ties(
        _aggregate_product_revenue(items).filter("revenue IS NOT NULL"),
        "revenue",
        1,
        "rank",
    )
    return products.join(top_revenue, "product_id").selectExpr(
        "product_id", "product_name", "sku", "revenue AS total_revenue"
    )


def abc_analysis(
    products: DataFrame,
    items: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Classify sold products by their cumulative share of total revenue, in descending revenue order.

    The cumulative share includes the current product, so one that exceeds ``a_share`` on its own is not class A.
    """
    product_revenue = (
        products.select("product_id", "sku", "product_name")
        .join(_aggregate_product_revenue(items), "product_id")
        .withColumns({"unvalued": F.isnull("revenue"), "shortfall": -F.col("revenue")})
    )
    sort_columns = ["unvalued", "shortfall", "product_id"]
    slices = slice_rows(product_revenue, [], sort_columns)
    total_revenue = slices.rows.agg(F.expr("nullif(sum(revenue), 0)")).scalar()
    ranked = scan_slices(slices, running=running_total(F.col("revenue"))).withColumn(
        "total", total_revenue
    )
    # Cross-multiply instead of dividing to keep the comparison exact. Negate both sides if the total is negative.
    cumulative_revenue = F.expr("IF(total < 0, -running, running)")
    abs_total = F.abs("total")
    abc_class = (
        F.when(cumulative_revenue <= abs_total * a_share, CLASS_A)
        .when(cumulative_revenue <= abs_total * b_share, CLASS_B)
        .when(abs_total.isNotNull(), CLASS_C)
    )
    return ranked.orderBy(sort_columns).select(
        "product_id",
        "sku",
        "product_name",
        "revenue",
        percent(F.col("revenue"), F.col("total")).alias("rev_pct"),
        percent(F.col("running"), F.col("total")).alias("cum_pct"),
        abc_class.alias("abc_class"),
    )


def _aggregate_product_revenue(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(money(F.sum(line_total())).alias("revenue"))
