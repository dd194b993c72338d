"""Approximate dashboard metrics computed with mergeable sketches to avoid shuffling raw values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.sources.feeds import filter_uncancelled_orders

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# Counters per potential heavy hitter, enough to keep the count error below a quarter of the share threshold.
COUNTERS_PER_CANDIDATE = 15
# Spark's limit on the number of counters in one sketch.
MAX_COUNTERS = 1_000_000
# Pre-merge sketches in groups of this many input partitions so that no single task merges them all.
SKETCHES_PER_MERGE = 512


def monthly_buyers(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return line counts and approximate distinct buyers and orders per category, by month plus an 'all' rollup."""
    valid_orders = filter_uncancelled_orders(orders).filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    )
    monthly_sketches = (
        items.join(valid_orders, "order_id")
        .join(products.filter("category_id IS NOT NULL"), "product_id")
        .groupBy("category_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("buyers"),
            F.hll_sketch_agg("order_id", DISTINCT_SKETCH_BITS).alias("orders"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "month", F.explode(F.array(format_year_month("month"), F.lit("all")))
        )
        .groupBy("category_id", "month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_placed"),
        )
    )


def hot_products(items: DataFrame, share: float = 0.0015) -> DataFrame:
    """Return the heavy hitters: products estimated to appear on at least ``share`` of all order lines.

    With the default threshold, every product on at least 0.2% of lines is reported, and none below 0.1%.
    """
    # At most 1 / share products can reach the threshold; double that to allow for overestimates.
    top_k = 2 * math.ceil(1 / share)
    num_counters = math.ceil(COUNTERS_PER_CANDIDATE / share)
    if num_counters > MAX_COUNTERS:
        raise ValueError(
            f"a sketch cannot tell shares under {COUNTERS_PER_CANDIDATE / MAX_COUNTERS}; count exactly"
        )
    return (
        items.filter("product_id IS NOT NULL")
        .groupBy(F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}"))
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would emit an empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("lines").alias("all_lines"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "all_lines")
        .toDF("product_id", "line_estimate", "all_lines")
        .filter(F.col("line_estimate") >= F.col("all_lines") * share)
    )
