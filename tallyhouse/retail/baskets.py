"""Market basket analysis and product recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.ordered import running_total, with_running_measures
from tallyhouse.operators.pairs import find_frequent_pairs
from tallyhouse.retail.reports import as_customers
from tallyhouse.sources.codes import HIGHEST_RATING, LOWEST_RATING
from tallyhouse.sources.feeds import filter_uncancelled_orders
from tallyhouse.sources.scratch import (
    checkpoint,
    write_scratch_and_count,
    write_scratch_table,
)

# Smoothing pseudo-counts that shrink scores towards overall popularity when data is sparse.
PRIOR_BASKETS = 50
PRIOR_PURCHASES = 20
# A purchase with this rating has the same preference weight as one without a review.
NEUTRAL_RATING = 3
# Initial number of rules scanned per product, and its growth factor per iteration. Neither affects the results.
FIRST_DEPTH = 16
DEPTH_GROWTH_FACTOR = 4
# Upper bound on the rounding error in a score.
FLOAT_TOLERANCE = 1e-12


def product_pairs(
    orders: DataFrame, items: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    basket_items = _get_basket_items(orders, items)
    basket_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_baskets)
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, basket_counts.toDF(side, f"baskets_{side}"), side, "inner"
        )
    return pairs.withColumn(
        "baskets", basket_items.agg(F.count_distinct("basket")).scalar()
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "together",
        "baskets_a",
        "baskets_b",
        "double(together) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def recommend_products(
    people: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    count: int = 5,
    min_baskets: int = 2,
) -> DataFrame:
    """Return the top ``count`` in-stock products for each customer, excluding any they have already ordered.

    A candidate's score is its support (share of all baskets) plus a contribution from each product the
    customer has ordered. The contribution measures how far the association rule's confidence exceeds that
    support, weighted by the customer's rating. ``because_of`` is the largest contributor, if there is one.

    Every pair that co-occurs in at least ``min_baskets`` baskets is considered, and the top-k result is exact.
    Rules are scanned strongest first, increasing the depth for each customer until the unscanned rules can
    move only a few known candidates into the top k. Those candidates' scores are then completed by key lookup.
    """
    customer_orders = join_lookup(orders, as_customers(people), "customer_id", "semi")
    preferences = checkpoint(_compute_preference_weights(customer_orders, items))
    customers = checkpoint(
        customer_orders.select("customer_id")
        .distinct()
        .join(preferences.groupBy("customer_id").count(), "customer_id", "left")
        .selectExpr("customer_id", "coalesce(count, 0) AS owned")
    )
    basket_items = _get_basket_items(orders, items)
    basket_counts = basket_items.groupBy(F.col("item").alias("product_id")).count()
    support = F.col("count") / basket_items.agg(F.count_distinct("basket")).scalar()
    in_stock_products = checkpoint(
        basket_counts.join(
            products.filter("stock_qty > 0"), "product_id", "semi"
        ).select("product_id", support.alias("share"))
    )

    rules = write_scratch_table(
        _build_association_rules(
            basket_items, basket_counts, in_stock_products, min_baskets
        )
    )
    best_sellers = write_scratch_table(
        _rank_within_group(in_stock_products, [], "share")
    )
    depth = max(FIRST_DEPTH, count)
    partial_scores = []
    while True:
        antecedents = join_lookup(
            preferences.withColumnRenamed("product_id", "source"),
            customers,
            "customer_id",
            "inner",
        )
        contributions = _compute_score_contributions(
            join_lookup(
                antecedents, rules.filter(f"place <= {depth}"), "source", "inner"
            )
        )
        candidates = _sum_score_contributions(
            union_all(
                [
                    contributions,
                    _get_best_seller_candidates(customers, best_sellers, depth + 1),
                ]
            )
        )
        top_candidates = _select_top_candidates(
            candidates.join(preferences, ["customer_id", "product_id"], "anti"),
            depth + 1,
        )
        next_rules = join_lookup(
            antecedents, rules.filter(f"place = {depth + 1}"), "source", "inner"
        )
        shortlist = write_scratch_table(
            _prune_candidates(top_candidates, next_rules, count)
        )
        # If the candidate ranked depth + 1 was pruned, no lower-ranked product can reach the top k.
        unresolved_customers = shortlist.filter(f"rank > {depth}").select("customer_id")
        resolved_candidates = join_lookup(
            shortlist, unresolved_customers, "customer_id", "anti"
        ).drop("rank")
        lookup_pairs = join_lookup(
            next_rules.select(antecedents.columns),
            resolved_candidates.select("customer_id", "product_id"),
            "customer_id",
            "inner",
        )
        remaining_rules = join_lookup(
            lookup_pairs,
            rules.filter(f"place > {depth}"),
            ["source", "product_id"],
            "inner",
        )
        partial_scores += [
            resolved_candidates,
            _compute_score_contributions(remaining_rules),
        ]
        customers, unresolved_count = write_scratch_and_count(
            customers.join(unresolved_customers, "customer_id", "semi")
        )
        if not unresolved_count:
            break
        depth *= DEPTH_GROWTH_FACTOR
    ranked = _select_top_candidates(
        _sum_score_contributions(union_all(partial_scores)), count
    )
    return ranked.selectExpr(
        "customer_id", "rank", "product_id", "score", "strongest.source AS because_of"
    )


def _get_basket_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    basket_items = (
        items.filter("product_id IS NOT NULL")
        .select("order_id", "product_id")
        .distinct()
    )
    uncancelled_items = join_lookup(
        basket_items,
        filter_uncancelled_orders(orders).select("order_id"),
        "order_id",
        "semi",
    )
    return checkpoint(uncancelled_items.toDF("basket", "item"))


def _compute_preference_weights(orders: DataFrame, items: DataFrame) -> DataFrame:
    rating = f"IF(review.rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}, review.rating, NULL)"
    return (
        items.filter("product_id IS NOT NULL")
        .join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.expr(f"coalesce(avg({rating}) / {NEUTRAL_RATING}, 1) AS weight"))
    )


def _build_association_rules(
    basket_items: DataFrame,
    basket_counts: DataFrame,
    in_stock_products: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return rules from each ``source`` to in-stock products, ranked by ``excess``.

    ``excess`` is the rule's smoothed confidence minus the product's support. Only positive values are kept.
    """
    pairs = find_frequent_pairs(basket_items, min_baskets).selectExpr(
        "stack(2, a, b, b, a) AS (source, product_id)", "together"
    )
    pair_stats = join_lookup(
        join_lookup(pairs, in_stock_products, "product_id", "inner"),
        basket_counts.toDF("source", "baskets"),
        "source",
        "inner",
    )
    excess = f"(together - baskets * share) / (baskets + {PRIOR_BASKETS}) AS excess"
    return _rank_within_group(
        pair_stats.selectExpr("source", "product_id", "share", excess).filter(
            "excess > 0"
        ),
        ["source"],
        "excess",
    )


def _rank_within_group(
    products: DataFrame, partition_by: list[str], measure: str
) -> DataFrame:
    """Add a ``place`` column that ranks products within each group by ``measure`` descending."""
    with_sort_key = products.withColumn("falling", -F.col(measure))
    return with_running_measures(
        with_sort_key,
        partition_by,
        ["falling", "product_id"],
        place=running_total(F.lit(1)),
    ).drop("falling")


def _get_best_seller_candidates(
    customers: DataFrame, best_sellers: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` + n best sellers per customer, since up to n are excluded as already ordered."""
    customer_ranks = customers.selectExpr(
        "customer_id", f"explode(sequence(1, owned + {count})) AS place"
    )
    return join_lookup(customer_ranks, best_sellers, "place", "inner").select(
        "customer_id", "product_id", "share"
    )


def _compute_score_contributions(matched_rules: DataFrame) -> DataFrame:
    """Compute how much each rule matching a customer's purchases adds to the candidate product's score."""
    contribution = f"weight * excess / (owned + {PRIOR_PURCHASES})"
    return matched_rules.selectExpr(
        "customer_id",
        "product_id",
        "share",
        # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
        f"CAST({contribution} AS decimal(18,17)) AS evidence",
        f"struct({contribution} AS evidence, source) AS strongest",
    )


def _sum_score_contributions(terms: DataFrame) -> DataFrame:
    return terms.groupBy("customer_id", "product_id").agg(
        F.max("share").alias("share"),
        F.sum("evidence").alias("evidence"),
        F.max("strongest").alias("strongest"),
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    scored = candidates.withColumn(
        "score", F.expr("share + coalesce(double(evidence), 0)")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {count}"
    )


def _prune_candidates(
    top_candidates: DataFrame, next_rules: DataFrame, count: int
) -> DataFrame:
    """Keep the candidates that could still rank in the top ``count`` once all rules are scanned.

    Contributions are non-negative, and each source's next unscanned rule is an upper bound on its remaining rules.
    """
    max_score_gain = (
        _compute_score_contributions(next_rules)
        .groupBy("customer_id")
        .agg(F.expr("double(sum(evidence)) AS slack"))
    )
    score_threshold = F.min(F.expr(f"IF(rank <= {count}, score, NULL)")).over(
        Window.partitionBy("customer_id")
    )
    return (
        top_candidates.withColumn("bar", score_threshold)
        .join(max_score_gain, "customer_id", "left")
        .filter(f"rank <= {count} OR score + slack + {FLOAT_TOLERANCE} >= bar")
        .drop("score", "slack", "bar")
    )
