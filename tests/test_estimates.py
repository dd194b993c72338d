"""Tests that sketches stay within their error bounds and models beat their baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.bank import jobs as bank
from tallyhouse.bank import ledger, risk
from tallyhouse.hospital import jobs as hospital
from tallyhouse.inventory import jobs as inventory
from tallyhouse.retail import baskets, sketches
from tallyhouse.retail import jobs as retail
from tallyhouse.sources.tables import Tables
from tests.support.awkward import generate_edge_case_tables
from tests.support.data import (
    assert_same_rows,
    run_duckdb_query,
    read_rows,
    sample_dir,
    table,
    to_tuples,
)
from tests.support.one_by_one import code


@pytest.fixture
def large() -> str:
    return sample_dir("sf0.1")


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def test_approx_distinct_buyers_and_orders_are_within_five_percent(spark, dataset):
    exact = run_duckdb_query(
        dataset,
        """SELECT category_id, coalesce(month, 'all'), count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
           FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM sales_orders)
           JOIN order_items USING (order_id) JOIN products USING (product_id)
           WHERE category_id + customer_id IS NOT NULL AND month IS NOT NULL AND lower(rtrim(status)) <> 'cancelled'
           GROUP BY category_id, ROLLUP (month)""",
    )
    for actual, expected in zip(
        sorted(to_tuples(retail.monthly_buyers(spark, dataset))),
        sorted(to_tuples(exact)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, dataset):
    sql = """SELECT lower(rtrim(txn_type)), strftime(txn_date, '%Y-%m'), list(amount ORDER BY amount)
             FROM (SELECT DISTINCT * FROM bank_transactions) GROUP BY ALL"""
    groups = {
        (txn_type, month): amounts
        for txn_type, month, amounts in to_tuples(run_duckdb_query(dataset, sql))
    }
    for txn_type, month, count, *estimates in to_tuples(
        bank.transaction_quantiles(spark, dataset)
    ):
        amounts = groups.pop((txn_type, month))
        assert count == len(amounts)
        for quantile, estimate in zip(ledger.QUANTILES.values(), estimates):
            assert estimate in [
                a
                for rank, a in enumerate(amounts, 1)
                if abs(rank - quantile * count) <= 1 + count / 1000
            ]
    assert not groups


def check_hot_products(spark, input_dir: str) -> None:
    line_counts = Counter(
        row["product_id"]
        for row in read_rows(input_dir, "order_items")
        if row["product_id"] is not None
    )
    total = line_counts.total()
    actual = to_tuples(retail.hot_products(spark, input_dir))
    assert {product for product, n in line_counts.items() if n >= total * 0.002} <= {
        row[0] for row in actual
    }
    for product, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            abs(estimate - line_counts[product])
            <= total * 0.001
            <= line_counts[product]
        )


def test_hot_products_includes_heavy_hitters_and_excludes_rare_products(spark, dataset):
    check_hot_products(spark, dataset)


def test_hot_products_handles_cardinality_above_sketch_capacity(spark, extracts):
    product_ids = [
        *range(100_000),
        *list(range(100)) * 300,
        *list(range(100, 200)) * 130,
    ]
    random.Random(1).shuffle(product_ids)
    check_hot_products(
        spark,
        extracts(order_items=table("item_id product_id", *enumerate(product_ids))),
    )


def test_loan_default_model_meets_auc_threshold(spark, large):
    sql = """SELECT loan_id, lower(rtrim(status)) = 'defaulted' AS positive FROM loans
             WHERE lower(rtrim(status)) IN ('defaulted', 'closed')"""
    scored = (
        bank.loan_default_risk(spark, large)
        .toPandas()
        .merge(run_duckdb_query(large, sql).to_pandas())
    )
    assert area_under_curve(scored.default_probability, scored.positive) >= 0.72


def test_cancellation_model_meets_auc_threshold(spark, large):
    sql = """SELECT appt_id, lower(rtrim(status)) = 'cancelled' AS positive FROM appointments
             WHERE lower(rtrim(status)) IN ('cancelled', 'completed')"""
    scored = (
        hospital.cancellation_risk(spark, large)
        .toPandas()
        .merge(run_duckdb_query(large, sql).to_pandas())
    )
    assert area_under_curve(scored.cancel_probability, scored.positive) >= 0.72


def test_rating_prediction_rmse_beats_mean_baseline(spark, large):
    labels = run_duckdb_query(
        large, "SELECT item_id, review.rating FROM order_items"
    ).to_pandas()
    scored = retail.rating_prediction(spark, large).toPandas().merge(labels)
    assert (
        np.sqrt(((scored.predicted_rating - scored.rating) ** 2).mean())
        <= 0.85 * scored.rating.std()
    )


def test_demand_forecast_is_within_tolerance_in_total_and_per_product(spark, large):
    result = inventory.demand_forecast(spark, large).toPandas()
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.15
    )
    assert ((result.forecast_units - result.actual_units) ** 2).sum() <= 0.25 * (
        result.actual_units**2
    ).sum()


def test_customer_segments_explain_most_of_the_variance(spark, large):
    segments = retail.customer_segments(spark, large).toPandas()
    features = pd.concat(
        [
            segments.recency_days,
            np.log(segments[["order_count", "total_spent"]].astype(float)),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()


@pytest.mark.parametrize(
    ("job", "score", "bounds", "facts"),
    [
        (
            bank.loan_default_risk,
            "default_probability",
            (0, 1),
            "SELECT loan_id FROM loans WHERE year(disbursed_on) >= 2024",
        ),
        (
            hospital.cancellation_risk,
            "cancel_probability",
            (0, 1),
            "SELECT appt_id FROM appointments WHERE year(appt_date) >= 2025",
        ),
        (
            retail.rating_prediction,
            "predicted_rating",
            (1, 5),
            """SELECT item_id, customer_id, product_id FROM order_items JOIN sales_orders USING (order_id)
               WHERE customer_id + product_id IS NOT NULL AND review.rating BETWEEN 1 AND 5
                 AND review.reviewed_at >= '2025-04-01'""",
        ),
        (
            retail.customer_segments,
            "segment",
            (0, 4),
            """SELECT customer_id, DATE '2025-07-01' - max(order_date)::DATE, count(*), sum(total_amount)
               FROM sales_orders JOIN people ON person_id = customer_id
               WHERE order_date < '2025-07-01' AND total_amount > 0 AND lower(rtrim(status)) <> 'cancelled'
               GROUP BY customer_id""",
        ),
        (
            inventory.demand_forecast,
            "forecast_units",
            (0, 1e18),
            """SELECT product_id, coalesce(sum(quantity) FILTER (
                   quantity > 0 AND lower(rtrim(status)) <> 'cancelled'
                   AND order_date >= '2025-06-03' AND order_date < '2025-07-01'), 0)
               FROM products LEFT JOIN order_items USING (product_id) LEFT JOIN sales_orders USING (order_id)
               GROUP BY product_id""",
        ),
    ],
    ids=["defaults", "cancellations", "ratings", "segments", "demand"],
)
def test_every_row_gets_a_prediction_within_bounds(
    spark, dataset, job, score, bounds, facts
):
    result = job(spark, dataset).toArrow()
    assert all(bounds[0] <= value <= bounds[1] for value in result[score].to_pylist())
    assert_same_rows(
        result.drop_columns(score), to_tuples(run_duckdb_query(dataset, facts))
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (bank.loan_default_risk, "loan_id default_probability"),
        (hospital.cancellation_risk, "appt_id cancel_probability"),
        (retail.rating_prediction, "item_id predicted_rating"),
        (inventory.demand_forecast, "product_id forecast_units"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, extracts, job, columns):
    tables = generate_edge_case_tables(seed=3)
    before = to_tuples(job(spark, extracts(**tables)), columns)
    for loan in tables["loans"]:
        loan["emi_payments"] = None
        if (loan["disbursed_on"] or date.min) >= date(2024, 1, 1):
            loan["status"] = "defaulted"
    for appointment in tables["appointments"]:
        if appointment["appt_date"] >= datetime(2025, 1, 1):
            appointment["status"] = "cancelled"
    held_out_ids = {
        o["order_id"]
        for o in tables["sales_orders"]
        if (o["order_date"] or datetime.min) >= datetime(2025, 6, 3)
    }
    for item in tables["order_items"]:
        review = item["review"] or {}
        if item["order_id"] in held_out_ids:
            item["quantity"] = 1000
        if review.get("rating") in range(1, 6) and (
            review["reviewed_at"] or datetime.min
        ) >= datetime(2025, 4, 1):
            review["rating"] = 1
    assert sorted(to_tuples(job(spark, extracts(**tables)), columns)) == sorted(before)


def test_identical_customers_share_one_segment(spark, extracts):
    common_fields = {
        "status": "shipped",
        "total_amount": 5,
        "order_date": datetime(2025, 1, 1),
    }
    orders = table("order_id customer_id", (1, 1), (2, 2), **common_fields)
    input_dir = extracts(people=table("person_id", (1,), (2,)), sales_orders=orders)
    assert to_tuples(retail.customer_segments(spark, input_dir), "segment") == [
        (0,),
        (0,),
    ]


@pytest.mark.parametrize("first_depth", [1, baskets.FIRST_DEPTH])
def test_recommendations_match_brute_force_top_k(
    spark, dataset, monkeypatch, first_depth
):
    monkeypatch.setattr(baskets, "FIRST_DEPTH", first_depth)
    orders = {order["order_id"]: order for order in read_rows(dataset, "sales_orders")}
    person_ids = {person["person_id"] for person in read_rows(dataset, "people")}
    in_stock = {
        p["product_id"]
        for p in read_rows(dataset, "products")
        if (p["stock_qty"] or 0) > 0
    }
    histories = {
        o["customer_id"]: defaultdict(list)
        for o in orders.values()
        if o["customer_id"] in person_ids
    }
    order_baskets = defaultdict(set)
    for item in read_rows(dataset, "order_items"):
        order, product, rating = (
            orders.get(item["order_id"]),
            item["product_id"],
            (item["review"] or {}).get("rating"),
        )
        if order and product is not None and order["customer_id"] in histories:
            histories[order["customer_id"]][product] += (
                [rating] if rating in range(1, 6) else []
            )
        if (
            order
            and product is not None
            and code(order["status"]) not in (None, "cancelled")
        ):
            order_baskets[item["order_id"]].add(product)
    counts = Counter(product for basket in order_baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in order_baskets.values() for pair in permutations(basket, 2)
    )

    def compute_affinity(source: int, product: int) -> float:
        return (
            pair_counts[source, product]
            - counts[source] * (counts[product] / len(order_baskets))
        ) / (counts[source] + 50)

    associated_pairs = {
        pair
        for pair, count in pair_counts.items()
        if count >= 2 and compute_affinity(*pair) > 0
    }

    def compute_score(history: dict, product: int) -> float:
        contributions = (
            (sum(ratings) / len(ratings) / 3 if ratings else 1)
            * compute_affinity(source, product)
            / (len(history) + 20)
            for source, ratings in history.items()
            if (source, product) in associated_pairs
        )
        return counts[product] / len(order_baskets) + sum(contributions)

    expected = []
    for customer, history in histories.items():
        ranked = sorted(
            (-compute_score(history, product), product)
            for product in in_stock & counts.keys() - history.keys()
        )
        expected += [
            (customer, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:5], 1)
        ]
    actual = sorted(
        to_tuples(retail.product_recommendations(spark, dataset).drop("because_of"))
    )
    assert actual == [
        (*key, pytest.approx(score, rel=1e-12)) for *key, score in sorted(expected)
    ]


def count_hits_with_and_without_links(
    people, products, orders, items, holdout
) -> list[int]:
    relevant = holdout.select("customer_id", "product_id")
    baseline_options = {"min_baskets": orders.count() + 1}
    results = (
        baskets.recommend_products(people, products, orders, items, **options)
        for options in ({}, baseline_options)
    )
    return [
        recommendations.join(relevant, relevant.columns, "semi").count()
        for recommendations in results
    ]


def test_recommendations_match_or_beat_popularity_baseline_on_temporal_holdout(
    spark, large
):
    people, products, orders, items = Tables(spark, large).read(*retail.SHOP_TABLES)
    is_train = F.expr("order_date < TIMESTAMP_NTZ '2025-03-01'")
    holdout = orders.where(~is_train).join(items, "order_id")
    model_hits, baseline_hits = count_hits_with_and_without_links(
        people, products, orders.where(is_train), items, holdout
    )
    expected_random_hits = (
        holdout.select("customer_id", "product_id").distinct().count()
        * 5
        / products.count()
    )
    assert model_hits >= baseline_hits >= 20 * expected_random_hits


def test_recommendations_beat_popularity_baseline_on_held_out_order_lines(spark, large):
    people, products, orders, items = Tables(spark, large).read(*retail.SHOP_TABLES)
    is_holdout = F.pmod(F.xxhash64("item_id"), F.lit(10)) == 0
    holdout = orders.join(items.where(is_holdout), "order_id")
    model_hits, baseline_hits = count_hits_with_and_without_links(
        people, products, orders, items.where(~is_holdout), holdout
    )
    assert model_hits > baseline_hits


def test_sketch_size_scales_with_share_threshold_up_to_a_limit(spark):
    items = spark.range(30_000).selectExpr("id div 2 AS product_id")
    assert sketches.hot_products(items, share=0.00005).count() == 15_000
    with pytest.raises(ValueError, match="count exactly"):
        sketches.hot_products(items, share=1e-7)


def test_default_risk_is_invariant_to_disbursement_date(spark, large):
    loans, people = Tables(spark, large).read("loans", "people")
    shifted = loans.withColumn(
        "disbursed_on",
        F.expr("disbursed_on + IF(disbursed_on >= '2024-01-01', 365, 0)"),
    )
    before, after = (
        dict(to_tuples(risk.predict_default_risk(df, people, date(2024, 1, 1))))
        for df in (loans, shifted)
    )
    assert after == pytest.approx(before, abs=1e-7)


def test_injected_outliers_are_flagged_with_few_false_positives(spark, extracts):
    rng = random.Random(4)
    typical_amounts = {f"A{n}": 10 ** rng.uniform(2, 5) for n in range(200)}
    rows = [
        (
            f"{account}-{n}",
            account,
            Decimal(f"{amount * rng.lognormvariate(0, 0.5):.2f}"),
        )
        for account, amount in typical_amounts.items()
        for n in range(rng.randrange(5, 30))
    ]
    outliers = [
        (f"planted-{account}", account, round(typical_amounts[account] * 50))
        for account in list(typical_amounts)[:20]
    ]
    outliers += [("first", "B", 10**9), ("zero", "A1", 0), ("third", "C", 50_000)]
    rows += [("C-1", "C", 100), ("C-2", "C", 120), ("D-1", "D", 3000)]
    transactions = table(
        "txn_id account_no amount", *rows, *outliers, *outliers, txn_type="deposit"
    )
    result = bank.unusual_transactions(spark, extracts(bank_transactions=transactions))
    flagged_ids = [txn_id for (txn_id,) in to_tuples(result, "txn_id")]
    assert sorted(flagged_ids[: len(outliers)]) == sorted(
        txn_id for txn_id, _, _ in outliers
    )
    assert len(flagged_ids) <= len(outliers) + len(rows) * 0.005


def test_large_first_withdrawal_is_scored_against_deposits(spark, extracts):
    rows = [(f"T{n}", "deposit", 100 + n) for n in range(50)] + [
        ("huge", "withdrawal", 900_000_000)
    ]
    input_dir = extracts(
        bank_transactions=table("txn_id txn_type amount", *rows, account_no="A")
    )
    assert to_tuples(
        bank.unusual_transactions(spark, input_dir), "txn_id compared_with"
    ) == [("huge", 0)]


def test_every_distinct_transaction_is_scored(spark, dataset):
    scored = risk.score_transactions(
        *Tables(spark, dataset).read("accounts", "bank_transactions")
    )
    expected = {
        (row["txn_id"], True) for row in read_rows(dataset, "bank_transactions")
    }
    assert_same_rows(scored.selectExpr("txn_id", "abs(deviation) < 1000"), expected)


def test_flag_rate_for_nonzero_amounts_is_below_one_percent(spark, large):
    flagged_count = bank.unusual_transactions(spark, large).where("amount != 0").count()
    assert 0 < flagged_count < 0.01 * Tables(spark, large)["bank_transactions"].count()
