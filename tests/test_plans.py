"""Tests for column pruning, predicate pushdown, shuffles and skew handling in physical plans."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import jobs as bank
from tallyhouse.bank.ledger import monthly_cash_flow
from tallyhouse.inventory import jobs as inventory
from tallyhouse.operators.joins import filter_by_keys_with_pushdown, join_lookup
from tallyhouse.retail import jobs as retail
from tallyhouse.retail.reports import order_details
from tallyhouse.sources.feeds import get_requests, partition_requests_by_kind
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import Tables
from tests.support.data import sample_dir, settings

FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_uses_skew_join_between_two_aggregations(spark, plan_of, how):
    df = spark.range(150_000, numPartitions=16).selectExpr(
        "IF(rand(1) < 0.34, 0, id) AS k", "xxhash64(id) AS v"
    )
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        joined = join_lookup(df, df.groupBy("k").count().filter("count > 1"), "k", how)
        result = joined.groupBy("k").agg(F.max(F.hash(*joined.columns)))
        result.collect()
        assert "skew=true" in plan_of(result)


def test_order_details_uses_skew_joins_for_product_order_and_customer_keys(
    spark, plan_of
):
    def skewed_key(seed: int) -> str:
        return f"IF(rand({seed}) < 0.34, 0, id)"

    ids = spark.range(150_000, numPartitions=16)
    hash_expr = "string(xxhash64(id))"
    people = ids.selectExpr("id AS person_id", f"{hash_expr} AS full_name")
    products = ids.selectExpr(
        "id AS product_id",
        f"{hash_expr} AS product_name",
        "1 AS category_id",
        "'c' AS category",
    )
    orders = ids.selectExpr(
        "id AS order_id",
        f"{skewed_key(1)} AS customer_id",
        f"{hash_expr} AS status",
        "id AS order_date",
    )
    items = ids.selectExpr(
        f"{hash_expr} AS item_id",
        f"{skewed_key(2)} AS order_id",
        f"{skewed_key(3)} AS product_id",
        "1 AS quantity",
        "1.00 AS unit_price",
    )
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        details = order_details(people, products, orders, items)
        result = details.agg(F.count("*"), F.max(F.hash(*details.columns)))
        assert result.collect()[0][0] == 150_000
        assert (
            len(
                re.findall(
                    r"^\(\d+\) \w+Join\(skew=true\)", plan_of(result), re.MULTILINE
                )
            )
            == 3
        )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (bank.monthly_cash_flow, ["description", "balance_after"]),
        (retail.product_ratings, ["review_text", "description", "unit_price"]),
        (retail.customer_spending, ["pay_method", "address"]),
        (retail.order_reconciliation, ["pay_method", "review"]),
        (inventory.supplier_performance, ["unit_cost", "total_value"]),
        (inventory.replenishment_plan, ["unit_cost", "description"]),
        (bank.loan_arrears, ["paid_date", "principal"]),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(spark, plan_of, job, unread):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan_of(job(spark, sample_dir("sf0.001"))))
    )
    assert [column for column in unread if column in read_schemas] == []


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (inventory.slow_movers, "GreaterThanOrEqual(order_date"),
        (bank.interest_accrual, "LessThan(txn_date"),
    ],
)
def test_date_filters_are_pushed_down(spark, plan_of, job, pushed):
    assert pushed in plan_of(job(spark, sample_dir("sf0.001")))


@pytest.mark.parametrize(
    "job", [inventory.abc_analysis, bank.customer_position, retail.top_customers]
)
def test_global_rankings_avoid_unpartitioned_windows_and_cross_joins(
    spark, plan_of, tiny_slices, job
):
    plan = plan_of(job(spark, sample_dir("sf0.001")))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert all(
        spec.startswith("_group")
        for spec in re.findall(r"windowspecdefinition\((.*)", plan)
    )


def test_monthly_cash_flow_shuffles_once(spark, plan_of):
    plan = plan_of(bank.monthly_cash_flow(spark, sample_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_monthly_cash_flow_pre_aggregates_hot_key_before_range_partitioning(
    spark, monkeypatch
):
    transactions = spark.range(150_000).selectExpr(
        "string(id) AS txn_id",
        "IF(id % 3 = 0, 'busy', string(id)) AS account_no",
        "TIMESTAMP_NTZ '2025-06-01' AS txn_date",
        "'deposit' AS txn_type",
        "1.00 AS amount",
    )
    hot_key_counts = []
    original_repartition = type(transactions).repartitionByRange

    def spy_repartition(df, *args):
        hot_key_counts.append(df.filter("account_no = 'busy'").count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(transactions), "repartitionByRange", spy_repartition)
    assert monthly_cash_flow(transactions).tail(1) == [
        ("busy", "2025-06", 50_000, 50_000, 0, 50_000)
    ]
    assert hot_key_counts == [1]


def test_get_requests_prunes_partitions_by_kind(spark, plan_of):
    requests = partition_requests_by_kind(
        Tables(spark, sample_dir("sf0.001"))["requests"], ["transfer", "verify_kyc"]
    )
    assert re.search(
        r"PartitionFilters: .*= transfer", plan_of(get_requests(requests, "transfer"))
    )


@pytest.mark.parametrize(
    "keys", [[7, 900], [7, *range(800, 1000)]], ids=["few keys", "a straggler"]
)
def test_batch_keys_are_pushed_down_to_every_state_table_scan(
    spark, plan_of, tmp_path, keys
):
    output = OutputFolder(spark, tmp_path)
    for version, step in enumerate([1, 7, 100]):
        with output.commit() as commit:
            commit.upsert(
                "state",
                spark.range(0, 1000, step).selectExpr("id AS k", f"{version} AS v"),
                ["k"],
            )
    result = filter_by_keys_with_pushdown(
        output["state"], spark.createDataFrame([(key,) for key in keys], "k long"), "k"
    )
    pushed = re.findall(r"PushedFilters: (.*)", plan_of(result))
    assert len(pushed) == plan_of(result).count("ReadSchema") >= 3 and all(
        "EqualTo(k,7)" in line for line in pushed
    )
    assert dict(result.collect()) == {
        key: 2 if key % 100 == 0 else int(key % 7 == 0) for key in keys
    }
