"""Ingestion pipeline that runs all load jobs and then billing, with each step seeing the earlier steps' changes."""

from collections import ChainMap

from pyspark.sql import DataFrame

from tallyhouse.bank.ledger import monthly_cash_flow
from tallyhouse.bank.loading import LOAD_CUSTOMERS, LOAD_TRANSACTIONS
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.hospital import billing
from tallyhouse.hospital.registration import LOAD_PATIENTS
from tallyhouse.hospital.reports import patient_summary
from tallyhouse.inventory.loading import LOAD_PRODUCTS
from tallyhouse.inventory.stock import reorder_list
from tallyhouse.operators.intake import Intake
from tallyhouse.operators.joins import union_all
from tallyhouse.retail.loading import LOAD_REVIEWS
from tallyhouse.retail.reports import product_ratings
from tallyhouse.sources.feeds import get_requests, partition_requests_by_kind
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import write_scratch_table
from tallyhouse.sources.tables import Tables, conform_to_schema

LOAD_JOBS = (
    LOAD_CUSTOMERS,
    LOAD_PATIENTS,
    LOAD_PRODUCTS,
    LOAD_TRANSACTIONS,
    LOAD_REVIEWS,
)
_REQUEST_KINDS = (
    "add_customer",
    "add_patient",
    "add_product",
    "add_transaction",
    "add_review",
    "generate_bill",
)
_KEY_METRIC_COLUMNS = {
    "report": "string",
    "row_key": "string",
    "label": "string",
    "quantity": "bigint",
    "amount": MONEY_TYPE,
}


def run_ingestion(run: Run) -> None:
    """Publish all new rows, outcomes and rejections in a single commit, unless the run is already committed."""
    if not run.pending:
        return
    tables = ChainMap(
        {
            "requests": partition_requests_by_kind(
                run.tables["requests"], _REQUEST_KINDS
            )
        },
        run.with_inserted_rows(),
    )
    with run.commit() as commit:
        for load_job in LOAD_JOBS:
            intake = Intake(write_scratch_table(load_job.judge(tables).rows))
            tables[load_job.table] = load_job.insert(
                commit, intake, tables[load_job.table], run.time
            )
        commit.replace("people", tables["people"])
        commit.replace("products", tables["products"])
        care_records = tables["care_records"]
        bill_requests = get_requests(tables["requests"], "generate_bill")
        max_bill_id = billing.get_max_bill_id(care_records, run.output)
        billing.generate_bills(
            tables["appointments"],
            care_records,
            tables["products"],
            bill_requests,
            max_bill_id,
        ).insert(commit, run.time)


def collect_key_metrics(tables: Tables) -> DataFrame:
    """Union the main columns of one report per domain under a common schema."""
    reports = {
        "bank_monthly_cash_flow": monthly_cash_flow(tables["bank_transactions"]).select(
            "account_no", "month", "txn_count", "net_flow"
        ),
        "retail_product_ratings": product_ratings(
            *tables.read("products", "order_items", "loaded_reviews")
        ).select("product_id", "product_name", "total_reviews", "mean_rating"),
        "hospital_patient_summary": patient_summary(
            *tables.read("people", "appointments", "care_records")
        ).select("patient_id", "full_name", "total_visits", "billed_once"),
        "inventory_reorder_list": reorder_list(tables["products"]).selectExpr(
            "product_id", "sku", "units_to_reorder", "NULL"
        ),
    }
    return union_all(
        [
            conform_to_schema(
                df.selectExpr(f"'{name}'", "*").toDF(*_KEY_METRIC_COLUMNS),
                _KEY_METRIC_COLUMNS,
            )
            for name, df in reports.items()
        ]
    )
