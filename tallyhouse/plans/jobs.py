"""Entry points for multi-step jobs that run on a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import SNAPSHOT_TIME
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bank_run import BANK_RUN
from tallyhouse.plans.clustering import CHILD_LAYOUTS, EXTRACT_LAYOUTS, write_clustered
from tallyhouse.plans.hospital_run import HOSPITAL_RUN
from tallyhouse.plans.intake_run import collect_key_metrics, run_ingestion
from tallyhouse.plans.inventory_run import INVENTORY_RUN
from tallyhouse.plans.retail_run import RETAIL_RUN
from tallyhouse.plans.trigger_logs import read_combined_logs, update_change_logs
from tallyhouse.plans.views import VIEWS
from tallyhouse.sources.flat_tables import build_flat_tables
from tallyhouse.sources.runs import Run, open_output
from tallyhouse.sources.tables import Tables


def bank_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Verify customers, freeze low-balance accounts, apply transfers and publish the bank reports.

    Returns the updated state of each account, with its transactions and this run's audit rows.
    """
    return BANK_RUN.execute(spark, input_dir, output_dir, run_time)


def retail_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Apply deliveries, discounts and payments, purge cancelled orders, place orders and publish the retail reports.

    Returns the updated state of each order, with its line item and pending payment counts.
    """
    return RETAIL_RUN.execute(spark, input_dir, output_dir, run_time)


def hospital_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Complete visits, settle bills, restock, generate bills and publish the hospital reports.

    Returns each patient's visits, bills and risk after the run.
    """
    return HOSPITAL_RUN.execute(spark, input_dir, output_dir, run_time)


def inventory_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Reprice products, rate suppliers, purge drafts, fulfil orders and publish the inventory reports.

    Returns the updated state of each product, with this run's stock movements and alerts.
    """
    return INVENTORY_RUN.execute(spark, input_dir, output_dir, run_time)


def intake_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Ingest customers, patients, products, transactions and reviews, then generate bills.

    Each step sees the output of earlier steps. Returns the key metrics of four reports, read from the
    output directory after all new rows are written.
    """
    run = Run(spark, "intake_batch_run", input_dir, output_dir, run_time)
    run_ingestion(run)
    return collect_key_metrics(Tables(spark, run.output.path))


def publish_trigger_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Update the three audit logs and the reorder log from queued requests and the change feed, and return them."""
    run = Run(spark, "publish_trigger_logs", input_dir, output_dir, run_time)
    update_change_logs(run)
    return read_combined_logs(run.output)


def build_domain_databases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the extracts into domain tables, write them and return their row counts."""
    tables = Tables(spark, input_dir, verify=True)
    output = open_output(tables, output_dir, "build_domain_databases")
    flat_tables = build_flat_tables(tables)
    with output.commit() as commit:
        for name, df in flat_tables.items():
            commit.replace(name, df)
    return union_all(
        [
            output[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
            for name in flat_tables
        ]
    )


def write_clustered_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the large extracts clustered for fast lookups, and return their row counts."""
    tables = Tables(spark, input_dir, verify=True)
    return write_clustered(
        tables, open_output(tables, output_dir, "clustered_tables"), EXTRACT_LAYOUTS
    )


def write_clustered_children(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write prescriptions, bills and purchase order lines clustered for fast lookups, and return their row counts."""
    tables = Tables(spark, input_dir, verify=True)
    return write_clustered(
        tables, open_output(tables, output_dir, "clustered_children"), CHILD_LAYOUTS
    )


def publish_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the four business views as temp views, and query each for its control totals."""
    tables = Tables(spark, input_dir)
    for view in VIEWS:
        view.publish(tables)
    return union_all([view.control_totals(spark) for view in VIEWS])


def run_sql(spark: SparkSession, input_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the flattened domain tables and the four business views."""
    tables = Tables(spark, input_dir)
    for name, df in build_flat_tables(tables).items():
        df.createOrReplaceTempView(name)
    for view in VIEWS:
        view.publish(tables)
    return spark.sql(statement)
