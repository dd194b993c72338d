"""Reports exposed to SQL users as temp views. The views are not materialised."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank.reports import account_dashboard
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.hospital.reports import patient_summary
from tallyhouse.inventory.stock import stock_status
from tallyhouse.retail.reports import order_details
from tallyhouse.sources.tables import TableSet


@dataclass(frozen=True)
class View:
    """A named report over ``tables``, with a control column that is summed to check completeness."""

    name: str
    report: Callable[..., DataFrame]
    tables: tuple[str, ...]
    control_column: str

    def publish(self, tables: TableSet) -> None:
        """Create or replace the temp view in the current session."""
        self.report(*(tables[name] for name in self.tables)).createOrReplaceTempView(
            self.name
        )

    def control_totals(self, spark: SparkSession) -> DataFrame:
        """Query the registered view for its row count and control total."""
        return spark.sql(f"""
            SELECT '{self.name}' AS view_name, count(*) AS row_count,
                   CAST(coalesce(sum({self.control_column}), 0) AS {MONEY_TYPE}) AS control_total
            FROM {self.name}""")


ACCOUNT_DASHBOARD = View(
    "vw_account_dashboard",
    account_dashboard,
    ("people", "accounts", "bank_transactions"),
    "total_transactions",
)
ORDER_DETAILS = View(
    "vw_order_details",
    order_details,
    ("people", "products", "sales_orders", "order_items"),
    "line_total",
)
PATIENT_SUMMARY = View(
    "vw_patient_summary",
    patient_summary,
    ("people", "appointments", "care_records"),
    "total_visits",
)
STOCK_STATUS = View("vw_stock_status", stock_status, ("products",), "inventory_value")

VIEWS = (ACCOUNT_DASHBOARD, ORDER_DETAILS, PATIENT_SUMMARY, STOCK_STATUS)
