"""Consumers of the request queue.

Requests are processed in ``seq`` order within a micro-batch and in arrival order across batches, so a late
request is evaluated against the current state, just as a late procedure call would be.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank.transfers import transfer_funds
from tallyhouse.hospital.billing import (
    bill_visits,
    get_max_bill_id,
    compute_visit_charges,
)
from tallyhouse.inventory.fulfilment import fulfil_orders
from tallyhouse.operators.allocation import allocate, deduct_stock
from tallyhouse.operators.joins import filter_by_keys_with_pushdown, join_lookup
from tallyhouse.operators.logs import filter_unlogged_rows
from tallyhouse.sources.feeds import get_requests
from tallyhouse.sources.output import Commit
from tallyhouse.sources.scratch import write_scratch_table
from tallyhouse.streaming.consumer import Consumer


class RequestConsumer(Consumer):
    """Base class for consumers that log an outcome for every processed request."""

    feed = "requests"

    def new_requests(self, batch_df: DataFrame, kind: str, log_table: str) -> DataFrame:
        """Return the batch's requests of the given kind that have no outcome in ``log_table`` yet."""
        return write_scratch_table(
            filter_unlogged_rows(
                get_requests(batch_df, kind), self.output.get(log_table), "seq"
            )
        )


class TransferConsumer(RequestConsumer):
    """Maintains ``balances`` and appends to ``balance_audit`` and ``transfer_outcomes``."""

    name = "stream_transfer_funds"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str | None):
        super().__init__(spark, input_dir, output_dir)
        initial_df = self.tables["accounts"].selectExpr(
            "account_no", "balance", "0L AS audit_rows", "bigint(NULL) AS last_seq"
        )
        self.seed("balances", initial_df, "account_no")

    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        transfers_df = self.new_requests(batch_df, "transfer", "transfer_outcomes")
        account_keys_df = transfers_df.selectExpr(
            "explode(array(from_account, to_account)) AS account_no"
        )
        balances_df = self.touched("balances", account_keys_df, "account_no")
        result = transfer_funds(balances_df, transfers_df)
        result.write_logs(commit, batch_time)
        updates_df = result.account_totals.join(balances_df, "account_no").selectExpr(
            "account_no",
            "closing_balance AS balance",
            "audit_rows + changes AS audit_rows",
            "greatest(last_seq, closing_seq) AS last_seq",
        )
        commit.upsert("balances", updates_df, ["account_no"])


class StockConsumer(RequestConsumer):
    """Base class for consumers that deduct from ``remaining_stock``, which is initialized from ``products``."""

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str | None):
        super().__init__(spark, input_dir, output_dir)
        initial_df = self.tables["products"].selectExpr(
            "product_id", "bigint(stock_qty) AS stock_qty", "reorder_level"
        )
        self.seed("remaining_stock", initial_df, "product_id")

    def stock_for(self, demands_df: DataFrame) -> DataFrame:
        """Return the remaining stock and reorder level of the products in ``demands_df``."""
        return self.touched("remaining_stock", demands_df, "product_id")

    def take(
        self, commit: Commit, stock_df: DataFrame, decisions_df: DataFrame
    ) -> None:
        """Deduct the accepted quantities from ``stock_df`` and upsert the result into ``remaining_stock``."""
        commit.upsert(
            "remaining_stock",
            deduct_stock(stock_df, decisions_df, "inner"),
            ["product_id"],
        )


class AllocationConsumer(StockConsumer):
    """Allocates stock to ``place_order`` requests and appends the decisions to ``allocations``."""

    name = "stream_allocate_stock"

    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        demands_df = self.new_requests(batch_df, "place_order", "allocations")
        stock_df = self.stock_for(demands_df)
        commit.append(
            "allocations",
            allocate(
                join_lookup(demands_df, stock_df.drop("reorder_level"), "product_id"),
                ["seq"],
            ),
        )
        self.take(commit, stock_df, commit.added("allocations"))


class FulfilmentConsumer(StockConsumer):
    """Appends to ``fulfilment_outcomes``, ``stock_movements`` and ``reorder_log``.

    Order lines are written sorted by ``order_id`` at startup, so each batch can skip most unrelated lines.
    """

    name = "stream_fulfil_orders"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str | None):
        super().__init__(spark, input_dir, output_dir)
        lines_df = self.tables["order_items"].select(
            "order_id", "item_id", "product_id", "quantity"
        )
        self._lines = write_scratch_table(lines_df.orderBy("order_id", "item_id"))

    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        requests_df = self.new_requests(batch_df, "fulfil_order", "fulfilment_outcomes")
        lines_df = write_scratch_table(
            filter_by_keys_with_pushdown(self._lines, requests_df, "order_id")
        )
        stock_df = self.stock_for(lines_df)
        fulfilment = fulfil_orders(stock_df, lines_df, requests_df)
        fulfilment.write_logs(commit, batch_time)
        self.take(commit, stock_df, fulfilment.lines)


class BillingConsumer(RequestConsumer):
    """Adds bills to ``care_records``, and appends to ``generated_bills``, ``refused_bills`` and ``billing_outcomes``.

    Charges for all appointments are precomputed at startup, so batches never scan the care records.
    """

    name = "stream_generate_bills"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str | None):
        super().__init__(spark, input_dir, output_dir)
        appointments_df, records_df, products_df = self.tables.read(
            "appointments", "care_records", "products"
        )
        self._charges = write_scratch_table(
            compute_visit_charges(appointments_df, records_df, products_df).orderBy(
                "appt_id"
            )
        )
        # New bill IDs are consecutive, so the latest ID is this offset plus the number of generated bills.
        max_bill_id = (
            spark.range(1).select(get_max_bill_id(records_df, self.output)).first()[0]
        )
        self._id_offset = max_bill_id - self.output.added_rows("generated_bills")

    def apply(self, commit: Commit, batch_df: DataFrame, batch_time: datetime) -> None:
        requests_df = self.new_requests(batch_df, "generate_bill", "billing_outcomes")
        max_bill_id = F.lit(self._id_offset + self.output.added_rows("generated_bills"))
        bill_visits(
            requests_df,
            filter_by_keys_with_pushdown(self._charges, requests_df, "appt_id"),
            max_bill_id,
        ).insert(commit, batch_time)
