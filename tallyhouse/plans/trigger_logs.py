"""Update the four audit and reorder logs from all their sources, and read them as one DataFrame."""

from pyspark.sql import DataFrame

from tallyhouse.bank.audit import BALANCE_AUDIT
from tallyhouse.bank.transfers import transfer_funds
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.hospital.registration import PATIENT_AUDIT, validate_patient_requests
from tallyhouse.inventory.alerts import REORDER_LOG
from tallyhouse.inventory.fulfilment import fulfil_orders
from tallyhouse.operators.changes import as_inserts
from tallyhouse.operators.joins import union_all
from tallyhouse.retail.audit import STOCK_AUDIT
from tallyhouse.retail.orders import place_orders
from tallyhouse.sources.feeds import get_requests, partition_requests_by_kind
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import conform_to_schema

_COMBINED_COLUMNS = {
    "log_name": "string",
    "log_id": "bigint",
    "source": "string",
    "seq": "bigint",
    "row_key": "string",
    "old_value": MONEY_TYPE,
    "new_value": MONEY_TYPE,
    "action": "string",
    "reorder_qty": "bigint",
    "changed_at": "timestamp_ntz",
}
# Column renames applied to each log before the logs are combined.
LOG_COLUMN_MAPPINGS = {
    BALANCE_AUDIT: {
        "account_no": "key",
        "old_balance": "old_value",
        "new_balance": "new_value",
    },
    STOCK_AUDIT: {
        "product_id": "key",
        "old_stock": "old_value",
        "new_stock": "new_value",
        "action_type": "action",
    },
    PATIENT_AUDIT: {"patient_id": "key"},
    REORDER_LOG: {
        "product_id": "key",
        "stock_at_trigger": "new_value",
        "triggered_at": "changed_at",
    },
}


def update_change_logs(run: Run) -> None:
    """Log the changes that queued requests would make (once per run), then any unlogged change feed records."""
    if run.pending:
        accounts, people, products, orders, items = run.tables.read(
            "accounts", "people", "products", "sales_orders", "order_items"
        )
        requests = partition_requests_by_kind(
            run.tables["requests"],
            ("transfer", "place_order", "add_patient", "fulfil_order"),
        )
        transfers, purchases, shipments = (
            get_requests(requests, kind)
            for kind in ("transfer", "place_order", "fulfil_order")
        )
        with run.commit() as commit:
            BALANCE_AUDIT.record(
                commit, lambda: transfer_funds(accounts, transfers).changes(run.time)
            )
            STOCK_AUDIT.record(
                commit,
                lambda: place_orders(people, products, orders, purchases).changes(
                    run.time
                ),
            )
            PATIENT_AUDIT.record(
                commit,
                lambda: as_inserts(
                    validate_patient_requests(requests, people).accepted, run.time
                ),
            )
            REORDER_LOG.record(
                commit,
                lambda: fulfil_orders(products, items, shipments).changes(run.time),
            )
    with run.output.commit() as commit:
        for log in LOG_COLUMN_MAPPINGS:
            log.extend(commit, run.tables["row_changes"])


def read_combined_logs(output: OutputFolder) -> DataFrame:
    """Return the union of the four logs, conformed to a common schema."""
    logs = [
        output[log.name]
        .withColumnsRenamed({log.id_column: "log_id", **column_mapping})
        .selectExpr(
            f"'{log.name}' AS log_name", "string(key) AS row_key", "* EXCEPT (key)"
        )
        for log, column_mapping in LOG_COLUMN_MAPPINGS.items()
    ]
    return conform_to_schema(union_all(logs), _COMBINED_COLUMNS)
