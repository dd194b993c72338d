"""Brute-force, row-by-row reference models for the jobs that have no SQL equivalent."""

import json
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.functions.dates import SNAPSHOT_TIME


def code(text: str | None) -> str | None:
    return None if text is None else text.rstrip(" ").lower()


def get_ordered_feed_rows(feed: list[dict], **filters: str) -> list[dict]:
    """Return the feed rows whose normalized codes match ``filters``, deduplicated and sorted by ``seq``."""
    rows_by_seq = {
        row["seq"]: row
        for row in feed
        if all(code(row[k]) == v for k, v in filters.items())
    }
    return [rows_by_seq[seq] for seq in sorted(rows_by_seq)]


@dataclass
class Bank:
    balances: dict[str, Decimal | None]
    outcomes: list[tuple] = field(default_factory=list)
    audit: list[tuple] = field(default_factory=list)

    @classmethod
    def after(cls, accounts: list[dict], transfers: Iterable[dict]) -> "Bank":
        bank = cls({account["account_no"]: account["balance"] for account in accounts})
        for request in transfers:
            bank.transfer(
                request["seq"],
                request["from_account"],
                request["to_account"],
                request["amount"],
            )
        return bank

    def transfer(
        self, seq: int, sender: str | None, receiver: str | None, amount: Decimal | None
    ) -> None:
        staged_balances = {
            account: self.balances.get(account) for account in (sender, receiver)
        }
        updates = []
        for account, sign in ((sender, -1), (receiver, 1)):
            if amount is not None and staged_balances[account] is not None:
                updates.append(
                    (
                        seq,
                        account,
                        staged_balances[account],
                        staged_balances[account] + sign * amount,
                    )
                )
                staged_balances[account] += sign * amount
        succeeded = amount is not None and all(
            abs(update[-1]) < 10**10 for update in updates
        )
        if succeeded:
            self.balances.update(
                {account: new_balance for _, account, _, new_balance in updates}
            )
            self.audit += updates if amount else []
        message = "Transfer Successful" if succeeded else "Transfer Failed"
        self.outcomes.append(
            (seq, message, self.balances.get(sender), self.balances.get(receiver))
        )

    def audited(self, account_no: str) -> list[int]:
        return [
            seq
            for seq, changed_account, _, _ in self.audit
            if changed_account == account_no
        ]


class Warehouse:
    """Reference model of stock and purchase orders that applies one receipt or fulfilment request at a time."""

    def __init__(self, products: list[dict], purchase_orders: list[dict]):
        self.stock = {
            product["product_id"]: product["stock_qty"] for product in products
        }
        self.levels = {
            product["product_id"]: product["reorder_level"] for product in products
        }
        self.by_sku = {
            p["sku"]: p["product_id"]
            for p in sorted(products, key=lambda p: -p["product_id"])
        }
        self.statuses = {order["po_id"]: order["status"] for order in purchase_orders}
        self.outstanding = {
            order["po_id"]: get_outstanding_quantities(order)
            for order in purchase_orders
        }
        self.movements, self.alerts = [], []

    def receive(self, receipt: dict) -> tuple:
        seq, po_id, sku, quantity = (
            receipt[name] for name in ("seq", "po_id", "sku", "quantity")
        )
        try:
            require("invalid", (quantity or 0) >= 1)
            require("not_open", code(self.statuses.get(po_id)) == "sent")
            require("not_ordered", sku in self.outstanding[po_id])
            require("unknown_product", sku in self.by_sku)
        except ValidationError as error:
            return seq, str(error), None, None, None, None
        product_id = self.by_sku[sku]
        if self.stock[product_id] is not None:
            self.stock[product_id] += quantity
        self.outstanding[po_id][sku] -= quantity
        if max(self.outstanding[po_id].values()) <= 0:
            self.statuses[po_id] = "received"
        self.movements.append(
            (
                seq,
                product_id,
                "purchase",
                quantity,
                po_id,
                f"PO #{po_id}",
                self.stock[product_id],
            )
        )
        return (
            seq,
            "booked",
            product_id,
            self.stock[product_id],
            self.outstanding[po_id][sku],
            code(self.statuses[po_id]),
        )

    def fulfil(self, request: dict, items: list[dict]) -> None:
        seq = request["seq"]
        order_id = request["order_id"]
        for item in sorted(
            (i for i in items if order_id is not None and i["order_id"] == order_id),
            key=lambda i: i["item_id"],
        ):
            product_id = item["product_id"]
            quantity = item["quantity"]
            stock_before = self.stock.get(product_id)
            reorder_level = self.levels.get(product_id)
            if None not in (stock_before, quantity) and stock_before >= quantity:
                self.stock[product_id] = stock_after = stock_before - quantity
                self.movements.append(
                    (
                        seq,
                        product_id,
                        "sale",
                        quantity,
                        order_id,
                        f"SO #{order_id}",
                        stock_after,
                    )
                )
                if (
                    reorder_level is not None
                    and stock_after <= reorder_level < stock_before
                ):
                    self.alerts.append(
                        (seq, product_id, stock_after, 3 * reorder_level)
                    )


def get_outstanding_quantities(purchase_order: dict) -> dict[str, int]:
    outstanding = defaultdict(int)
    for line in purchase_order["po_items"] or []:
        if line and line["sku"] is not None:
            outstanding[line["sku"]] += (line["quantity"] or 0) - (
                line["received_qty"] or 0
            )
    return dict(outstanding)


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, set]:
    components: dict[Hashable, set] = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def payments(accounts: list[dict], requests: list[dict]) -> list[dict]:
    known_accounts = {account["account_no"] for account in accounts}
    transfers = get_ordered_feed_rows(requests, kind="transfer")
    return [
        t
        for t in transfers
        if (t["amount"] or 0) > 0
        and {t["from_account"], t["to_account"]} <= known_accounts
    ]


def trace_funds(accounts: list[dict], requests: list[dict]) -> list[tuple]:
    hops = {
        account["account_no"]: 0
        for account in accounts
        if code(account["status"]) == "frozen"
    }
    traced_accounts = []
    for transfer in payments(accounts, requests):
        sender = transfer["from_account"]
        receiver = transfer["to_account"]
        if sender in hops and receiver not in hops:
            hops[receiver] = hops[sender] + 1
            traced_accounts.append((receiver, transfer["seq"], sender, hops[receiver]))
    return traced_accounts


def balance_history(row_changes: list[dict]) -> list[tuple]:
    versions = defaultdict(list)
    for change in get_ordered_feed_rows(row_changes, table_name="accounts"):
        history, new_row = versions[change["account_no"]], change["new_row"] or {}
        state = [new_row.get("balance"), code(new_row.get("status"))]
        is_delete = code(change["op"]) == "delete"
        if history and history[-1][-1] is None:
            if not is_delete and history[-1][:2] == state:
                continue
            history[-1][-1] = change["changed_at"]
        if not is_delete:
            history.append([*state, change["changed_at"], None])
    versions.pop(None, None)
    return [
        (key, n, *version)
        for key, history in versions.items()
        for n, version in enumerate(history, 1)
    ]


class ValidationError(Exception):
    pass


def require(reason: str, *conditions: object) -> None:
    if not all(conditions):
        raise ValidationError(reason)


def parse_json_payload(payload: str | None, expected_type: type) -> dict | list:
    try:
        value = json.loads(payload or "")
    except ValueError:
        value = None
    require("malformed", isinstance(value, expected_type))
    return value


def is_within_length(text: str | None, max_length: int) -> bool:
    return text is None or len(text) <= max_length


def number(text: str | None, precision: int) -> Decimal | None:
    if text is None:
        return None
    require("type", re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text))
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    require("type", abs(value) < 10 ** (precision - 2))
    return value


def parse_integer(text: str | None) -> int | None:
    if text is None:
        return None
    require(
        "type", re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    )
    return int(text)


def parse_timestamp(text: str | None, fmt: str) -> datetime | None:
    if text is None:
        return None
    try:
        value = datetime.strptime(text, fmt)
    except ValueError:
        raise ValidationError("type") from None
    require("type", value.strftime(fmt) == text)
    return value


def judge(
    requests: list[dict], kind: str, num_result_columns: int, process_request
) -> list[tuple]:
    outcomes = []
    for request in get_ordered_feed_rows(requests, kind=kind):
        try:
            outcomes.append((request["seq"], "accepted", *process_request(request)))
        except ValidationError as error:
            outcomes.append((request["seq"], str(error), *[None] * num_result_columns))
    return outcomes


def load_customers(requests: list[dict], people: list[dict]) -> list[tuple]:
    emails = {code(p["email"]) for p in people}
    person_ids = [p["person_id"] for p in people]

    def process_request(request: dict) -> tuple:
        row = parse_json_payload(request["payload"], dict)
        name = row.get("full_name")
        email = row.get("email")
        status = code(row.get("kyc_status", "pending"))
        require("required", name is not None, email is not None)
        require(
            "type",
            is_within_length(name, 100),
            is_within_length(email, 100),
            is_within_length(row.get("phone"), 15),
        )
        dob = parse_timestamp(row.get("dob"), "%Y-%m-%d")
        require("allowed", status in (None, "pending", "verified", "rejected"))
        require("duplicate", code(email) not in emails)
        emails.add(code(email))
        person_ids.append(max(person_ids, default=0) + 1)
        return person_ids[-1], email, dob and dob.date(), status

    return judge(requests, "add_customer", 4, process_request)


def load_patients(requests: list[dict], people: list[dict]) -> list[tuple]:
    person_ids = [person["person_id"] for person in people]

    def process_request(request: dict) -> tuple:
        row = parse_json_payload(request["payload"], dict)
        name = row.get("full_name")
        gender = code(row.get("gender"))
        require("required", name is not None)
        require(
            "type",
            is_within_length(name, 100),
            is_within_length(row.get("phone"), 15),
            is_within_length(row.get("blood_group"), 5),
        )
        parse_timestamp(row.get("dob"), "%Y-%m-%d")
        require("allowed", gender in (None, "male", "female", "other"))
        person_ids.append(max(person_ids, default=0) + 1)
        return (
            person_ids[-1],
            name,
            gender and gender.title(),
            "NEW_PATIENT_REGISTERED",
            SNAPSHOT_TIME,
        )

    return judge(requests, "add_patient", 5, process_request)


def load_products(requests: list[dict], products: list[dict]) -> list[tuple]:
    existing_ids = [product["product_id"] for product in products]
    seen_keys = {*existing_ids, *(code(product["sku"]) for product in products)}

    def process_request(request: dict) -> tuple:
        row = {
            "stock_qty": "0",
            "reorder_level": "10",
            "max_stock": "500",
        } | parse_json_payload(request["payload"], dict)
        require("required", row.get("sku") is not None)
        require(
            "type",
            is_within_length(row["sku"], 30),
            is_within_length(row.get("product_name"), 150),
        )
        cost_price = number(row.get("cost_price"), 10)
        stock_levels = [
            parse_integer(row[name])
            for name in ("stock_qty", "reorder_level", "max_stock")
        ]
        request_keys = {code(row["sku"]), request["product_id"]} - {None}
        is_unique = seen_keys.isdisjoint(request_keys)
        seen_keys.update(request_keys)
        require("duplicate", is_unique)
        return request["product_id"], row["sku"], cost_price, *stock_levels

    outcomes = judge(requests, "add_product", 6, process_request)
    max_id = max(
        [*existing_ids, *(row[2] for row in outcomes if row[2] is not None)], default=0
    )
    return [
        (
            seq,
            outcome,
            (
                (max_id := max_id + 1)
                if outcome == "accepted" and product_id is None
                else product_id
            ),
            *rest,
        )
        for seq, outcome, product_id, *rest in outcomes
    ]


def load_reviews(
    requests: list[dict], people: list[dict], products: list[dict], items: list[dict]
) -> list:
    person_ids = {p["person_id"] for p in people}
    product_ids = {p["product_id"] for p in products}
    review_ids = [
        i["review"]["review_id"]
        for i in items
        if i["review"] and i["review"]["review_id"] is not None
    ]

    def process_request(request: dict) -> tuple:
        rating = parse_json_payload(request["payload"], dict).get("rating")
        require(
            "required",
            request["person_id"] is not None,
            request["product_id"] is not None,
        )
        require("range", rating in (None, *"12345"))
        require(
            "orphan",
            request["person_id"] in person_ids,
            request["product_id"] in product_ids,
        )
        review_ids.append(max(review_ids, default=0) + 1)
        return review_ids[-1], rating and int(rating), SNAPSHOT_TIME

    return judge(requests, "add_review", 3, process_request)


def load_transactions(
    requests: list[dict], accounts: list[dict], ledger: list[dict]
) -> list[tuple]:
    known_accounts = {a["account_no"] for a in accounts}
    seen_txn_ids = {t["txn_id"] for t in ledger}

    def process_request(request: dict) -> tuple:
        values = parse_json_payload(request["payload"], list)
        require("malformed", len(values) == 7)
        txn_id, account_no, txn_type, amount, balance, description, txn_date = values
        require("required", None not in (txn_id, account_no, amount))
        require(
            "type", is_within_length(txn_id, 30), is_within_length(description, 200)
        )
        amount = number(amount, 12)
        balance = number(balance, 12)
        txn_date = parse_timestamp(txn_date, "%Y-%m-%d %H:%M:%S")
        require(
            "allowed",
            code(txn_type)
            in (
                None,
                "deposit",
                "withdrawal",
                "transfer_in",
                "transfer_out",
                "interest",
            ),
        )
        require("orphan", account_no in known_accounts)
        require("duplicate", txn_id not in seen_txn_ids)
        seen_txn_ids.add(txn_id)
        return txn_id, account_no, code(txn_type), amount, txn_date

    return judge(requests, "add_transaction", 5, process_request)
