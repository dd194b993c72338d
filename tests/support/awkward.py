"""Small random extracts covering edge cases: nulls, ties, orphans, duplicates, hot keys and boundary values.

All names, addresses and malformed payloads are synthetic test data.
"""

import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.sources import codes
from tallyhouse.sources.feeds import REQUEST_ARGUMENTS

INT_MAX = 2**31 - 1

# Each cutoff timestamp used by the jobs, and the microsecond before it.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(day) - timedelta(microseconds=offset)
    for day in (
        "2024-01-01",
        "2024-01-31",
        "2025-01-01",
        "2025-04-01",
        "2025-04-02",
        "2025-05-02",
    )
    + ("2025-06-01", "2025-06-03", "2025-07-01", "2025-07-20")
    for offset in (0, 1)
]

NUMERIC_STRINGS = [
    "12.50",
    "0.005",
    "-0.005",
    "7",
    "99999999.994",
    "99999999.995",
    "1e3",
    "1,5",
    " 4",
    "",
]
PAYLOAD_VALUES = {
    "full_name": ["Ola Example", "Émile Ñu", "", "😀" * 100, "x" * 101],
    "dob": [
        "1990-05-17",
        "2024-02-29",
        "2023-02-29",
        "1990-5-7",
        "1990-05-17 ",
        "17/05/1990",
        "0000-01-01",
    ],
    "phone": ["+9990000000", "1" * 15, "1" * 16],
    "email": [f"New{n}@mail.example" for n in range(12)]
    + ["new1@mail.example ", "É@mail.example"],
    "kyc_status": ["pending", "VERIFIED ", " verified", "unknown"],
    "gender": ["male", "Female ", "OTHER", ""],
    "blood_group": ["O+", "AB-", "A positive"],
    "sku": [f"New-{n}" for n in range(25)] + ["new-1 ", "sku-1", "s" * 31],
    "product_name": ["Plain crate", "é" * 150, "n" * 151],
    "cost_price": NUMERIC_STRINGS,
    "stock_qty": ["5", "-3", str(INT_MAX), str(INT_MAX + 1), "2.0", "many"],
    "reorder_level": ["7", "+8"],
    "max_stock": ["900", "007"],
    "rating": ["1", "5", "3", "0", "6", "4.5", "05", "5 "],
    "review_text": ["fine", 'with "quotes", commas and \n'],
}
PAYLOAD_FIELDS = {
    "add_customer": ("full_name", "dob", "phone", "email", "kyc_status"),
    "add_patient": ("full_name", "dob", "phone", "gender", "blood_group"),
    "add_product": (
        "sku",
        "product_name",
        "cost_price",
        "stock_qty",
        "reorder_level",
        "max_stock",
    ),
    "add_review": ("rating", "review_text"),
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '[{"sku": "A"}]',
    "{'sku': 'A'}",
    '{"sku": "A"} x',
    "{}",
]


class ExtractGenerator:
    """Generates the rows for one set of extracts from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.people = [*range(-2, 37), 2**40]
        self.accounts = [f"A{n}" for n in range(36)] + ["a1", "A1 ", "Ä", "😀"]
        self.products = [*range(1, 30), 2**41]
        self.orders = [*range(1, 80), 2**42]
        self.visits = list(range(1, 70))

    def tables(self) -> dict[str, list[dict]]:
        return {
            "people": [self.person(key) for key in self.people],
            "accounts": [self.account(key) for key in self.accounts],
            "bank_transactions": self.feed(
                [self.transaction(f"T{n}") for n in range(300)]
            ),
            "loans": [self.loan(key) for key in range(70)],
            "products": [self.product(key) for key in self.products],
            "sales_orders": [self.order(key) for key in self.orders],
            "order_items": [
                self.item(key) for key in self.random.sample(range(1000), 320)
            ],
            "purchase_orders": (
                purchase_orders := [self.purchase(key) for key in range(50)]
            ),
            "appointments": [self.appointment(key) for key in self.visits],
            "care_records": [self.record(key) for key in range(260)],
            "requests": self.feed([self.request(seq) for seq in self.sequence(1100)]),
            "row_changes": self.feed([self.change(seq) for seq in self.sequence(500)]),
            "goods_receipts": self.feed(
                [self.receipt(seq, purchase_orders) for seq in self.sequence(200)]
            ),
        }

    def maybe(self, value: object, null_rate: float = 0.08) -> object:
        return None if self.random.random() < null_rate else value

    def pick(self, *values: object) -> object:
        return self.maybe(self.random.choice(values))

    def key(self, keys: Sequence) -> object:
        """Return a skewed foreign key: about a third are the same hot key, and a few are orphans."""
        draw = self.random.random()
        orphan_key = "nobody" if isinstance(keys[0], str) else -99
        return (
            keys[3]
            if draw < 0.33
            else (
                orphan_key if draw > 0.96 else self.random.choice(keys[:-4] + keys[-2:])
            )
        )

    def spelled(self, code: str) -> str:
        return self.random.choice([code, code, code, code.upper(), code.title() + "  "])

    def code(self, allowed_codes: Sequence[str]) -> str | None:
        code = self.random.choice(allowed_codes)
        return self.maybe(
            " " + code if self.random.random() < 0.05 else self.spelled(code)
        )

    def money(self, precision: int, extremes: float = 0.04) -> Decimal:
        if self.random.random() < extremes:
            return Decimal(self.random.choice([1, -1]) * (10**precision - 1)).scaleb(-2)
        typical_cents = [
            0,
            5,
            -250,
            99999,
            100000,
            150000,
            300000,
            self.random.randrange(200000),
        ]
        return Decimal(self.random.choice(typical_cents)).scaleb(-2)

    def quantity(self) -> int | None:
        if self.random.random() < 0.02:
            return self.random.choice([INT_MAX, -INT_MAX])
        return self.pick(-4, -1, 0, 1, 1, 2, 3, 5, 7, 30)

    def time(self) -> datetime:
        recent_time = datetime(2025, 7, 1) - timedelta(
            hours=self.random.randrange(20000)
        )
        return (
            self.random.choice(BOUNDARY_TIMESTAMPS)
            if self.random.random() < 0.5
            else recent_time
        )

    def entries(self, make_entry: Callable[[], dict]) -> list | None:
        return self.maybe(
            [
                self.maybe(make_entry(), 0.03)
                for _ in range(self.random.choice([0, 0, 1, 2, 4]))
            ]
        )

    def sequence(self, length: int) -> list[int]:
        return [-(2**62), *self.random.sample(range(-50, 10**5), length), 2**62]

    def feed(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.sample(rows, 30) + rows[5:6] * 40
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def person(self, person_id: int) -> dict:
        shared_id = self.random.randrange(45)
        return {
            "person_id": person_id,
            "full_name": self.random.choice(PAYLOAD_VALUES["full_name"]),
            "dob": self.maybe(self.time().date() - timedelta(days=9000)),
            "gender": self.code(codes.GENDERS),
            "blood_group": self.pick(*PAYLOAD_VALUES["blood_group"]),
            "pan_number": self.pick(
                f"P{person_id}", f"P{person_id}", f"p{shared_id}", " ", str(shared_id)
            ),
            "email": self.pick(
                self.spelled(f"é{shared_id}@mail.example"),
                f"{person_id}@mail.example",
                "",
            ),
            "phone": self.pick(str(self.random.randrange(60)), f"{person_id:016d}"),
            "kyc_status": self.code([*codes.KYC_STATUSES, "verified", "verified"]),
        }

    def account(self, account_no: str) -> dict:
        return {
            "account_no": account_no,
            "cust_id": self.key(self.people),
            "type_id": self.random.choice([1, 1, 2, 3]),
            "account_type": self.pick("Saver", "saver", "Current"),
            "interest_rate": self.pick(
                Decimal("3.25"), Decimal(0), Decimal("999.99"), Decimal("-0.50")
            ),
            "min_balance": self.maybe(self.money(10)),
            "balance": self.maybe(self.money(12, extremes=0.1)),
            "status": self.code([*codes.ACCOUNT_STATUSES, *["active"] * 6]),
        }

    def transaction(self, txn_id: str) -> dict:
        return {
            "txn_id": txn_id,
            "account_no": self.key(self.accounts),
            "txn_type": self.code(codes.TRANSACTION_TYPES),
            "amount": self.money(12),
            "balance_after": self.maybe(self.money(12)),
            "description": self.pick("é" * 200, "d" * 201, "rent"),
            "txn_date": self.maybe(self.time()),
        }

    def loan(self, loan_id: int) -> dict:
        def make_instalment() -> dict:
            return {
                "due_date": self.maybe(self.time().date()),
                "paid_date": self.maybe(self.time().date(), 0.4),
                "amount": self.maybe(self.money(10)),
                "status": self.code(codes.INSTALMENT_STATUSES),
            }

        return {
            "loan_id": loan_id,
            "cust_id": self.key(self.people),
            "loan_type": self.code(codes.LOAN_TYPES),
            "principal": self.maybe(self.money(12)),
            "interest_rate": self.pick(
                Decimal(0), Decimal("6.00"), Decimal("13.37"), Decimal("999.99"), -1
            ),
            "tenure_months": self.pick(0, 1, 14, 30),
            "emi_amount": self.pick(Decimal("5.00"), Decimal("120.00"), self.money(10)),
            "disbursed_on": self.maybe(self.time().date()),
            "status": self.code([*codes.LOAN_STATUSES, "active", "active"]),
            "emi_payments": self.entries(make_instalment),
        }

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "sku": self.spelled(f"sku-{self.random.randrange(20)}"),
            "product_name": self.pick("Crate", "n" * 151),
            "category_id": self.pick(1, 2, 3, 24),
            "category": self.pick("Tools", "Books"),
            "cost_price": self.maybe(self.money(10)),
            "selling_price": self.maybe(self.money(10)),
            "stock_qty": self.pick(-3, 0, 10, 12, 40, 89, 90, INT_MAX),
            "reorder_level": self.pick(-5, 0, 10, 10, 30, INT_MAX),
            "max_stock": self.pick(0, 100, INT_MAX),
        }

    def order(self, order_id: int) -> dict:
        def make_payment() -> dict:
            return {
                "payment_id": self.pick(1, order_id),
                "amount": self.maybe(self.money(10)),
                "pay_method": self.code(codes.PAYMENT_METHODS),
                "status": self.code(codes.PAYMENT_STATUSES),
                "paid_at": self.maybe(self.time()),
            }

        return {
            "order_id": order_id,
            "customer_id": self.maybe(self.key(self.people)),
            "order_date": self.maybe(self.time()),
            "status": self.code(
                codes.SHOP_ORDER_STATUSES + codes.WAREHOUSE_ORDER_STATUSES
            ),
            "total_amount": self.maybe(self.money(12)),
            "payments": self.entries(make_payment),
        }

    def item(self, item_id: int) -> dict:
        review = {
            "review_id": self.maybe(item_id),
            "rating": self.pick(-7, 0, 1, 2, 3, 4, 5, 5, 9),
            "reviewed_at": self.maybe(self.time()),
        }
        return {
            "item_id": item_id,
            "order_id": self.maybe(self.key(self.orders)),
            "product_id": self.maybe(self.key(self.products), 0.01),
            "quantity": self.quantity(),
            "unit_price": self.maybe(self.money(8)),
            "review": self.maybe(review, 0.5),
        }

    def purchase(self, po_id: int) -> dict:
        def make_line_item() -> dict:
            return {
                "sku": self.maybe(self.spelled(f"sku-{self.random.randrange(22)}")),
                "quantity": self.quantity(),
                "unit_cost": self.maybe(self.money(8)),
                "received_qty": self.quantity(),
            }

        return {
            "po_id": po_id,
            "supplier_id": self.random.randrange(6),
            "supplier_name": self.random.choice(["Depot", "depot"]),
            "supplier_city": self.pick("Exampleton"),
            "supplier_rating": self.pick(Decimal("4.5")),
            "order_date": self.maybe(self.time()),
            "expected_date": self.maybe(self.time().date()),
            "status": self.code(codes.PURCHASE_ORDER_STATUSES),
            "total_value": self.maybe(self.money(12)),
            "po_items": self.entries(make_line_item),
        }

    def receipt(self, seq: int, purchase_orders: list[dict]) -> dict:
        """Generate a goods receipt, usually for a line item of a sent purchase order."""
        sent_orders = [
            order
            for order in purchase_orders
            if "sent" in (order["status"] or "").lower()
        ]
        order = self.random.choice(sent_orders * 20 + purchase_orders)
        ordered_skus = [line["sku"] for line in order["po_items"] or [] if line]
        sku = self.pick(*ordered_skus * 5, "sku-1", "unheard of")
        return {
            "seq": seq,
            "po_id": self.maybe(order["po_id"], 0.03),
            "sku": sku,
            "quantity": self.quantity(),
        }

    def appointment(self, appt_id: int) -> dict:
        return {
            "appt_id": appt_id,
            "patient_id": self.key(self.people),
            "doctor_id": self.random.randrange(3),
            "department": self.pick("Dental", "dental", "Eyes"),
            "appt_date": self.time(),
            "status": self.code(codes.APPOINTMENT_STATUSES),
        }

    def record(self, record_id: int) -> dict:
        """Generate a care record that also populates the columns of other record kinds, which jobs must ignore."""
        return {
            "record_id": record_id,
            "kind": self.spelled(
                self.random.choice(
                    ["diagnosis", "prescription", "lab_test", "bill", "note"]
                )
            ),
            "patient_id": self.maybe(self.key(self.people)),
            "appt_id": self.maybe(self.key(self.visits)),
            "icd_code": self.pick("Z00.0", "z00.0 ", "Z" * 11),
            "description": self.pick("", "check-up"),
            "severity": self.code(codes.SEVERITIES),
            "medicine_id": self.maybe(self.key(self.products)),
            "days_supply": self.quantity(),
            "qty": self.quantity(),
            "test_cost": self.maybe(self.money(8)),
            "consultation_fee": self.pick(Decimal(1000)),
            "medicine_cost": self.pick(Decimal(0), Decimal(500)),
            "lab_cost": self.pick(Decimal(0)),
            "total_amount": self.maybe(self.money(10)),
            "payment_status": self.code(codes.BILL_STATUSES),
            "billed_at": self.maybe(self.time()),
        }

    def request(self, seq: int) -> dict:
        kind = self.random.choice(
            [*REQUEST_ARGUMENTS, "transfer", "transfer", "place_order", "place_order"]
        )
        arguments = {
            "from_account": self.maybe(self.key(self.accounts)),
            "to_account": self.maybe(self.key(self.accounts)),
            "amount": self.maybe(self.money(12, extremes=0.15)),
            "person_id": self.maybe(self.key(self.people)),
            "product_id": self.maybe(self.key(self.products)),
            "quantity": self.quantity(),
            "order_id": self.pick(*self.orders, -99),
            "appt_id": self.pick(*self.visits, -99),
            "supplier_id": self.pick(1, 2, 3, 9),
            "rating": self.maybe(Decimal(self.random.randrange(50)).scaleb(-1), 0.3),
            "payload": self.payload(kind) if kind.startswith("add_") else None,
        }
        if kind == "add_product":
            arguments["product_id"] = self.maybe(
                self.random.choice([1, 50, 51, 52, 2**43]), 0.6
            )
        return {
            "seq": seq,
            "kind": self.spelled(kind),
            **{k: arguments[k] for k in REQUEST_ARGUMENTS[kind]},
        }

    def text(self, values: Sequence[str]) -> str | None:
        """Pick a value, biased towards the valid ones listed first so that some rows pass all validation checks."""
        preferred_values = values[: max(2, len(values) - 6)]
        return self.maybe(
            self.random.choice(
                preferred_values if self.random.random() < 0.7 else values
            ),
            0.04,
        )

    def payload(self, kind: str) -> str | None:
        if self.random.random() < 0.15:
            return self.random.choice(MALFORMED_PAYLOADS)
        if kind == "add_transaction":
            timestamps = [
                "2025-06-30 23:59:59",
                "2024-02-29 00:00:00",
                "2025-06-30 24:00:00",
                "2025-06-30",
            ]
            values = [
                self.text([f"N{n}" for n in range(30)] + ["T1", "t1", "N" * 31]),
                self.maybe(self.key(self.accounts), 0.03),
                self.text(["deposit", "Interest ", "fee"]),
                self.text(NUMERIC_STRINGS),
                self.text(["1.00", "9999999999.99", "9999999999.995"]),
                self.text(["rent", "é" * 200, "d" * 201]),
                self.text(timestamps),
            ]
            return json.dumps(
                self.random.choice([values] * 12 + [values[:6], [*values, None]])
            )
        fields = (field for field in PAYLOAD_FIELDS[kind] if self.random.random() < 0.9)
        return json.dumps(
            {field: self.text(PAYLOAD_VALUES[field]) for field in fields}
            | {"extra": "ignored"}
        )

    def change(self, seq: int) -> dict:
        def make_row_image() -> dict | None:
            values = {
                "balance": self.pick(Decimal(5), Decimal(5), self.money(12)),
                "status": self.code(["active", "active", "frozen"]),
                "stock_qty": self.pick(-1, 3, 9, 10, 11, 20, INT_MAX),
                "reorder_level": self.pick(10, 10, 10, 15, INT_MAX),
                "selling_price": self.maybe(self.money(10)),
            }
            return self.maybe(values, 0.05)

        return {
            "seq": seq,
            "table_name": self.spelled(
                self.random.choice(["accounts", "products"] * 3 + ["people", "loans"])
            ),
            "op": self.spelled(
                self.random.choice(["update"] * 6 + ["insert", "delete", "upsert"])
            ),
            "changed_at": self.time(),
            "account_no": self.maybe(self.key(self.accounts)),
            "product_id": self.maybe(self.key(self.products)),
            "person_id": self.maybe(self.key(self.people)),
            "old_row": make_row_image(),
            "new_row": make_row_image(),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return ExtractGenerator(seed).tables()
