"""Synthetic versions of the retail tables, with edge cases overrepresented.

The data is skewed: a third of the rows belong to one customer and one product. Timestamps fall on
window boundaries, one microsecond either side, and in the daylight saving time gap. Nulls, NaN,
ties, exact duplicates and deliberately malformed messages and tree nodes appear throughout.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from cutline.queries.dataset import SCHEMAS
from cutline.store.definitions import BEHAVIOR, PRODUCT_CATALOG, RFM
from cutline.store.views import FeatureView
from tests.builders import INFINITY, NAN, write_file

ORIGIN = datetime(2023, 1, 11, 2, 30)
VIEWS = {
    "rfm_snapshots": RFM,
    "behavior_snapshots": BEHAVIOR,
    "product_snapshots": PRODUCT_CATALOG,
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _RetailDataGenerator(seed)
    for name, schema in SCHEMAS.items():
        write_file(output_dir / f"{name}.parquet", schema, getattr(generator, name)())
    for name, view in VIEWS.items():
        write_file(
            output_dir / f"{name}.parquet",
            view.published_at("").schema,
            generator.snapshots(view),
        )


class _RetailDataGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def customer(self) -> int:
        return 2**40 + (0 if self.random() < 1 / 3 else int(60 * self.random() ** 2))

    def product(self) -> str:
        return self.one_of("A", "A", "A", "A", "a", "A ", "", "é", "B", "C", "D", "E")

    def time(self) -> datetime:
        days = self.one_of(30 * self.randrange(19), self.randrange(540))
        micros = self.one_of(
            0, 0, 1, -1, self.randrange(86_400_000_000), -9_000_000_000
        )
        return max(ORIGIN + timedelta(days=days, microseconds=micros), ORIGIN)

    def arrival(self, event_ts: datetime) -> datetime:
        days = self.one_of(0, 0, 0, 0, 2, 3, 7, 45, -20)
        return event_ts + timedelta(days=days, microseconds=self.one_of(0, 1))

    def amount(self) -> float | None:
        return self.one_of(
            None, NAN, 0.0, -1.0, 0.5, 1.0, 2.0, *[self.uniform(0, 99)] * 4
        )

    def invoice_lines(self) -> list:
        rows = []
        while len(rows) < 1200:
            customer_id = self.maybe(self.customer())
            invoice_ts = self.time()
            prefix = self.one_of("", "", "", "", "C", "C", "c", " C", "é")
            invoice_no = self.one_of(None, "", *[f"{prefix}{self.randrange(40)}"] * 6)
            for _ in range(self.randint(1, 4)):
                invoice_ts = self.one_of(
                    invoice_ts,
                    invoice_ts,
                    invoice_ts + timedelta(hours=13),
                    self.time(),
                )
                quantity = self.maybe(self.randint(-2, 6))
                product = self.maybe(self.product())
                fields = (
                    invoice_no,
                    product,
                    "mug",
                    quantity,
                    self.maybe(invoice_ts),
                    self.amount(),
                )
                rows += [
                    (*fields, customer_id, None, self.arrival(invoice_ts))
                ] * self.one_of(1, 1, 1, 2)
        return [
            (line_id, *row) for line_id, row in enumerate(self.sample(rows, len(rows)))
        ]

    def workbooks(self) -> list:
        return [(1, "empty.xlsx", None)]

    def invoice_feed(self) -> list:
        def generate_payload() -> str | None:
            fields = {
                "InvoiceNo": self.one_of(
                    None, 17, "17", "17", "C17", " C1", "", "x", True
                ),
                "StockCode": self.one_of(*[self.product()] * 9, ["A"]),
                "Quantity": self.one_of(None, 1, 2, 3, -4, "5", 6.0, "7.0", 2.5, "few"),
                "InvoiceDate": self.one_of(
                    None, *["2023-03-12 02:30:00"] * 8, "2023-02-30 10:00:00"
                ),
                "UnitPrice": self.one_of(
                    None, 1, 0.25, "2.5", -3.5, 1e-7, 2.0, 3.0, "3,40"
                ),
                "CustomerID": self.one_of(
                    None, 2**40, 2.0**40, "17.0", 1, 2, 3, 2**70, "guest"
                ),
                "quantity": "ignored",
            }
            text = json.dumps(
                {name: v for name, v in fields.items() if self.random() < 0.9}
            )
            return self.one_of(
                *[text] * 25, None, "", text[:-3], f"[{text}]", text + text, "7"
            )

        return self.with_copies(
            [(message_id, self.time(), generate_payload()) for message_id in range(300)]
        )

    def telemetry(self) -> list:
        rows = []
        for event_id in range(800):
            event_type = self.one_of(
                None, "product_view", "add_to_cart", "Add_to_cart", "search"
            )
            customer_id = self.maybe(self.customer())
            event_ts = self.time()
            fields = (
                self.maybe(event_ts),
                event_type,
                self.maybe(self.product()),
                self.amount(),
            )
            rows.append((event_id, customer_id, *fields, self.arrival(event_ts)))
        return self.with_copies(rows)

    def snapshots(self, view: FeatureView) -> list:
        rows_by_version = {}
        for _ in range(700):
            key = self.customer() if view.keys == RFM.keys else self.product()
            snapshot_ts = ORIGIN + timedelta(days=30 * self.randint(2, 17))
            values = [
                (
                    self.maybe(self.randint(-1, 5))
                    if feature.dtype == "Int64"
                    else self.amount()
                )
                for feature in view.features
            ]
            created_ts = self.one_of(
                self.arrival(snapshot_ts), snapshot_ts.replace(hour=0, minute=0)
            )
            rows_by_version[key, snapshot_ts, created_ts] = (
                key,
                snapshot_ts,
                *values,
                created_ts,
            )
        return self.with_copies(list(rows_by_version.values()))

    def entity_requests(self) -> list:
        requests = [
            (self.maybe(self.customer()), self.maybe(self.time())) for _ in range(400)
        ]
        return [
            (
                request_id,
                *request,
                self.maybe(self.product()),
                self.one_of(0, 1, 0, 1, 2, None),
            )
            for request_id, request in enumerate(
                self.with_copies([*requests, (7, ORIGIN)])
            )
        ]

    def score_log(self) -> list:
        rows = []
        for score_id in range(900):
            version = self.one_of("a", "a", "a", "B", "é", "pilot")
            p = self.one_of(
                0.0, 0.5, 1.0, self.amount(), self.random(), self.randint(0, 100) / 100
            )
            label = self.maybe(0 if version == "pilot" else self.one_of(0, 1, 0, 1, -1))
            timestamp = ORIGIN + timedelta(days=30 * self.randrange(3))
            rows.append((score_id, version, self.customer(), timestamp, p, label))
        return [*rows, (900, "single", 1, ORIGIN, 0.29, 1)]

    def cutoff_calendar(self) -> list:
        lengths = (None, 0, -3, 1, 7, 30, 30, 90, 90, 3650, 3651, 2**62)
        rows = [(self.maybe(self.time()), self.one_of(*lengths)) for _ in range(30)]
        out_of_range = [(datetime(1969, 12, 31), 90), (datetime(2030, 1, 1), 3650)]
        return [
            (cutoff_id, *row)
            for cutoff_id, row in enumerate([*rows, *rows[:5], *out_of_range])
        ]

    def tree_nodes(self) -> list:
        def pick_child_id(node_id: int) -> int | None:
            return self.one_of(*[node_id + self.randint(1, 5)] * 9, node_id, None, -1)

        rows = []
        for node_id in range(80):
            feature = self.one_of(
                *RFM.feature_names, *BEHAVIOR.feature_names, "age", *[None] * 7
            )
            leaf_value = self.one_of(*[self.uniform(-1, 1)] * 9, None, NAN, INFINITY)
            split = (
                feature,
                self.amount(),
                pick_child_id(node_id),
                pick_child_id(node_id),
            )
            rows.append((node_id, node_id // 4, node_id % 4 == 0, *split, leaf_value))
        return rows
