"""A small test dataset with frequent key collisions, nulls and inconsistent formatting.

All data is synthetic, including the malformed file lines. Values are sampled from small pools so
that ties, boundary values and unnormalised keys are common.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockside.catalog import INPUT_SCHEMAS
from dockside.feeds import SHIPPING, STOCK, Feed

LAST_DAY = date(2024, 4, 2)

WAREHOUSES = ["W1", "W1", " w1", "W2", "w2 ", "W3", "W4", "Wé", "", None]
PRODUCTS = ["P1", "P1", "p1  ", "P2", "P2", "P3", "700", "P1\t", None]
CUSTOMERS = ["C1", "c1 ", "C2", "C3", "C9", "", None]
CARRIERS = ["K1", "K1", " k1", "K2", "K3", None]
REGIONS = ["NORTH", "north ", "SOUTH", None]
SERVICES = [
    "NDD",
    "NDD",
    " next day",
    "1d",
    "Overnight",
    "2DAY",
    "ground",
    "NDD\t",
    "",
    None,
]
STATUSES = [
    "Delivered",
    "DEL",
    "complete ",
    "DEL",
    "shipped",
    "PROCESSING",
    "LOST",
    "held",
    None,
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "0.0001", "2.5", "2.5", "19.99", "-3", "99999999.9999"]),
]
AGES = [0, 0, 0, 1, 1, 2, 3, 4, 6, 7, 8, 9, 14, 16, 21, 22, 28, 29, 35, 89, 90, 91, 92]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_messy_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "stock_feed": generator.loaded(
            [generator.stock_record() for _ in range(size)], STOCK
        ),
        "shipping_feed": generator.loaded(
            [generator.scan(size // 4) for _ in range(size)], SHIPPING
        ),
        "stock_landing": generator.stock_landing(),
        "shipping_landing": generator.shipping_landing(),
        "warehouse_master": [
            {
                "warehouse_id": warehouse_id,
                "warehouse_name": f"Site {warehouse_id}",
                "region": region,
            }
            for warehouse_id, region in [
                ("W1", "NORTH"),
                ("W2", None),
                ("w3", "SOUTH"),
                ("WÉ", "south"),
            ]
        ],
        "product_master": generator.products(),
        "customer_accounts": [
            {
                "customer_id": customer_id,
                "account_manager": manager,
                "is_key_account": is_key_account,
            }
            for customer_id, manager, is_key_account in [
                ("C1", "M", True),
                ("C2", None, True),
                ("C3", "M", None),
            ]
        ],
        "disputes": [generator.dispute(dispute_id) for dispute_id in range(200)],
        "purchase_orders": [generator.purchase_order(po_id) for po_id in range(300)],
    }


class _RandomDataGenerator(random.Random):
    def day(self) -> date | None:
        age_days = self.choice([*AGES, -1, None])
        return None if age_days is None else LAST_DAY - timedelta(days=age_days)

    def moment(self, day: date | None) -> datetime | None:
        time_of_day = self.choice(
            [time(0), time(0, 30), time(2, 30), time(12, 30), time(23, 59, 59)]
        )
        return day and datetime.combine(day, time_of_day, UTC)

    def shortly_after(
        self, base_date: date | None, *day_offsets: int | None
    ) -> date | None:
        offset = self.choice(day_offsets)
        return (
            None if offset is None else (base_date or LAST_DAY) + timedelta(days=offset)
        )

    def shipment_id(self, shipments: int) -> str | None:
        canonical_id = f"S{self.randrange(shipments)}"
        return self.choice(
            [canonical_id] * 5 + [f" {canonical_id.lower()}", "S0", "S0", "S0", None]
        )

    def stock_record(self) -> dict:
        return {
            "warehouse_id": self.choice(WAREHOUSES),
            "sku_id": self.choice(PRODUCTS),
            "product_name": self.choice(
                [' Bolt, 3/4" ', "小箱", "\U0001f4e6", "￮", "a\\", None]
            ),
            "category": self.choice(["tools", " Tools", " ", None]),
            "supplier_id": self.choice(["V1", " v2", None]),
            "units_on_hand": self.choice(
                [None, -2, 0, 0, 1, 5, 9, 10, 11, 12, 13, 25, 29, 30]
            ),
            "units_reserved": self.choice([None, 0, 0, 0, 1, -1, 40]),
            "units_on_order": self.choice([None, 0, 0, 0, 7, 7, -1]),
            "reorder_point": self.choice([None, 0, -5, 8, 10, 10, 10, 10, 200]),
            "reorder_quantity": self.choice([None, 0, 24, -4]),
            "unit_cost": self.choice(AMOUNTS),
            "unit_price": self.choice(AMOUNTS),
            "warehouse_zone": self.choice(["yard ", "", None]),
            "last_counted_at": self.moment(self.choice([LAST_DAY, None])),
            "stock_snapshot_date": self.day(),
        }

    def scan(self, shipments: int) -> dict:
        ship_date = self.day()
        order_id = f"S{self.randrange(3 * shipments)}"
        plausible_date = self.shortly_after(ship_date, 0, 1, 3, None)
        event_date = self.choice([plausible_date] * 9 + [date(1969, 12, 31)])
        return {
            "shipment_id": self.shipment_id(shipments),
            "order_id": self.choice(
                [order_id] * 6 + [f"{order_id.lower()} ", "O1", None]
            ),
            "warehouse_id": self.choice(WAREHOUSES[:5] + WAREHOUSES),
            "customer_id": self.choice(CUSTOMERS),
            "sku_id": self.choice(PRODUCTS),
            "units_shipped": self.choice([None, 0, -1, 1, 5, 12]),
            "carrier_id": self.choice(CARRIERS),
            "service_level": self.choice(SERVICES),
            "promised_delivery": self.shortly_after(ship_date, 1, 1, 1, 2, -1, None),
            "actual_delivery": self.shortly_after(ship_date, -1, 0, 1, 1, 2, 5, None),
            "ship_date": ship_date,
            "shipment_status": self.choice(STATUSES),
            "region": self.choice(REGIONS),
            "shipping_cost": self.choice(AMOUNTS),
            "event_timestamp": self.moment(event_date),
        }

    def loaded(self, records: list[dict], feed: Feed) -> list[dict]:
        rows = []
        for record in records + self.sample(records, len(records) // 10):
            ingestion_date = LAST_DAY - timedelta(days=self.choice(AGES))
            # Occasionally make the ingestion timestamp inconsistent with the ingestion date.
            ingested_at = self.moment(
                self.choice(
                    [
                        ingestion_date,
                        ingestion_date,
                        ingestion_date,
                        LAST_DAY - timedelta(days=5),
                    ]
                )
            )
            audit_fields = {
                "_ingestion_date": ingestion_date,
                "_ingested_at": ingested_at
                + timedelta(microseconds=self.choice([0, 0, 1])),
                "_source_name": feed.name,
                "_run_id": f"run_{ingestion_date:%Y%m%d}",
            }
            rows += [record | audit_fields] * self.choice([1, 1, 1, 2])
        return rows

    def products(self) -> list[dict]:
        chain = {f"L{step}": f"L{step + 1}" for step in range(11)} | {
            "L11": "P1",
            "P2": "L4",
        }
        cycles = {
            "A": "B",
            "B": "C",
            "C": "A",
            "D": "A",
            "SELF": "SELF",
            "X": "Y",
            "Y": "X",
        }
        terminal_links = {"P1": None, "700": "UNLISTED", "Z": "UNLISTED", "p3": "p1"}
        weights = [0.5, 3.0, None]
        return [
            {
                "sku_id": sku,
                "replaced_by": successor,
                "unit_weight_kg": self.choice(weights),
            }
            for sku, successor in (chain | cycles | terminal_links).items()
        ]

    def dispute(self, dispute_id: int) -> dict:
        return {
            "dispute_id": dispute_id,
            "kind": self.choice(["STOCK", "STOCK", "DELIVERY", "DELIVERY", "stock"]),
            "opened_at": self.moment(self.day() or LAST_DAY),
            "shipment_id": self.choice([self.shipment_id(60)] * 9 + ["NO SUCH"]),
            "warehouse_id": self.choice(WAREHOUSES),
            "sku_id": self.choice(PRODUCTS),
            "disputed_date": self.day(),
        }

    def purchase_order(self, po_id: int) -> dict:
        order_date = self.day()
        return {
            "po_id": po_id,
            "supplier_id": self.choice(["V1", " v1", "V2", None]),
            "warehouse_id": self.choice(WAREHOUSES),
            "sku_id": self.choice(PRODUCTS),
            "order_date": order_date,
            "promised_date": self.shortly_after(order_date, 0, 2, 7, None),
            "receipt_date": self.shortly_after(order_date, -1, 0, 2, 3, 7, None),
            "cancelled_date": self.shortly_after(
                order_date, 0, 5, None, None, None, None
            ),
            "units_ordered": self.choice([None, -1, 0, 5, 7, 7, 7]),
            "units_received": self.choice([None, -1, 0, 1, 5, 7, 9]),
            "unit_cost": self.choice(AMOUNTS),
        }

    def stock_landing(self) -> list[dict]:
        def generate_line() -> str:
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(buffer, quoting=quoting, lineterminator="")
            writer.writerow(map(_as_text, self.stock_record().values()))
            line = buffer.getvalue()
            malformed_lines = [
                line + ",",
                line.rpartition(",")[0],
                line.replace("2024-", "24-"),
                header,
                "  ",
            ]
            return self.choice([line] * 15 + malformed_lines)

        header = ",".join(STOCK.fields)
        quoted_header = ",".join(f'"{name}"' for name in STOCK.fields)
        swapped_header = header.replace("unit_cost,unit_price", "unit_price,unit_cost")
        renamed_header = header.replace("category", '"Kind, ""main""",sku_id')
        file_specs = [
            (1, [header], 60),
            (1, ["", " ", quoted_header], 60),
            (2, [header], 20),
            (2, [swapped_header, swapped_header], 5),
            (2, [renamed_header], 5),
            (4, [header], 0),
            (4, [""], 0),
            (None, [header], 120),
        ]
        return _build_archive_rows(
            [
                (day_offset, header_lines + [generate_line() for _ in range(n)])
                for day_offset, header_lines, n in file_specs
            ]
        )

    def shipping_landing(self) -> list[dict]:
        def generate_line() -> str:
            scan = self.scan(12) | {"order_id": self.choice(["O1", "O2", None])}
            fields = [
                (k, v) for k, v in scan.items() if v is not None or self.random() < 0.5
            ]
            fields += self.choice(
                [[], [], [("hub", {"region": 1})], [("Region", None)]]
            )
            self.shuffle(fields)
            line = json.dumps(
                dict(fields), default=_as_json, ensure_ascii=self.random() < 0.5
            )
            malformed_lines = [
                line[:-1],
                line + line,
                f"[{line}]",
                line.replace("2024-", "24/"),
                "retry",
                "",
            ]
            return self.choice(
                [line] * 15 + [line.replace('"700"', "700"), *malformed_lines]
            )

        file_specs = [(1, 50), (1, 50), (3, 60), (None, 60)]
        return _build_archive_rows(
            [
                (day_offset, [generate_line() for _ in range(n)])
                for day_offset, n in file_specs
            ]
        )


def _build_archive_rows(files: list[tuple[int | None, list[str]]]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "folder_date": day_offset and LAST_DAY + timedelta(days=day_offset),
            "line_no": 3 * line_index - 7,
            "line": line,
        }
        for file_id, (day_offset, lines) in enumerate(files, start=-1)
        for line_index, line in enumerate(lines)
    ]


def _as_text(value: object) -> object:
    return f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value


def _as_json(value: object) -> object:
    return float(value) if isinstance(value, Decimal) else str(_as_text(value))
