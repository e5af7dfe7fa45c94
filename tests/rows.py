"""Test data factories: valid default records for each feed, with overrides and DataFrame helpers."""

import json
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockside.feeds import SHIPPING, STOCK

STOCK_HEADER = ",".join(STOCK.fields)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 4 March 2024."""
    return date(2024, 3, 4) + timedelta(days=offset)


def make_timestamp(day_offset: int, hours: float = 0) -> datetime:
    """Return the UTC timestamp `hours` hours after the start of `day(day_offset)`."""
    return datetime.combine(day(day_offset), time(), UTC) + timedelta(hours=hours)


def make_stock_record(loaded: int = 0, **overrides: object) -> dict:
    """Build a raw stock record that triggers no alert by default."""
    return {
        "warehouse_id": "W1",
        "sku_id": "P1",
        "supplier_id": "V1",
        "units_on_hand": 100,
        "units_reserved": 0,
        "units_on_order": 0,
        "reorder_point": 10,
        "reorder_quantity": 24,
        "unit_cost": Decimal(2),
        "unit_price": Decimal(3),
        "stock_snapshot_date": day(loaded),
        **_make_audit_fields(loaded),
        **overrides,
    }


def scan(loaded: int = 0, **overrides: object) -> dict:
    """Build a raw scan record, defaulting to a next-day shipment delivered on time."""
    return {
        "shipment_id": "S1",
        "order_id": "O1",
        "warehouse_id": "W1",
        "customer_id": "C1",
        "sku_id": "P1",
        "units_shipped": 1,
        "carrier_id": "K1",
        "service_level": "NDD",
        "promised_delivery": day(1),
        "actual_delivery": day(1),
        "ship_date": day(0),
        "shipment_status": "DELIVERED",
        "region": "NORTH",
        "shipping_cost": Decimal(5),
        "event_timestamp": make_timestamp(loaded),
        **_make_audit_fields(loaded),
        **overrides,
    }


def order(po_id: int, day_offset: int, **overrides: object) -> dict:
    """Build a purchase order record that is open by default."""
    key_fields = {"supplier_id": "V1", "warehouse_id": "W1", "sku_id": "P1"}
    return (
        {"po_id": po_id, "order_date": day(day_offset), "units_ordered": 10}
        | key_fields
        | overrides
    )


def make_stock_df(spark: SparkSession, *records: dict) -> DataFrame:
    return _make_df_from_dicts(spark, list(records), STOCK.raw_schema)


def make_scan_df(spark: SparkSession, *scans: dict) -> DataFrame:
    return _make_df_from_dicts(spark, list(scans), SHIPPING.raw_schema)


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return _make_df_from_dicts(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=nulls_first
    )


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def list_parquet_files(directory: object) -> set[str]:
    """Return the relative paths of all Parquet files under a local directory."""
    root = Path(str(directory))
    return {str(file.relative_to(root)) for file in root.rglob("*.parquet")}


def make_csv_line(**overrides: str) -> str:
    """Build a stock CSV line from valid defaults and optional field overrides."""
    defaults = "W1,P1,Bolt,Tools,V1,5,0,0,10,24,2.5,3,Yard,2024-03-04 06:00:00,2024-03-04".split(
        ","
    )
    return ",".join(
        (dict(zip(STOCK.fields, defaults, strict=True)) | overrides).values()
    )


def make_json_line(**overrides: object) -> str:
    """Build a scan JSON line from valid defaults, optionally overriding or adding fields."""
    defaults = {
        "shipment_id": "S1",
        "order_id": "O1",
        "warehouse_id": "W1",
        "sku_id": "P1",
    }
    return json.dumps(defaults | {"event_timestamp": "2024-03-04 06:00:00"} | overrides)


def _make_audit_fields(loaded: int) -> dict:
    return {
        "_ingestion_date": day(loaded),
        "_ingested_at": make_timestamp(loaded, 1),
        "_source_name": "test",
        "_run_id": f"run_{day(loaded):%Y%m%d}",
    }


def _make_df_from_dicts(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
