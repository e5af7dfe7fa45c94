"""Tests for reading landing zone files. The malformed lines are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from dockside.feeds import STOCK, Feed
from dockside.ingestion.drift import schema_drift
from dockside.sources.files import Location
from dockside.sources.landing import LandingZone, scan
from tests.rows import STOCK_HEADER, make_timestamp, make_csv_line, values


def make_custom_feed(file_format, schema_ddl):
    return Feed.declare("own", file_format, StructType.fromDDL(schema_ddl), key=["id"])


def test_rejects_unsupported_file_format():
    with pytest.raises(ValueError, match="file format"):
        replace(STOCK, file_format="xml")


def test_detects_header_in_file_with_multiple_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [
        " " * 1500,
        STOCK_HEADER,
        *(make_csv_line(sku_id=str(n)) for n in range(100)),
        STOCK_HEADER,
    ]
    (tmp_path / "export [1].csv").write_bytes("\r\n".join(lines).encode())
    valid_df, rejected_df = scan(LandingZone(Location(spark, str(tmp_path)), STOCK))
    assert valid_df.count() == 100
    assert values(rejected_df, "line", "reason") == [(STOCK_HEADER, "MALFORMED")]


def test_rejects_swapped_columns_and_reports_schema_drift(spark, tmp_path):
    swapped_header = STOCK_HEADER.replace(
        "unit_cost,unit_price", "unit_price,unit_cost"
    )
    (tmp_path / "export.csv").write_text(f"{swapped_header},bin\n{make_csv_line()}\n")
    zone = LandingZone(Location(spark, str(tmp_path)), STOCK)
    valid_df, rejected_df = scan(zone)
    assert valid_df.isEmpty()
    assert values(rejected_df, "line", "reason") == [(make_csv_line(), "WRONG_HEADER")]
    expected_drift = [("bin", "ADDED"), ("unit_cost", "MOVED"), ("unit_price", "MOVED")]
    assert values(schema_drift(zone), "column_name", "drift") == expected_drift
