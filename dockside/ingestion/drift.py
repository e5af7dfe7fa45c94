"""Schema drift detection: columns added, dropped, renamed or reordered by source systems."""

from pyspark.sql import DataFrame

from dockside.functions.expressions import alias_exprs, quoted
from dockside.sources.landing import LandingZone, extract_csv_headers
from dockside.sources.parsing import parse_lines


def schema_drift(zone: LandingZone) -> DataFrame:
    """Return one row per `source_file` and drifted `column_name`, with its `drift` type.

    The type is ADDED, MISSING or, for CSV, MOVED; a rename appears as one ADDED and one MISSING.
    A JSON file's columns are the union of the keys on its well-formed lines.
    """
    feed, lines = zone.feed, zone.read_lines()
    if feed.has_header:
        file_columns = extract_csv_headers(lines, feed)
    else:
        records = parse_lines(lines.drop("place"), feed).filter("record IS NOT NULL")
        file_columns = records.selectExpr(
            "source_file", "json_object_keys(line) AS names"
        ).distinct()

    # Positions are 1-based; 0 means the column is absent.
    expected_columns = f"array({quoted(*feed.fields)})"
    positions = (
        file_columns.selectExpr(
            "*", f"explode(array_union(names, {expected_columns})) AS column_name"
        )
        .groupBy("source_file", "column_name")
        .agg(*alias_exprs(found="max(array_position(names, column_name))"))
        .selectExpr("*", f"array_position({expected_columns}, column_name) AS expected")
    )
    has_drift = "found != expected" if feed.has_header else "found = 0 OR expected = 0"
    drift_type = "CASE WHEN expected = 0 THEN 'ADDED' WHEN found = 0 THEN 'MISSING' ELSE 'MOVED' END"
    return positions.filter(has_drift).selectExpr(
        "source_file", "column_name", f"{drift_type} AS drift"
    )
