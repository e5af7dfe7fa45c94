"""End-to-end test of a daily pipeline run through the CLI."""

from dockside.cli import main
from tests.rows import STOCK_HEADER, make_csv_line, day, make_json_line, values


def test_cli_runs_pipeline_from_landing_files_to_report(spark, tmp_path, capsys):
    shipment_line = make_json_line(
        carrier_id="K1", ship_date=str(day(0)), promised_delivery=str(day(1))
    )
    files = {
        "warehouse_stock": f"{STOCK_HEADER}\n{make_csv_line()}",
        "shipping_events": shipment_line,
    }
    for feed, content in files.items():
        batch_dir = tmp_path / "landing" / feed / str(day(0))
        batch_dir.mkdir(parents=True)
        (batch_dir / "export").write_text(content)

    def run_cli(*args):
        return main([str(arg) for arg in args])

    lake_dir = tmp_path / "lake"
    landing_dir = tmp_path / "landing"
    report_dir = tmp_path / "report"
    assert (
        run_cli(
            "ingest", "--landing", landing_dir, "--lake", lake_dir, "--dates", day(0)
        )
        == 0
    )
    assert (
        run_cli(
            "ingest", "--landing", landing_dir, "--lake", lake_dir, "--dates", day(1)
        )
        == 1
    )
    assert "PARTIAL_FAILURE" in capsys.readouterr().out

    assert (
        run_cli("test", "--lake", lake_dir, "--select", "stock_feed", "shipping_feed")
        == 0
    )
    assert (
        run_cli(
            "models", "--lake", lake_dir, "--date", day(0), "--partition-grain", "day"
        )
        == 0
    )
    assert run_cli("test", "--lake", lake_dir) == 0
    assert run_cli("freshness", "--lake", lake_dir) == 0
    assert (
        run_cli(
            "freshness",
            "--lake",
            lake_dir,
            "--warn-after-hours",
            0,
            "--error-after-hours",
            0,
        )
        == 1
    )

    assert (
        run_cli("query", "monitor_alerts", "--data", lake_dir, "--output", report_dir)
        == 0
    )
    assert values(spark.read.parquet(str(report_dir))) == [("CRITICAL", 1, 72)]

    flow_lake_dir = tmp_path / "flowed"
    sql_output_dir = tmp_path / "answer"
    assert (
        run_cli(
            "flow",
            "--landing",
            landing_dir,
            "--lake",
            flow_lake_dir,
            "--dates",
            day(0),
            day(1),
        )
        == 1
    )
    query = f"SELECT carrier_id FROM ndd_success_rates WHERE ship_date = '{day(0)}'"
    assert (
        run_cli("sql", query, "--data", flow_lake_dir, "--output", sql_output_dir) == 0
    )
    assert values(spark.read.parquet(str(sql_output_dir))) == [("K1",)]

    inbox_dir = landing_dir / "shipping_events"
    stream_output_dir = tmp_path / "streamed"
    assert (
        run_cli(
            "stream",
            "ingest-shipping",
            "--inbox",
            inbox_dir,
            "--output",
            stream_output_dir,
        )
        == 0
    )
    assert spark.read.parquet(str(stream_output_dir / "tables" / "scans")).count() == 1
