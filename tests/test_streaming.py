"""Test streaming jobs across micro-batches: retractions, restarts and batch replays."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from dockside.settings import Settings
from dockside.sources.scratch import stage
from dockside.streaming.alert_board import AlertBoard
from dockside.streaming.hourly_scans import HourlyScans
from dockside.streaming.ingest import ShippingIngest
from dockside.streaming.live_rates import LiveRates
from dockside.streaming.stalls import StallAlarms
from tests.rows import (
    make_timestamp,
    list_parquet_files,
    day,
    make_json_line,
    scan,
    make_scan_df,
    make_stock_record,
    make_stock_df,
    values,
)
from tests.work import count_shuffled_rows


@pytest.fixture
def deliver(lake):
    """Provide a helper that appends rows, processes them with a new job instance and returns its result."""

    def run(job_cls, df):
        input_dir = lake / "inbox"
        job = job_cls(lake / "job")
        df.coalesce(1).write.mode("append").parquet(input_dir.path)
        job.catch_up(input_dir)
        return job.result()

    return run


def make_job_failing_after_merge(job_cls):
    """Return a job subclass that fails before Spark commits the batch, forcing a replay on restart."""

    class FailingJob(job_cls):
        def merge(self, updates_df, batch_id):
            super().merge(updates_df, batch_id)
            raise RuntimeError("stopped for the test")

    return FailingJob


def test_older_snapshot_does_not_reopen_cleared_alert(spark, deliver):
    assert (
        deliver(
            AlertBoard, make_stock_df(spark, make_stock_record(0, units_on_hand=0))
        ).count()
        == 1
    )
    assert deliver(
        AlertBoard, make_stock_df(spark, make_stock_record(1, unit_cost=None))
    ).isEmpty()
    correction = make_stock_record(2, stock_snapshot_date=day(0), units_on_hand=1)
    assert deliver(AlertBoard, make_stock_df(spark, correction)).isEmpty()


def test_updated_shipment_is_removed_from_old_group_despite_batch_replay(
    spark, deliver
):
    deliver(LiveRates, make_scan_df(spark, scan(0)))
    updated_scan = scan(1, ship_date=day(-30), shipment_status="LOST")
    with pytest.raises(Exception, match="stopped for the test"):
        deliver(
            make_job_failing_after_merge(LiveRates), make_scan_df(spark, updated_scan)
        )
    rates_df = deliver(
        LiveRates, make_scan_df(spark, scan(2, event_timestamp=make_timestamp(-5)))
    )
    assert values(rates_df, "ship_date", "ndd_total", "ndd_exception_count") == [
        (day(-30), 1, 1)
    ]


def test_merge_deduplicates_scans_once_per_batch(spark, lake):
    job = LiveRates(lake / "job")
    scans_df = make_scan_df(spark, *(scan(shipment_id=f"S{n}") for n in range(1000)))
    batch_df = stage(job.condense(scans_df.select(*job.columns)))
    job.merge(batch_df, 0)
    # Both versions of a shipment are shuffled once to deduplicate, then the latest is repartitioned.
    assert count_shuffled_rows(spark, lambda: job.merge(batch_df, 1)) < 3500
    assert values(job.result(), "ndd_total") == [(1000,)]


def test_scans_are_counted_once_despite_duplicates_and_batch_replay(spark, deliver):
    deliver(HourlyScans, make_scan_df(spark, scan(0), scan(0, order_id="O2")))
    duplicate_scan = scan(1, event_timestamp=make_timestamp(0))
    new_scan = scan(1, event_timestamp=make_timestamp(0, 0.5))
    with pytest.raises(Exception, match="stopped for the test"):
        deliver(
            make_job_failing_after_merge(HourlyScans),
            make_scan_df(spark, duplicate_scan, new_scan),
        )
    assert values(deliver(HourlyScans, make_scan_df(spark, new_scan)), "scans") == [
        (2,)
    ]


def test_future_timestamps_do_not_drop_scans_within_allowed_lateness(spark, deliver):
    def make_batch_df(*hour_offsets):
        scans = (
            scan(
                _ingested_at=make_timestamp(0), event_timestamp=make_timestamp(0, hour)
            )
            for hour in hour_offsets
        )
        return make_scan_df(spark, *scans)

    deliver(HourlyScans, make_batch_df(24, 25))
    deliver(HourlyScans, make_batch_df(24))
    hour_starts = (
        deliver(HourlyScans, make_batch_df(-168, -169))
        .toArrow()["hour_start"]
        .to_pylist()
    )
    assert sorted(hour_starts) == [make_timestamp(0, -168), make_timestamp(0, 24)]


def test_stall_alert_fires_on_timeout_and_is_retracted_by_late_scan(spark, deliver):
    assert deliver(
        StallAlarms, make_scan_df(spark, scan(0, shipment_status="SHIPPED"))
    ).isEmpty()
    alerts_df = deliver(StallAlarms, make_scan_df(spark, scan(30, shipment_id=None)))
    assert values(alerts_df, "shipment_id", "resumed_at") == [("S1", None)]
    assert deliver(
        StallAlarms,
        make_scan_df(spark, scan(31, event_timestamp=make_timestamp(0, 72))),
    ).isEmpty()


@pytest.mark.parametrize(
    ("kind", "tables"), [(AlertBoard, 1), (LiveRates, 2), (StallAlarms, 2)]
)
def test_one_record_rewrites_one_partition_of_each_table(
    spark, lake, deliver, kind, tables
):
    if kind is AlertBoard:
        key_column = "sku_id"
        seed_df = make_stock_df(spark, make_stock_record(units_on_hand=0))
    else:
        weekly_overrides = (
            {"ship_date": day(n), "event_timestamp": make_timestamp(n)}
            for n in (0, 7, 14)
        )
        key_column = "shipment_id"
        seed_df = make_scan_df(
            spark,
            *(
                scan(40, shipment_status="SHIPPED", **overrides)
                for overrides in weekly_overrides
            ),
        )
    expanded_df = seed_df.selectExpr("*", "explode(sequence(1, 200)) AS n")
    expanded_df = expanded_df.withColumn(
        key_column, F.hex(xxhash64(*expanded_df.columns))
    ).drop("n")
    deliver(kind, expanded_df)
    files_before = list_parquet_files(lake / "job/tables")
    deliver(
        kind, expanded_df.limit(1).withColumn("_ingested_at", lit(make_timestamp(41)))
    )
    changed_partitions = {
        os.path.dirname(file)
        for file in files_before ^ list_parquet_files(lake / "job/tables")
    }
    assert len(changed_partitions) == tables and len(files_before) >= 4 * tables


def test_small_files_do_not_accumulate_across_batches(spark, lake):
    stock_df = make_stock_df(
        spark,
        *(make_stock_record(day_offset, units_on_hand=0) for day_offset in range(50)),
    )
    stock_df.write.option("maxRecordsPerFile", 1).parquet(f"{lake}/inbox")
    job = AlertBoard(lake / "job", Settings(stream_buckets=64), partitions=1)
    query = job.start(lake / "inbox", max_files_per_batch=1)
    query.awaitTermination()
    assert query.lastProgress.batchId == 49
    assert values(job.result(), "alert_date") == [(day(49),)]
    assert len(list_parquet_files(lake / "job/tables")) == 1


def test_ingest_reads_each_file_once_and_keeps_latest_scan(lake):
    input_dir = lake / "landing"
    job = ShippingIngest(lake / "job")
    input_dir.make_folder()
    for name, hour in (("first", "09"), ("second", "08")):
        # The second line of each file is a deliberately malformed record.
        line = make_json_line(region=name, event_timestamp=f"2024-03-04 {hour}:00:00")
        Path(input_dir.path, f"{name}.json").write_text(f"{line}\n{name} is cut off\n")
        job.catch_up(input_dir)
    assert values(job.result(), "region") == [("first",)]
    assert values(job.quarantine.read(), "line") == [
        ("first is cut off",),
        ("second is cut off",),
    ]
