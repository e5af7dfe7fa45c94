"""Tests that daily time series shuffles scale with input size, keeping data per task bounded."""

import pytest

from dockside.catalog import Catalog
from dockside.feeds import STOCK
from dockside.learning.reorder_points import tune_reorder_points
from dockside.reports.finance import assign_abc_classes
from dockside.reports.movements import compute_shrinkage
from dockside.reports.procurement import find_on_order_periods
from dockside.sources.files import input_bytes
from dockside.sources.scratch import stage
from tests.messy_data import write_tables
from tests.rows import day, scan, make_stock_record, values
from tests.work import collect_shuffle_read_metrics

PRODUCTS, DAYS, TASKS = 100, 20, 20


@pytest.fixture
def catalog(spark, tmp_path):
    records = [
        make_stock_record(n, sku_id=f"P{product}")
        for product in range(PRODUCTS)
        for n in range(DAYS)
    ]
    scans = [scan(ship_date=day(1), units_shipped=4)]
    return Catalog(
        spark, write_tables(tmp_path, stock_feed=records, shipping_feed=scans)
    )


@pytest.fixture
def series_tasks(spark, configure):
    """Provide a function that runs a job with shuffles sized for `TASKS` tasks.

    It returns the task count of each stage that reads at least one shuffle record per snapshot.
    """

    def run(snapshots_df, job):
        bytes_per_task = input_bytes(snapshots_df) // TASKS
        configure({"spark.dockside.shuffle.inputBytesPerTask": str(bytes_per_task)})
        return [
            tasks
            for tasks, rows in collect_shuffle_read_metrics(spark, job)
            if rows >= PRODUCTS * DAYS
        ]

    return run


def test_price_lookup_parallelism_scales_with_input_size(catalog, series_tasks):
    snapshots_df = stage(catalog.snapshots())

    def run_classification():
        classes_df = assign_abc_classes(snapshots_df, catalog.demand())
        assert values(classes_df, "sku_id", "revenue", "abc_class") == [("P1", 12, "A")]

    (price_lookup_task_count,) = series_tasks(snapshots_df, run_classification)
    assert price_lookup_task_count >= TASKS


def test_shrinkage_parallelism_scales_with_input_size(catalog, series_tasks):
    stock_df = catalog.feed(STOCK)

    def run_shrinkage():
        shrinkage_df = compute_shrinkage(stock_df, catalog.demand())
        assert values(shrinkage_df, "sku_id", "unexplained_units") == [("P1", 4)]

    _, join_task_count, series_task_count = series_tasks(stock_df, run_shrinkage)
    assert min(join_task_count, series_task_count) >= TASKS


def test_reorder_point_tuning_parallelism_scales_with_input_size(catalog, series_tasks):
    snapshots_df = stage(catalog.snapshots().replace(10, 0, "reorder_point"))
    orders_df = stage(find_on_order_periods(catalog.feed(STOCK)))

    def run_tuning():
        tuned_df = tune_reorder_points(
            snapshots_df, catalog.demand(), orders_df, day(DAYS)
        )
        expected = [("MISSING_SETTINGS", 0.2), *[("NO_DEMAND", 0)] * (PRODUCTS - 1)]
        assert values(tuned_df, "reason", "daily_demand") == expected

    join_task_count, series_task_count = series_tasks(snapshots_df, run_tuning)
    assert min(join_task_count, series_task_count) >= TASKS
