"""Model jobs that read from a data directory and write their tables to scratch storage.

The incremental jobs replay the feed's last load date: they build the tables as of the previous
day, then run the incremental load for the last load date.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockside.catalog import Catalog, drop_lineage_columns
from dockside.feeds import FEEDS, STOCK
from dockside.functions.dates import days_before, today
from dockside.models import silver_shipping as shipping_rules
from dockside.models import silver_stock as stock_rules
from dockside.operators.upsert import upsert
from dockside.plans.model import Mode, Model, drop_metadata_columns
from dockside.plans.stock import BronzeStock, LowStockAlerts, SilverStock
from dockside.session import run_concurrently
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.landing import LandingZone
from dockside.sources.scratch import create_scratch_folder, stage
from dockside.sources.source import DataFrameSource, Source, create_empty_df
from dockside.sources.table import Table


def bronze_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ingested stock records, ranking each snapshot's latest correction first."""
    return _run_full_refresh(
        _create_model_for_last_load(BronzeStock, Catalog(spark, data_dir))
    )


def silver_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per warehouse, product and day."""
    return _run_full_refresh(
        _create_model_for_last_load(SilverStock, Catalog(spark, data_dir))
    )


def low_stock_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the alert table: tier, suggested order and revenue at risk per position and day."""
    model = _create_model_for_last_load(
        LowStockAlerts, Catalog(spark, data_dir, settings)
    )
    return _run_full_refresh(_with_silver_upstream(model))


def bronze_stock_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last three days' loads into the bronze stock table."""
    model = _create_model_for_last_load(BronzeStock, Catalog(spark, data_dir))
    return _run_incremental(_create_previous_day_model(model), model).drop("_row_num")


def silver_stock_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the last three days' snapshots and merge them into the silver stock table."""
    model = _create_model_for_last_load(SilverStock, Catalog(spark, data_dir))
    return _run_incremental(_create_previous_day_model(model), model)


def low_stock_alerts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge yesterday's and today's alerts, leaving earlier alerts unchanged."""
    model = _create_model_for_last_load(LowStockAlerts, Catalog(spark, data_dir))
    return _run_incremental(
        _with_silver_upstream(_create_previous_day_model(model)),
        _with_silver_upstream(model),
    )


def alerts_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last day's corrections, however late, to the alert table and return the changes."""
    model = _create_model_for_last_load(LowStockAlerts, Catalog(spark, data_dir))
    raw, run_date = model.upstream, model.run_date
    baseline_model = _with_silver_upstream(
        replace(model, upstream=_filter_loaded_before(raw, run_date))
    )

    horizon_start = days_before(run_date, model.settings.horizon_days)
    latest_loads_df = raw.since("_ingestion_date", run_date).filter(
        f"stock_snapshot_date >= DATE'{horizon_start}'"
    )
    affected_df = raw.lookup(
        stage(stock_rules.get_snapshot_keys(latest_loads_df)), STOCK.ids
    )
    jobs = [
        partial(stage, stock_rules.silver_stock(affected_df)),
        partial(baseline_model.run, Mode.DAILY),
    ]
    corrected_df, _ = run_concurrently(spark, jobs)
    return model.correct(corrected_df)


def schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a stock table with schema evolution: the batch drops one column and adds two."""
    model = _create_model_for_last_load(SilverStock, Catalog(spark, data_dir))
    raw = model.upstream
    table = model.table
    run_date = model.run_date
    baseline_df = stock_rules.silver_stock(
        drop_lineage_columns(_filter_loaded_before(raw, run_date).read())
    )
    table.overwrite(
        baseline_df.selectExpr(*STOCK.key, "units_on_hand", "warehouse_zone")
    )

    recent_df = raw.since(
        "stock_snapshot_date", days_before(run_date, model.settings.lookback_days)
    )
    columns = (*STOCK.key, "units_on_hand", "units_available", "total_inventory_value")
    batch_df = stage(stock_rules.silver_stock(recent_df).selectExpr(*columns))
    return upsert(table, batch_df, STOCK.key).read()


def _create_model_for_last_load(kind: type[Model], catalog: Catalog) -> Model:
    return kind(
        lake=create_scratch_folder(catalog.spark, "lake"),
        upstream=catalog.source(kind.feed.table),
        run_date=catalog.last_load_date(kind.feed),
        settings=catalog.settings,
        warehouses=catalog.read("warehouse_master") if kind is LowStockAlerts else None,
    )


def _create_previous_day_model(model: Model) -> Model:
    earlier_loads = _filter_loaded_before(model.upstream, model.run_date)
    return replace(
        model, upstream=earlier_loads, run_date=days_before(model.run_date, 1)
    )


def _filter_loaded_before(raw: Source, day: date) -> Source:
    return DataFrameSource(raw.read().filter(f"_ingestion_date < DATE'{day}'"))


def _with_silver_upstream(gold_model: Model) -> Model:
    silver_transform = (
        stock_rules.silver_stock
        if gold_model.feed is STOCK
        else shipping_rules.silver_shipping
    )
    return replace(
        gold_model,
        upstream=DataFrameSource(
            silver_transform(drop_lineage_columns(gold_model.upstream.read()))
        ),
    )


def _run_full_refresh(model: Model) -> DataFrame:
    return drop_metadata_columns(model.run(Mode.FULL_REFRESH).read())


def _run_incremental(*days: Model) -> DataFrame:
    *_, final_table = [model.run(Mode.DAILY) for model in days]
    return drop_metadata_columns(final_table.read(), keep="written_on")
