"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from dockside.catalog import Catalog
from dockside.crosscheck import statement
from dockside.feeds import STOCK
from dockside.functions.dates import days_before
from dockside.learning import queries
from dockside.learning.demand import forecast_last_week
from dockside.learning.freight_cost import audit_freight
from dockside.learning.late_delivery import score_late_delivery_risk
from dockside.learning.reorder_points import tune_reorder_points
from dockside.learning.stockout_risk import build_stockout_examples
from dockside.models.silver_shipping import daily_demand, silver_shipping
from dockside.models.silver_stock import silver_stock
from dockside.reports.procurement import find_on_order_periods
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.messy_data import LAST_DAY
from tests.rows import (
    day,
    make_df,
    scan,
    make_scan_df,
    make_stock_record,
    make_stock_df,
    values,
)

PREDICTION_CONSTRAINTS = {
    queries.late_delivery_model: "miss_probability BETWEEN 0 AND 1",
    queries.stockout_risk_model: "stockout_probability BETWEEN 0 AND 1",
    queries.demand_forecast: "forecast_units BETWEEN 0 AND 1e18",
    queries.shipping_cost_model: "expected_cost BETWEEN 1e-4 AND 1e18",
    queries.reorder_point_tuning: "reason = 'NO_DEMAND' OR suggested_reorder_point > 0",
}


def table(data_dir, name):
    return connect_duckdb(data_dir).execute(statement(name)).df()


def to_pandas(df):
    return df.toArrow().to_pandas(date_as_object=False)


def compute_roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    "query", PREDICTION_CONSTRAINTS, ids=lambda query: query.__name__
)
def test_models_handle_messy_and_empty_tables(spark, messy_dir, empty_dir, query):
    assert values(
        query(spark, messy_dir)
        .selectExpr(f"{PREDICTION_CONSTRAINTS[query]} AS ok")
        .distinct()
    ) == [(True,)]
    assert query(spark, empty_dir).isEmpty()


def test_late_delivery_model_has_no_label_leakage(spark, messy_dir):
    catalog = Catalog(spark, messy_dir)
    is_scored = col("ship_date") >= days_before(LAST_DAY, 21)
    flipped_labels_df = catalog.shipments().withColumn(
        "delivery_met_promise", col("delivery_met_promise") != is_scored
    )
    prediction_dfs = (
        score_late_delivery_risk(
            shipments_df, catalog.read("warehouse_master"), LAST_DAY
        ).drop("missed")
        for shipments_df in (catalog.shipments(), flipped_labels_df)
    )
    assert_same_rows(*prediction_dfs)


def test_stockout_model_outperforms_units_available_baseline(spark, large_sample_dir):
    predictions_pdf = to_pandas(queries.stockout_risk_model(spark, large_sample_dir))
    scored_pdf = predictions_pdf.dropna().merge(table(large_sample_dir, "silver_stock"))
    baseline_auc = compute_roc_auc(scored_pdf.stocked_out, -scored_pdf.units_available)
    assert (
        compute_roc_auc(scored_pdf.stocked_out, scored_pdf.stockout_probability)
        > baseline_auc + 0.05
    )

    catalog = Catalog(spark, large_sample_dir)
    as_of_date = catalog.last_load_date(STOCK)
    examples_df = build_stockout_examples(catalog.snapshots(), as_of_date)
    training_df = examples_df.where(
        col("stock_snapshot_date") <= days_before(as_of_date, 21)
    )
    ((training_rate,),) = training_df.selectExpr("avg(int(stocked_out))").collect()
    assert scored_pdf.stockout_probability.mean() == pytest.approx(
        training_rate, abs=0.02
    )


def test_stockout_labels_use_future_data_but_features_do_not(spark, messy_dir):
    snapshots_df = Catalog(spark, messy_dir).snapshots()
    examples_df = build_stockout_examples(snapshots_df, LAST_DAY)
    labels_sql = f"""
        WITH counted AS (
            FROM ({statement("judged_snapshots")})
            WHERE is_identified AND NOT dq_flag_null_units_on_hand
        )
        SELECT warehouse_id, sku_id, stock_snapshot_date, (
            SELECT bool_or(units_available = 0) FROM counted later
            WHERE (later.warehouse_id, later.sku_id) = (c.warehouse_id, c.sku_id)
                AND later.stock_snapshot_date - c.stock_snapshot_date BETWEEN 1 AND 7
                AND c.stock_snapshot_date <= DATE '{LAST_DAY}' - 7
        ) AS stocked_out
        FROM counted c WHERE units_available > 0
    """
    assert_matches_sql(
        examples_df.select(examples_df.columns[:4]), labels_sql, messy_dir
    )

    is_historical = col("stock_snapshot_date") <= days_before(LAST_DAY, 8)
    historical_features_df = build_stockout_examples(
        snapshots_df.where(is_historical), LAST_DAY
    ).drop("stocked_out")
    assert_same_rows(
        historical_features_df, examples_df.where(is_historical).drop("stocked_out")
    )


def test_demand_forecast_outperforms_naive_baseline(spark, large_sample_dir):
    forecast_pdf = to_pandas(queries.demand_forecast(spark, large_sample_dir))
    mae = (
        forecast_pdf[["forecast_units", "naive_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_units < 0.9 * mae.naive_units
    assert forecast_pdf.forecast_units.sum() == pytest.approx(
        forecast_pdf.naive_units.sum(), rel=0.101
    )


def test_constant_demand_forecast_is_exact_and_ignores_holdout(spark):
    daily_units = {"A": 2, "B": 5}
    training_rows = [
        ("W1", sku, day(-age), daily_units[sku])
        for sku in daily_units
        for age in range(8, 36)
    ]
    holdout_rows = [
        ("W1", "A", day(-7), 900),
        ("W1", "A", day(0), 7),
        ("W1", "NEW", day(-1), 3),
    ]
    schema_ddl = "warehouse_id string, sku_id string, ship_date date, units long"
    forecast_df = forecast_last_week(
        make_df(spark, schema_ddl, training_rows + holdout_rows), day(0)
    )
    assert values(forecast_df) == [
        ("W1", "A", 900, 14, pytest.approx(14)),
        ("W1", "B", 0, 35, pytest.approx(35)),
    ]


@pytest.mark.parametrize(
    ("weekly_units", "least", "most"),
    [([10, 10, 10, 40, 40, 40], 40, 40), ([20, 30, 10, 30, 10, 30, 10], 17, 23)],
    ids=["a shift is followed", "noise is smoothed"],
)
def test_forecast_fits_smoothing_to_total_demand(spark, weekly_units, least, most):
    weekly_rows = [
        ("W1", "A", day(-8 - 7 * age), units)
        for age, units in enumerate(weekly_units[::-1])
    ]
    demand_df = make_df(
        spark,
        "warehouse_id string, sku_id string, ship_date date, units long",
        weekly_rows,
    )
    assert (
        least
        <= round(forecast_last_week(demand_df, day(0)).first().forecast_units, 6)
        <= most
    )


def test_freight_cost_model_is_robust_to_overbilling_in_training_data(spark):
    def make_billed_scan(shipment_id, units, cost, day_offset=0, **overrides):
        billing_fields = {"units_shipped": units, "shipping_cost": Decimal(cost)}
        return scan(
            shipment_id=shipment_id,
            ship_date=day(day_offset),
            **billing_fields,
            **overrides,
        )

    training_scans = [
        make_billed_scan(str(units), units, 10 + units) for units in range(1, 41)
    ]
    holdout_scans = [
        make_billed_scan("A", 5, 29, 30),
        make_billed_scan("B", 5, 31, 30, carrier_id=None, sku_id=None),
    ]
    shipments_df = silver_shipping(
        make_scan_df(
            spark, *training_scans, make_billed_scan("HIGH", 20, 300), *holdout_scans
        )
    )
    products_df = make_df(spark, "sku_id string, unit_weight_kg double", [("P1", 2.0)])
    warehouses_df = make_df(spark, "warehouse_id string, region string", [])
    audit_df = audit_freight(shipments_df, products_df, warehouses_df, day(30)).drop(
        "shipping_cost"
    )
    assert values(audit_df) == [
        ("A", pytest.approx(15), False),
        ("B", pytest.approx(15), True),
    ]


def test_constant_demand_and_lead_time_need_no_safety_stock(spark):
    units_on_order = [10 if 2 <= offset % 10 < 6 else 0 for offset in range(40)]
    stock_df = make_stock_df(
        spark,
        *(
            make_stock_record(n, reorder_point=None, units_on_order=units)
            for n, units in enumerate(units_on_order)
        ),
        make_stock_record(5, sku_id="SOUND"),
    )
    schema_ddl = "warehouse_id string, sku_id string, ship_date date, units long"
    demand_df = make_df(
        spark, schema_ddl, [("W1", "P1", day(offset), 3) for offset in range(40)]
    )
    tuned_df = tune_reorder_points(
        silver_stock(stock_df), demand_df, find_on_order_periods(stock_df), day(40)
    )
    recommendations = values(
        tuned_df.drop(
            "warehouse_id", "supplier_id", "reorder_point", "reorder_quantity"
        )
    )
    assert recommendations == [
        ("P1", "MISSING_SETTINGS", 0, 3.0, 4.0, "POSITION", 0, 15, 42, 0.0, 1.0)
    ]


def test_tuned_reorder_points_cover_holdout_lead_time_demand(spark, sample_dir):
    catalog = Catalog(spark, sample_dir)
    demand_pdf = table(sample_dir, "daily_demand")
    cutoff = days_before(demand_pdf.ship_date.max(), 21)
    on_order_periods_df = find_on_order_periods(catalog.read("stock_feed"))
    tuned_pdf = to_pandas(
        tune_reorder_points(
            catalog.snapshots(),
            daily_demand(catalog.order_lines()),
            on_order_periods_df,
            cutoff.date(),
        )
    )
    holdout_pdf = tuned_pdf.merge(demand_pdf[demand_pdf.ship_date >= cutoff])
    lead_time_pdf = holdout_pdf[
        (holdout_pdf.ship_date - cutoff).dt.days <= holdout_pdf.lead_days
    ]
    join_keys = ["warehouse_id", "sku_id"]
    joined_pdf = tuned_pdf.join(lead_time_pdf.groupby(join_keys).units.sum(), join_keys)
    lead_time_demand = joined_pdf.units.fillna(0)
    assert (lead_time_demand <= joined_pdf.suggested_reorder_point).mean() > 0.88
    assert (lead_time_demand <= joined_pdf.reorder_point).mean() < 0.75
