"""Test sketch estimates against exact counts."""

import math

import pytest

from dockside.crosscheck import statement
from dockside.reports import queries
from tests.compare import connect_duckdb


@pytest.fixture(params=["messy_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_reach_error_is_within_three_percent(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute("""
        SELECT date_trunc('week', ship_date)::DATE AS monday, upper(trim(carrier_id)) AS carrier,
            count(*),
            count(DISTINCT upper(trim(customer_id))),
            count(DISTINCT upper(trim(order_id)))
        FROM shipping_feed WHERE ship_date IS NOT NULL AND carrier_id IS NOT NULL
        GROUP BY CUBE (monday, carrier)
        """)
    exact_counts = {row[:2]: row[2:] for row in cursor.fetchall()}
    reach_df = queries.approx_customer_reach(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in reach_df.collect()}
    assert estimates.keys() == exact_counts.keys()
    for group, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[group][0] == row_count
        assert estimates[group][1:] == pytest.approx(distinct_counts, rel=0.03)


def test_heavy_skus_include_all_heavy_hitters_and_exclude_infrequent_skus(
    spark, data_dir
):
    cursor = connect_duckdb(data_dir).execute("""
        SELECT upper(trim(warehouse_id, ' ')) AS site, upper(trim(sku_id, ' ')), count(*),
            sum(count(*)) OVER (PARTITION BY site)
        FROM shipping_feed WHERE warehouse_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2
        """)
    exact_counts = {row[:2]: row[2:] for row in cursor.fetchall()}
    estimates = {
        row[:2]: row[2:] for row in queries.approx_heavy_skus(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key
        for key, (row_count, total) in exact_counts.items()
        if row_count >= 0.01 * total
    }
    for key, (warehouse_row_count, estimate) in estimates.items():
        row_count, total = exact_counts[key]
        assert warehouse_row_count == total
        assert abs(estimate - row_count) <= 0.001 * total < 0.005 * total <= row_count
