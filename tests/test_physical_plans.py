"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import left, lit, spark_partition_id

from dockside.catalog import Catalog
from dockside.feeds import FEEDS, SHIPPING
from dockside.reports.shipments import enrich_shipments
from dockside.sources.landing import scan
from dockside.sources.layout import PartitionLayout
from dockside.sources.table import Table
from tests.messy_data import LAST_DAY

PARTIAL_WINDOW_LIMIT_PATTERN = r"WindowGroupLimit .*row_number\(\), 1, Partial"


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def catalog(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Catalog(spark, sample_dir)


def test_rates_plan_has_one_scan_two_shuffles_and_no_join(catalog):
    plan = get_physical_plan(catalog.rates())
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert not re.search("Join|Python", plan)
    assert re.search(PARTIAL_WINDOW_LIMIT_PATTERN, plan.rpartition("Exchange")[2])


def test_alerts_plan_deduplicates_before_single_shuffle_and_pushes_down_date_filter(
    catalog,
):
    _, pre_shuffle_plan = get_physical_plan(catalog.alerts()).split("Exchange")
    assert re.search(PARTIAL_WINDOW_LIMIT_PATTERN, pre_shuffle_plan)
    assert "GreaterThanOrEqual(stock_snapshot_date" in pre_shuffle_plan


@pytest.mark.parametrize("is_stored", [False, True])
def test_feed_input_partition_size_is_bounded(
    spark, lake, messy_dir, configure, is_stored
):
    scans_df = Catalog(spark, messy_dir).feed(SHIPPING)
    scans_df = scans_df.withColumn("_ingestion_date", lit(LAST_DAY)).repartition(8)
    if is_stored:
        Table(lake / SHIPPING.table, PartitionLayout("_ingestion_date")).overwrite(
            scans_df, gather=False
        )
    else:
        scans_df.write.parquet(f"{lake}/{SHIPPING.table}.parquet")
    # Count each of the eight files as 16 MB, and stop Spark shrinking splits to fill idle cores.
    configure(
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    original_conf = spark.conf.getAll

    feed_df = Catalog(spark, lake.path).feed(SHIPPING)
    assert (feed_df.rdd.getNumPartitions(), feed_df.count()) == (4, scans_df.count())
    assert feed_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert "Union" not in get_physical_plan(feed_df)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_landing_lines_are_parsed_once(catalog, feed):
    plan = get_physical_plan(scan(catalog.landing_zone(feed)).records)
    assert len(re.findall(r"from_(csv|json)\(", plan)) == 1


def test_skewed_customer_key_is_split_when_broadcast_is_disabled(catalog, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    shipments_df = catalog.shipments().withColumn(
        "customer_id", left("customer_id", lit(1))
    )
    dimension_dfs = map(
        catalog.read, ("warehouse_master", "product_master", "customer_accounts")
    )
    enriched_df = enrich_shipments(shipments_df, *dimension_dfs).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = Counter(row.task for row in enriched_df.collect())
    assert rows_per_partition.total() == shipments_df.count()
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3
