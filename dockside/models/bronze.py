"""Bronze: unmodified source records, ranked within each key for downstream deduplication."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from dockside.feeds import SHIPPING, STOCK, Feed
from dockside.operators.latest import get_ordering_columns
from dockside.operators.windows import OrderedGroups, row_number


def rank_stock_records(records: DataFrame) -> DataFrame:
    """Add `_row_num`: 1 for the latest correction of each warehouse, product and snapshot date."""
    # A stock position's daily snapshots change little, so co-locating them improves compression.
    return _with_row_number(records, STOCK, STOCK.key, records, series=STOCK.ids)


def rank_scans(scans: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Add `_row_num`: 1 for each shipment's latest scan across all of its orders.

    If `scans` is expensive to compute, pass its upstream rows as `source_df`. Skewed shipment keys
    are then detected from those rows instead.
    """
    return _with_row_number(
        scans, SHIPPING, ["shipment_id"], scans if source_df is None else source_df
    )


def select_top_ranked(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the raw columns of the top-ranked bronze rows. Unranked input is not filtered."""
    candidates = df.filter("_row_num = 1") if "_row_num" in df.columns else df
    return candidates.selectExpr(*feed.raw_columns)


def _with_row_number(
    df: DataFrame,
    feed: Feed,
    key: Sequence[str],
    sizing_df: DataFrame,
    series: Sequence[str] = (),
) -> DataFrame:
    order_by = [
        f"{c} DESC"
        for c in get_ordering_columns(feed.trusted_by, feed.raw_columns)
        if c not in key
    ]
    groups = replace(OrderedGroups.sized_on(sizing_df, key, order_by), series=series)
    ranked = groups.annotate(df, _row_num=row_number())
    return ranked.selectExpr(*df.columns, "int(_row_num) AS _row_num")
