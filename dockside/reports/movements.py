"""Stock movements inferred from changes in daily counts, since no feed reports them directly."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.ratios import ratio
from dockside.models.silver_stock import (
    DAILY_SNAPSHOT_WINDOW,
    filter_valid_counts,
    drop_null_keys,
    deduplicate_records,
    join_daily_demand,
)
from dockside.operators.windows import lead_row, running_sum

_DATE_COLUMN = "stock_snapshot_date"


def compute_shrinkage(records: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute each position's monthly stock variance not explained by shipments and receipts.

    A snapshot reflects the start of its day. The next snapshot, regardless of any gap, should be
    lower by the units shipped in between and higher by the decrease in units on order.
    `unexplained_units` is negative for a loss. It is summed by the month of the earlier snapshot,
    so a miscount and its correction cancel out.

    A receipt can't be detected if a new order immediately replaces it, so a gain that an open order
    could explain is reported as `undetermined_units` instead. Takes raw stock records because the
    silver layer doesn't distinguish a null order quantity from zero.
    """
    quantity_cols = ("units_on_hand", "units_on_order")
    counts = (
        deduplicate_records(
            drop_null_keys(records).selectExpr(*STOCK.deciding("unit_cost"))
        )
        .filter("units_on_hand >= 0 AND units_on_order >= 0")
        .selectExpr(*STOCK.key, *quantity_cols, "unit_cost")
    )
    counts_with_demand = DAILY_SNAPSHOT_WINDOW.tag(
        join_daily_demand(counts, demand)
    ).fillna(0, ["units"])
    counts = (
        DAILY_SNAPSHOT_WINDOW.annotate(counts_with_demand, sent=running_sum("units"))
        .filter(all_not_null("units_on_hand"))
        .selectExpr("*", "sent - units AS sent_before")
    )
    deltas = (
        DAILY_SNAPSHOT_WINDOW.annotate(
            counts, next=lead_row("sent_before", *quantity_cols)
        )
        .filter(all_not_null("next"))
        .selectExpr(
            "*",
            "next.sent_before - sent_before AS shipped",
            "greatest(units_on_order - next.units_on_order, 0) AS received",
            "next.units_on_hand - (units_on_hand - shipped + received) AS difference",
            "greatest(least(difference, units_on_order - received), 0) AS maybe_received",
        )
    )
    undetermined = "greatest(least(sum(difference), sum(maybe_received)), 0)"
    monthly_totals = deltas.groupBy(
        *alias_exprs(month_start=f"trunc({_DATE_COLUMN}, 'month')"), *STOCK.ids
    ).agg(
        *alias_exprs(
            counts_compared="count(*)",
            units_shipped="sum(shipped)",
            units_received="sum(received)",
            undetermined_units=undetermined,
            unexplained_units=f"sum(difference) - {undetermined}",
            unexplained_value=f"(sum(difference) - {undetermined}) * max(unit_cost)",
        )
    )
    return monthly_totals.filter("unexplained_units != 0 OR undetermined_units != 0")


def compute_stock_ageing(
    snapshots: DataFrame, as_of_date: date, age_limits: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Compute the age of each position's on-hand units on `as_of_date`, assuming FIFO consumption.

    Every increase in the count is treated as a receipt. So is the first count, although its units
    may be older. Units are grouped into age buckets with inclusive upper bounds of `age_limits`
    days, plus a final open-ended bucket.
    """
    partition_by = f"PARTITION BY {comma_separated(STOCK.ids)}"
    date_window = f"OVER ({partition_by} ORDER BY {_DATE_COLUMN})"
    counts = filter_valid_counts(snapshots).filter(
        f"units_on_hand >= 0 AND {_DATE_COLUMN} <= DATE'{as_of_date}'"
    )
    change = f"units_on_hand - lag(units_on_hand, 1, 0) {date_window}"
    cumulative_inflow = f"sum(greatest(change, 0)) {date_window}"
    total_outflow = f"sum(greatest(-change, 0)) OVER ({partition_by})"
    receipts = counts.selectExpr(*STOCK.key, f"{change} AS change").selectExpr(
        *STOCK.key,
        f"datediff(DATE'{as_of_date}', {_DATE_COLUMN}) AS age",
        f"least(change, {cumulative_inflow} - {total_outflow}) AS units",
    )

    age_buckets = {
        f"units_{low + 1}_to_{high}_days": f"sum(if(age > {low} AND age <= {high}, units, 0))"
        for low, high in pairwise((-1, *age_limits))
    }
    age_buckets[f"units_over_{age_limits[-1]}_days"] = (
        f"sum(if(age > {age_limits[-1]}, units, 0))"
    )
    aggs = alias_exprs(
        units_on_hand="sum(units)",
        oldest_received_on=f"min({_DATE_COLUMN})",
        avg_age_days=ratio("sum(double(units) * age)", "sum(units)"),
        **age_buckets,
    )
    return receipts.filter("units > 0").groupBy(*STOCK.ids).agg(*aggs)
