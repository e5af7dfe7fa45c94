"""Weekly and quarterly carrier performance reports for contract reviews and account managers."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from dockside.functions.dates import week_start
from dockside.functions.delivery import IS_NEXT_DAY, IS_SCORABLE
from dockside.functions.expressions import all_not_null, comma_separated, alias_exprs
from dockside.functions.ratios import percentage
from dockside.models.delivery_rates import roll_up_rates
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.scratch import stage

_RATE_COLUMN = "ndd_success_rate_pct"
_WAREHOUSE_CARRIER_KEY = ("warehouse_id", "carrier_id")


def build_carrier_scorecard(
    rates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate quarterly metrics per carrier and rank carriers by next-day success rate."""
    quarter = "trunc(ship_date, 'quarter') AS quarter_start"
    is_ranked = all_not_null("carrier_id", _RATE_COLUMN)
    rank = f"rank() OVER (PARTITION BY quarter_start, {is_ranked} ORDER BY {_RATE_COLUMN} DESC)"
    return roll_up_rates(rates, quarter, "carrier_id", settings=settings).selectExpr(
        "quarter_start",
        "carrier_id",
        "total_shipments",
        "ndd_total",
        "ndd_on_time_count",
        "CAST(total_shipping_cost AS decimal(38,4)) AS total_shipping_cost",
        _RATE_COLUMN,
        "on_time_rate_pct",
        "exception_rate_pct",
        "avg_shipping_cost",
        "ndd_performance_tier",
        f"if({is_ranked}, bigint({rank}), NULL) AS carrier_rank",
    )


def regional_delivery(
    rates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate weekly metrics per region and find the carrier with the lowest next-day rate."""
    week = f"{week_start('ship_date')} AS week_start"
    sort_key = f"if({all_not_null('carrier_id', _RATE_COLUMN)}, struct({_RATE_COLUMN}, -ndd_total, carrier_id), NULL)"
    worst_carrier = (
        f"(min({sort_key}) OVER (PARTITION BY week_start, region)).carrier_id"
    )
    carrier_rates = roll_up_rates(rates, week, "region", "carrier_id").selectExpr(
        "*", f"{worst_carrier} AS worst_carrier_id"
    )
    regional_rates = roll_up_rates(
        carrier_rates, "week_start", "region", "worst_carrier_id", settings=settings
    )
    return regional_rates.selectExpr(
        "week_start",
        "region",
        "total_shipments",
        "ndd_total",
        _RATE_COLUMN,
        "on_time_rate_pct",
        "exception_rate_pct",
        "ndd_performance_tier",
        "worst_carrier_id",
    )


def find_chronic_failures(
    rates: DataFrame, min_weeks: int = 3, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find streaks of at least `min_weeks` consecutive RED weeks per warehouse and carrier."""
    next_day_rates = rates.filter(
        f"{IS_NEXT_DAY} AND {all_not_null(*_WAREHOUSE_CARRIER_KEY)}"
    )
    weekly_rates = roll_up_rates(
        next_day_rates,
        *_WAREHOUSE_CARRIER_KEY,
        f"{week_start('ship_date')} AS week",
        settings=settings,
    )
    # Gaps and islands: subtracting row_number weeks gives the same date for consecutive RED weeks.
    row_number = f"row_number() OVER (PARTITION BY {comma_separated(_WAREHOUSE_CARRIER_KEY)} ORDER BY week)"
    metrics = alias_exprs(
        first_week="min(week)",
        last_week="max(week)",
        week_count="count(*)",
        ndd_total="sum(ndd_total)",
        ndd_on_time_count="sum(ndd_on_time_count)",
        ndd_success_rate_pct=percentage("sum(ndd_on_time_count)", "sum(ndd_total)"),
    )
    return (
        weekly_rates.filter("ndd_performance_tier = 'RED'")
        .selectExpr("*", f"date_sub(week, 7 * {row_number}) AS streak")
        .groupBy(*_WAREHOUSE_CARRIER_KEY, "streak")
        .agg(*metrics)
        .filter(f"week_count >= {min_weeks}")
        .drop("streak")
    )


def compute_rolling_rates(
    rates: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute rolling next-day volume and success rate per warehouse and carrier."""
    window_spec = (
        f"PARTITION BY {comma_separated(_WAREHOUSE_CARRIER_KEY)} ORDER BY ship_date"
    )
    rolling_exprs = []
    for days in window_days:
        frame = f"OVER ({window_spec} RANGE {days - 1} PRECEDING)"
        total = f"sum(ndd_total) {frame}"
        on_time = f"sum(ndd_on_time_count) {frame}"
        rolling_exprs.append(f"{total} AS ndd_total_{days}d")
        rolling_exprs.append(f"{percentage(on_time, total)} AS ndd_rate_{days}d_pct")
    daily_rates = roll_up_rates(
        rates.filter(IS_NEXT_DAY), *_WAREHOUSE_CARRIER_KEY, "ship_date"
    )
    return daily_rates.selectExpr(*_WAREHOUSE_CARRIER_KEY, "ship_date", *rolling_exprs)


def find_best_carriers(rates: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Find the most used and the most reliable next-day carrier per warehouse and region.

    Carriers are ranked by `assured_rate`, the Wilson score lower bound of their success rate, so a
    small sample with a perfect rate doesn't outrank a large one with a near-perfect rate.
    `avoidable_misses` is how many fewer missed deliveries the lane would have had at that rate.
    """
    lane_key = ("warehouse_id", "region")
    z = NormalDist().inv_cdf(confidence)
    sqrt_term = f"sqrt(ndd_on_time_count / ndd_total * (ndd_total - ndd_on_time_count) + {z * z / 4}D)"
    wilson_lower_bound = f"(ndd_on_time_count + {z * z / 2}D - {z}D * {sqrt_term}) / (ndd_total + {z * z}D)"
    next_day_rates = rates.filter(
        f"{IS_NEXT_DAY} AND {all_not_null(*lane_key, 'carrier_id')}"
    )
    carrier_rates = roll_up_rates(next_day_rates, *lane_key, "carrier_id").selectExpr(
        "*", f"if(ndd_on_time_count = 0, 0, {wilson_lower_bound}) AS assured"
    )
    return carrier_rates.groupBy(*lane_key).agg(
        *alias_exprs(
            ndd_total="sum(ndd_total)",
            ndd_success_rate_pct=percentage("sum(ndd_on_time_count)", "sum(ndd_total)"),
            main_carrier_id="min(struct(-ndd_total, carrier_id)).carrier_id",
            best_carrier_id="min(struct(-assured, carrier_id)).carrier_id",
            assured_rate="max(assured)",
            avoidable_misses=(
                "greatest(floor(max(assured) * sum(ndd_total)) - sum(ndd_on_time_count), 0)"
            ),
        )
    )


def key_account_notices(
    shipments: DataFrame, accounts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the key accounts served by a carrier that was RED in their region that week."""
    weekly_lane_key = ["week_start", "region", "carrier_id"]
    count_aggs = alias_exprs(
        shipments="count(*)",
        missed_shipments="count_if(NOT delivery_met_promise)",
        next_day=f"count_if({IS_NEXT_DAY})",
        next_day_on_time=f"count_if({IS_NEXT_DAY} AND delivery_met_promise)",
    )
    customer_counts = stage(
        shipments.filter(f"{IS_SCORABLE} AND {all_not_null('carrier_id', 'region')}")
        .selectExpr("*", f"{week_start('ship_date')} AS week_start")
        .groupBy(*weekly_lane_key, "customer_id")
        .agg(*count_aggs)
    )
    failing_lanes = stage(
        customer_counts.groupBy(*weekly_lane_key)
        .agg(
            *alias_exprs(
                ndd_success_rate_pct=percentage(
                    "sum(next_day_on_time)", "sum(next_day)"
                )
            )
        )
        .filter(f"{_RATE_COLUMN} < {settings.amber_from_pct}")
    )
    key_accounts = accounts.filter("is_key_account").select(
        "customer_id", "account_manager"
    )
    return (
        customer_counts.join(failing_lanes, weekly_lane_key)
        .join(key_accounts, "customer_id")
        .select(
            *weekly_lane_key,
            "customer_id",
            "account_manager",
            _RATE_COLUMN,
            "shipments",
            "missed_shipments",
        )
    )
