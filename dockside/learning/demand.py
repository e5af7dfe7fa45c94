"""Forecast weekly shipped units per warehouse and product.

Product-level demand is too intermittent to estimate a trend, so the forecast is top-down: the
weekly total is forecast by exponential smoothing, using the rate with the lowest historical error,
and then allocated to products. Each product's share is based on its exponentially weighted demand,
discounted if it has few active weeks. The decay and discount parameters are tuned on the week
preceding the forecast week.
"""

from collections.abc import Mapping
from datetime import date
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.expressions import comma_separated, alias_exprs
from dockside.sources.scratch import stage, stage_with_metrics

_DECAYS = (0.6, 0.8, 0.95)
_DISCOUNTS = (0.0, 0.5, 1.0, 2.0)
_CANDIDATES = list(product(_DECAYS, _DISCOUNTS))
_SMOOTHING_RATES = [tenths / 10 for tenths in range(10, 0, -1)]


def forecast_last_week(demand: DataFrame, today: date) -> DataFrame:
    """Forecast the seven days before `today` using only earlier demand.

    The result has `forecast_units`, the week's `actual_units`, and the previous week's units as
    the `naive_units` baseline.
    """
    validation_weights = [
        _weight(*candidate, with_last_week=False) for candidate in _CANDIDATES
    ]
    final_weights = [
        _weight(*candidate, with_last_week=True) for candidate in _CANDIDATES
    ]
    weekly_demand = stage(_aggregate_weekly_demand(demand, today))
    series, totals = stage_with_metrics(
        _summarise_series(weekly_demand),
        last_week="sum(naive_units)",
        trial=_array_of_sums(validation_weights),
        final=_array_of_sums(final_weights),
    )

    best_index = _select_best_candidate(series, validation_weights, totals)
    total_weight = totals["final"][best_index]
    scale = _forecast_total(weekly_demand) / total_weight if total_weight else 0.0
    forecast_expr = f"{final_weights[best_index]} * {scale}D AS forecast_units"
    return series.selectExpr(*STOCK.ids, "actual_units", "naive_units", forecast_expr)


def _aggregate_weekly_demand(demand: DataFrame, today: date) -> DataFrame:
    """Sum units per position and week. `age` is 0 for the forecast week, 1 for the prior, etc."""
    return (
        demand.filter(f"ship_date < DATE'{today}'")
        .groupBy(
            *STOCK.ids,
            *alias_exprs(age=f"(datediff(DATE'{today}', ship_date) - 1) div 7"),
        )
        .agg(*alias_exprs(units="sum(units)"))
    )


def _summarise_series(weekly_demand: DataFrame) -> DataFrame:
    def build_decayed_sums(expr: str) -> str:
        return _array_of_sums(
            [f"if(age >= 2, {expr} * pow({decay}, age - 2), 0)" for decay in _DECAYS]
        )

    agg_exprs = alias_exprs(
        actual_units="sum(if(age = 0, units, 0))",
        naive_units="sum(if(age = 1, units, 0))",
        older_units=build_decayed_sums("units"),
        older_weeks=build_decayed_sums("1"),
        oldest="max(age)",
    )
    return weekly_demand.groupBy(*STOCK.ids).agg(*agg_exprs).filter("oldest >= 1")


def _weight(decay: float, discount: float, *, with_last_week: bool) -> str:
    index = _DECAYS.index(decay)
    units = f"older_units[{index}]"
    active_weeks = f"older_weeks[{index}]"
    if with_last_week:
        units = f"({units} * {decay} + naive_units)"
        active_weeks = f"({active_weeks} * {decay} + sign(naive_units))"
    return f"{units} * pow({active_weeks}, {discount})"


def _select_best_candidate(
    series: DataFrame, weights: list[str], totals: Mapping[str, Any]
) -> int:
    """Return the index of the weights with the lowest absolute error on the validation week."""
    if not all(totals["trial"]):
        return 0
    error_exprs = [
        f"abs({weight} / {total_weight}D * {totals['last_week']} - naive_units)"
        for weight, total_weight in zip(weights, totals["trial"], strict=True)
    ]
    ((errors,),) = series.selectExpr(_array_of_sums(error_exprs)).collect()
    return errors.index(min(errors))


def _forecast_total(weekly_demand: DataFrame) -> float:
    """Forecast the weekly total by exponential smoothing, using the rate with the lowest error."""
    totals_by_age = dict(
        weekly_demand.filter("age >= 1").groupBy("age").sum("units").collect()
    )
    first_total, *later_totals = (
        totals_by_age.get(age, 0) for age in range(max(totals_by_age), 0, -1)
    )

    def evaluate_rate(rate: float) -> tuple[float, float]:
        error, level = 0.0, float(first_total)
        for total in later_totals:
            error = error + abs(total - level)
            level = level + rate * (total - level)
        return error, level

    _, level = min(map(evaluate_rate, _SMOOTHING_RATES), key=lambda fit: fit[0])
    return level


def _array_of_sums(exprs: list[str]) -> str:
    return f"array({comma_separated(f'sum({expr})' for expr in exprs)})"
