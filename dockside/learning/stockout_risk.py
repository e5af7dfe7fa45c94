"""Predict which in-stock products will stock out within a week."""

from datetime import date

from pyspark.sql import DataFrame

from dockside.feeds import STOCK
from dockside.functions.expressions import all_not_null, comma_separated
from dockside.functions.ratios import ratio
from dockside.learning.risk import RiskModel
from dockside.models.silver_stock import filter_valid_counts
from dockside.sources.scratch import stage

HORIZON_DAYS = 7
_DAY = "stock_snapshot_date"


def _log_bucket(expr: str, buckets_per_doubling: int = 2) -> str:
    return f"floor(log2(1 + {expr}) * {buckets_per_doubling})"


_DAYS_OF_COVER = ratio("units_available", "pace")
_FEATURES = {
    "level": _log_bucket("units_available"),
    "cover": _log_bucket(_DAYS_OF_COVER),
    "cover_and_order": f"string(array({_log_bucket(_DAYS_OF_COVER, 1)}, {_log_bucket('days_on_order', 1)}))",
    "cushion": _log_bucket(f"4 * {ratio('units_available', 'reorder_point')}"),
    "point_cover": _log_bucket(ratio("reorder_point", "pace")),
    "track_record": _log_bucket("100 * days_out / days_seen", 1),
}

# Expressions for each position's running totals. A stock increase indicates a delivery, which
# masks that day's sales, so it is excluded from the sales rate.
_TOTALS = {
    "units_sold": "greatest(fall, 0)",
    "days_selling": "if(fall >= 0, days, 0)",
    "days_out": "int(units_available = 0)",
    "days_seen": "1",
}


def build_stockout_examples(snapshots: DataFrame, today: date) -> DataFrame:
    """Build point-in-time features and a `stocked_out` label for each in-stock snapshot.

    The label is null if the following week has no snapshot or has not ended yet.
    """
    window_spec = f"PARTITION BY {comma_separated(STOCK.ids)} ORDER BY {_DAY}"
    over_horizon = (
        f"OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"
    )
    deltas = filter_valid_counts(snapshots).selectExpr(
        *STOCK.key,
        "units_available",
        "reorder_point",
        f"lag(units_on_hand) OVER ({window_spec}) - units_on_hand AS fall",
        f"datediff({_DAY}, lag({_DAY}) OVER ({window_spec})) AS days",
        f"max(if(units_on_order <= 0, {_DAY}, NULL)) OVER ({window_spec}) AS last_day_without_order",
    )
    running_totals = (
        f"sum({expr}) OVER ({window_spec}) AS {name}" for name, expr in _TOTALS.items()
    )
    history = (
        deltas.selectExpr(
            "*",
            *running_totals,
            f"min(units_available) {over_horizon} AS lowest_to_come",
        )
        .filter("units_available > 0")
        .selectExpr(
            "*",
            f"datediff({_DAY}, last_day_without_order) AS days_on_order",
            f"{ratio('units_sold', 'days_selling')} AS pace",
        )
    )
    is_horizon_complete = f"{_DAY} <= DATE'{today}' - {HORIZON_DAYS}"
    return history.selectExpr(
        *STOCK.key,
        f"if({is_horizon_complete}, lowest_to_come = 0, NULL) AS stocked_out",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


def score_stockout_risk(
    snapshots: DataFrame, today: date, scored_days: int = 14
) -> DataFrame:
    """Score the last `scored_days` with a model trained on labels known before that period."""
    examples = stage(build_stockout_examples(snapshots, today))
    cutoff = f"DATE'{today}' - {scored_days}"
    eligible_examples = examples.filter(f"{_DAY} <= {cutoff} - {HORIZON_DAYS}")
    training = eligible_examples.filter(all_not_null("stocked_out"))
    model = RiskModel.fit(training, list(_FEATURES), "stocked_out", usual_effect=0.5)
    scored = model.score(examples.filter(f"{_DAY} > {cutoff}"), "stockout_probability")
    return scored.drop(*_FEATURES)
