"""SQL expressions for silver shipments: predicates, aggregate rates and performance tiers."""

from dockside.functions.expressions import all_not_null
from dockside.functions.ratios import percentage, ratio
from dockside.settings import DEFAULT_SETTINGS, Settings

# Next-day performance tiers, best first; the last is for groups without next-day shipments.
PERFORMANCE_TIERS = ("GREEN", "AMBER", "RED", "NO_NDD")

IS_NEXT_DAY = "service_level_normalized = 'NDD'"

# Both dates are required to score a shipment.
IS_SCORABLE = all_not_null("ship_date", "promised_delivery")

# No further scan is expected.
HAS_TERMINAL_STATUS = "shipment_status_normalized IN ('DELIVERED', 'EXCEPTION')"


def performance_tier(rate_pct: str, settings: Settings = DEFAULT_SETTINGS) -> str:
    """Map a rounded next-day success rate to its tier. A null rate means no next-day shipments."""
    green, amber, red, no_next_day = PERFORMANCE_TIERS
    return f"""CASE
        WHEN {rate_pct} < {settings.amber_from_pct} THEN '{red}'
        WHEN {rate_pct} < {settings.green_from_pct} THEN '{amber}'
        WHEN {rate_pct} IS NOT NULL THEN '{green}'
        ELSE '{no_next_day}'
    END"""


def rates_from_counts(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return expressions that derive average cost, rates and tier from aggregated counts.

    Counts are additive but rates are not, so every rollup sums the counts before applying these.
    """
    return [
        f"{ratio('total_shipping_cost', 'total_shipments')} AS avg_shipping_cost",
        f"{percentage('ndd_on_time_count', 'ndd_total')} AS ndd_success_rate_pct",
        f"{percentage('on_time_delivered_count', 'total_shipments')} AS on_time_rate_pct",
        f"{percentage('exception_count', 'total_shipments')} AS exception_rate_pct",
        f"{percentage('delivered_count', 'total_shipments')} AS delivery_rate_pct",
        f"{performance_tier('ndd_success_rate_pct', settings)} AS ndd_performance_tier",
    ]
