"""Business thresholds and processing windows shared by all jobs."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Settings that can be tuned per deployment.

    Attributes:
        horizon_days: days of history included in a full build of a gold table.
        lookback_days: lookback window for the daily bronze and silver updates.
        alert_lookback_days: maximum age of snapshots evaluated by the daily alert update.
        rate_lookback_days: maximum age of loads whose delivery-rate groups are recomputed.
        watch_multiplier: upper bound of the WATCH tier, as a multiple of the reorder point.
        green_from_pct: minimum next-day success rate for GREEN.
        amber_from_pct: minimum next-day success rate for AMBER; lower rates are RED.
        max_null_rate: null rate in a required column above which a batch triggers a warning.
        warn_after_hours: hours since the last load after which a source is late.
        error_after_hours: hours since the last load after which a source is stale.
        partition_grain: partition granularity of model tables: "day", "week" or "month".
        stream_buckets: number of ID hash buckets per partition in tables written by a stream.
            A table's grain and bucket count are fixed at creation and do not affect its rows.
    """

    horizon_days: int = 90
    lookback_days: int = 3
    alert_lookback_days: int = 1
    rate_lookback_days: int = 7
    watch_multiplier: Decimal = Decimal("1.20")
    green_from_pct: float = 95.0
    amber_from_pct: float = 85.0
    max_null_rate: float = 0.05
    warn_after_hours: int = 14
    error_after_hours: int = 26
    partition_grain: str = "week"
    stream_buckets: int = 4


DEFAULT_SETTINGS = Settings()
