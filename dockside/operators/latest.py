"""Deterministic deduplication to one row per key, independent of input order.

Each task emits only one row per key before the shuffle, so a hot key can't overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockside.functions.expressions import comma_separated, alias_exprs
from dockside.functions.text import normalize_columns


def get_ordering_columns(order_by: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return `order_by` followed by the remaining columns, left to right, as tiebreakers."""
    return [*order_by, *(name for name in columns if name not in order_by)]


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts highest by `get_ordering_columns` for each key.

    Nulls sort lowest, and null keys are treated as equal.
    """
    return _deduplicate_by_row_number(df, key, order_by, series=key)


def get_latest_per_key_unskewed(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], series: Sequence[str]
) -> DataFrame:
    """Deduplicate unskewed data like `get_latest_per_key`, shuffling all rows in input order.

    Keys with the same `series` values stay adjacent, so similar rows compress well.
    """
    return _deduplicate_by_row_number(df.repartition(*series), key, order_by, series)


def get_latest_with_aggregates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Deduplicate like `get_latest_per_key`, replacing some columns with per-key aggregates."""
    value_columns = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    latest_expr = f"max(struct({comma_separated(c for c in get_ordering_columns(order_by, value_columns) if c not in key)}))"
    aggregated_df = df.groupBy(*key).agg(
        *alias_exprs(_winner=latest_expr, **aggregates)
    )
    return aggregated_df.selectExpr(
        *(f"_winner.{c}" if c in value_columns else c for c in df.columns)
    )


def with_normalized_ids(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Normalize ID columns, keeping each raw value in position as `_sent_<id>` to break ties."""
    raw_exprs = (
        f"{name} AS _sent_{name}" if name in id_columns else name for name in df.columns
    )
    return df.selectExpr(*raw_exprs, *normalize_columns(id_columns))


def _deduplicate_by_row_number(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], series: Sequence[str]
) -> DataFrame:
    order_spec = comma_separated(
        f"{c} DESC" for c in get_ordering_columns(order_by, df.columns) if c not in key
    )
    # Hash first: Spark sorts fastest when the first eight bytes differ, and IDs share long prefixes.
    partition_spec = comma_separated([f"xxhash64({comma_separated(series)})", *key])
    row_number_expr = f"row_number() OVER (PARTITION BY {partition_spec} ORDER BY {order_spec}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")
