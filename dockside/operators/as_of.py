"""Point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockside.functions.expressions import all_not_null
from dockside.operators.windows import OrderedGroups, running_max


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    *,
    unbounded: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Add to each left row the maximum `value_column` in its key's history at or before its time.

    `value_column` should be a struct whose leading fields rank the history rows. Left rows with
    no matching history, or with a null key or time, get null.

    Both sides are unioned into one timeline per key and evaluated with a running maximum. Cost
    therefore scales with the sum of their sizes, rather than the product as in a range join.

    By default, both sides are scanned for skewed keys whose timelines must be split. To skip a
    side with few rows per key, such as one per day, omit it from `unbounded`.
    """
    order_by = [time_column, "_is_question"]
    dfs_to_scan = (left_df, history_df) if unbounded is None else unbounded
    large_groups = {
        g
        for df in dfs_to_scan
        for g in OrderedGroups.sized_on(df, keys, order_by).large_groups
    }

    values_df = history_df.filter(all_not_null(*keys, time_column)).selectExpr(
        *keys, time_column, f"{value_column} AS _fact", "false AS _is_question"
    )
    timeline_df = left_df.selectExpr("*", "true AS _is_question").unionByName(
        values_df, allowMissingColumns=True
    )
    window = OrderedGroups(keys, order_by, sorted(large_groups), sized_tasks=True)
    filled_df = window.annotate(timeline_df, **{value_column: running_max("_fact")})
    return filled_df.filter("_is_question").selectExpr(*left_df.columns, value_column)
