"""Collapse a time series into runs of unchanged values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockside.operators.windows import (
    OrderedGroups,
    lead_row,
    lag_row,
    row_number,
    running_sum,
)


def collapse_consecutive_rows(
    df: DataFrame,
    window: OrderedGroups,
    value_columns: Sequence[str],
    recall: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal `value_columns`.

    `window` must be ordered by a single time column that is unique within each group. Comparisons
    are null-safe. The result is each run's first row, with these columns added:

    - `run_no`: the run's 1-based position in its group
    - `run_rows`: the number of rows in the run
    - `run_last`: the time of the run's last row
    - `next_start`: the time of the next run's first row; null for the last run
    - `row_before`: the preceding row's `value_columns` and `recall` columns; null for the first run
    """
    (time_column,) = window.order

    def build_same_run_condition(neighbor: str) -> str:
        conditions = (f"{neighbor}.{name} <=> {name}" for name in value_columns)
        return " AND ".join([f"{neighbor} IS NOT NULL", *conditions])

    annotated_df = window.annotate(
        window.tag(df),
        _position=row_number(),
        row_before=lag_row(*value_columns, *recall),
        _row_after=lead_row(time_column, *value_columns),
    )
    end_struct = f"struct(_position, {time_column} AS run_last, _row_after.{time_column} AS next_start)"
    boundaries_df = annotated_df.selectExpr(
        "*",
        f"NOT ({build_same_run_condition('row_before')}) AS _opens",
        f"if({build_same_run_condition('_row_after')}, NULL, {end_struct}) AS _end",
    ).filter("_opens OR _end IS NOT NULL")

    # With only boundary rows left, each run ends on either its first row or the next row.
    paired_df = window.annotate(
        boundaries_df, run_no=running_sum("int(_opens)"), _next_edge=lead_row("_end")
    )
    end_expr = "coalesce(_end, _next_edge._end)"
    return paired_df.filter("_opens").selectExpr(
        *df.columns,
        "run_no",
        f"{end_expr}._position - _position + 1 AS run_rows",
        f"{end_expr}.run_last AS run_last",
        f"{end_expr}.next_start AS next_start",
        "row_before",
    )
