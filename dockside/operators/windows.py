"""Skew-resistant ordered window functions.

A standard window sorts each group in a single task. Here, oversized groups are range-partitioned
into consecutive slices. Each slice is evaluated independently, then adjusted by a value carried
over from the group's other slices. The result is identical to that of a standard window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from dockside.functions.expressions import comma_separated, alias_exprs
from dockside.operators.joins import null_safe_join
from dockside.operators.skew import salted_join
from dockside.session import get_shuffle_partitions
from dockside.sources.scratch import stage, stage_with_metrics
from dockside.sources.splits import estimate_shuffle_partitions

# Session config: groups at or below this row count are never split.
SPLIT_THRESHOLD_CONF = "spark.dockside.window.splitAboveRows"
_DEFAULT_SPLIT_THRESHOLD = 50_000

# Expected sample size for a group at the threshold. Gives size estimates with about 5% error.
_SAMPLE_ROWS_AT_THRESHOLD = 400
_SLICES_PER_PARTITION = 2


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for evaluating a window function across the slices of a group.

    Attributes:
        within: the function's expression over an ordered `{window}`.
        summary: the partial aggregate for one slice.
        carry: a slice's carry-over, from each `{summary}` in a `{window}` over the group's slices.
        combine: the final value, from the slice-local `{within}` value and the `{carried}` value.
    """

    within: str
    summary: str
    carry: str
    combine: str


def running_sum(expr: str) -> WindowFunction:
    """Build a cumulative sum up to and including the current row. `expr` must never be null."""
    return _build_running_aggregate(
        "sum", expr, combine="coalesce({within} + {carried}, {within})"
    )


def running_max(expr: str) -> WindowFunction:
    """Build a cumulative maximum up to and including the current row, ignoring nulls."""
    return _build_running_aggregate(
        "max", expr, combine="greatest({within}, {carried})"
    )


def row_number() -> WindowFunction:
    """Build a 1-based row number of type bigint."""
    return running_sum("1")


def lag_row(*columns: str) -> WindowFunction:
    """Build a struct of the previous row's `columns`; null for a group's first row."""
    return _build_offset_function("lag", "max_by", columns)


def lead_row(*columns: str) -> WindowFunction:
    """Build a struct of the next row's `columns`; null for a group's last row."""
    return _build_offset_function("lead", "min_by", columns)


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by `keys` and sorted by `order` terms of the form "<column> [DESC]".

    Construct it directly when group size is bounded, such as one row per calendar day.
    Otherwise use `sized_on` or `whole_table`.

    `series` is an optional subset of the keys. Unsplit groups that share those values are adjacent
    in the output. With `sized_tasks`, their shuffle partition count scales with the input size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    large_groups: Sequence[int] = ()
    series: Sequence[str] = ()
    sized_tasks: bool = False

    @classmethod
    def sized_on(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Create a window, sampling the keys of `df` to detect groups that must be split.

        A group is split if it exceeds both the session threshold and half the average shuffle
        partition size, so there are at most twice as many such groups as partitions. Size estimates
        only select the evaluation strategy, and both strategies process every row. `df` can
        therefore be an upstream source that is cheaper to scan than the actual window input.
        """
        split_threshold = _get_split_threshold(df)
        max_groups = 2 * get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / split_threshold)
        sample_df = df.selectExpr(f"{_build_key_hash_expr(keys)} AS _group").sample(
            fraction, seed=0
        )
        group_sizes = dict(
            sample_df.rollup("_group")
            .count()
            .orderBy(desc("count"))
            .take(max_groups + 1)
        )
        sample_threshold = max(
            split_threshold * fraction, group_sizes.pop(None, 0) / max_groups
        )
        return cls(
            keys,
            order,
            [group for group, size in group_sizes.items() if size > sample_threshold],
        )

    @classmethod
    def whole_table(
        cls, df: DataFrame, max_rows: int, order: Sequence[str]
    ) -> "OrderedGroups":
        """Create a global window, which is split if `max_rows` exceeds the split threshold."""
        return cls([], order, [0] if max_rows > _get_split_threshold(df) else [])

    def tag(self, df: DataFrame) -> DataFrame:
        """Add `_group`, a hash of the keys, so that multiple window passes share one shuffle."""
        if "_group" in df.columns:
            return df
        partitioned_df = df if self.large_groups else self._in_sized_tasks(df)
        return partitioned_df.selectExpr(
            "*", f"{_build_key_hash_expr(self.keys)} AS _group"
        )

    def annotate(self, df: DataFrame, **window_fns: WindowFunction) -> DataFrame:
        """Add a column for each window function."""
        tagged_df = self.tag(df)
        partition_expr = _build_key_hash_expr(self.series) if self.series else "_group"
        columns = [*df.columns, *self._within(partition_expr, window_fns)]
        if not self.large_groups:
            return self._by_series(tagged_df).selectExpr(*columns)
        is_large = f"_group IN ({comma_separated(map(str, self.large_groups))})"
        large_groups_df = self._in_slices(
            tagged_df.filter(is_large), window_fns
        ).select(*df.columns, *window_fns)
        small_groups_df = self._in_sized_tasks(tagged_df.filter(f"NOT {is_large}"))
        return (
            self._by_series(small_groups_df).selectExpr(*columns).union(large_groups_df)
        )

    def _in_sized_tasks(self, df: DataFrame) -> DataFrame:
        should_repartition = self.sized_tasks and self.keys
        return (
            df.repartition(estimate_shuffle_partitions(df), *self.keys)
            if should_repartition
            else df
        )

    def _by_series(self, df: DataFrame) -> DataFrame:
        return df.repartition(*self.series) if self.series else df

    def _within(
        self, partition_expr: str, window_fns: Mapping[str, WindowFunction]
    ) -> list[str]:
        window = f"PARTITION BY {comma_separated([partition_expr, *self.keys])} ORDER BY {comma_separated(self.order)}"
        return [
            f"{fn.within.format(window=window)} AS {name}"
            for name, fn in window_fns.items()
        ]

    def _in_slices(
        self, df: DataFrame, window_fns: Mapping[str, WindowFunction]
    ) -> DataFrame:
        # Unique row IDs let a slice boundary fall between duplicate rows. Both the IDs and the
        # slice assignments are staged to keep task retries deterministic.
        numbered_df = stage(
            df.selectExpr("*", "monotonically_increasing_id() AS _copy")
        )
        range_columns = [
            desc(_parse_sort_column(term)) if term.endswith(" DESC") else term
            for term in (*self.keys, *self.order, "_copy")
        ]
        slice_count = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        sliced_df = stage(
            numbered_df.repartitionByRange(slice_count, *range_columns)
            .selectExpr(*df.columns, "spark_partition_id() AS _slice")
            # Prevent Spark from coalescing highly compressible slices back into one task.
            .repartitionById(slice_count, "_slice")
            .selectExpr(
                "*", *self._within("_slice", {"_place": row_number(), **window_fns})
            )
        )

        slice_key = [*self.keys, "_slice"]
        slice_window = (
            f"PARTITION BY {comma_separated(['_group', *self.keys])} ORDER BY _slice"
        )
        carry_exprs = (
            f"{fn.carry.format(summary=name, window=slice_window)} AS _carried_{name}"
            for name, fn in window_fns.items()
        )
        carry_df = (
            sliced_df.groupBy("_group", *slice_key)
            .agg(*alias_exprs(**{name: fn.summary for name, fn in window_fns.items()}))
            .selectExpr(*slice_key, *carry_exprs)
        )
        # Safe to broadcast: one row per (slice, large group) overlap, at most slices + groups rows.
        return null_safe_join(
            sliced_df, broadcast(carry_df), slice_key, "inner"
        ).withColumns(
            {
                name: F.expr(fn.combine.format(within=name, carried=f"_carried_{name}"))
                for name, fn in window_fns.items()
            }
        )


def with_rank(df: DataFrame, rank_column: str, order: Sequence[str]) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort strictly earlier. Ties share a rank.

    Only the distinct sort values and their counts are sorted, which avoids sorting the full table.
    """
    sort_columns = [_parse_sort_column(term) for term in order]
    df, metrics = stage_with_metrics(df, row_count="count(*)")
    counts_df = df.groupBy(*sort_columns).agg(*alias_exprs(_ties="count(*)"))
    window = OrderedGroups.whole_table(counts_df, metrics["row_count"], order)
    ranks_df = window.annotate(counts_df, _through=running_sum("_ties")).selectExpr(
        *sort_columns, f"_through - _ties + 1 AS {rank_column}"
    )
    return salted_join(df, ranks_df, sort_columns, spread_by=df.columns, how="left")


def _build_running_aggregate(aggregate: str, expr: str, combine: str) -> WindowFunction:
    frame_start = "{window} ROWS BETWEEN UNBOUNDED PRECEDING"
    return WindowFunction(
        within=f"{aggregate}({expr}) OVER ({frame_start} AND CURRENT ROW)",
        summary=f"{aggregate}({expr})",
        carry=f"{aggregate}({{summary}}) OVER ({frame_start} AND 1 PRECEDING)",
        combine=combine,
    )


def _build_offset_function(
    shift: str, boundary_agg: str, columns: Sequence[str]
) -> WindowFunction:
    row_struct = f"struct({comma_separated(columns)})"
    return WindowFunction(
        within=f"{shift}({row_struct}) OVER ({{window}})",
        summary=f"{boundary_agg}({row_struct}, _place)",
        carry=f"{shift}({{summary}}) OVER ({{window}})",
        combine="coalesce({within}, {carried})",
    )


def _parse_sort_column(term: str) -> str:
    return term.removesuffix(" DESC")


def _build_key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({comma_separated(keys)})" if keys else "0"


def _get_split_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SPLIT_THRESHOLD_CONF, str(_DEFAULT_SPLIT_THRESHOLD))
    )
