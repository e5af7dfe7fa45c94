"""Null-safe joins, with helpers for predicate pushdown and unions."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DateType, StringType

from dockside.functions.expressions import comma_separated, alias_exprs, quoted
from dockside.functions.text import normalize_text

_MAX_RANGES = 16
_BOUND_SQL_TEMPLATES = {DateType(): "{}, string(NULL)", StringType(): "date(NULL), {}"}


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    ids: Collection[str] = (),
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Left-side keys listed in `ids` are normalized for the comparison.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        f"{normalize_text(key) if key in ids else key} <=> {aliases[key]}"
        for key in keys
    )
    renamed_df = right_df.withColumnsRenamed(aliases)
    return left_df.join(renamed_df, expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, ids: Collection[str] = ()
) -> DataFrame:
    """Return rows that match `keys_df` on all of its columns, normalizing `ids` to compare."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi", ids)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in `keys_df`, joining on all of its columns."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a literal range predicate for Parquet pushdown that keeps every `semi_join` match.

    Dates and sequential IDs increase over time, so one day's keys prune most of a long history. IDs
    get a separate range per prefix; otherwise one padded ID would widen the range to everything.
    """
    column_types = {
        field.name: field.dataType
        for field in keys_df.schema
        if field.dataType in _BOUND_SQL_TEMPLATES
    }
    if not column_types:
        return lit(True)
    stack_args = comma_separated(
        f"{quoted(name)}, {_BOUND_SQL_TEMPLATES[dtype].format(name)}"
        for name, dtype in column_types.items()
    )
    prefix_bounds = (
        keys_df.selectExpr(
            f"stack({len(column_types)}, {stack_args}) AS (name, day, text)"
        )
        .filter("day IS NOT NULL OR text IS NOT NULL")
        .groupBy("name", expr("regexp_replace(left(text, 2), '[^ -~].?', '~')"))
        .agg(
            *alias_exprs(
                **{
                    agg: f"nvl({agg}(text), string({agg}(day)))"
                    for agg in ("min", "max")
                }
            )
        )
        .collect()
    )
    predicates = []
    for name, dtype in column_types.items():
        ranges = sorted(
            (row["min"], row["max"]) for row in prefix_bounds if row["name"] == name
        )
        step, predicate = len(ranges) // _MAX_RANGES + 1, col(name).isNull()
        for start in range(0, len(ranges), step):
            bounds = [
                bound
                for key_range in ranges[start : start + step]
                for bound in key_range
            ]
            predicate |= col(name).between(
                lit(min(bounds)).cast(dtype), lit(max(bounds)).cast(dtype)
            )
        predicates.append(predicate)
    return reduce(and_, predicates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union all DataFrames, prepending a column with each row's source label."""
    return union_all(
        df.selectExpr(f"{quoted(label)} AS {label_column}", "*")
        for label, df in dfs_by_label.items()
    )
