"""Partition folder layout for stored tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from dockside.functions.dates import as_date, days_before
from dockside.functions.expressions import comma_separated

# Supported granularities for date partitions.
GRAINS = ("day", "week", "month")

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme. Partitions are identified by path, such as "day=2024-03-04".

    Attributes:
        column: the date or numeric column to partition by, if any.
        grain: if set, partition by `period_start`, the column truncated to its day, week or month.
        ids: the lookup key columns. Files are sorted by these columns.
        buckets: if set, the number of buckets per folder, assigned by hashing `ids`.
    """

    column: str | None
    grain: str | None = None
    ids: tuple[str, ...] = ()
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.grain not in (None, *GRAINS):
            raise ValueError(f"partition grain must be one of {GRAINS}: {self.grain!r}")

    @property
    def added_columns(self) -> dict[str, str]:
        """The names and types of derived columns used only for partitioning."""
        period_columns = {"period_start": "date"} if self.grain else {}
        return period_columns | ({"bucket": "int"} if self.buckets else {})

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, outermost first."""
        source_columns = [self.column] if self.column and not self.grain else []
        return [*source_columns, *self.added_columns]

    @property
    def deciding_columns(self) -> list[str]:
        """The source columns that determine a row's partition."""
        return [
            *([self.column] if self.column else []),
            *(self.ids if self.buckets else ()),
        ]

    @property
    def null_partition(self) -> str:
        """The path of the partition in which all partition values are null."""
        return "/".join(
            f"{name}={_NULL_PARTITION_VALUE}" for name in self.folder_columns
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns so that all `folder_columns` are present."""
        partition_exprs = []
        if self.grain:
            date_expr = as_date(df, self.column)
            start_expr = (
                date_expr
                if self.grain == "day"
                else f"trunc({date_expr}, '{self.grain}')"
            )
            partition_exprs.append(f"{start_expr} AS period_start")
        if self.buckets:
            partition_exprs.append(
                f"int(pmod(xxhash64({comma_separated(self.ids)}), {self.buckets})) AS bucket"
            )
        return df.selectExpr("*", *partition_exprs)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition goes to one task and a large one to several."""
        return (
            self.place(df)
            .hint("rebalance", *self.folder_columns)
            .drop(*self.added_columns)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition paths of `df`. The date range bounds the result size."""
        folder_exprs = (
            f"'{c}=' || coalesce(string({c}), '{_NULL_PARTITION_VALUE}')"
            for c in self.folder_columns
        )
        partition_values = self.place(df).select(*self.folder_columns).distinct()
        paths = partition_values.selectExpr(
            f"concat_ws('/', {comma_separated(folder_exprs)})"
        )
        return {path for (path,) in paths.collect()}

    def reaches(self, partition: str, since: date) -> bool:
        """Return whether a partition can contain dates on or after `since`."""
        value = partition.partition("/")[0].partition("=")[2]
        period_starts = {
            "week": days_before(since, since.weekday()),
            "month": since.replace(day=1),
        }
        lower_bound = period_starts.get(self.grain, since).isoformat()
        # Years after 9999 are written with a plus sign, which sorts before the digits.
        return value != _NULL_PARTITION_VALUE and (
            value >= lower_bound or value.startswith("+")
        )
