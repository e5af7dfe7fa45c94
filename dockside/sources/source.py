"""A common read interface for job inputs, backed by a stored table or a DataFrame."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dockside.operators.joins import semi_join


class Source(ABC):
    """A job input that supports full scans, date-filtered reads and key lookups.

    Attributes:
        version: a number that increases whenever the data changes, or None if unknown.
    """

    version: int | None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows."""

    def since(self, column: str, start_date: date) -> DataFrame:
        """Return the rows where `column` is on or after `start_date`."""
        return self.read().filter(f"{column} >= DATE'{start_date}'")

    def last_date(self, column: str) -> date | None:
        """Return the maximum date in `column`, or None if there is none."""
        ((max_date,),) = self.read().selectExpr(f"max({column})").collect()
        return max_date

    def lookup(self, keys_df: DataFrame, ids: Collection[str] = ()) -> DataFrame:
        """Semi-join to `keys_df` on all of its columns, comparing `ids` after normalization."""
        return semi_join(self.read(), keys_df, ids)


@dataclass(frozen=True)
class DataFrameSource(Source):
    """A source backed by a DataFrame."""

    rows: DataFrame
    version: int | None = None

    def read(self) -> DataFrame:
        return self.rows


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
