"""Mitigate data skew by salting hot keys across tasks.

Hot keys are detected from a sample. Sampling only affects partitioning: every row is processed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from dockside.functions.expressions import comma_separated
from dockside.operators.joins import null_safe_join
from dockside.session import get_shuffle_partitions, run_concurrently
from dockside.sources.scratch import stage_with_metrics

SAMPLE_FRACTION = 1 / 16

# Keys with fewer sampled rows than this are too small to be worth salting.
_MIN_HOT_KEY_SAMPLES = 16


@dataclass(frozen=True)
class HotKeys:
    """Keys that have more rows than the average shuffle partition.

    Attributes:
        keys: the key columns.
        table: the key columns and `_salts`, the number of salt buckets per key. It has fewer rows
            than there are shuffle partitions, so it is safe to broadcast. None if no key is hot.
    """

    keys: Sequence[str]
    table: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling the key columns of `df`."""
        return cls.of_sample(df.select(*keys).sample(SAMPLE_FRACTION, seed=0), keys)

    @classmethod
    def of_sample(cls, sample_df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in a given sample, for callers that can sample more cheaply than `of`."""
        counts_df = sample_df.groupBy(*keys).agg(count("*").alias("_seen"))
        avg_partition_rows = counts_df.select(
            F.sum("_seen") / get_shuffle_partitions(sample_df.sparkSession)
        ).scalar()
        candidates_df = counts_df.filter(f"_seen >= {_MIN_HOT_KEY_SAMPLES}").withColumn(
            "_fair", avg_partition_rows
        )
        salt_counts_df = candidates_df.filter("_seen > _fair").selectExpr(
            *keys, "ceil(4 * _seen / _fair) AS _salts"
        )
        staged_df, metrics = stage_with_metrics(
            salt_counts_df.repartition(1), hot_keys="count(*)"
        )
        return cls(keys, staged_df if metrics["hot_keys"] else None)

    def salt(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add `_salt`: a 1-based hash bucket of `spread_by` for hot keys, and 0 for other keys."""
        salt_expr = f"coalesce(1 + pmod(xxhash64({comma_separated(spread_by)}), _salts), 0) AS _salt"
        return self._with_salt_counts(df).selectExpr("*", salt_expr).drop("_salts")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per possible `_salt` value of its key."""
        salt_expr = "explode(sequence(0L, coalesce(_salts, 0L))) AS _salt"
        return (
            self._with_salt_counts(lookup_df).selectExpr("*", salt_expr).drop("_salts")
        )

    def _with_salt_counts(self, df: DataFrame) -> DataFrame:
        if self.table is None:
            return df.selectExpr("*", "bigint(NULL) AS _salts")
        return null_safe_join(df, broadcast(self.table), self.keys, "left")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per key, salting hot keys.

    The join is null-safe. Hot key detection adds a scan of `df`, so stage it if it is expensive.

    Args:
        spread_by: columns of `df` to hash into the salt. They should vary within a key.
        how: inner, left, left_semi or left_anti.
    """
    hot_keys = HotKeys.of(df, keys)
    if hot_keys.table is None:
        return null_safe_join(df, lookup_df, keys, how)
    joined_df = null_safe_join(
        hot_keys.salt(df, spread_by),
        hot_keys.replicate(lookup_df),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def join_dimensions(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join each dimension table on its own key, with salting. Null keys never match.

    Hot keys are detected on the original `fact_df`, so no join runs twice. Stage `fact_df` if it
    is expensive to compute.
    """
    detection_jobs = [partial(HotKeys.of, fact_df, [key]) for key in dimensions]
    for key, hot_keys in zip(
        dimensions, run_concurrently(fact_df.sparkSession, detection_jobs), strict=True
    ):
        replicated_df = hot_keys.replicate(dimensions[key])
        fact_df = (
            hot_keys.salt(fact_df, spread_by)
            .join(replicated_df, [key, "_salt"], "left")
            .drop("_salt")
        )
    return fact_df
