"""Sizing of Parquet splits and shuffle partitions to bound the input per task.

Each task sorts its whole input to select one row per key, and feed rows are about 15 times larger
in memory than in Parquet. Spark's default splits of up to 128 MB would not fit in memory.
"""

from functools import lru_cache
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockside.session import get_shuffle_partitions
from dockside.sources.files import input_bytes

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 32 * 2**20

# Session config: target input bytes per task, used to estimate the shuffle partition count.
INPUT_BYTES_PER_TASK_CONF = "spark.dockside.shuffle.inputBytesPerTask"
_DEFAULT_INPUT_BYTES_PER_TASK = 8 * 2**20

# Spark's size estimate for a relation without statistics, such as one backed by an RDD.
_UNKNOWN_BYTES = 2**63 - 1


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet in splits of at most `SPLIT_BYTES`, without changing the session config."""
    if spark._jconf.filesMaxPartitionBytes() <= SPLIT_BYTES:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    # No reader option sets the split size: a scan takes it from the session that opened the files.
    # The union binds that scan to the caller's session, and Spark optimizes the empty side away.
    scan_session = _get_small_split_session(spark, frozenset(spark.conf.getAll.items()))
    scan_df = scan_session.read.schema(schema).options(**options).parquet(*paths)
    null_columns = ", ".join(f"NULL AS `{name}`" for name in scan_df.columns)
    return spark.sql(f"SELECT {null_columns} FROM VALUES (0) WHERE false").union(
        scan_df
    )


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Estimate a shuffle partition count that keeps the input per task bounded as data grows.

    By default, Spark coalesces partitions by compressed size. For highly compressible data, such
    as daily product metrics, a single task can then end up sorting millions of rows.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(map(input_bytes, dfs))
    if total_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    bytes_per_task = int(
        spark.conf.get(INPUT_BYTES_PER_TASK_CONF, str(_DEFAULT_INPUT_BYTES_PER_TASK))
    )
    return max(
        ceil(total_bytes / bytes_per_task), spark.sparkContext.defaultParallelism
    )


@lru_cache(maxsize=4)
def _get_small_split_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    scan_session = spark.newSession()
    for name, value in (
        dict(settings) | {MAX_PARTITION_BYTES_CONF: str(SPLIT_BYTES)}
    ).items():
        if scan_session.conf.get(name, None) != value:
            scan_session.conf.set(name, value)
    return scan_session
