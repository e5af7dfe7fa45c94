"""Replay of stored data through a streaming job in batches, stopping the query after each."""

from itertools import pairwise

from pyspark.sql import DataFrame

from dockside.session import map_with_prefetch, get_shuffle_partitions
from dockside.sources.archive import restore_landing_zone
from dockside.sources.files import input_bytes
from dockside.sources.scratch import NO_SUCCESS_MARKER, create_scratch_folder
from dockside.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3
_INPUT_BYTES_PER_PARTITION = 2**23


def estimate_stream_partitions(df: DataFrame) -> int:
    """Estimate the partition count for streaming `df`. Spark never coalesces state partitions."""
    spark = df.sparkSession
    num_partitions = input_bytes(df) // _INPUT_BYTES_PER_PARTITION
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def replay_loads(
    job: StreamJob, raw_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay a raw table through `job` in ingestion order and return the job's result.

    The ingestion time range is split into `num_batches` equal intervals.
    """
    spark = raw_df.sparkSession
    staging_dir = create_scratch_folder(spark, "outbox")
    input_dir = create_scratch_folder(spark, "inbox")
    range_exprs = (
        f"coalesce(unix_micros({agg}(_ingested_at)), 0)" for agg in ("min", "max")
    )
    ((min_ts, max_ts),) = raw_df.selectExpr(*range_exprs).collect()
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]

    def write_batch(interval: tuple[int, int]) -> str:
        start, end = (f"timestamp_micros({boundary})" for boundary in interval)
        batch_df = raw_df.filter(f"_ingested_at >= {start} AND _ingested_at < {end}")
        name = f"loads-{interval[0]}"
        writer = batch_df.selectExpr(*job.columns).write
        writer.options(**NO_SUCCESS_MARKER).parquet(f"{staging_dir}/{name}")
        return name

    for name in map_with_prefetch(
        spark, write_batch, pairwise(sorted(set(boundaries))), at_once=num_batches
    ):
        (staging_dir / name).move_to(input_dir / name)
        job.catch_up(input_dir)
    return job.result()


def replay_files(
    job: StreamJob, archive_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay a feed's archived files out of date order and return the job's result."""
    staging_dir = restore_landing_zone(archive_df, job.feed).base
    input_dir = create_scratch_folder(archive_df.sparkSession, "inbox")
    names = staging_dir.names()
    for batch_index in range(num_batches):
        for name in names[batch_index::num_batches]:
            (staging_dir / name).move_to(input_dir / name)
        job.catch_up(input_dir)
    return job.result()
