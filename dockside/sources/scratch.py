"""Staging of intermediate results in shared cluster storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from dockside.functions.expressions import alias_exprs
from dockside.session import run_concurrently
from dockside.sources.files import ManagedFolder

# Writer options that skip the _SUCCESS marker, for folders only read after the write returns.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_STAGING_OPTIONS = {**NO_SUCCESS_MARKER, "compression": "zstd"}

_staging_scope_var: ContextVar[ExitStack | None] = ContextVar(
    "staging_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Make a new folder under `spark.checkpoint.dir`. It goes when the application ends."""
    return ManagedFolder(
        spark, f"{_get_scratch_root(spark)}/dockside-{label}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in scratch space and return a DataFrame that reads it back.

    This truncates the lineage of a reused result. It also gives Spark accurate size statistics
    for choosing broadcast joins. Pass `spark` to move a micro-batch out of its streaming query's
    private session.
    """
    spark = spark or rows.sparkSession
    folder = _create_staging_folder(spark)
    rows.write.options(**_STAGING_OPTIONS).parquet(folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(folder.path)


def stage_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Stage `rows` bucketed by `key`, so a join on that key shuffles only the other side."""
    spark = rows.sparkSession
    table_name = f"dockside_stage_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = rows.write.format("parquet").bucketBy(min(buckets, max_buckets), key)
    writer.options(**_STAGING_OPTIONS).saveAsTable(
        table_name, path=_create_staging_folder(spark).path
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame is already resolved, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    return stage(rows.observe(observation, *alias_exprs(**aggregates))), observation.get


@contextmanager
def staging_scope() -> Iterator[ExitStack]:
    """Delete data staged inside the block on exit. For jobs that write their results to a table.

    To use staged data after the block, call `pop_all` on the scope and close the returned stack
    when done.
    """
    with ExitStack() as scope:
        token = _staging_scope_var.set(scope)
        try:
            yield scope
        finally:
            _staging_scope_var.reset(token)


def _create_staging_folder(spark: SparkSession) -> ManagedFolder:
    folder = create_scratch_folder(spark, "stage")
    if scope := _staging_scope_var.get():
        scope.callback(folder.remove)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
