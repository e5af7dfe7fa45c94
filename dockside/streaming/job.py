"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockside.feeds import Feed
from dockside.session import SHUFFLE_PARTITIONS_CONF, session_options
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.files import Location
from dockside.sources.layout import PartitionLayout
from dockside.sources.scratch import stage, staging_scope
from dockside.sources.source import create_empty_df
from dockside.sources.table import Table

# No output waits on a watermark, so no-data micro-batches would have nothing to emit.
_STREAM_OPTIONS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming query that merges each micro-batch into the tables under `folder`.

    Progress is checkpointed alongside the tables. Spark reprocesses the last batch after an
    interruption, so `merge` must be idempotent.

    State that is only accessed by key lives in Spark's state store. State that is also output, or
    is accessed by group, lives in a table. These tables are partitioned by time and by a hash of
    their IDs, and a batch rewrites only the affected partitions.

    Attributes:
        feed: the input feed.
        columns: the raw feed columns the job requires.
        folder: the root folder for the job's tables and checkpoint.
        settings: thresholds and windows.
        partitions: the number of shuffle partitions, defaulting to the session's. For Spark's
            state store, it cannot change after the first run.
    """

    feed: ClassVar[Feed]
    columns: ClassVar[Sequence[str]]

    folder: Location
    settings: Settings = DEFAULT_SETTINGS
    partitions: int | None = None

    def start(
        self,
        input_dir: Location,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over files arriving under `input_dir`.

        With an `interval` such as "1 minute", the query uses a processing-time trigger. Otherwise
        it processes all available files and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(self._arrivals(input_dir, max_files_per_batch))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._merge_batch)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {SHUFFLE_PARTITIONS_CONF: str(self.partitions)} if self.partitions else {}
        )
        with session_options(input_dir.spark, _STREAM_OPTIONS | shuffle_conf):
            return writer.start()

    def catch_up(self, input_dir: Location) -> None:
        """Process all available files, then stop. Create the tables even if there is no input."""
        self.start(input_dir).awaitTermination()
        if not (self.folder / "tables").exists():
            schema = self.changes(self._arrivals(input_dir)).schema
            self._merge_batch(create_empty_df(input_dir.spark, schema), -1)

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which run in update output mode."""
        return stream_df

    def condense(self, changes_df: DataFrame) -> DataFrame:
        """Reduce one micro-batch of changes to the input `merge` needs."""
        return changes_df

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, as returned by `condense`, into the stored tables."""

    def _arrivals(
        self, input_dir: Location, max_files_per_batch: int | None = None
    ) -> DataFrame:
        schema = StructType([self.feed.raw_schema[name] for name in self.columns])
        reader = input_dir.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(input_dir.path)

    def _merge_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            self.merge(stage(self.condense(changes_df), self.folder.spark), batch_id)

    def _table(
        self, name: str, by_period_of: str | None, ids: Sequence[str] = ()
    ) -> Table:
        grain = self.settings.partition_grain if by_period_of else None
        num_buckets = self.settings.stream_buckets if ids else None
        return Table(
            self.folder / f"tables/{name}",
            PartitionLayout(by_period_of, grain, tuple(ids), num_buckets),
        )
