"""Tables stored as plain partitioned Parquet, readable by any Parquet reader.

Writes use Spark's dynamic partition overwrite. It replaces partitions one at a time, so an
interrupted write could lose rows that move between partitions. Each change is therefore staged in
shared storage and recorded in `_pending.json` first, so the next writer can complete it.
`_table.json` holds the column order and job progress. Neither file determines the table's rows.

A table supports one writer at a time, and a DataFrame read before a write must not be used after it.
"""

import json
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dockside.operators.joins import build_pushdown_filter, semi_join
from dockside.session import map_with_prefetch
from dockside.sources.files import Location
from dockside.sources.layout import PartitionLayout
from dockside.sources.scratch import NO_SUCCESS_MARKER, create_scratch_folder
from dockside.sources.source import DataFrameSource, Source, create_empty_df
from dockside.sources.splits import read_parquet

_DESCRIPTION = "_table.json"
_PENDING = "_pending.json"
_PARTITION_CLEAR_CONCURRENCY = 8
_WRITE_OPTIONS = {
    **NO_SUCCESS_MARKER,
    "compression": "zstd",
    "partitionOverwriteMode": "dynamic",
}

# Number of recent writes whose run dates are retained, so the downstream layer can catch up.
_MAX_WRITE_HISTORY = 100


class IncompleteWriteError(Exception):
    """A write to the table is in progress, or was interrupted and has not been recovered."""


@dataclass(frozen=True)
class StoredTable(Source):
    """A table opened for reading.

    Attributes:
        location: the table's root folder.
        version: the number of committed writes.
        schema: the table schema, excluding derived partition columns.
        layout: the partition layout.
        notes: job progress metadata recorded since the last full overwrite.
    """

    location: Location
    version: int
    schema: StructType
    layout: PartitionLayout
    notes: Mapping[str, Any]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = (
            [self.location]
            if partitions is None
            else [self.location / p for p in partitions]
        )
        if not (paths := [folder.path for folder in folders if folder.exists()]):
            return create_empty_df(self.location.spark, self.schema)
        df = read_parquet(
            self.location.spark, self.schema, *paths, basePath=self.location.path
        )
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def since(self, column: str, start_date: date) -> DataFrame:
        partitions = (
            self.partitions(since=start_date) if column == self.layout.column else None
        )
        return self.read(partitions).filter(f"{column} >= DATE'{start_date}'")

    def last_date(self, column: str) -> date | None:
        if column != self.layout.column or self.layout.buckets:
            return super().last_date(column)
        partitions_desc = sorted(self.partitions(since=date.min), reverse=True)
        dates = (
            DataFrameSource(self.read([name])).last_date(column)
            for name in partitions_desc
        )
        return next(filter(None, dates), None)

    def lookup(self, keys_df: DataFrame, ids: Collection[str] = ()) -> DataFrame:
        exact_keys_df = keys_df.drop(*ids)
        if set(self.layout.deciding_columns) <= set(exact_keys_df.columns):
            return semi_join(
                self.read(self.layout.partitions_of(exact_keys_df)), keys_df, ids
            )
        if self.layout.column in exact_keys_df.columns:
            period_partitions = replace(self.layout, buckets=None).partitions_of(
                exact_keys_df
            )
            return semi_join(self.read(period_partitions), keys_df, ids)
        return semi_join(
            self.read().filter(build_pushdown_filter(exact_keys_df)), keys_df, ids
        )

    def partitions(self, since: date | None = None) -> set[str]:
        """List the partitions, optionally only those that can hold dates on or after `since`."""
        paths = [""]
        for column in self.layout.folder_columns:
            entries = (
                (parent, name)
                for parent in paths
                for name in (self.location / parent).names()
            )
            paths = [
                f"{parent}/{name}"
                for parent, name in entries
                if name.startswith(f"{column}=")
            ]
        return {
            path[1:]
            for path in paths
            if since is None or self.layout.reaches(path[1:], since)
        }


@dataclass(frozen=True)
class Table:
    """A writable table handle.

    Attributes:
        location: the table's root folder.
        layout: the partition layout used at creation. An existing table keeps its stored layout.
        notes: metadata committed with each write made through this handle.
    """

    location: Location
    layout: PartitionLayout | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)

    def noting(self, **notes: Any) -> "Table":
        """Return a handle that commits the given progress metadata with its next write."""
        return replace(self, notes={**self.notes, **notes})

    def noting_run_date(self, run_date: date) -> "Table":
        """Return a handle whose next write appends `run_date` to the table's run date history."""
        return self.noting(
            run_dates=[*get_run_dates(self.recover()), str(run_date)][
                -_MAX_WRITE_HISTORY:
            ]
        )

    def open(self) -> StoredTable | None:
        """Return the current table version, or None if the table does not exist.

        Raises:
            IncompleteWriteError: if a pending write may have replaced only some partitions.
        """
        stored, pending = self._state()
        if pending:
            raise IncompleteWriteError(
                f"{self.location} is being written, or its job must be rerun"
            )
        return stored

    def recover(self) -> StoredTable | None:
        """Like `open`, but complete any interrupted write first. For the table's writer only."""
        stored, pending = self._state()
        if not pending:
            return stored
        staging_dir = Location(self.location.spark, pending["staged"])
        if not staging_dir.exists():
            raise IncompleteWriteError(
                f"{self.location} needs its staged rows, but {staging_dir} is gone"
            )
        return self._publish(
            _deserialize_metadata(staging_dir, pending), set(pending["replaced"])
        )

    def current(self) -> StoredTable:
        """Return the current table version, raising if the table does not exist."""
        if not (stored := self.open()):
            raise FileNotFoundError(f"no table at {self.location}")
        return stored

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.current().read()

    def overwrite(self, df: DataFrame, *, gather: bool = True) -> StoredTable:
        """Create the table, or replace all of its data, schema and notes.

        With `gather=False`, rows are not repartitioned by the table's layout first. Each task then
        writes a file into every partition it has rows for.

        Raises:
            FileExistsError: if the folder contains data that was not written as a table.
        """
        existing = self.recover()
        if gather:
            df = (existing or self).layout.gather(df)
        if existing:
            return self._replace(replace(existing, notes={}), df, existing.partitions())
        table = StoredTable(self.location, 1, df.schema, self.layout, self.notes)
        metadata_file = self.location / _DESCRIPTION
        if self.location.has_folders():
            if not metadata_file.exists():
                raise FileExistsError(f"{self.location} holds other data")
            return self._replace(table, df, table.partitions())
        # An empty metadata file only marks that table creation has started.
        metadata_file.write_text("")
        _write(df, table, "append")
        return self._finish(table, emptied=set())

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        retained_df: DataFrame | None = None,
        *,
        gather: bool = True,
    ) -> StoredTable:
        """Overwrite the given partitions with `df`, which may also create new partitions.

        `retained_df` holds existing rows to preserve from these partitions. They are rewritten
        without a shuffle. See `overwrite` for `gather`.

        Raises:
            ValueError: if a row belongs to an existing partition that is not being replaced, or if
                the schema changes without all partitions being replaced.
        """
        if not (existing := self.recover()):
            return self.overwrite(df, gather=gather)
        new_df = existing.layout.gather(df) if gather else df
        return self._replace(
            existing,
            new_df if retained_df is None else retained_df.unionByName(new_df),
            {*partitions},
        )

    def _replace(
        self, existing: StoredTable, df: DataFrame, partitions: set[str]
    ) -> StoredTable:
        if (
            not schemas_match(existing.schema, df.schema)
            and existing.partitions() - partitions
        ):
            raise ValueError("all partitions must be replaced when the columns change")
        staging_dir = create_scratch_folder(self.location.spark, "write")
        notes = {**existing.notes, **self.notes}
        staged = StoredTable(
            staging_dir, existing.version + 1, df.schema, existing.layout, notes
        )
        _write(df, staged, "append")
        if conflicts := [
            p for p in staged.partitions() - partitions if (self.location / p).exists()
        ]:
            raise ValueError(
                f"rows lie outside the partitions being replaced: {sorted(conflicts)}"
            )

        staging_dir.outlive_the_application()
        pending = _serialize_metadata(staged) | {
            "staged": staging_dir.path,
            "replaced": sorted(partitions),
        }
        (self.location / _PENDING).write_text(json.dumps(pending))
        committed = self._publish(staged, partitions)
        staging_dir.remove()
        return committed

    def _publish(self, staged: StoredTable, replaced: set[str]) -> StoredTable:
        table = replace(staged, location=self.location)
        staged_partitions = staged.partitions()
        if staged_partitions:
            self.write_partitions(staged.read(), table)
        return self._finish(
            table,
            {p for p in replaced - staged_partitions if (self.location / p).exists()},
        )

    def write_partitions(self, df: DataFrame, table: StoredTable) -> None:
        """Overwrite the partitions present in the staged data. This step modifies the table."""
        _write(df, table, "overwrite")

    def _finish(self, table: StoredTable, emptied: set[str]) -> StoredTable:
        """Overwrite each emptied partition with a zero-row file, then commit the metadata.

        A table with no partitions gets a zero-row file in its null partition.
        """
        spark, layout = self.location.spark, table.layout

        def clear_partition(partition: str) -> None:
            empty_df = create_empty_df(spark, table.schema).drop(*layout.folder_columns)
            writer = empty_df.write.mode("overwrite").options(**NO_SUCCESS_MARKER)
            writer.parquet(f"{self.location}/{partition}")

        if not self.location.has_folders():
            emptied = {layout.null_partition}
        list(
            map_with_prefetch(
                spark, clear_partition, emptied, _PARTITION_CLEAR_CONCURRENCY
            )
        )
        (self.location / _DESCRIPTION).write_text(
            json.dumps(_serialize_metadata(table))
        )
        return table

    def _state(self) -> tuple[StoredTable | None, dict | None]:
        metadata, pending = (
            _read_json(self.location / name) for name in (_DESCRIPTION, _PENDING)
        )
        stored = _deserialize_metadata(self.location, metadata) if metadata else None
        is_committed = pending and stored and pending["version"] <= stored.version
        return stored, None if is_committed else pending


def get_run_dates(table: Source | None) -> list[str]:
    """Return the run dates of a stored table's most recent writes, in write order."""
    return table.notes.get("run_dates", []) if isinstance(table, StoredTable) else []


def schemas_match(left: StructType, right: StructType) -> bool:
    """Return whether two schemas have the same column names and types in the same order."""
    return left.simpleString() == right.simpleString()


def _write(df: DataFrame, table: StoredTable, mode: str) -> None:
    partition_cols = table.layout.folder_columns
    writer = (
        table.layout.place(df)
        .sortWithinPartitions(*partition_cols, *table.layout.ids)
        .write
    )
    writer.options(**_WRITE_OPTIONS).parquet(
        table.location.path, mode, partitionBy=partition_cols
    )


def _serialize_metadata(table: StoredTable) -> dict:
    return {
        "version": table.version,
        "schema": table.schema.jsonValue(),
        "layout": asdict(table.layout),
        "notes": table.notes,
    }


def _deserialize_metadata(location: Location, metadata: dict) -> StoredTable:
    layout = PartitionLayout(
        **metadata["layout"] | {"ids": tuple(metadata["layout"]["ids"])}
    )
    schema = StructType.fromJson(metadata["schema"])
    return StoredTable(location, metadata["version"], schema, layout, metadata["notes"])


def _read_json(file: Location) -> dict | None:
    """Parse a metadata file, or return None if it is missing or truncated.

    In that case, the other metadata file is authoritative.
    """
    with suppress(json.JSONDecodeError):
        return json.loads(file.read_text()) if file.exists() else None
    return None
