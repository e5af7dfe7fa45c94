"""Base classes and shared helpers for materialized models."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame

from dockside.feeds import Feed
from dockside.functions.dates import days_before
from dockside.operators.latest import get_latest_with_aggregates
from dockside.operators.upsert import replace_keys
from dockside.settings import DEFAULT_SETTINGS, Settings
from dockside.sources.files import Location
from dockside.sources.layout import PartitionLayout
from dockside.sources.scratch import stage, staging_scope
from dockside.sources.source import DataFrameSource, Source
from dockside.sources.table import StoredTable, Table, get_run_dates

log = logging.getLogger(__name__)

# Internal metadata columns: the date and timestamp of the run that last wrote a row, bronze
# shipping's normalized lookup id, and silver shipping's tie-breaker values.
METADATA_COLUMNS = ("written_on", "_written_at", "_clean_id", "_as_sent")


class Mode(StrEnum):
    """The load strategy for a run. A missing table is built in full in every mode.

    DAILY merges the lookback window, which bounds the cost but misses changes that arrive later.
    RESTATE applies every change since the table was last complete, except to gold rows older than
    the horizon. FULL_REFRESH rebuilds the table from the full history (from the horizon for gold).
    """

    DAILY = "daily"
    RESTATE = "restate"
    FULL_REFRESH = "full-refresh"


def drop_metadata_columns(df: DataFrame, keep: str | None = None) -> DataFrame:
    """Drop all metadata columns except `keep`."""
    return df.drop(*(name for name in METADATA_COLUMNS if name != keep))


def get_last_run_date(stored: StoredTable) -> date:
    """Return the date of the run that last wrote a model's table."""
    _, run_date, _ = stored.notes["run"]
    return date.fromisoformat(run_date)


def keep_trusted(feed: Feed, stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Deduplicate stored and new rows by feed precedence, with each key's latest write metadata."""
    metadata_aggs = {"written_on": "max(written_on)", "_written_at": "max(_written_at)"}
    return get_latest_with_aggregates(
        stored.unionByName(loads), feed.key, feed.trusted_by, **metadata_aggs
    )


@dataclass(frozen=True)
class Model(ABC):
    """A job that materializes one table for one run date.

    Attributes:
        lake: the root directory of the stored tables.
        upstream: the source that this model reads.
        run_date: the reference date for lookback windows and horizons.
        settings: thresholds and windows.
        warehouses: the warehouse master table, if available.
    """

    name: ClassVar[str]
    layer: ClassVar[str]
    feed: ClassVar[Feed]
    reads: ClassVar[str]
    partitioned_by: ClassVar[str]
    searched_by: ClassVar[tuple[str, ...]] = ()

    lake: Location
    upstream: Source
    run_date: date
    settings: Settings = DEFAULT_SETTINGS
    warehouses: DataFrame | None = None

    @property
    def table(self) -> Table:
        """The model's target table."""
        layout = PartitionLayout(
            self.partitioned_by, self.settings.partition_grain, self.searched_by
        )
        return Table(self.lake / self.name, layout)

    def run(self, mode: Mode) -> StoredTable:
        """Update the table in a single write. Runs are idempotent."""
        log.info("%s: %s run for %s", self.name, mode, self.run_date)
        stored = self.table.recover()
        table = self.table.noting_run_date(self.run_date).noting(
            run=self._signature(mode)
        )
        restate_target = table.noting(
            complete_on=str(self.run_date), source=self.upstream.version
        )
        rebuild_target = restate_target.noting(
            build=[str(self.run_date), uuid4().hex], rests_on=self._build_below
        )
        with staging_scope():
            if mode is Mode.FULL_REFRESH:
                return self._refresh(rebuild_target)
            if not stored:
                return self._create(rebuild_target)
            if mode is Mode.DAILY:
                self._warn_of_missed_days(stored)
                return self._update(table)
            if stored.notes["rests_on"] != self._build_below:
                return self._create(rebuild_target)
            if (
                self.upstream.version
                and self.upstream.version == stored.notes["source"]
            ):
                return stored
            return self._restate(restate_target, since=self._first_unseen_day(stored))

    def has_run(self, mode: Mode) -> bool:
        """Return whether the last write had the same mode, run date and upstream version."""
        stored = self.table.recover()
        return stored is not None and stored.notes.get("run") == self._signature(mode)

    @property
    def _build_below(self) -> list[str] | None:
        """The date and id of the last full upstream build, if upstream is a materialized model."""
        return (
            self.upstream.notes.get("build")
            if isinstance(self.upstream, StoredTable)
            else None
        )

    @abstractmethod
    def _refresh(self, table: Table) -> StoredTable:
        """Rebuild the table from the full history."""

    def _create(self, table: Table) -> StoredTable:
        """Build a missing table, in the form that `_update` and `_restate` maintain."""
        return self._refresh(table)

    @abstractmethod
    def _update(self, table: Table) -> StoredTable:
        """Merge the rows in the lookback window into the table."""

    @abstractmethod
    def _restate(self, table: Table, since: date) -> StoredTable:
        """Recompute all rows affected by loads on or after `since`."""

    def _first_unseen_day(self, stored: StoredTable) -> date:
        """Return the earliest run date of upstream writes since this table was last complete."""
        upstream_dates = get_run_dates(self.upstream)
        processed_version = stored.notes["source"]
        if (
            upstream_dates
            and processed_version
            and 0
            < (version_lag := self.upstream.version - processed_version)
            <= len(upstream_dates)
        ):
            return date.fromisoformat(min(upstream_dates[-version_lag:]))
        return min(date.fromisoformat(stored.notes["complete_on"]), self.run_date)

    def _recent(self, column: str, days: int) -> DataFrame:
        return self.upstream.since(column, days_before(self.run_date, days))

    def _stamped(self, df: DataFrame) -> DataFrame:
        metadata_exprs = (
            f"DATE'{self.run_date}' AS written_on",
            "current_timestamp() AS _written_at",
        )
        return df.selectExpr("*", *metadata_exprs)

    def _warn_of_missed_days(self, stored: StoredTable) -> None:
        if (last_run := get_last_run_date(stored)) < days_before(self.run_date, 1):
            log.warning(
                "%s last ran for %s; restate it to catch up fully", self.name, last_run
            )

    def _signature(self, mode: Mode) -> list:
        return [mode.value, self.run_date.isoformat(), self.upstream.version]


class DailyBatchModel(Model):
    """A model whose output for a date depends only on the upstream rows for that date.

    Attributes:
        dated_by: the upstream column that holds a row's business date.
    """

    dated_by: ClassVar[str]

    @abstractmethod
    def _derive(self, df: DataFrame) -> DataFrame:
        """Transform upstream rows into model rows. The input must cover complete days."""

    def _changed_days(self, since: date) -> DataFrame:
        """Return rows whose `dated_by` values are the dates changed upstream from `since` on."""
        return self.upstream.since("written_on", since)

    @property
    def _horizon_start(self) -> date | None:
        """The first date to process, or None to process all rows, including null dates."""
        is_gold = self.layer == "gold"
        return (
            days_before(self.run_date, self.settings.horizon_days) if is_gold else None
        )

    def _within_horizon(self, source: Source) -> DataFrame:
        start_date = self._horizon_start
        return source.since(self.dated_by, start_date) if start_date else source.read()

    def _refresh(self, table: Table) -> StoredTable:
        return table.overwrite(
            self._derive(self._within_horizon(self.upstream)), gather=False
        )

    def _restate(self, table: Table, since: date) -> StoredTable:
        if not self._build_below:
            return self._refresh(table.noting(**table.current().notes | table.notes))
        changed = self._within_horizon(DataFrameSource(self._changed_days(since)))
        changed_dates = stage(changed.select(self.dated_by).distinct())
        recomputed = self._derive(self.upstream.lookup(changed_dates))
        return replace_keys(
            table, changed_dates.toDF(self.partitioned_by), recomputed, gather=False
        )
