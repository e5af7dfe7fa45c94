"""Fault injection for recovery testing: crash an ingestion run between partition writes."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockside.ingestion.job import FeedIngestion
from dockside.sources.table import StoredTable, Table


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass the job's error handling."""


class _CrashingTable(Table):
    def write_partitions(self, df: DataFrame, table: StoredTable) -> None:
        partition_col = col(table.layout.column)
        super().write_partitions(
            df.filter(partition_col == df.select(F.min(partition_col)).scalar()), table
        )
        raise _SimulatedCrash


def interrupt_run(ingestion: FeedIngestion, process_date: date) -> None:
    """Start a run and crash it after it overwrites the earliest affected raw partition.

    This is the worst case: updated rows are gone from the old partition but not yet in the new one.
    """
    crashing_job = replace(
        ingestion, raw=_CrashingTable(ingestion.raw.location, ingestion.raw.layout)
    )
    with suppress(_SimulatedCrash):
        crashing_job.run(process_date)
