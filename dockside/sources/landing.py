"""Read the raw files in a feed's landing zone line by line.

::

    <base>/2024-03-21/<file>    files for one day
    <base>/<file>               files from sources that do not use dated folders

A large file may also arrive as a `file_id=<n>` folder of part files, read in name order.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from dockside.feeds import Feed
from dockside.functions.expressions import alias_exprs, quoted
from dockside.sources.files import Location
from dockside.sources.parsing import csv_fields, parse_lines
from dockside.sources.scratch import stage

PARTS_FOLDER_PREFIX = "file_id="
_DATE_FOLDER_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")


@dataclass(frozen=True)
class LandingZone:
    """The folder that receives a feed's raw files."""

    base: Location
    feed: Feed

    def folder_dates(self) -> list[date]:
        """Return the dates that have a folder, in ascending order."""
        return [
            date.fromisoformat(n)
            for n in self.base.names()
            if _DATE_FOLDER_PATTERN.fullmatch(n)
        ]

    def has_folder(self, run_date: date) -> bool:
        """Return whether `run_date` has a dated folder to read instead of the base folder."""
        return (self.base / run_date.isoformat()).exists()

    def paths_for(self, run_date: date) -> list[str]:
        """Return a run's input paths: its dated folder, falling back to the undated files."""
        return (
            [f"{self.base}/{run_date}"]
            if self.has_folder(run_date)
            else self.undated_paths()
        )

    def undated_paths(self) -> list[str]:
        """Return the paths of the data files directly under the base folder."""
        part_folders = [
            name for name in self.base.names() if name.startswith(PARTS_FOLDER_PREFIX)
        ]
        names = sorted({*self.base.file_names(), *part_folders})
        return [
            f"{self.base}/{name}" for name in names if not name.startswith(("_", "."))
        ]

    def read_lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the non-blank lines under `paths`, or from the entire landing zone by default.

        Returns `source_file`, `line` and `place`, the sort key for lines within a file.
        """
        if paths is None:
            paths = [
                f"{self.base}/{day}" for day in self.folder_dates()
            ] + self.undated_paths()
        escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
        reader = self.base.spark.read.option("recursiveFileLookup", True).schema(
            "value string"
        )
        sort_key = "_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id()"
        return _extract_lines(
            reader.text(escaped_paths), f"struct({sort_key}) AS place"
        )

    def stream_lines(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the non-blank lines of all files under the base folder as they arrive."""
        reader = self.base.spark.readStream.option("recursiveFileLookup", True)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _extract_lines(reader.text(self.base.path))


class ParseResult(NamedTuple):
    """Data lines split into valid records and rejected lines, excluding each file's header.

    Attributes:
        records: `source_file` and the typed fields.
        rejected: `source_file`, `line` and `reason`. The reason is WRONG_HEADER for all data lines
            of a file whose header does not match the feed's schema, and MALFORMED otherwise.
    """

    records: DataFrame
    rejected: DataFrame


def scan(zone: LandingZone) -> ParseResult:
    """Parse an entire landing zone into valid records and rejected lines."""
    lines, feed = zone.read_lines(), zone.feed
    parsed = parse_lines(lines.drop("place"), feed)
    if not feed.has_header:
        return ParseResult(get_valid_records(parsed), get_rejected_lines(parsed))
    headers = stage(extract_csv_headers(lines, feed))
    with_valid_header = parsed.join(
        headers.filter("is_wrong"), "source_file", "left_anti"
    )
    return ParseResult(
        get_valid_records(with_valid_header), get_rejected_lines(parsed, headers)
    )


def extract_csv_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Extract and validate each CSV header: `source_file`, `header`, `names` and `is_wrong`."""
    return (
        lines.groupBy("source_file")
        .agg(*alias_exprs(header="min_by(line, place)"))
        .selectExpr("*", f"{csv_fields('header')} AS names")
        .selectExpr("*", f"names != array({quoted(*feed.fields)}) AS is_wrong")
    )


def parse_for_loading(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines, retaining raw text only for malformed lines so they can be quarantined."""
    parsed = parse_lines(lines.drop("place"), feed)
    return parsed.selectExpr(
        "source_file", "if(record IS NULL, line, NULL) AS line", "record"
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the `source_file` and typed fields of each successfully parsed line."""
    return parsed.filter("record IS NOT NULL").selectExpr("source_file", "record.*")


def get_rejected_lines(
    parsed: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Return the lines that can't be loaded, with a `reason`. CSV feeds require `headers`."""
    if headers is None:
        malformed = parsed.filter("record IS NULL")
        return malformed.selectExpr("source_file", "line", "'MALFORMED' AS reason")

    invalid = parsed.join(headers, "source_file").filter("is_wrong OR record IS NULL")
    columns = (
        "source_file",
        "line",
        "if(is_wrong, 'WRONG_HEADER', 'MALFORMED') AS reason",
    )
    # Exclude exactly one occurrence of each file's header; any duplicates of it are rejected.
    header_lines = headers.withColumnRenamed("header", "line").selectExpr(*columns)
    duplicate_headers = (
        invalid.filter("line = header").selectExpr(*columns).exceptAll(header_lines)
    )
    return (
        invalid.filter("line != header").selectExpr(*columns).union(duplicate_headers)
    )


def _extract_lines(df: DataFrame, *extra_exprs: str) -> DataFrame:
    path = "_metadata.file_path"
    is_part_file = (
        f"startswith(substring_index({path}, '/', -2), '{PARTS_FOLDER_PREFIX}')"
    )
    parent_path = (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )
    return df.filter("trim(value) != ''").selectExpr(
        f"if({is_part_file}, {parent_path}, {path}) AS source_file",
        "value AS line",
        *extra_exprs,
    )
