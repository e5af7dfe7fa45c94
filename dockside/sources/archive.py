"""Restore a landing zone from its archive, a table with one row per line of each file."""

from pyspark.sql import DataFrame

from dockside.feeds import DATE, INTEGER, TEXT, Feed, build_schema
from dockside.sources.landing import PARTS_FOLDER_PREFIX, LandingZone
from dockside.sources.scratch import NO_SUCCESS_MARKER, create_scratch_folder

ARCHIVE_SCHEMA = build_schema(
    file_id=INTEGER, folder_date=DATE, line_no=INTEGER, line=TEXT
)

# Derive archive keys from a restored `source_file` path. The date is null for the base folder.
_FOLDER_EXPR = "substring_index(substring_index(source_file, '/', -2), '/', 1)"
FOLDER_DATE_EXPR = f"try_cast({_FOLDER_EXPR} AS date) AS folder_date"
FILE_ID_EXPR = (
    f"bigint(substring_index(source_file, '{PARTS_FOLDER_PREFIX}', -1)) AS file_id"
)


def restore_landing_zone(archive: DataFrame, feed: Feed) -> LandingZone:
    """Write archived lines to files in scratch space, recreating the base and dated folders.

    Lines are range-partitioned, so a large file is written as several ordered part files.
    """
    root = create_scratch_folder(archive.sparkSession, "landing")
    staging_folder = root / "written"
    base_folder = root / feed.name
    sort_keys = ("folder", "file_id", "line_no")
    (
        archive.selectExpr("coalesce(string(folder_date), 'base') AS folder", "*")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("folder", "file_id", "line")
        .write.options(**NO_SUCCESS_MARKER)
        .partitionBy("folder", "file_id")
        .text(staging_folder.path)
    )

    undated_folder = staging_folder / "folder=base"
    undated_folder.make_folder()
    undated_folder.move_to(base_folder)
    for name in staging_folder.names():
        (staging_folder / name).move_to(base_folder / name.removeprefix("folder="))
    return LandingZone(base_folder, feed)
