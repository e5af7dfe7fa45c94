"""Tests for table upserts, partition handling, schema evolution and write recovery."""

import os
from datetime import date
from pathlib import Path

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from dockside.operators.upsert import replace_keys, upsert
from dockside.sources.files import Location
from dockside.sources.layout import PartitionLayout
from dockside.sources.scratch import create_scratch_folder, stage, staging_scope
from dockside.sources.table import Table, IncompleteWriteError
from tests.rows import list_parquet_files, day, make_df, nulls_first, values
from tests.work import count_shuffled_rows

SCHEMA_DDL = "key string, day date, value int"
STORED_ROWS = [(None, day(0), 0), ("a", day(0), 1), ("b", day(1), 2), ("c", None, 3)]

days = st.sampled_from(
    [None, day(0), day(1), day(9), date(1, 1, 1), date(9999, 12, 31)]
)
batches = st.dictionaries(
    st.sampled_from([None, "", "a", "A"]), st.tuples(days, st.integers(0, 9))
)
layouts = st.builds(
    PartitionLayout,
    st.just("day"),
    st.sampled_from([None, "day", "week", "month"]),
    st.just(("key",)),
    st.sampled_from([None, 3]),
)


@pytest.fixture
def table(spark, lake):
    seeded_table = Table(lake / "things", PartitionLayout("day"))
    seeded_table.overwrite(make_df(spark, SCHEMA_DDL, STORED_ROWS))
    return seeded_table


def read_with_plain_spark(table):
    """Read the table's Parquet files directly, bypassing the `Table` API."""
    return table.location.spark.read.parquet(table.location.path)


def collect_with_plain_spark(table):
    return values(read_with_plain_spark(table), "key", "day", "value")


@given(st.lists(batches, min_size=2, max_size=3), layouts)
def test_upsert_keeps_latest_row_per_key_and_is_idempotent(spark, updates, layout):
    table = Table(create_scratch_folder(spark, "test") / "t", layout)
    expected = {}
    for update in [*updates, updates[-1]]:
        rows_by_key = {key: (key, *rest) for key, rest in update.items()}
        upsert(table, make_df(spark, SCHEMA_DDL, list(rows_by_key.values())), ["key"])
        expected |= rows_by_key
    assert (
        values(table.read())
        == collect_with_plain_spark(table)
        == sorted(expected.values(), key=nulls_first)
    )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_parquet_files(table.location)
    merged = upsert(table, make_df(spark, SCHEMA_DDL, [("b", day(-1), 9)]), ["key"])
    changed_partitions = {
        os.path.dirname(file)
        for file in files_before ^ list_parquet_files(table.location)
    }
    assert changed_partitions == {f"day={day(1)}", f"day={day(-1)}"}
    assert merged.last_date("day") == day(0)


def test_upsert_does_not_shuffle_unchanged_rows(spark, table):
    table.overwrite(
        make_df(spark, SCHEMA_DDL, [(str(n), day(0), n) for n in range(1000)])
    )
    batch_df = stage(make_df(spark, SCHEMA_DDL, [("7", day(0), -1)]))
    assert count_shuffled_rows(spark, lambda: upsert(table, batch_df, ["key"])) < 100
    assert values(table.read(), "value") == [(n,) for n in range(-1, 1000) if n != 7]


def test_replaced_rows_are_not_visible_to_duckdb(spark, table):
    upsert(table, make_df(spark, SCHEMA_DDL, [("b", day(2), 9)]), ["key"])
    actual = duckdb.sql(
        f"SELECT value FROM '{table.location}/*/*.parquet' ORDER BY 1"
    ).fetchall()
    assert actual == [(0,), (1,), (3,), (9,)]


def test_replace_keys_deletes_keys_without_replacement_rows(spark, table):
    keys_df = make_df(spark, "key string", [(None,), ("b",), ("c",)])
    replace_keys(table, keys_df, make_df(spark, SCHEMA_DDL, [("c", None, 9)]))
    assert collect_with_plain_spark(table) == [("a", day(0), 1), ("c", None, 9)]


def test_dropped_column_is_removed_from_parquet_files(spark, table):
    upsert(
        table,
        make_df(spark, "key string, day date, note string", [("b", day(1), "x")]),
        ["key"],
    )
    merged_schema_df = spark.read.option("mergeSchema", True).parquet(
        table.location.path
    )
    assert merged_schema_df.columns == ["key", "note", "day"]
    assert values(merged_schema_df, "key", "note") == [
        (None, None),
        ("a", None),
        ("b", "x"),
        ("c", None),
    ]

    upsert(table, make_df(spark, SCHEMA_DDL, [("b", day(1), 9)]), ["key"])
    assert values(read_with_plain_spark(table), "value") == [
        (None,),
        (None,),
        (None,),
        (9,),
    ]


def test_column_type_change_casts_existing_rows(spark, table):
    upsert(
        table,
        make_df(spark, "key string, day date, value string", [("b", day(1), "x")]),
        ["key"],
    )
    assert values(read_with_plain_spark(table), "value") == [
        ("0",),
        ("1",),
        ("3",),
        ("x",),
    ]


def test_overwrite_replaces_all_rows_and_schema(spark, table):
    table.overwrite(make_df(spark, "day date, other int", [(day(5), 1)]))
    assert values(
        spark.read.option("mergeSchema", True).parquet(table.location.path)
    ) == [(1, day(5))]


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "value", expr("if(key = 'b', raise_error('lost'), value)")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert (
        values(Table(table.location).read())
        == collect_with_plain_spark(table)
        == STORED_ROWS
    )


@pytest.mark.parametrize("description_is_torn", [False, True])
def test_upsert_recovers_write_interrupted_between_partitions(
    spark, table, description_is_torn
):
    class InterruptedTable(Table):
        def write_partitions(self, df, stored):
            super().write_partitions(df.filter(col("day") == day(0)), stored)
            raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError, match="stopped"):
        upsert(
            InterruptedTable(table.location),
            make_df(spark, SCHEMA_DDL, [("a", day(1), 9)]),
            ["key"],
        )
    if description_is_torn:
        (table.location / "_table.json").write_text('{"version"')
    assert "a" not in [key for key, _, _ in collect_with_plain_spark(table)]
    with pytest.raises(IncompleteWriteError):
        table.read()

    upsert(table, make_df(spark, SCHEMA_DDL, [("c", None, 8)]), ["key"])
    assert collect_with_plain_spark(table) == [
        STORED_ROWS[0],
        ("a", day(1), 9),
        STORED_ROWS[2],
        ("c", None, 8),
    ]


def test_overwrite_preserves_unrelated_files_in_table_directory(spark, table):
    readme_path = Path(table.location.path, "_readme.txt")
    readme_path.write_text("kept")
    table.overwrite(make_df(spark, SCHEMA_DDL, []))
    assert (readme_path.read_text(), collect_with_plain_spark(table)) == ("kept", [])


def test_failed_creation_is_retryable_but_external_data_is_never_overwritten(
    spark, lake
):
    df = make_df(spark, SCHEMA_DDL, STORED_ROWS)
    table = Table(lake / "new", PartitionLayout("day"))
    with pytest.raises(PySparkException):
        table.overwrite(df.repartition(2).filter("raise_error(key) IS NULL"))
    df.write.parquet(table.location.path, "append", "day")
    table.overwrite(df.filter("key = 'a'"))
    assert collect_with_plain_spark(table) == [STORED_ROWS[1]]

    external_table = Table(lake / "foreign", PartitionLayout("day"))
    df.write.parquet(external_table.location.path, partitionBy="day")
    with pytest.raises(FileExistsError):
        upsert(external_table, df.limit(1), ["key"])
    assert collect_with_plain_spark(external_table) == STORED_ROWS


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(
            make_df(spark, SCHEMA_DDL, [("z", day(1), 9)]), [f"day={day(0)}"]
        )
    assert values(table.read()) == STORED_ROWS


def test_since_prunes_earlier_partitions(spark, lake):
    weekly_table = Table(lake / "weekly", PartitionLayout("day", "week"))
    weekly_table.overwrite(
        make_df(spark, "day date", [(None,), *((day(n),) for n in range(28))])
    )
    recent_df = weekly_table.current().since("day", day(20))
    assert (recent_df.count(), len(recent_df.inputFiles())) == (8, 2)


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        scoped_files = stage(spark.range(3)).inputFiles()
    assert scoped_files and not any(
        Location(spark, file).exists() for file in scoped_files
    )
    assert outer_df.count() == 3
