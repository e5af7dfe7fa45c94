"""Idempotent upserts to a stored table. Only affected partitions are rewritten."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dockside.operators.joins import semi_join, anti_join
from dockside.operators.latest import get_latest_per_key
from dockside.sources.table import StoredTable, Table, schemas_match

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def upsert(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    combine: CombineFn | None = None,
    *,
    gather: bool = True,
) -> StoredTable:
    """Merge a batch with one row per key, fully replacing matched rows and inserting new keys."""
    return replace_keys(
        table, batch_df.selectExpr(*key), batch_df, combine, gather=gather
    )


def upsert_if_newer(
    table: Table, batch_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> StoredTable:
    """Upsert a batch, keeping existing rows that `get_latest_per_key` ranks above incoming ones."""
    return upsert(
        table,
        batch_df,
        key,
        lambda old_df, new_df: get_latest_per_key(
            old_df.unionByName(new_df), key, order_by
        ),
    )


def replace_keys(
    table: Table,
    keys_df: DataFrame,
    batch_df: DataFrame,
    combine: CombineFn | None = None,
    *,
    gather: bool = True,
) -> StoredTable:
    """Replace the existing rows that match `keys_df` with `batch_df`, keeping all other rows.

    The table is created if it doesn't exist. Otherwise its schema evolves to match the batch: new
    columns are null in retained rows, and columns missing from the batch are dropped. A schema
    change rewrites every file, so that all Parquet readers see the same columns.

    Args:
        table: the target table.
        keys_df: distinct key values, including every key in the batch. Matching is null-safe, so
            reruns never create duplicates. Keys with no row in the batch are deleted.
        batch_df: the new rows. It and `keys_df` are read more than once, so stage them if they are
            expensive to compute.
        combine: takes the matched existing rows and the batch, and returns the rows to write, with
            the batch's columns. If omitted, the batch is written unchanged.
        gather: whether to shuffle the new rows by table partition to produce fewer files. Disabling
            it speeds up a large batch with few partitions, as all its tasks write in parallel.
    """
    if not (stored_table := table.recover()):
        return table.overwrite(
            combine(batch_df.limit(0), batch_df) if combine else batch_df, gather=gather
        )

    if schemas_match(stored_table.schema, batch_df.schema):
        partitions = _get_affected_partitions(stored_table, keys_df, batch_df)
        existing_df = stored_table.read(partitions)
    else:
        partitions = stored_table.partitions()
        existing_df = _align_to_schema(stored_table.read(), batch_df.schema)
    merged_df = (
        combine(semi_join(existing_df, keys_df), batch_df) if combine else batch_df
    )
    return table.replace_partitions(
        merged_df, partitions, anti_join(existing_df, keys_df), gather=gather
    )


def _get_affected_partitions(
    stored_table: StoredTable, keys_df: DataFrame, batch_df: DataFrame
) -> set[str]:
    columns = stored_table.layout.deciding_columns
    if set(columns) <= set(keys_df.columns):
        return stored_table.layout.partitions_of(keys_df)
    partition_values_df = (
        stored_table.lookup(keys_df).select(*columns).union(batch_df.select(*columns))
    )
    return stored_table.layout.partitions_of(partition_values_df)


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    existing_columns = set(df.columns)
    return df.select(
        *(
            (col(f.name) if f.name in existing_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.toNullable()
        )
    )
