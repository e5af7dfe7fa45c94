"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id
(the `name` column). Adjacent pairs of ids are then assigned ids the same way, level by level, until
each text has a single id. Hashes only select the sort bucket, so different texts never collide.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from dockside.functions.expressions import alias_exprs
from dockside.llm.documents import (
    AS_ROW_KEY,
    ROW_KEY,
    join_annotations,
    lowercase_ascii,
)
from dockside.operators.joins import union_all
from dockside.operators.skew import SAMPLE_FRACTION, HotKeys, salted_join
from dockside.sources.scratch import stage, stage_with_metrics

# `copies` counts identical rows, `width` is the text's block count, `position` is the block index.
_BLOCK_COLUMNS = (*ROW_KEY, "copies", "width", "position")
_TEXT_ID_COLUMNS = ("level", "name")

# A block id packs the value's rank within its bucket (high bits) and the bucket (low 32 bits).
_BLOCK_ID_EXPR = "shiftleft(bigint(dense_rank() OVER (PARTITION BY bucket ORDER BY value)), 32) + bucket"


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking the largest id per duplicate group as kept.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty.
    Repeated rows each count towards `group_size` and get the same result. A row with a null id is
    kept only if every id in its group is null.
    """
    text_ids = stage(assign_text_ids(docs, block_bytes))
    groups = text_ids.groupBy(*_TEXT_ID_COLUMNS).agg(
        *alias_exprs(keep_id="max(doc_id)", group_size="sum(copies)")
    )
    duplicates = salted_join(
        text_ids, groups.filter("group_size > 1"), _TEXT_ID_COLUMNS, spread_by=ROW_KEY
    )
    keep_id = "coalesce(found.keep_id, doc.doc_id)"
    return join_annotations(
        docs,
        duplicates,
        keep_id=keep_id,
        group_size="coalesce(found.group_size, 1)",
        kept=f"doc.doc_id <=> {keep_id}",
    )


def assign_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per distinct document, with a `(level, name)` id shared only by equal texts."""
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be positive: {block_bytes}")
    completed: list[DataFrame] = []
    pending = docs
    build_blocks = partial(_split_into_blocks, size=block_bytes)
    while True:
        block_ids, metrics = stage_with_metrics(
            _assign_block_ids(pending, build_blocks), open="count_if(width > 1)"
        )
        completed.append(
            block_ids.filter("width = 1").withColumn("level", lit(len(completed)))
        )
        if not metrics["open"]:
            by_document = union_all(completed).groupBy(*ROW_KEY, *_TEXT_ID_COLUMNS)
            return by_document.agg(*alias_exprs(copies="sum(copies)"))
        pending = block_ids.filter("width > 1")
        build_blocks = _pair_adjacent_blocks


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    texts = docs.selectExpr(
        *AS_ROW_KEY, f"binary(coalesce({lowercase_ascii('text')}, '')) AS content"
    )
    width_expr = f"(greatest(length(content), 1) + {size - 1}) div {size} AS width"
    blocks_expr = f"transform(sequence(0, width - 1), i -> substring(content, i * {size} + 1, {size}))"
    return texts.selectExpr("*", width_expr).selectExpr(
        *ROW_KEY,
        "1L AS copies",
        "width",
        f"posexplode({blocks_expr}) AS (position, value)",
    )


def _pair_adjacent_blocks(names: DataFrame) -> DataFrame:
    pair_members = names.selectExpr(
        *ROW_KEY,
        "copies",
        "name",
        "position % 2 = 0 AS is_left",
        "(width + 1) div 2 AS width",
        "position div 2 AS position",
    )
    # Block ids are never 0, so 0 pads the last pair when the block count is odd.
    pair_expr = "struct(max(if(is_left, name, NULL)), coalesce(max(if(is_left, NULL, name)), 0))"
    return pair_members.groupBy(*ROW_KEY, "width", "position").agg(
        *alias_exprs(copies="sum(if(is_left, copies, 0))", value=pair_expr)
    )


def _assign_block_ids(
    df: DataFrame, build_blocks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign ids to `build_blocks(df)`. Hot values get negative ids from a lookup, not the sort."""
    sample = df.filter(f"pmod(xxhash64(doc_id), {round(1 / SAMPLE_FRACTION)}) = 0")
    blocks = build_blocks(df)
    hot_keys = HotKeys.of_sample(build_blocks(sample), ["value"]).table
    bucket_expr = "shiftrightunsigned(xxhash64(value), 32)"
    if hot_keys is None:
        return blocks.selectExpr("*", f"{bucket_expr} AS bucket").selectExpr(
            *_BLOCK_COLUMNS, f"{_BLOCK_ID_EXPR} AS name"
        )

    hot_keys = hot_keys.selectExpr("value", f"{bucket_expr} AS bucket").selectExpr(
        "value", f"-({_BLOCK_ID_EXPR}) AS known"
    )
    bucketed = blocks.join(broadcast(hot_keys), "value", "left").selectExpr(
        *_BLOCK_COLUMNS,
        "known",
        f"if(known IS NULL, {bucket_expr}, -1 - abs(bigint(hash(doc_id, position)))) AS bucket",
        "if(known IS NULL, value, NULL) AS value",
    )
    return bucketed.selectExpr(
        *_BLOCK_COLUMNS, f"coalesce(known, {_BLOCK_ID_EXPR}) AS name"
    )
