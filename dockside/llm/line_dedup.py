"""Line-level deduplication across documents.

Line hashes are range-partitioned and sorted by document and position, so each line's first
occurrence precedes its duplicates. The result is a compressed bitmap per document; the text itself
is never sorted.

A bitmap has one bit per line, set if the line is kept, packed into 64-bit words. It is run-length
encoded as a list of `(skipped, bits)`: a count of all-ones words followed by one literal word.
Lines past the end of the list are kept too, so a document with no dropped lines needs no bitmap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dockside.functions.expressions import alias_exprs, quoted
from dockside.llm.documents import (
    AS_ROW_KEY,
    ROW_KEY,
    WHITE_SPACE,
    join_annotations,
    lowercase_ascii,
)
from dockside.operators.skew import HotKeys
from dockside.sources.scratch import stage


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Take repeated lines out of `text`, and add `n_lines` (before) and `n_dropped`.

    See `keep_bitmaps` for the rule and `apply_bitmaps` for the result.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length))


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `bitmap` and `n_dropped` for each document with at least one dropped line.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least `min_length` code points is kept only in the lowest-id
    document containing it, which retains every occurrence. Rows with the same id are treated as one
    document, and rows with a null id are ignored.
    """
    words = (
        _find_duplicate_lines(stage(_hash_lines(docs, min_length)))
        .groupBy(*ROW_KEY, *alias_exprs(word="position div 64"))
        .agg(*alias_exprs(dropped="bit_or(shiftleft(1L, position % 64))"))
    )
    words_per_doc = words.groupBy(*ROW_KEY).agg(
        *alias_exprs(
            words="sort_array(collect_list(struct(word, ~dropped AS bits)))",
            n_dropped="sum(bit_count(dropped))",
        )
    )
    skipped_expr = "int(w.word - coalesce(get(words, i - 1).word + 1, 0))"
    bitmap_expr = (
        f"transform(words, (w, i) -> struct({skipped_expr} AS skipped, w.bits AS bits))"
    )
    return words_per_doc.selectExpr(*ROW_KEY, "n_dropped", f"{bitmap_expr} AS bitmap")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter `text` to the lines its bitmap keeps, and add `n_lines` and `n_dropped`.

    Every row is returned. Null text counts as one empty line and becomes an empty string.
    """
    words_expr = "flatten(transform(bitmap, r -> array_append(array_repeat(-1L, r.skipped), r.bits)))"
    lines_expr = r"split(coalesce(doc.text, ''), '\n')"
    keep_condition = (
        "coalesce(bit_get(get(found.words, int(i div 64)), i % 64) = 1, true)"
    )
    return join_annotations(
        docs,
        bitmaps.selectExpr(*ROW_KEY, "n_dropped", f"{words_expr} AS words"),
        text=rf"array_join(filter({lines_expr}, (line, i) -> {keep_condition}), '\n')",
        n_lines=f"bigint(size({lines_expr}))",
        n_dropped="coalesce(found.n_dropped, 0)",
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.filter("doc_id IS NOT NULL")
        .selectExpr(*AS_ROW_KEY, "text")
        .selectExpr(*ROW_KEY, r"posexplode(split(text, '\n')) AS (position, line)")
        .selectExpr(*ROW_KEY, "position", f"btrim(line, {quoted(WHITE_SPACE)}) AS line")
        .filter(f"length(line) >= {min_length}")
        .selectExpr(
            *ROW_KEY,
            "position",
            f"unhex(left(sha2({lowercase_ascii('line')}, 256), 32)) AS hash",
        )
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    hot_keys = HotKeys.of(lines, ["hash"])
    salted = hot_keys.salt(lines, spread_by=["doc_id"])
    sorted_lines = salted.repartitionByRange("hash", "_salt").sortWithinPartitions(
        "hash", "_salt", "doc_id", "position"
    )
    window_spec = (
        "PARTITION BY hash, _salt ORDER BY doc_id, position ROWS UNBOUNDED PRECEDING"
    )
    with_first_id = sorted_lines.selectExpr(
        "*", f"first(doc_id) OVER ({window_spec}) AS first_id"
    )
    if hot_keys.table is None:
        return with_first_id.filter("doc_id > first_id")
    # Salting spreads a hot line across range partitions, so each needs its global minimum doc_id.
    global_first_ids = (
        salted.filter("_salt > 0")
        .groupBy("hash")
        .agg(*alias_exprs(very_first_id="min(doc_id)"))
    )
    joined = with_first_id.join(broadcast(global_first_ids), "hash", "left")
    return joined.filter("doc_id > least(first_id, very_first_id)")
