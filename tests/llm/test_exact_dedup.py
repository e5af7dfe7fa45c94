"""Tests for exact deduplication, compared with a dict-based reference implementation."""

from collections import defaultdict
from itertools import product

from dockside.llm import queries
from dockside.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpus import (
    ascii_lower,
    assert_matches_reference_sql,
    make_documents_df,
)
from tests.rows import nulls_first, values


def check(spark, rows, **options):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, "extra") for doc_id in ids
        ]
    marked_df = mark_exact_duplicates(make_documents_df(spark, rows), **options)
    actual = values(marked_df, "doc_id", "keep_id", "group_size", "kept", "version")
    assert actual == sorted(expected, key=nulls_first)


def test_distinguishes_texts_differing_in_one_block_or_length_under_skew(spark):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("abA", repeat=length)
    ]
    check(spark, list(enumerate(texts + ["the hot text"] * 1500)), block_bytes=2)


def test_handles_edge_case_rows(spark):
    long_text = "é" * 40_000
    texts = [
        None,
        "",
        " ",
        "É",
        "é",
        "\0",
        "\0\0",
        long_text,
        long_text,
        long_text[1:] + "e",
    ]
    duplicate_id_rows = [(20, "twice"), (20, "twice"), (20, "other"), (7, long_text)]
    rows = [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, "TWICE"),
        (None, "alone"),
        (-(2**63), None),
    ]
    check(spark, rows, block_bytes=20_001)


def test_handles_empty_input(spark):
    check(spark, [])


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_reference_sql(result_df, "exact_duplicates", sample_dir)
