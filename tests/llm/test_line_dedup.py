"""Tests for line deduplication, compared with a dict-based reference implementation."""

from dockside.llm import queries
from dockside.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import (
    ascii_lower,
    assert_matches_reference_sql,
    make_documents_df,
)
from tests.rows import nulls_first, values


def check(spark, rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\x0b\f\r"))

    first_doc_by_line, expected = {}, []
    for doc_id, text in sorted(rows, key=nulls_first):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalise(line)) < 10
            or first_doc_by_line.setdefault(normalise(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    deduplicated_df = drop_repeated_lines(make_documents_df(spark, rows))
    actual = values(deduplicated_df, "doc_id", "text", "n_lines", "n_dropped")
    assert actual == sorted(expected, key=nulls_first)


def test_handles_edge_case_rows(spark):
    ten_chars = "ten signs\U0001f4e6"
    nine_chars = "nine sig\U0001f4e6"
    rows = [
        (-1, f"{ten_chars}\n{ten_chars}\n{nine_chars}\nécole du soir\n"),
        (
            2,
            f"\x0b {ten_chars.upper()}\r\n{nine_chars}\nÉcole du soir\n\n\xa0{ten_chars}",
        ),
        (3, ten_chars),
        (3, ten_chars),
        (3, f"same id, other text\n{ten_chars}"),
        (4, None),
        (5, ""),
        (None, ten_chars),
    ]
    check(spark, rows)


def test_handles_high_frequency_line_and_long_document(spark):
    rows = [
        (n, f"line number {n}\nthe hot footer\nthe hot footer") for n in range(1, 900)
    ]
    long_text = "\n".join(f"line number {n * 37 % 20_000}" for n in range(20_000))
    check(spark, [*rows, (500_000, long_text)])


def test_bitmap_omits_words_with_no_dropped_lines(spark):
    lines = ["repeated line" if n in (63, 200) else "" for n in range(1000)]
    bitmaps_df = build_keep_bitmaps(
        make_documents_df(spark, [(1, "repeated line"), (2, "\n".join(lines))])
    )
    assert values(bitmaps_df, "doc_id", "bitmap") == [
        (2, [(0, 2**63 - 1), (2, ~(1 << 8))])
    ]


def test_handles_empty_input(spark):
    check(spark, [])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.line_dedup(spark, sample_dir), "line_dedup", sample_dir
    )
