"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from dockside.llm.queries import read_table, load_word_tokenizer
from dockside.sources.scratch import stage
from tests.llm.corpus import prose
from tests.rows import make_df, values

FOOTER = "All rights reserved."


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (n, text, None, "ab"[n % 2], len(text or "")) for n, text in enumerate(texts)
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    docs_df.selectExpr(
        "*", "'extra' AS kept", "'extra' AS n_lines", "'extra' AS pass_no"
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    high_quality_texts = [prose(n, 100) for n in range(40)]
    texts = [f"{text}\n{FOOTER}" for text in high_quality_texts] + [
        f"{high_quality_texts[3]} again",
        None,
    ]
    texts += [f"spam{n} " * 150 for n in range(6)]
    data_dir = write_corpus(
        spark, tmp_path, texts, [*((n, 1) for n in range(30)), (42, 0), (43, 0)]
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, run_stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(stage(run_stage(spark, stage_dfs[-1], data_dir)))
    _, filtered_df, cleaned_df, deduplicated_df, mixed_df, encoded_df = stage_dfs

    assert values(filtered_df, "doc_id", "text") == list(enumerate(texts[:41]))
    assert values(
        cleaned_df.filter(f"text LIKE '%{FOOTER}' OR n_chars != length(text)"), "doc_id"
    ) == [(0,)]
    assert values(deduplicated_df, "doc_id") == [(n,) for n in range(40)]
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"a": 13, "b": 27}, abs=1
    )
    assert set(values(mixed_df, "kept", "n_lines", "pass_no")) == {("extra",) * 3}
    encode = load_word_tokenizer().encode
    expected = [
        (doc_id, encode(text).ids)
        for doc_id, text in values(mixed_df, "doc_id", "text")
    ]
    assert values(encoded_df, "doc_id", "ids") == expected


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
