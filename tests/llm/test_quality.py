"""Tests for quality selection: accuracy on held-out labels and the sampling distribution."""

import pytest

from dockside.llm import queries
from dockside.llm.quality import resample
from tests.llm.corpus import make_documents_df, get_physical_plan, prose
from tests.rows import make_df, values


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, data, request
):
    data_dir = request.getfixturevalue(data)
    labels_df = queries.read_labels(spark, data_dir, "quality")
    resampled_df = resample(
        queries.read_table(spark, data_dir, "documents"),
        labels_df.filter("doc_id % 4 > 0"),
    )
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.selectExpr("label", "int(kept)")
        .groupBy("label")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.985 and keep_rates[0] < 0.1
    assert "Exchange" not in get_physical_plan(resampled_df)


def test_equal_weights_produce_uniform_sample_of_size_k(spark):
    docs_df = make_documents_df(spark, [(n, "the same") for n in range(2000)])
    empty_labels_df = make_labels_df(spark, [])

    def sample_doc_ids(seed):
        return {
            n
            for (n,) in values(
                resample(docs_df, empty_labels_df, k=500, seed=seed).filter("kept"),
                "doc_id",
            )
        }

    first_sample = sample_doc_ids(seed=1)
    assert len(first_sample) == 500 and first_sample == sample_doc_ids(seed=1)
    assert len(first_sample & sample_doc_ids(seed=2)) == pytest.approx(500 / 4, abs=30)


def test_handles_edge_case_rows(spark):
    high_quality_rows = [(n, prose(n, 200)) for n in range(40)]
    repetitive_rows = [(100 + n, f"s{n} " * 200) for n in range(8)]
    edge_case_rows = [
        (200, None),
        (201, " \n"),
        (None, prose(50, 99)),
        (203, prose(51, 300_000)),
        high_quality_rows[0],
    ]
    labels = [
        *((n, 1) for n in range(30)),
        (100, 0),
        (101, 0),
        (0, 1),
        (102, None),
        (None, 0),
        (200, 1),
    ]
    resampled_df = resample(
        make_documents_df(
            spark, high_quality_rows + repetitive_rows * 30 + edge_case_rows
        ),
        make_labels_df(spark, labels),
    )
    assert {n for (n,) in values(resampled_df.filter("NOT kept"), "doc_id")} == {
        *range(100, 108),
        200,
        201,
    }
    assert (
        values(resampled_df.filter("doc_id = 0"), "kept", "label")
        == [(True, "extra")] * 2
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0)]], ids=["none", "only good", "only poor"]
)
def test_keeps_all_documents_when_labels_have_fewer_than_two_classes(spark, labels):
    docs_df = make_documents_df(spark, [(n, prose(n, 50)) for n in range(5)])
    assert (
        values(resample(docs_df, make_labels_df(spark, labels)), "kept")
        == [(True,)] * 5
    )


def test_handles_empty_input(spark):
    assert (
        values(
            resample(make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])),
            "kept",
        )
        == []
    )
