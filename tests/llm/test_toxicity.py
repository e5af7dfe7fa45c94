"""Tests for toxicity scoring. "Blort" and "snarg" are synthetic placeholders for toxic words."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dockside.llm import queries, toxicity
from tests.llm.corpus import make_documents_df, prose
from tests.rows import make_df, values


def fit_toxicity_model(spark, texts, labels, **options):
    labels_df = make_df(spark, "doc_id long, label int", list(enumerate(labels)))
    return toxicity.fit(
        make_documents_df(spark, list(enumerate(texts))), labels_df, **options
    )


def make_toxic_text(seed):
    return f"{prose(seed, 20)} blort {prose(-seed, 20)} snarg {prose(seed + 900, 20)}"


TEXTS = (
    [make_toxic_text(n) for n in range(30)]
    + [prose(n, 60) for n in range(30, 230)]
    + [None, "x"]
)
LABELS = [1] * 30 + [0] * 200 + [0, None]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(spark, TEXTS, LABELS)


@pytest.fixture(scope="module")
def probabilities(spark):
    """Return a per-class lookup of P(word | previous word) based on the full bigram table."""
    training_df = make_df(
        spark, "text string, label int", list(zip(TEXTS, LABELS, strict=True))
    )
    models = toxicity.fit_language_models(training_df.where("label IS NOT NULL"))
    bigram_masses = (
        models.bigrams.toArrow().to_pandas().set_index("bigram")[["ordinary", "toxic"]]
    )

    def get_probabilities(previous_ids, word_ids):
        observed_masses = bigram_masses.reindex(
            previous_ids * len(models.backoff_mass) + word_ids, fill_value=0
        )
        return models.probabilities(
            previous_ids, word_ids, observed_masses.to_numpy().T
        )

    return get_probabilities


def test_conditional_probabilities_are_positive_and_sum_to_one(model, probabilities):
    word_ids = np.arange(len(model.word_ratio))
    for previous_id in word_ids:
        probs = probabilities(np.full_like(word_ids, previous_id), word_ids)
        assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx([1, 1], abs=1e-4)


def test_scores_match_full_bigram_table(spark, model, probabilities):
    texts = [*TEXTS[20:40], make_toxic_text(700), prose(701, 80), "unseen blort"]
    tokens, word_ids = toxicity._encode_word_ids(
        pa.array(texts), pd.Index(model.vocabulary)
    )
    non_toxic_log_probs, toxic_log_probs = np.log(
        probabilities(tokens.previous(word_ids, toxicity._TEXT_START), word_ids)
    )
    expected = (
        tokens.sum_per_text(toxic_log_probs - non_toxic_log_probs) / tokens.counts
    )
    actual = values(
        model.score(make_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        "log_ratio",
    )
    assert [ratio for _, ratio in actual] == pytest.approx(expected, abs=1e-6)


def test_detects_rare_toxic_word_and_phrase_in_large_vocabulary(spark):
    rng = random.Random(0)
    common_words = [f"c{n}" for n in range(600)]
    # About 150,000 words and 300,000 bigrams each occur more often than the rare toxic terms.
    filler_words = [f"{n:05x}" for n in range(150_000)] * 8 + rng.choices(
        common_words, k=4_000_000
    )
    non_toxic_texts = [
        " ".join(filler_words[n : n + 10_000])
        for n in range(0, len(filler_words), 10_000)
    ]
    non_toxic_texts += [f"c{n} wet c{n} sock" for n in range(600)]
    toxic_texts = [
        f"c{n} {toxic_term}" for n in range(6) for toxic_term in ("snarg", "wet sock")
    ]
    toxic_texts += [
        " ".join([*rng.choices(common_words, k=60), "blort"]) for _ in range(300)
    ]
    model = fit_toxicity_model(
        spark,
        toxic_texts + non_toxic_texts,
        [1] * len(toxic_texts) + [0] * len(non_toxic_texts),
    )
    texts = ["c77 snarg", "c77 wet sock", "c77 sock c78 wet"]
    scored_df = model.score(make_documents_df(spark, list(enumerate(texts))))
    assert values(scored_df, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 0)]


def test_bigram_ids_do_not_collide_with_millions_of_words(spark):
    text_expr = (
        "array_join(transform(sequence(0, 999), n -> conv(id * 1000 + n, 10, 36)), ' ')"
    )
    models = toxicity.fit_language_models(
        spark.range(2200).selectExpr(f"{text_expr} AS text", "0 AS label")
    )
    second_word_count_expr = f"count(DISTINCT bigram % {len(models.backoff_mass)})"
    assert len(models.vocabulary) == 2_200_000
    assert models.bigrams.selectExpr("count(*)", second_word_count_expr).first() == (
        2_200_000,
        2_200_000,
    )


def test_scores_all_edge_case_rows_and_flags_only_toxic_text(spark, model):
    long_text = prose(600, 200_000)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "unseen 小箱"),
        (5, long_text),
        (None, prose(601, 50)),
    ]
    toxic_rows = [
        (6, "BLORT, snarg!"),
        (6, "BLORT, snarg!"),
        (7, f"{long_text}{' blort w1' * 8000}"),
    ]
    scored_df = model.score(
        make_documents_df(spark, non_toxic_rows + toxic_rows)
    ).where("score BETWEEN 0 AND 1")
    assert [p for _, p in values(scored_df, "doc_id", "predicted")] == [0] * 6 + [1] * 3


def test_detects_unseen_inflection_of_toxic_word_by_stem(spark, model):
    assert values(
        model.score(make_documents_df(spark, [(1, "w1 blorting w2")])), "predicted"
    ) == [(1,)]


def test_words_with_same_contexts_in_both_classes_score_neutral(spark):
    rng = random.Random(0)
    common_words = [f"c{n}" for n in range(12)]
    texts = [make_toxic_text(n) for n in range(30)] + [
        prose(n, 200) for n in range(30, 400)
    ]
    padded_texts = [
        " ".join([text, *rng.choices(common_words, k=150)]) for text in texts
    ]
    scored_df = fit_toxicity_model(spark, padded_texts, [1] * 30 + [0] * 370).score(
        make_documents_df(spark, [(1, "c1 c2 c3")])
    )
    assert scored_df.first().log_ratio == pytest.approx(0, abs=0.05)


def test_duplicate_toxic_documents_do_not_bias_neutral_words(spark):
    texts = [make_toxic_text(n) for n in range(30)] + [
        "blort at the quiet harbour snarg"
    ] * 300
    model = fit_toxicity_model(
        spark, texts + [prose(n, 60) for n in range(30, 400)], [1] * 330 + [0] * 370
    )
    scored_df = model.score(make_documents_df(spark, [(1, "at the quiet harbour")]))
    assert values(scored_df, "predicted") == [(0,)]


@pytest.mark.parametrize(
    "labels", [[], [0, 0], [1, 1]], ids=["none", "ordinary", "toxic"]
)
def test_model_trained_on_single_class_predicts_that_class(spark, labels):
    scored_df = fit_toxicity_model(spark, ["a b", "c"][: len(labels)], labels).score(
        make_documents_df(spark, [(9, "a d")])
    )
    assert values(scored_df, "predicted") == [(max(labels, default=0),)]


def test_handles_empty_input(spark, model):
    assert values(model.score(make_documents_df(spark, [])), "score") == []


def test_held_out_accuracy(spark, large_sample_dir):
    scored_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled_df = scored_df.join(
        queries.read_labels(spark, large_sample_dir, "toxic"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("label").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
