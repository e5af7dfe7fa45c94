"""Tests for source mixing.

Apportionment is compared with sequential seat allocation, and mixed output with its targets.
"""

import random
from collections import Counter
from fractions import Fraction

import pytest

from dockside.llm import queries
from dockside.llm.mixing import (
    assign_round_robin_weights,
    apply_mix_plan,
    plan_mix,
    apportion_sainte_lague,
)
from tests.llm.corpus import make_documents_df, prose, split_words
from tests.rows import make_df, values


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows, "source string")


def test_apportionment_matches_sequential_seat_allocation(spark):
    rng, rows, expected = random.Random(0), [], []
    for election in range(40):
        votes = [
            rng.choice([0, 1, 3, 3, 10, 500]) for _ in range(rng.randint(0, 8))
        ] + [7]
        num_seats, seats_by_party = rng.choice([0, 1, 2, 9, 200]), Counter()
        for _ in range(num_seats):
            seats_by_party[
                max(
                    range(len(votes)),
                    key=lambda p: Fraction(votes[p], 2 * seats_by_party[p] + 1),
                )
            ] += 1
        rows += [
            (election, p, v, sum(votes), num_seats, len(votes))
            for p, v in enumerate(votes)
        ]
        expected += [
            (election, party, seats_by_party[party]) for party in range(len(votes))
        ]
    schema = (
        "election int, party int, votes long, all_votes long, seats long, parties long"
    )
    assert (
        values(
            apportion_sainte_lague(make_df(spark, schema, rows), ["election"], "party")
        )
        == expected
    )


def test_redistributes_shortfall_until_no_source_exceeds_capacity(spark):
    source_sizes = {"B": 800, "a": 10, "b": 120, "é": 0, None: 70}
    docs_df = make_corpus_df(
        spark,
        [
            (n, prose(n, size), source)
            for n, (source, size) in enumerate(source_sizes.items())
        ],
    )
    weights_df = assign_round_robin_weights(docs_df, (1, 2, 3))
    assert values(weights_df) == [(None, 2), ("B", 1), ("a", 2), ("b", 3), ("é", 1)]
    assert values(plan_mix(docs_df, weights_df), "source", "target", "taken") == [
        (None, 210, 210),
        ("B", pytest.approx(400), 400),
        ("a", 30, 30),
        ("b", 360, 360),
        ("é", 0, 0),
    ]


def test_skewed_source_is_sharded_and_mix_is_deterministic_per_seed(spark):
    rows = [(n, prose(n, 20 + n % 90), "hot" if n % 4 else "rare") for n in range(800)]
    weights_df = make_df(spark, "source string, weight int", [("hot", 2), ("rare", 3)])

    def build_plan(rows, seed):
        return plan_mix(
            make_corpus_df(spark, rows), weights_df, shard_documents=100, seed=seed
        )

    plan_df = build_plan(rows, seed=1)
    allocations = values(plan_df, "doc_id", "taken")
    assert allocations == values(build_plan(rows[::-1], seed=1), "doc_id", "taken")
    assert allocations != values(build_plan(rows, seed=2), "doc_id", "taken")
    assert plan_df.where("taken % size != 0").count() <= 2 * 8

    word_counts = Counter()
    for source, text in values(
        apply_mix_plan(make_corpus_df(spark, rows), plan_df), "source", "text"
    ):
        word_counts[source] += len(split_words(text))
    assert dict(word_counts) == pytest.approx(
        dict(values(plan_df, "source", "target")), rel=0.02
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x\xa0y\x0bz", "a"),
        (4, "unweighted", "b"),
    ]
    docs_df = make_corpus_df(spark, [*rows, (5, "twice", "a"), (5, "twice", "a")])
    plan_df = plan_mix(
        docs_df, make_df(spark, "source string, weight int", [("a", 1)]), share=1.6
    )
    expected = [(None, 2, 4), (1, 0, 0), (2, 0, 0), (4, 1, 0), (5, 1, 2), (5, 1, 2)]
    assert values(plan_df, "doc_id", "size", "taken") == expected
    assert (
        values(apply_mix_plan(docs_df, plan_df), "doc_id") == [(None,)] * 2 + [(5,)] * 4
    )


@pytest.mark.parametrize("rows", [[], [(1, "", None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    docs_df = make_corpus_df(spark, rows)
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3)))
    assert values(plan_df, "target", "taken") == [(0, 0)] * len(rows)


def test_sample_source_totals_are_within_tolerance_of_targets(spark, sample_dir):
    plan_pdf = queries.source_mix(spark, sample_dir).toArrow().to_pandas()
    source_totals = plan_pdf.groupby("source").agg({"taken": "sum", "target": "max"})
    assert source_totals.taken.to_numpy() == pytest.approx(
        source_totals.target.to_numpy(), rel=0.002
    )
    assert source_totals.target.sum() == pytest.approx(plan_pdf["size"].sum())
    assert (plan_pdf.taken <= 3 * plan_pdf["size"]).all()
