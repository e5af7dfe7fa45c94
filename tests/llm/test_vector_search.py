"""Tests for top-k vector search against a brute-force reference."""

import random

import pytest

from dockside.llm import queries
from dockside.llm.vector_search import quantise, search_top_k
from tests.llm.corpus import assert_matches_reference_sql
from tests.rows import make_df, values


def check(spark, rows, k, **options):
    valid_rows = [
        (i, v) for i, v in rows if i is not None and v is not None and None not in v
    ]
    vectors = dict(sorted(valid_rows, reverse=True))
    expected = []
    for query_id in sorted(i for i in vectors if i % 10 == 0):
        dot_products = {
            i: sum(map(int.__mul__, vectors[query_id], v)) for i, v in vectors.items()
        }
        scores = {
            i: min(max(p, -(2**63)), 2**63 - 1)
            for i, p in dot_products.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    df = make_df(spark, "vec_id long, vector array<long>", rows).selectExpr(
        "*", "0 AS block"
    )
    assert (
        values(search_top_k(df.filter("vec_id % 10 = 0"), df, k, **options)) == expected
    )


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_search_is_exact_at_any_bit_width(spark, bits):
    rng = random.Random(bits)
    vectors = [[rng.randint(-9, 9) ** 3 for _ in range(6)] for _ in range(200)]
    check(
        spark,
        list(enumerate(vectors + [vectors[0]] * 100)),
        7,
        bits=bits,
        block_components=500,
    )


def test_search_handles_edge_case_vectors_and_ids(spark):
    vectors = [
        [1, 2],
        [],
        [5],
        [1, 2, 3],
        None,
        [None, 1],
        [2**62, 2**62],
        [-(2**63), 1],
        [0, 0],
    ]
    extra_rows = [
        (10, [2**62, -1]),
        (20, []),
        (3, [1, 2, 3]),
        (2, [4]),
        (None, [9, 9]),
        (-10, [1, 1]),
    ]
    check(spark, [*enumerate(vectors), *extra_rows], k=20)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(1, [1])]], ids=["empty", "alone", "no query"]
)
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    check(spark, rows, k=3)


def test_quantise_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [[-0.001, 0.5], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = make_df(
        spark, "vec_id long, embedding array<float>", list(enumerate(embeddings))
    )
    assert values(quantise(df, 64)) == [(0, [-1, 32]), (1, [])]


def test_nearest_vectors_matches_reference_sql(spark, large_sample_dir):
    result = queries.nearest_vectors(spark, large_sample_dir)
    assert_matches_reference_sql(result, "nearest_vectors", large_sample_dir)
