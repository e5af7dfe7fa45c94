"""Tests for near-duplicate grouping, compared with a brute-force pairwise implementation."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dockside.llm import queries
from dockside.llm.chosen_path import _ROUNDS, Forest, _expand_nodes
from dockside.llm.near_dedup import find_near_duplicate_groups
from dockside.llm.shingles import SKETCH_TOKENS
from tests.llm.corpus import (
    ascii_lower,
    assert_matches_reference_sql,
    make_documents_df,
    prose,
    split_words,
)
from tests.rows import nulls_first, values


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


def check(spark, rows, **options):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    keep_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    expected = [
        (i, len(get_shingles(text)), keep_ids.get(i), i == keep_ids.get(i))
        for i, text in rows
    ]
    actual_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), 3, 0.85, **options
    )
    assert values(actual_df) == sorted(expected, key=nulls_first)


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_word_sequence(start, count):
    return " ".join(f"n{number}" for number in range(start, start + count))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = prose(1, 120_000)
    texts = [
        None,
        "",
        " ",
        "a b",
        "A\tB",
        "a",
        "b a",
        "É",
        "é",
        "a a a",
        "a a a a",
        long_text,
        f"{long_text} x",
    ]
    boundary_texts = [
        make_word_sequence(0, 22),
        make_word_sequence(0, 19),
        make_word_sequence(50, 21),
        make_word_sequence(50, 18),
    ]
    check(
        spark,
        [*enumerate(texts + boundary_texts), (3, "a b"), (None, "a b"), (-5, "a")],
    )


def test_handles_near_duplicate_cluster_too_large_for_one_task(spark):
    similar_texts = [mutate_text(prose(0, 120), seed, seed % 6) for seed in range(240)]
    unrelated_texts = [prose(seed, 60) for seed in range(1, 60)]
    check(
        spark,
        list(enumerate(unrelated_texts + similar_texts)),
        small_node=8,
        tile_shingles=30_000,
    )


def test_compares_long_transitive_chain_by_cluster(spark):
    overlapping_texts = [
        make_word_sequence(3 * step + 9 * (step >= 70), 80) for step in range(120)
    ]
    check(spark, list(enumerate(overlapping_texts)), tile_shingles=3000)


def test_handles_empty_input(spark):
    check(spark, [])


def test_higher_recall_requires_more_trees():
    assert (
        Forest(1.0).trees
        == 1
        < Forest(0.8, recall=0.9).trees
        < Forest(0.8, recall=0.999).trees
    )
    assert sum(Forest(0.3).branch_chances) == pytest.approx(1 / 0.3)


def test_pairs_at_threshold_reach_max_depth_with_target_recall():
    forest = Forest(0.85)
    num_pairs = 100_000
    rng = np.random.default_rng(0)
    mismatch_mask = (rng.random((num_pairs, SKETCH_TOKENS)) > forest.threshold).astype(
        np.uint16
    )
    paired_sketches = [
        pa.array(map(bytes, tokens))
        for tokens in (np.zeros_like(mismatch_mask), mismatch_mask)
    ]

    def get_child_nodes(sketches, ids, nodes):
        node_lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1), nodes)
        batch = pa.record_batch(
            {"doc_id": ids, "sketch": sketches.take(ids), "nodes": node_lists}
        )
        return pa.Table.from_batches(_expand_nodes([batch], forest.branch_chances))

    missed_ids = np.arange(num_pairs)
    for _ in range(forest.trees):
        ids, nodes = missed_ids, rng.integers(2**63, size=len(missed_ids))
        for _ in range(_ROUNDS):
            left, right = (
                get_child_nodes(sketches, ids, nodes) for sketches in paired_sketches
            )
            shared_nodes = left.join(right, ["doc_id", "node"], join_type="inner")
            ids, nodes = (
                shared_nodes["doc_id"].to_numpy(),
                shared_nodes["node"].to_numpy(),
            )
        missed_ids = np.setdiff1d(missed_ids, ids)
    assert len(missed_ids) / num_pairs <= 1 - forest.recall


def test_rejects_recall_unreachable_with_sketch_size():
    assert Forest(0.85, recall=1 - 1e-9).trees > Forest(0.85).trees
    with pytest.raises(ValueError, match="can't reach"):
        assert Forest(0.01).trees


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_reference_sql(result_df, "near_duplicates", sample_dir)
