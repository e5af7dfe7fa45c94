"""Candidate generation for a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash sketch positions and partitions its documents into child
nodes by their token at each position. The probability that similar documents share a node decays
slowly with depth, and additional trees raise it to the target recall. Once a node is small
enough, it stops splitting and its sketches are compared pairwise.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, comb, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockside.functions.expressions import alias_exprs
from dockside.llm.shingles import SKETCH_TOKENS, find_component_roots
from dockside.llm.tokens import combine_hashes
from dockside.operators.joins import union_all
from dockside.operators.skew import salted_join
from dockside.sources.scratch import stage, stage_with_metrics

# Paths depend only on the document, so several levels can be expanded between shuffles.
_LEVELS_PER_ROUND = 4
_ROUNDS = 2

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_SKETCH_ERRORS = 4.5


@dataclass(frozen=True)
class Forest:
    """A forest sized to find pairs of Jaccard similarity `threshold` with probability `recall`.

    The bound holds at maximum depth. Most nodes stop splitting earlier and miss far fewer pairs.
    """

    threshold: float
    recall: float = 0.999
    small_node: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                f"threshold must be in (0, 1] and recall in (0, 1): {self}"
            )

    @property
    def branch_chances(self) -> list[float]:
        """The sampling probability of each branch of a node. These sum to 1 / threshold."""
        return [
            min(1.0, 1 / self.threshold - n) for n in range(ceil(1 / self.threshold))
        ]

    @property
    def trees(self) -> int:
        """The minimum number of trees needed to reach the target recall.

        All trees use the same sketches, so they are only conditionally independent given a pair's
        number of matching positions. The false negative rate is averaged over that number.

        Raises:
            ValueError: if the sketches are too short for any forest to reach the target recall.
        """
        agreement = np.arange(SKETCH_TOKENS + 1)
        survival = (agreement >= self.least_agreement).astype(float)
        for _ in range(_LEVELS_PER_ROUND * _ROUNDS):
            branch_survival = agreement / SKETCH_TOKENS * survival
            survival = 1 - prod(1 - p * branch_survival for p in self.branch_chances)
        probabilities = _agreement_probabilities(self.threshold)
        tree_counts = range(2**31)

        def meets_recall(num_trees: int) -> bool:
            return probabilities @ (1 - survival) ** num_trees <= 1 - self.recall

        if not meets_recall(tree_counts[-1]):
            raise ValueError(
                f"sketches of {SKETCH_TOKENS} tokens can't reach this recall: {self}"
            )
        return bisect_left(tree_counts, True, key=meets_recall)

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch positions. Uses at most half of the false negative budget."""
        std_dev = sqrt(self.threshold * (1 - self.threshold) * SKETCH_TOKENS)
        lower_bound = ceil(self.threshold * SKETCH_TOKENS - _SKETCH_ERRORS * std_dev)
        cdf = np.cumsum(_agreement_probabilities(self.threshold))
        return min(lower_bound, int(np.searchsorted(cdf, (1 - self.recall) / 2)))

    def clusters(self, sets: DataFrame) -> DataFrame:
        """Group `(doc_id, size, sketch)` rows into overlapping clusters of candidate matches.

        Returns `(cluster, doc_id, anchor)`, where `anchor` is the cluster's representative member.
        A node that is still large at maximum depth is dense with near-duplicates and is emitted as
        a single cluster, which avoids both dropping candidates and enumerating pairs.
        """
        sketches = sets.select("doc_id", "size", "sketch")
        cluster_dfs = []
        roots = (
            f"transform(sequence(1, {self.trees}), tree -> xxhash64(tree, {self.seed}))"
        )
        frontier = sketches.selectExpr("*", f"{roots} AS nodes")
        expand = partial(_expand_nodes, branch_chances=self.branch_chances)
        for _ in range(_ROUNDS):
            members = stage(frontier.mapInArrow(expand, "node bigint, doc_id bigint"))
            nodes = members.groupBy("node").agg(
                *alias_exprs(members="count(*)", anchor="min(doc_id)")
            )
            candidates, metrics = stage_with_metrics(
                salted_join(
                    members, nodes.filter("members > 1"), ["node"], spread_by=["doc_id"]
                ),
                in_large_nodes=f"count_if(members > {self.small_node})",
            )
            cluster_dfs.append(
                self._compared(
                    candidates.filter(f"members <= {self.small_node}"), sketches
                )
            )
            oversized = candidates.filter(f"members > {self.small_node}")
            if not metrics["in_large_nodes"]:
                break
            frontier = oversized.groupBy("doc_id").agg(
                *alias_exprs(nodes="collect_set(node)")
            )
            frontier = frontier.join(sketches, "doc_id")
        return union_all(
            [*cluster_dfs, oversized.selectExpr("node AS cluster", "doc_id", "anchor")]
        )

    def _compared(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        by_node = (
            members.select("node", "doc_id").join(sketches, "doc_id").groupBy("node")
        )
        member_lists = by_node.agg(
            *alias_exprs(
                members="sort_array(collect_list(struct(doc_id, size, sketch)))"
            )
        )
        match = partial(
            _match_sketches,
            threshold=self.threshold,
            least_agreement=self.least_agreement,
        )
        matched = member_lists.mapInArrow(
            match, "node bigint, doc_id bigint, anchor bigint"
        )
        return matched.selectExpr(
            "xxhash64(node, anchor) AS cluster", "doc_id", "anchor"
        )


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching sketch positions at this similarity."""
    n, p = SKETCH_TOKENS, similarity
    return np.array(
        [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
    )


def _expand_nodes(
    batches: Iterator[pa.RecordBatch], branch_chances: list[float]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = _token_matrix(batch["sketch"])
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        rows = np.repeat(np.arange(len(batch)), batch["nodes"].value_lengths())
        for _ in range(_LEVELS_PER_ROUND):
            children = []
            for branch, probability in enumerate(branch_chances):
                hashes = combine_hashes(nodes, branch)
                sampled = (hashes >> 32) < probability * 2**32
                token = tokens[rows[sampled], hashes[sampled] % SKETCH_TOKENS]
                children.append((combine_hashes(hashes[sampled], token), rows[sampled]))
            nodes, rows = map(np.concatenate, zip(*children, strict=True))
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "doc_id": batch["doc_id"].take(rows)}
        )


def _match_sketches(
    nodes: Iterator[pa.RecordBatch], threshold: float, least_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch in nodes:
        ids, sizes, sketches = batch["members"].flatten().flatten()
        sizes = sizes.to_numpy()
        tokens = _token_matrix(sketches)
        counts = batch["members"].value_lengths().to_numpy()
        left_indices = root = np.arange(len(ids))
        node_end = np.repeat(np.cumsum(counts), counts)
        # Compare each member with the one `offset` positions later, skipping connected pairs.
        for offset in range(1, counts.max()):
            left_indices = left_indices[left_indices + offset < node_end[left_indices]]
            a = left_indices[root[left_indices] != root[left_indices + offset]]
            b = a + offset
            is_match = (
                np.count_nonzero(tokens[a] == tokens[b], axis=1) >= least_agreement
            )
            is_match &= np.minimum(sizes[a], sizes[b]) + 1 > threshold * np.maximum(
                sizes[a], sizes[b]
            )
            root = find_component_roots(len(ids), root[a[is_match]], root[b[is_match]])[
                root
            ]
        matched = np.flatnonzero(np.bincount(root)[root] > 1)
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), counts)[matched],
                "doc_id": ids.take(matched),
                "anchor": ids.take(root[matched]),
            }
        )


def _token_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        -1, SKETCH_TOKENS
    )
