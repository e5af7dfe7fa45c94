"""Near-duplicate detection using a chosen-path similarity join, verified on full shingle sets.

Documents with identical sets are reduced to one representative. Overlapping clusters from the trees
are merged into candidate groups, whose texts are fetched and compared once. Each task emits only a
spanning forest of its matches, so the output scales with the number of documents rather than pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from dockside.functions.expressions import alias_exprs
from dockside.llm.chosen_path import Forest
from dockside.llm.shingles import (
    find_component_roots,
    intersection_sizes,
    compute_shingle_sets,
    compute_minhash_sketches,
)
from dockside.llm.tokens import rebatch_by_bytes
from dockside.operators.graph import connected_components
from dockside.operators.skew import salted_join
from dockside.sources.scratch import stage, stage_with_metrics

# Fixed cost per document, in shingles, added to its shingle count when estimating task load.
_OVERHEAD_PER_DOCUMENT = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    small_node: int = 128,
    tile_shingles: int = 2**20,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. Each connected component is identified by its smallest id, and only that document
    is kept. Rows with a null id, null text or no words are never linked. Rows that share an id are
    treated as one document, with the links of all its texts.

    Args:
        recall: the minimum probability of finding a link. There are no false positives.
        small_node: the document count at which a tree node stops splitting.
        tile_shingles: the approximate number of shingles per tile. Each task compares two tiles.
    """
    forest = Forest(threshold, recall, small_node, seed)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    schema = "doc_id bigint, size bigint, fingerprint binary, sketch binary"
    sketches = stage(
        texts.mapInArrow(partial(_sketch_batches, width=shingle_words), schema)
    )
    by_fingerprint = sketches.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "size", "sketch"
    )
    unique_sets = stage(
        by_fingerprint.agg(*alias_exprs(doc_id="min(doc_id)", copies="count(*)"))
    )

    comparator = _ShingleComparator(texts, shingle_words, threshold, tile_shingles)
    links = _verify_candidate_links(
        stage(forest.clusters(unique_sets)), unique_sets, comparator, forest.trees
    )
    labels = stage(connected_components(links))
    min_ids = labels.groupBy("label").agg(*alias_exprs(least_id="min(node)"))
    linked = salted_join(labels, min_ids, ["label"], ["node"]).withColumnRenamed(
        "node", "doc_id"
    )
    components = (
        unique_sets.join(linked, "doc_id", "left")
        .filter("copies > 1 OR least_id IS NOT NULL")
        .selectExpr("fingerprint", "least(least_id, doc_id) AS least_id")
    )
    with_components = salted_join(
        sketches.drop("sketch"), components, ["fingerprint"], ["doc_id"], "left"
    )
    return with_components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least_id, doc_id) AS component_id",
        "doc_id <=> coalesce(least_id, doc_id) AS kept",
    )


@dataclass(frozen=True)
class _ShingleComparator:
    """Exact comparison of full shingle sets, in tasks of bounded size."""

    texts: DataFrame
    shingle_words: int
    threshold: float
    tile_load: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return links `(a, b)` connecting each probe to the matching members of its group.

        `members` has `group`, `doc_id`, `load` and `is_probe`. Most groups fit in one tile. Larger
        groups are split into a grid of tasks, with probes as rows and all members as columns.
        """
        members = stage(members.select("group", "doc_id", "load", "is_probe"))
        tile_counts = members.groupBy("group").agg(
            *alias_exprs(
                probe_tiles=f"ceil(sum(if(is_probe, load, 0)) / {self.tile_load})",
                member_tiles=f"ceil(sum(load) / {self.tile_load})",
            )
        )
        with_counts = salted_join(
            members, tile_counts.filter("probe_tiles > 0"), ["group"], ["doc_id"]
        )
        tiled = with_counts.selectExpr(
            "*",
            "if(is_probe, pmod(xxhash64(doc_id), probe_tiles), -1) AS own_row",
            "pmod(xxhash64(doc_id), member_tiles) AS own_column",
        )
        member_cells = "transform(sequence(0, probe_tiles - 1), r -> struct(r AS r, own_column AS c))"
        probe_cells = "transform(sequence(0, member_tiles - 1), c -> struct(own_row AS r, c AS c))"
        cells = f"inline(if(is_probe, array_union({member_cells}, {probe_cells}), {member_cells}))"
        side_flags = ("r = own_row AS in_row", "c = own_column AS in_column")
        tasks = tiled.selectExpr("*", cells).selectExpr(
            "group", "r", "c", "doc_id", *side_flags
        )
        compare = partial(
            _compare_members, width=self.shingle_words, threshold=self.threshold
        )
        with_texts = tasks.join(self.texts, "doc_id").groupBy("group", "r", "c")
        return with_texts.applyInArrow(
            lambda table: compare(table), "a bigint, b bigint"
        )


def _verify_candidate_links(
    clusters: DataFrame,
    unique_sets: DataFrame,
    comparator: _ShingleComparator,
    num_trees: int,
) -> DataFrame:
    anchor_links = (
        clusters.selectExpr("doc_id AS a", "anchor AS b").filter("a != b").distinct()
    )
    loads = unique_sets.selectExpr("doc_id", f"size + {_OVERHEAD_PER_DOCUMENT} AS load")
    members = stage(
        connected_components(anchor_links).toDF("doc_id", "group").join(loads, "doc_id")
    )
    group_loads = members.groupBy("group").agg(*alias_exprs(total="sum(load)"))
    large_groups, metrics = stage_with_metrics(
        group_loads.filter(f"total > {comparator.tile_load}"), groups="count(*)"
    )
    if not metrics["groups"]:
        return comparator.links(members.selectExpr("*", "true AS is_probe"))

    # Compare each large group against a pivot, its most central member, first. Members that match
    # the pivot are already connected, so only the rest need comparing against the whole group.
    large_group_members = salted_join(
        members, large_groups, ["group"], ["doc_id"], "left_semi"
    )
    centrality = clusters.groupBy("doc_id").agg(*alias_exprs(clusters="count(*)"))
    by_group = large_group_members.join(centrality, "doc_id").groupBy("group")
    pivots = by_group.agg(
        *alias_exprs(doc_id="max(struct(clusters, doc_id)).doc_id")
    ).select("doc_id")
    pivot_links = stage(
        comparator.links(
            _mark_probes(large_group_members, pivots, listed_are_probes=True)
        )
    )
    matched_ids = pivot_links.selectExpr("explode(array(a, b)) AS doc_id").distinct()
    members = stage(_mark_probes(members, matched_ids, listed_are_probes=False))

    # If many probes remain, as in a long chain of clusters, comparing per cluster is cheaper.
    probe_loads = (
        members.filter("is_probe")
        .groupBy("group")
        .agg(*alias_exprs(remaining="sum(load)"))
    )
    oversized_groups = probe_loads.filter(
        f"remaining > {num_trees * comparator.tile_load}"
    )
    members = salted_join(members, oversized_groups, ["group"], ["doc_id"], "left")
    by_cluster = (
        members.filter("remaining IS NOT NULL")
        .drop("group")
        .join(clusters.selectExpr("cluster AS group", "doc_id"), "doc_id")
    )
    groups = members.filter("remaining IS NULL").unionByName(by_cluster)
    return pivot_links.union(comparator.links(groups))


def _mark_probes(
    members: DataFrame, ids: DataFrame, listed_are_probes: bool
) -> DataFrame:
    flagged = members.join(
        ids.selectExpr("doc_id", "true AS is_listed"), "doc_id", "left"
    )
    return flagged.selectExpr(
        *members.columns, f"isnotnull(is_listed) = {listed_are_probes} AS is_probe"
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        fingerprints = [
            xxh3_128_digest(shingles) if len(shingles) and doc_id is not None else None
            for doc_id, shingles in zip(
                batch["doc_id"].to_pylist(), shingle_sets, strict=True
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "sketch": [
                    sketch.tobytes()
                    for sketch in compute_minhash_sketches(shingle_sets)
                ],
            }
        )


def _compare_members(members: pa.Table, width: int, threshold: float) -> pa.Table:
    shingle_sets = compute_shingle_sets(members["text"].combine_chunks(), width)
    rows, columns = (
        np.flatnonzero(members[side].to_numpy()) for side in ("in_row", "in_column")
    )
    sizes = np.array([len(s) for s in shingle_sets])
    overlap = intersection_sizes(shingle_sets, rows, columns)
    numer, denom = Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    # Jaccard test in integer arithmetic: overlap / (size_a + size_b - overlap) >= numer / denom.
    min_overlap = -(
        -numer * np.add.outer(sizes[rows], sizes[columns]) // (numer + denom)
    )
    a, b = np.nonzero(overlap >= np.maximum(min_overlap, 1))
    ids = members["doc_id"].to_numpy()
    roots = ids[find_component_roots(len(ids), rows[a], columns[b])]
    return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})
