"""Graph algorithms that traverse paths of any length in a logarithmic number of passes."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from dockside.functions.expressions import alias_exprs
from dockside.sources.scratch import stage, stage_with_metrics

_MAX_BUFFERED_BATCHES = 64
_POINTER_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Find the components of undirected edges `(a, b)`, returning a `(node, label)` row per node.

    Each component is labeled with one of its nodes. Each pass contracts nodes into connected nodes
    with a lower hash, so the graph shrinks by a constant factor regardless of its topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Edges are
    partitioned evenly rather than by node, so high-degree nodes and giant components cause no skew.
    """
    contractions: list[DataFrame] = []
    edges, metrics = stage_with_metrics(edges, edges="count(*)")
    while metrics["edges"]:
        partitioned_df = edges.repartition(ceil(metrics["edges"] / edges_per_task))
        candidates_by_node = _label_local_components(
            partitioned_df, seed=len(contractions)
        ).groupBy("node")
        contractions.append(
            stage(
                candidates_by_node.agg(
                    *alias_exprs(label="min(struct(hash, label)).label")
                )
            )
        )
        contracted_df = _relabel(
            _relabel(edges, "a", contractions[-1]), "b", contractions[-1]
        )
        remaining_df = contracted_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = stage_with_metrics(remaining_df.distinct(), edges="count(*)")

    labels_df = contractions.pop() if contractions else edges.toDF("node", "label")
    while contractions:
        labels_df = _relabel(contractions.pop(), "label", labels_df)
    return labels_df


def chain_ends(links: DataFrame) -> DataFrame:
    """Resolve `(node, target)` links, one per node, to each chain's terminal node.

    Returns `(node, chain_end, hops)`; the last two are null for a node that leads into a cycle.
    Each pass uses pointer jumping to extend a node's path with its targets' paths, multiplying the
    distance covered. The shortest unresolved acyclic chain always resolves in the next pass, so
    only cycles remain once a pass resolves nothing.
    """
    paths_df = links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    previous_unfinished_count = None
    while True:
        successors_df = paths_df.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended_df = paths_df.filter("NOT ended")
        for _ in range(_POINTER_JUMPS_PER_PASS):
            extended_df = extended_df.join(successors_df, "target", "left").selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        paths_df, metrics = stage_with_metrics(
            paths_df.filter("ended").union(extended_df),
            unfinished="count_if(NOT ended)",
        )
        if metrics["unfinished"] in (0, previous_unfinished_count):
            return paths_df.selectExpr(
                "node",
                "if(ended, target, NULL) AS chain_end",
                "if(ended, hops, NULL) AS hops",
            )
        previous_unfinished_count = metrics["unfinished"]


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node connected to it within a partition."""

    # Nested functions are serialized by value, so executors don't need this package installed.
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in buffered]
            )
            encoded = endpoints.dictionary_encode()
            codes = encoded.indices.to_numpy()
            hashes = np.empty(len(encoded.dictionary), np.int64)
            hashes[codes] = np.concatenate(
                [batch[f"{column}_hash"] for column in "ab" for batch in buffered]
            )
            hash_order = np.argsort(hashes)
            a, b = np.argsort(hash_order)[codes].reshape(2, -1)

            root = np.arange(len(hashes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = encoded.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "label": nodes.take(root),
                    "hash": hashes[hash_order][root],
                }
            )

    hashed_df = edges.selectExpr(
        "a", "b", *(f"xxhash64({column}, {seed}) AS {column}_hash" for column in "ab")
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return hashed_df.mapInArrow(
        label_nodes, f"node {node_type}, label {node_type}, hash bigint"
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    lookup_df = labels_df.selectExpr(f"node AS {column}", "label AS _label")
    labeled_df = df.join(lookup_df, column, "left")
    return labeled_df.withColumn(column, coalesce("_label", column)).select(*df.columns)
