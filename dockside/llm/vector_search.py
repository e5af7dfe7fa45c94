"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

Each block of vectors has its own grid, and each vector is approximated by its grid cell. Scanning
the cells gives lower and upper bounds on every score. Candidates are then scored exactly in
descending order of upper bound, until no remaining candidate can reach the k-th score. This is
equivalent to ordering by lower bound with the negated score as the distance.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockside.sources.scratch import stage

_BLOCK_SCHEMA = (
    "block bigint, ids array<bigint>, exact binary, cells binary, "
    "origin array<double>, step array<double>, radius array<double>"
)
_MAX_BOUNDS_PER_BATCH = 2**20

# Relative margin added to the score bounds to cover floating-point rounding error.
_ROUNDING_MARGIN = 1e-9


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise `(vec_id, embedding)` to `(vec_id, vector)` with components `floor(scale * x)`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    finite = embeddings.filter("forall(embedding, x -> abs(double(x)) < double('inf'))")
    return finite.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale}D * x)) AS vector"
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bits: int = 6,
    block_components: int = 2**19,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's `k` highest inner products.

    Both inputs are `(vec_id, vector)` with integer components. A query never matches its own id,
    and ties go to the smaller id. Rows with a null id, vector or component are ignored, and
    duplicate ids keep the lexicographically smallest vector. Short vectors are zero-padded, and
    scores are clamped to the bigint range.

    Every query block is joined with every vector block, so neither side is broadcast or has to fit
    in a single task.

    Args:
        bits: the quantisation bits per dimension, from 1 to 8, giving `2**bits` cells.
        block_components: the approximate number of vector components per block.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError(f"k must be positive, and bits from 1 to 8: {k}, {bits}")
    query_index, num_query_blocks = _build_approximation_index(
        queries, bits, block_components // 8
    )
    vector_index, num_vector_blocks = _build_approximation_index(
        vectors, bits, block_components
    )
    query_index = query_index.selectExpr(
        f"explode(sequence(0L, {num_vector_blocks - 1})) AS block",
        "block AS query_block",
        "ids AS query_ids",
        "exact AS queries",
    )
    vector_index = vector_index.selectExpr(
        "*", f"explode(sequence(0L, {num_query_blocks - 1})) AS query_block"
    )
    top_k_per_block = vector_index.join(
        query_index.hint("merge"), ["block", "query_block"]
    ).mapInArrow(
        partial(_search_blocks, k=k), "query_id bigint, vec_id bigint, score bigint"
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return top_k_per_block.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _build_approximation_index(
    vectors: DataFrame, bits: int, block_components: int
) -> tuple[DataFrame, int]:
    """Return the staged index, with one row per vector block, and the number of blocks."""
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    total_components = valid_vectors.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    num_blocks = max(1, ceil(total_components / max(block_components, 1)))
    bucketed = valid_vectors.selectExpr(
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        "bigint(vec_id) AS vec_id",
        "CAST(vector AS array<bigint>) AS vector",
    )

    def encode_block(rows: pa.Table) -> pa.Table:
        ids, exact = _to_padded_matrix(rows)
        origin = exact.min(axis=0).astype(float)
        step = np.ceil((exact.max(axis=0) - origin + 1) / 2**bits)
        cells = np.minimum((exact - origin) // step, 2**bits - 1).astype(np.uint8)
        origin += (step - 1) / 2
        radius = np.abs(exact - (origin + cells * step)).max(axis=0)
        block = {"block": rows["block"][0].as_py(), "ids": ids}
        block |= {"exact": exact.tobytes(), "cells": cells.tobytes()}
        block |= {"origin": origin, "step": step, "radius": radius}
        return pa.table({name: [value] for name, value in block.items()})

    return (
        stage(bucketed.groupBy("block").applyInArrow(encode_block, _BLOCK_SCHEMA)),
        num_blocks,
    )


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of their zero-padded vectors."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort([*padded.T[::-1], ids])
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, padded[order[first_indices]]


def _search_blocks(
    meetings: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in meetings for row in batch.to_struct_array()):
        ids, query_ids = (
            row["ids"].values.to_numpy(),
            row["query_ids"].values.to_numpy(),
        )
        queries = np.frombuffer(row["queries"].as_py(), np.int64).reshape(
            len(query_ids), -1
        )
        exact = np.frombuffer(row["exact"].as_py(), np.int64).reshape(len(ids), -1)
        cells = np.frombuffer(row["cells"].as_py(), np.uint8).reshape(exact.shape)
        num_dims = min(queries.shape[1], exact.shape[1])
        origin, step, radius = (
            row[name].values.to_numpy()[:num_dims]
            for name in ("origin", "step", "radius")
        )
        queries, exact = queries[:, :num_dims], exact[:, :num_dims]
        centres = origin + cells[:, :num_dims] * step
        max_magnitude = np.abs(centres).max(axis=0) + radius

        chunk_size = max(1, _MAX_BOUNDS_PER_BATCH // len(ids))
        for start in range(0, len(query_ids), chunk_size):
            chunk_ids, chunk = (
                query_ids[start : start + chunk_size],
                queries[start : start + chunk_size],
            )
            magnitudes = np.abs(chunk.astype(float))
            estimates, error_bounds = chunk @ centres.T, magnitudes @ (
                radius + _ROUNDING_MARGIN * max_magnitude
            )
            if (magnitudes @ max_magnitude).max() >= 2.0**62:
                chunk, error_bounds = chunk.astype(object), np.full(len(chunk), np.inf)
            results = [
                _rerank_candidates(
                    query,
                    exact,
                    np.flatnonzero(ids != query_id),
                    estimate,
                    error_bound,
                    k,
                )
                for query_id, query, estimate, error_bound in zip(
                    chunk_ids, chunk, estimates, error_bounds
                )
            ]
            indices, scores = map(np.concatenate, zip(*results, strict=True))
            result_query_ids = np.repeat(
                chunk_ids, [len(top_k) for top_k, _ in results]
            )
            yield pa.record_batch(
                {"query_id": result_query_ids, "vec_id": ids[indices], "score": scores}
            )


def _rerank_candidates(
    query: np.ndarray,
    exact: np.ndarray,
    candidates: np.ndarray,
    estimates: np.ndarray,
    error_bound: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and exact scores of the top `k` candidates.

    Each exact score must be within `error_bound` of its estimate.
    """
    if len(candidates) > k:
        approx_scores = estimates[candidates]
        candidates = candidates[
            approx_scores + error_bound
            >= np.partition(approx_scores, -k)[-k] - error_bound
        ]
    pending = candidates[np.argsort(-estimates[candidates], kind="stable")]
    top_k = pending[:0]
    scores = np.empty(0, np.int64)
    chunk_size = k
    while len(pending) and (
        len(top_k) < k or estimates[pending[0]] + error_bound >= scores[-1]
    ):
        chunk = pending[:chunk_size]
        pending = pending[chunk_size:]
        chunk_size = 2 * chunk_size
        inner_products = np.clip(exact[chunk] @ query, -(2**63), 2**63 - 1).astype(
            np.int64
        )
        top_k = np.concatenate([top_k, chunk])
        scores = np.concatenate([scores, inner_products])
        order = np.lexsort([top_k, ~scores])[:k]
        top_k, scores = top_k[order], scores[order]
    return top_k, scores
