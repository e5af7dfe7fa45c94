"""Task-local helpers to build shingle sets, compute their MinHash sketches and compare them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockside.llm.tokens import (
    WHITESPACE_DELIMITED,
    combine_hashes,
    counts_to_offsets,
    mix64,
    slice_by_bytes,
    tokenise,
)

SKETCH_TOKENS = 128

_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 2**21


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text shorter than `width` words yields a single shingle
    of all its words, and a text with no words yields an empty set.
    """
    return [
        shingles
        for chunk in slice_by_bytes(texts)
        for shingles in _shingle_chunk(texts[chunk], width)
    ]


def compute_minhash_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of 16-bit MinHash values per set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    sketches = np.zeros((len(shingle_sets), SKETCH_TOKENS), np.uint16)
    for position, multiplier in enumerate(_PERMUTATIONS):
        sketches[sizes > 0, position] = np.minimum.reduceat(hashes * multiplier, starts)
    return sketches


def intersection_sizes(
    shingle_sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by `rows` and `columns`.

    Entries comparing a set with itself are not valid, as shingles unique to one set are skipped.
    """
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_ids = set_ids[order]
    is_first = np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(rows), len(columns)), np.int32)
    chunk_size = max(1, _MATRIX_CELLS // len(shingle_sets))
    for start in range(0, shingle_ids.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        membership = np.zeros(
            (len(shingle_sets), shingle_ids[chunk][-1] - start + 1), np.float32
        )
        membership[set_ids[chunk], shingle_ids[chunk] - start] = 1
        sizes += (membership[rows] @ membership[columns].T).astype(np.int32)
    return sizes


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given edges `(src, dst)`."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _shingle_chunk(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, counts = tokenise(pc.ascii_lower(texts), WHITESPACE_DELIMITED)
    words_remaining = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    hashes = words
    for offset in range(1, width):
        hashes = combine_hashes(
            hashes, np.where(words_remaining > offset, np.roll(words, -offset), 0)
        )
    widths = np.minimum(counts, width)
    hashes = hashes[words_remaining >= np.repeat(widths, counts)]
    ends = np.cumsum(np.where(counts > 0, counts - widths + 1, 0))
    return [_sorted_unique(shingles) for shingles in np.split(hashes, ends[:-1])]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
