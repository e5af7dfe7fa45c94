"""Task-local tokenisation and hashing of text batches, without a Python object per token."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2**20

# Tokens longer than this are rare, so they are hashed individually.
_VECTORISED_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _byte_classes(punctuation: int) -> bytes:
    """Build a lookup table from byte to character class. Non-ASCII bytes count as letters.

    Class 0 marks delimiters, and any change of class is also a token boundary.
    """
    all_bytes = (bytes([value]) for value in range(256))
    return bytes(
        (
            0
            if byte.isspace()
            else 1 if byte.isalnum() or not byte.isascii() else punctuation
        )
        for byte in all_bytes
    )


WHITESPACE_DELIMITED = _byte_classes(punctuation=1)
WORDS_AND_PUNCTUATION = _byte_classes(punctuation=2)
WORDS_ONLY = _byte_classes(punctuation=0)


class Tokens(NamedTuple):
    """A tokenised batch: the 64-bit token `hashes` in order, and the token `counts` per text."""

    hashes: np.ndarray
    counts: np.ndarray

    def text_index(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[(np.cumsum(self.counts) - self.counts)[self.counts > 0]] = fill_value
        return shifted

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        return np.bincount(self.text_index(), values, len(self.counts)).astype(
            np.float64
        )


def tokenise(
    texts: pa.Array, byte_classes: bytes, stem_bytes: int | None = None
) -> Tokens:
    """Split texts into hashed tokens using a byte class table. Null texts yield no tokens.

    A token longer than `stem_bytes` is preceded by an extra stem token made of its first
    `stem_bytes` bytes.
    """
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    is_token = class_ids[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_token]
    lengths = np.diff(boundaries)[is_token]
    if stem_bytes:
        long_indices = np.flatnonzero(lengths > stem_bytes)
        starts = np.insert(starts, long_indices, starts[long_indices])
        lengths = np.insert(lengths, long_indices, stem_bytes)

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    pending = np.arange(len(starts))
    for offset in range(0, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )

    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return Tokens(hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit values into an order-dependent hash."""
    return mix64((first + 1) * 0x9E3779B97F4A7C15 + second)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `size` bytes to bound task memory. A single text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `size` bytes of `text`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], size)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
