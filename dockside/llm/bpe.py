"""BPE encoding via a lookup table of distinct words, and decoding via an id-to-piece join.

Merging is the expensive step of BPE, and most words in a corpus are repeats, so encoding
deduplicates them first:

1. Each block of documents is dictionary-encoded into its distinct words and a layout (the word
   index at each position). The layouts are stored bucketed and are never shuffled.
2. The words are hash-partitioned across the lookup table. Each block sends a word only once,
   regardless of its frequency, and each distinct word is encoded once for the whole corpus.
3. The token ids are joined back to each block and put in document order using its layout.

This is valid for any tokenizer that drops whitespace and never merges across it.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from tokenizers import Tokenizer

from dockside.functions.expressions import comma_separated
from dockside.llm.tokens import (
    WHITESPACE_DELIMITED,
    counts_to_offsets,
    rebatch_by_bytes,
    slice_by_bytes,
    tokenise,
)
from dockside.session import get_shuffle_partitions
from dockside.sources.files import input_bytes
from dockside.sources.scratch import stage, stage_bucketed

_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, word_counts array<bigint>, layout binary, "
    "word_parts binary, requests array<struct<part: int, words: string>>"
)
_INPUT_BYTES_PER_TABLE_PART = 2**23
_WORDS_PER_ENCODE_BATCH = 2**13
_WORDS_PER_OUTPUT_BATCH = 2**17

# Per-row overhead far exceeds the cost of a join, so decoding packs a chunk of ids into each row.
_IDS_PER_ROW = 8


def encode(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int = 2**24
) -> DataFrame:
    """Return `(doc_id, ids)` for every row, including duplicates and rows with a null `doc_id`.

    The ids match `tokenizer.encode(text, add_special_tokens=False)` without truncation or padding;
    null text yields no ids. Each task holds about `block_bytes` of text at a time.

    Raises:
        ValueError: if the tokenizer's ids for a word depend on the surrounding whitespace.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(_serialize_word_tokenizer(tokenizer))
    # The dtype's maximum value is reserved as the end-of-word sentinel, so no id may equal it.
    id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()) + 1)
    num_partitions = max(
        get_shuffle_partitions(spark),
        ceil(_estimate_input_bytes(docs) / _INPUT_BYTES_PER_TABLE_PART),
    )

    split_fn = partial(_split_blocks, block_bytes=block_bytes, parts=num_partitions)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    blocks = stage_bucketed(
        texts.mapInArrow(split_fn, _BLOCK_SCHEMA), "block", num_partitions
    )

    requests = blocks.selectExpr("block", "inline(requests)").repartitionById(
        num_partitions, "part"
    )
    lookup_fn = partial(_look_up_words, definition=definition, id_type=id_type)
    responses = (
        requests.mapInArrow(lookup_fn, "block bigint, part int, ids binary")
        .repartition(num_partitions, "block")
        .groupBy("block")
        .agg(expr("sort_array(collect_list(struct(part, ids))).ids AS answers"))
    )
    joined = blocks.drop("requests").join(
        responses.hint("shuffle_hash"), "block", "left"
    )
    return joined.mapInArrow(
        partial(_assemble_token_ids, id_type=id_type), "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `(doc_id, ids, text)` for every `(doc_id, ids)` row.

    The text matches `tokenizer.decode(ids, skip_special_tokens=False)`. Null and unknown ids
    produce no text, and a null array is treated as empty. The vocabulary has a fixed size, so it
    is broadcast. This avoids a shuffle and keeps each document's tokens contiguous and in order.
    """
    vocab = broadcast(stage(build_vocab_table(encoded.sparkSession, tokenizer)))
    starts = f"sequence(1, greatest(array_size(ids), 1), {_IDS_PER_ROW})"
    chunks = f"posexplode(transform({starts}, i -> slice(ids, i, {_IDS_PER_ROW}))) AS (place, ids)"
    joined = encoded.selectExpr("bigint(doc_id) AS doc_id", chunks)
    slots = range(_IDS_PER_ROW)
    for slot in slots:
        join_condition = expr(f"get(ids, {slot}) = id_{slot}")
        joined = joined.join(
            vocab.toDF(f"id_{slot}", f"piece_{slot}"), join_condition, "left"
        )
    piece_chunks = joined.selectExpr(
        "doc_id",
        "place = 0 AS is_first",
        "CAST(coalesce(ids, array()) AS array<int>) AS ids",
        f"array({comma_separated(f'piece_{slot}' for slot in slots)}) AS pieces",
    )
    decode_fn = partial(_decode_pieces, decoder=tokenizer.decoder)
    return piece_chunks.mapInArrow(
        decode_fn, "doc_id bigint, ids array<int>, text string"
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return the vocabulary as `(id, piece)` rows, including special tokens."""
    vocab = tokenizer.get_vocab()
    ids = pa.array(vocab.values(), pa.int32())
    return spark.createDataFrame(pa.table({"id": ids, "piece": list(vocab)}))


def _serialize_word_tokenizer(tokenizer: Tokenizer) -> str:
    word_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    word_tokenizer.no_truncation()
    word_tokenizer.no_padding()
    text = " one two,\n\tthree  4 "
    text_encoding, *word_encodings = word_tokenizer.encode_batch(
        [text, *text.split()], add_special_tokens=False
    )
    if text_encoding.ids != [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            "this tokenizer encodes white space, so words can't be encoded apart"
        )
    return word_tokenizer.to_str()


def _estimate_input_bytes(docs: DataFrame) -> int:
    return input_bytes(docs) if docs.inputFiles() else 0


def _split_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, parts: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        rebatch_by_bytes(batches, block_bytes), first_block_id
    ):
        words, layout, word_counts = _distinct_words(batch["text"])
        hashes = [
            tokenise(words[word_slice], WHITESPACE_DELIMITED).hashes
            for word_slice in slice_by_bytes(words)
        ]
        word_partitions = (
            np.concatenate([np.empty(0, np.uint64), *hashes]) % parts
        ).astype(np.int32)
        partition_ids, counts = np.unique(word_partitions, return_counts=True)
        words_by_partition = words.take(np.argsort(word_partitions, kind="stable"))
        payloads = pc.binary_join(
            pa.ListArray.from_arrays(counts_to_offsets(counts), words_by_partition), " "
        )
        requests = pa.StructArray.from_arrays(
            [partition_ids, payloads], ["part", "words"]
        )
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": _wrap_in_list_array(batch["doc_id"]),
                "word_counts": _wrap_in_list_array(pa.array(word_counts)),
                "layout": [_compress_ints(layout)],
                "word_parts": [_compress_ints(word_partitions)],
                "requests": _wrap_in_list_array(requests),
            }
        )
    pa.default_memory_pool().release_unused()


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct words (most frequent first), each position's index, and words per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string when splitting.
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    word_counts = np.add.reduceat(
        is_word, word_lists.offsets.to_numpy()[:-1], dtype=np.int64
    )
    codes = codes[is_word]
    frequencies = np.bincount(codes, minlength=len(encoded.dictionary))
    frequency_order = np.argsort(-frequencies, kind="stable")
    words = encoded.dictionary.take(frequency_order[: np.count_nonzero(frequencies)])
    return words, np.argsort(frequency_order).astype(np.int32)[codes], word_counts


def _look_up_words(
    requests: Iterator[pa.RecordBatch], definition: Broadcast, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Look up token ids for one partition, encoding and caching each word on its first request."""
    tokenizer = None
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.binary())
    for batch in requests:
        tokenizer = tokenizer or Tokenizer.from_str(definition.value)
        word_lists = pc.split_pattern(batch["words"].cast(pa.string()), " ")
        table = pa.concat_arrays(
            [cached_words, word_lists.flatten()]
        ).dictionary_encode()
        indices = table.indices[len(cached_words) :]
        new_words = table.dictionary[len(cached_words) :]
        cached_words = table.dictionary
        cached_ids = pa.concat_arrays(
            [cached_ids, *_encode_words(new_words, tokenizer, id_type)]
        )
        ids = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, cached_ids.take(indices)), b""
        )
        yield pa.record_batch(
            {"block": batch["block"], "part": batch["part"], "ids": ids}
        )


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, id_type: np.dtype
) -> Iterator[pa.Array]:
    sentinel = np.iinfo(id_type).max
    for start in range(0, len(words), _WORDS_PER_ENCODE_BATCH):
        batch = words[start : start + _WORDS_PER_ENCODE_BATCH].to_pylist()
        ids_by_word = (
            tokenizer.encode(word, add_special_tokens=False).ids for word in batch
        )
        yield pa.array(
            [np.array([*ids, sentinel], id_type).tobytes() for ids in ids_by_word],
            pa.binary(),
        )


def _assemble_token_ids(
    blocks: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in blocks for row in batch.to_struct_array()):
        flat_ids = np.frombuffer(b"".join(block["answers"].as_py() or []), id_type)
        is_sentinel = flat_ids == np.iinfo(id_type).max
        id_counts = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
        ids_by_partition = pa.ListArray.from_arrays(
            counts_to_offsets(id_counts), flat_ids[~is_sentinel].astype(np.int32)
        )
        request_order = np.argsort(
            _decompress_ints(block["word_parts"].as_py()), kind="stable"
        )
        ids_by_word = ids_by_partition.take(np.argsort(request_order))

        layout = _decompress_ints(block["layout"].as_py())
        doc_offsets = counts_to_offsets(block["word_counts"].values.to_numpy())
        batch_starts = np.flatnonzero(
            np.diff(doc_offsets[:-1] // _WORDS_PER_OUTPUT_BATCH, prepend=-1)
        )
        for start, end in zip(
            batch_starts, [*batch_starts[1:], len(doc_offsets) - 1], strict=True
        ):
            ordered_ids = ids_by_word.take(
                layout[doc_offsets[start] : doc_offsets[end]]
            )
            id_offsets = ordered_ids.offsets.take(
                doc_offsets[start : end + 1] - doc_offsets[start]
            )
            ids = pa.ListArray.from_arrays(id_offsets, ordered_ids.values)
            yield pa.record_batch(
                {"doc_id": block["doc_ids"].values[start:end], "ids": ids}
            )


def _decode_pieces(
    runs: Iterator[pa.RecordBatch], decoder: object
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_document(runs):
        doc_starts = np.flatnonzero(batch["is_first"])
        ids, pieces = (
            _concat_lists(batch[name], doc_starts) for name in ("ids", "pieces")
        )
        if decoder is None:
            texts = pc.binary_join(pieces.cast(pa.list_(pa.string())), " ")
        else:
            texts = pa.array(map(decoder.decode, pieces.to_pylist()), pa.string())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(doc_starts), "ids": ids, "text": texts}
        )


def _rebatch_by_document(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no document is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in runs:
        split_index = pc.index(batch["is_first"], True).as_py()
        if buffer and split_index >= 0:
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _concat_lists(runs: pa.ListArray, doc_starts: np.ndarray) -> pa.ListArray:
    """Concatenate the lists from each index in `doc_starts` up to the next, dropping nulls."""
    values = runs.flatten()
    run_offsets = counts_to_offsets(runs.value_lengths().to_numpy())
    doc_offsets = counts_to_offsets(np.asarray(values.is_valid()))[
        run_offsets[[*doc_starts, len(runs)]]
    ]
    return pa.ListArray.from_arrays(doc_offsets, values.drop_null())


def _wrap_in_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress_ints(values: np.ndarray) -> bytes:
    # Most values are small, so byte shuffling (grouping their high bytes) improves compression.
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return np.frombuffer(
        byte_planes.reshape(4, len(byte_planes) // 4).T.tobytes(), "<i4"
    )
