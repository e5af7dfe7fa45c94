"""Tests for BPE encoding and decoding, compared with the tokenizers library on full texts."""

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer, decoders

from dockside.llm import bpe, queries
from tests.llm.corpus import make_documents_df, get_physical_plan, prose
from tests.rows import make_df, nulls_first, values


@pytest.fixture
def tokenizer():
    return queries.load_word_tokenizer()


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def check(spark, tokenizer, rows, **options):
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), tokenizer, **options), tokenizer
    )
    expected = [(doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows]
    assert values(decoded_df) == sorted(expected, key=nulls_first)


def test_handles_special_characters_with_small_block_size(spark, tokenizer):
    fragments = [
        *" \t\n\x0b\r\x1c\x85\xa0\u3000\0",
        *"aEİΣ\u0301小\U0001f4e67.'",
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)]
    check(spark, tokenizer, rows, block_bytes=500)


def test_handles_edge_case_rows(spark, tokenizer):
    long_rows = [(6, prose(0, 150_000)), (7, "x" * 30_000)]
    check(
        spark,
        tokenizer,
        [(1, None), (2, ""), (3, " "), (None, "a"), (5, "b"), (5, "b"), *long_rows],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "\n")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, tokenizer, rows):
    check(spark, tokenizer, rows)


def test_decode_skips_unknown_ids_and_applies_configured_decoder(spark, tokenizer):
    tokenizer.decoder = decoders.BPEDecoder()
    ids = [*tokenizer.encode("dockside cranes").ids, 10**6]
    encoded_df = make_df(
        spark, "doc_id long, ids array<int>", [(1, [None, *ids]), (2, None)]
    )
    assert values(bpe.decode(encoded_df, tokenizer)) == [
        (1, ids, "dockside cranes"),
        (2, [], ""),
    ]


def test_shuffles_only_words_and_token_ids(spark, tokenizer):
    plan = get_physical_plan(
        bpe.decode(
            bpe.encode(make_documents_df(spark, [(1, "a")]), tokenizer), tokenizer
        )
    )
    assert plan.count(" Exchange ") == 2 and "BroadcastHashJoin [id" in plan


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    byte_level_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(make_documents_df(spark, []), byte_level_tokenizer)


def test_query_matches_tokenizers_library(spark, tokenizer, sample_dir):
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids, decoded = round_trip(tokenizer, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.bpe_round_trip(spark, sample_dir)) == expected
