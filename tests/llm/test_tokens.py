"""Tests for token hashing, compared with a regex-based word splitter."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockside.llm.tokens import WHITESPACE_DELIMITED, slice_by_bytes, tokenise
from tests.llm.corpus import split_words

text_fragments = st.sampled_from([" ", "\n", "\0", "a", "é", ".", "a" * 7, "a" * 30])
texts = st.lists(st.none() | st.lists(text_fragments).map("".join), min_size=1)


@settings(max_examples=200)
@given(texts)
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    hashes, counts = tokenise(pa.array(texts, pa.string()), WHITESPACE_DELIMITED)
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@settings(max_examples=50)
@given(texts | st.just([]))
def test_slices_cover_each_text_exactly_once(texts):
    assert [
        t
        for batch_slice in slice_by_bytes(pa.array(texts, pa.string()), 40)
        for t in texts[batch_slice]
    ] == texts
