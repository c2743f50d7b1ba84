import os

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from filinglake.llm.batches import CHUNK_ROWS, iter_text_chunks
from filinglake.llm.suffix_arrays import build_suffix_array, common_prefix_lengths
from filinglake.llm.words import tokenize_texts


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(values):
    values = [*values, 9]
    expected = sorted(range(len(values)), key=lambda start: values[start:])
    suffix_array = build_suffix_array(np.array(values))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([values[a:], values[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert common_prefix_lengths(np.array(values), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]


@given(st.lists(st.text("aAé \n\x0b ", max_size=12), max_size=5))
def test_token_ids_decode_to_lowercased_words(texts):
    tokens = tokenize_texts([text.encode() for text in texts], lower=True)
    decoded = [
        [tokens.distinct()[n] for n in tokens.ids[a:b]]
        for a, b in zip(tokens.bounds, tokens.bounds[1:])
    ]
    assert decoded == [text.encode().lower().split() for text in texts]


def test_chunks_respect_row_limit_and_preserve_all_texts():
    texts = [None, "a" * 50, "b" * 500, "c"] + [""] * 20_000
    chunks = [
        chunk
        for _, chunk in iter_text_chunks(pa.array(texts), max_bytes=100 * CHUNK_ROWS)
    ]
    assert [text.decode() for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
    assert max(map(len, chunks)) <= CHUNK_ROWS
