"""Encoding, counting and token files against the tokenizers library, and exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tidewater.llm import bpe, simple8b, token_counts, token_files
from tidewater.session import run_dir


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library_on_any_text(library, tokenizer_json):
    coder = bpe.encoder(tokenizer_json)
    count = token_counts.counter(tokenizer_json).count
    file_encoder = token_files.library_encoder(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n\tab'sé1. \x1c"), st.characters(exclude_categories=["Cs"]))))
    def check(text):
        wanted = ids(library, text)
        packed = coder.encode(text)
        assert memoryview(packed).cast("I").tolist() == wanted
        assert coder.decode(packed) == library.decode(wanted, skip_special_tokens=False)
        assert count(text) == len(wanted)
        assert file_encoder.encode(text) == packed

    check()


def test_whole_tokens_encode_alone(library, tokenizer_json):
    whole = token_counts.whole_tokens(bpe.Vocabulary(tokenizer_json))
    assert len(whole) > 40_000
    assert all(len(ids(library, token)) == 1 for token in sorted(whole)[::97])


def test_odd_rows_are_encoded_and_counted(odd_docs, no_docs, library, tokenizer_json):
    rows = bpe.encode_texts(odd_docs, tokenizer_json).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) + 2
    assert all(r.ids == ids(library, r.text) for r in rows)
    counted = token_counts.count_tokens(odd_docs, tokenizer_json, 10).collect()
    assert all((r.n_tokens, r.n_bytes) == (len(ids(library, r.text)), len((r.text or "").encode())) for r in counted)
    assert all(r.over_limit == (r.n_tokens > 10) for r in counted)
    assert bpe.round_trip(no_docs, tokenizer_json).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_256), st.integers(0, 2**64 - 1)), max_size=600))
def test_packed_words_decode_to_the_same_values(values):
    values = np.array(values, np.uint64)
    words, offsets = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words, offsets, len(values)), values)
    if len(offsets) > 2:
        block = simple8b.decode(words[offsets[1]:offsets[2]], offsets[1:2] - offsets[1], simple8b.BLOCK)
        assert np.array_equal(block, values[simple8b.BLOCK:2 * simple8b.BLOCK])


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs, library, tokenizer_json, monkeypatch):
    path = run_dir(spark, "test-tokens")
    token_files.write_token_files(odd_docs, path, tokenizer_json, end_id=0)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    wanted = odd_docs.collect()
    assert [r.doc_id for r in rows] == sorted((w.doc_id for w in wanted), key=lambda i: -1 if i is None else i)
    texts = {w.doc_id: w.text for w in wanted}
    start = 0
    for r in rows:
        expected = np.array([*ids(library, texts[r.doc_id]), 0], "<u4").tobytes()
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(expected) // 4, zlib.crc32(expected))
        start += r.n_tokens
    empty = run_dir(spark, "test-tokens")
    token_files.write_token_files(no_docs, empty, tokenizer_json, end_id=0)
    assert token_files.read_token_files(spark, empty).count() == 0
