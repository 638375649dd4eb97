"""Small made-up corpora with odd rows."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "  two  spaces ", "É é ñ ß", "x" * 30_000, "word " * 9_000,
             "<|endoftext|> inside <|endoftext|>", "tab\tand\r\nline   end ", "don't 123 #!?", "\x1c\x00 odd"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts twice over, with a repeated row, a null id, and columns named like results."""
    rows = [(i, t, "en", 7.0) for i, t in enumerate(ODD_TEXTS * 2)]
    rows += [rows[5], (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_json():
    from tidewater.llm.bpe import read_tokenizer

    return read_tokenizer("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus():
    return data_dir("sf0.001")
