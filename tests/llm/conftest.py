"""Small documents with odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, _key string"
LONG = "many words in a very long text, don't stop here! " * 1_500


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank, very long and repeated texts, repeated rows and ids."""
    texts = [None, "", " \t\n ", "Hello World", "hello world", "HELLO WORLD", "ÄRGER", "ärger", LONG, LONG, "x" * 50_000,
             "a", "Le chat est là.", "123 456", "\x1c ctrl \x85", "one two three four five six"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None, 0.5, "big", "k") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (4, "another text with the same id", None, None, None, None, None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
