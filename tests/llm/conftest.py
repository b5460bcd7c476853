"""Small made-up documents with the odd cases that real corpora have."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_rows() -> list[tuple]:
    """Invented texts: NULL, empty, blank, repeated, very long, and other scripts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    shared = prose(40)
    texts = [None, "", " \n\t ", "  ", "é" * 150, "a" * 700, "ab" * 400, prose(30_000), shared, shared,
             shared + "\n", "x" + shared, prose(12) + " " + shared + " " + prose(9), "日本語 テキスト 😀 " * 9,
             "One line that is long enough\nother\n one LINE that is long enough \nend"]
    texts += ["%s\nOne line that is long enough\n%s" % (prose(5), prose(6)) for _ in range(6)]
    texts += [prose(rng.randint(1, 90)) for _ in range(60)]
    return [(i * 3 + 1, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
