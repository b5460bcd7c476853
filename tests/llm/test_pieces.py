from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxtrail.llm.pieces import Pieces, decode, encode


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def own(model):
    return Pieces(model)


def same(own: Pieces, text: str) -> bool:
    return np.frombuffer(own.packed(text), "<u4").tolist() == own.model.encode(text, add_bos=True, add_eos=True)


def test_equals_the_library_on_every_piece(own):
    assert [p for p in own.ids if not same(own, p) or not same(own, "x" + p)] == []


def test_equals_the_library_on_random_joins(own):
    rng = random.Random(2)
    signs = ["a", "b", "e", "t", "h", " ", "  ", "▁", ".", "\n", "\0", "é", "日", "🎉", "1", "the", "ing", "<s>", "<0x41>", "²", "�"]
    known = list(own.ids)
    texts = [" " * rng.choice([0, 0, 1, 17, 40]) + "".join(rng.choice(known if i % 2 else signs) for _ in range(rng.randint(1, 20))) for i in range(8000)]
    assert [t for t in texts if not same(own, t)] == []


def test_long_words_and_blanks(own):
    rng = random.Random(3)
    for text in ("a" * 5000, " " * 3000, "ab" * 4000, "".join(rng.choice("etaoins") for _ in range(30_000)), "日本語" * 3000):
        assert same(own, text)


def test_columns(spark, odd_docs, no_docs, model, own):
    rows = odd_docs.select("doc_id", "text", encode(F.col("text"), model).alias("ids")).select("*", decode(F.col("ids"), model).alias("back"))
    for row in rows.collect():
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == own.model.encode(text, add_bos=True, add_eos=True)
        assert row["back"] == text
    assert no_docs.select(encode(F.col("text"), model)).count() == 0
