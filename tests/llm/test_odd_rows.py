"""Rows without an id, repeated ids and clashing columns in every operator; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from paxtrail.llm import copies, mixture, near_copies, nearest, passages, personal_data, repeated_lines, token_files, tokens, toxicity

LONG = "the same long passage " * 8
ROWS = [(None, LONG), (None, "short"), (None, None), (5, LONG), (5, LONG), (5, "other text, same id " * 9), (7, "x" + LONG),
        (8, "a line that three share\n1"), (9, "a line that three share\n2"), (9, "3\n4\na line that three share"), (10, "a line that three share")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", 1, 1, 1, "k", 1) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, n_lines long, keep_id long, kept string, lines int")


def test_passages(docs):
    rows = passages.drop_repeated(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"]) for r in rows) == sorted((i or 0, len(t or "")) for i, t in ROWS)
    removed = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in rows if r["n_bytes"] in (176, 177))
    assert [x[2] == x[1] for x in removed if x[0] == 0] == [True]  # rows without an id come last
    assert sorted(x[2] == x[1] for x in removed if x[0] == 5) == [False, True]


def test_lines(docs):
    rows = repeated_lines.drop_repeated(docs.select("doc_id", "text", "n_lines", "lines")).collect()
    assert len(rows) == len(ROWS)
    assert {r["kept_text"] for r in rows if r["doc_id"] in (8, 9)} == {"1", "2", "3\n4"}
    assert all(r["kept_text"] == (r["text"] or "") for r in rows if r["doc_id"] in (None, 10))


def test_copies(docs):
    rows = copies.find_copies(docs).collect()
    same = [r for r in rows if r["text"] == LONG]
    assert len(rows) == len(ROWS) and [(r["keep_id"], r["group_size"]) for r in same] == [(5, 3)] * 3
    assert sorted(r["kept"] for r in same) == [False, True, True]


def test_near_copies(docs):
    rows = near_copies.classes(docs).collect()
    assert len(rows) == len(ROWS) and {r["class_id"] for r in rows if r["doc_id"] == 7} <= {5, 7}


def test_mixture(docs):
    assert mixture.mix(docs).count() == len(ROWS)
    assert mixture.mixed_documents(docs).columns == docs.columns


def test_by_row(docs):
    model = toxicity.fit(docs, docs.select("doc_id", F.lit(1).alias("toxic")))
    rows = docs.select(toxicity.score(F.col("text"), model).alias("score"), personal_data.find(F.col("text")).alias("found")).collect()
    assert len(rows) == len(ROWS) and all(0 <= r["score"] <= 1 and r["found"] == [] for r in rows)


def test_token_files(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = token_files.read(token_files.write(docs, path, 0)).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(i for i, _ in ROWS if i) + [None] * 3
    sizes = docs.select(F.size(tokens.encode(F.col("text"), path)).alias("n")).agg(F.sum("n")).first()[0]
    assert rows[-1]["start"] + rows[-1]["n_tokens"] == sizes + len(ROWS)


def test_vectors(spark):
    rows = spark.createDataFrame([(None, [1.0]), (1, [1.0]), (1, [2.0]), (2, [0.5])], "vec_id long, embedding array<float>")
    found = nearest.highest(rows, F.col("vec_id") == 2, k=5).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 65536), (2, 1, 32768)]


def test_copies_in_a_crowd(spark):
    """Many documents are somewhat alike, and each has one close copy with a distant id."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    base, rows = rng.choices(words, k=200), []
    for i in range(100):
        one = list(base)
        at = rng.randrange(185)
        one[at:at + 15] = rng.choices(words, k=15)
        other = list(one)
        other[rng.randrange(200)] = rng.choice(words)
        other[rng.randrange(200)] = rng.choice(words)
        rows += [(1000 + i, " ".join(one)), (3000 - i, " ".join(other))]
    got = {r["doc_id"]: r["class_id"] for r in near_copies.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[1000 + i] == got[3000 - i] for i in range(100))
