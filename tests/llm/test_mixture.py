from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paxtrail.llm.mixture import mix, mixed_documents
from tests.llm.conftest import odd_rows

WORD = r"[^\x20\x09-\x0D]+"


def shares(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Share 150% of all words by weight, again and again, until no source is above twice its own."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        level = left / (sum(weight[s] for s in open_) or 1)
        full = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = 2 * sizes[s]
            left -= out[s]
            open_.remove(s)


def test_sizes_targets_and_words_taken(odd_docs):
    rows = mix(odd_docs.withColumn("taken", F.lit("other"))).collect()
    sizes: dict = {}
    for _, text, _, source, _ in odd_rows():
        sizes[source] = sizes.get(source, 0) + len(re.findall(WORD, text or ""))
    wanted, taken = shares(sizes), {}
    for r in rows:
        assert r["size"] == len(re.findall(WORD, r["text"] or "")) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes) and len(rows) == len(odd_rows())
    assert {(r["doc_id"], r["taken"]) for r in rows} == {(r["doc_id"], r["taken"]) for r in mix(odd_docs.repartition(3)).collect()}


def test_the_mix_holds_the_words_taken(odd_docs):
    taken = {r["doc_id"]: r["taken"] for r in mix(odd_docs).collect()}
    texts = {d: t for d, t, *_ in odd_rows()}
    got: dict = {}
    for r in mixed_documents(odd_docs).collect():
        assert texts[r["doc_id"]].startswith(r["text"])
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + len(re.findall(WORD, r["text"]))
    assert got == {d: n for d, n in taken.items() if n}


def test_no_documents_or_no_words(spark, no_docs):
    assert mix(no_docs).count() == 0
    assert [r["taken"] for r in mix(spark.createDataFrame([(1, None, None), (1, None, None)], no_docs.select("doc_id", "text", "source").schema)).collect()] == [0, 0]
