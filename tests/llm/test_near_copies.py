from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from paxtrail.llm import near_copies
from paxtrail.llm.components import smallest_linked
from paxtrail.llm.near_copies import classes, runs, signatures
from paxtrail.llm.shared import joined


def bag(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def overlap(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def made_up(spark):
    """Invented prose with edited copies, some of them barely similar."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", "...", "one two", "One, two!", "a b a b a b a b a b a b", "a b a b a b a b a b a b a b"]
    for n in (60, 200, 900):
        for _ in range(12):
            base = [rng.choice(words) for _ in range(n)]
            texts.append(" ".join(base))
            for edits in (0, n // 100, n // 60, n // 12):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(n)] = rng.choice(words)
                texts.append(" ".join(copy))
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_classes_equal_comparing_all_pairs(spark):
    texts, docs = made_up(spark)
    bags = [bag(t or "") for t in texts]
    smallest = list(range(len(texts)))
    for _ in range(3):
        for i, a in enumerate(bags):
            for j, b in enumerate(bags):
                if a and b and overlap(a, b) >= 0.8:
                    smallest[i] = min(smallest[i], smallest[j])
    got = {r["doc_id"]: r["class_id"] for r in classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == smallest


def test_links_in_crowded_families_are_found(spark, monkeypatch):
    """Invented copies of one template: most pairs are less than 0.8 alike, some are more, and all share buckets."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    template, texts = [rng.choice(words) for _ in range(400)], []

    def edited(base, edits):
        return [rng.choice(words) if i in places else w for places in [set(rng.sample(range(400), edits))] for i, w in enumerate(base)]

    for _ in range(150):
        copy = edited(template, 6)
        texts += [copy, edited(copy, 7)]
    rng.shuffle(texts)
    bags = [set(bag(" ".join(t))) for t in texts]
    alike = [(i, j) for j, b in enumerate(bags) for i, a in enumerate(bags[:j]) if len(a & b) >= 0.8 * len(a | b)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for block in (1 << 21, 1 << 17):  # the family in one block, and in several
        monkeypatch.setattr(near_copies, "BLOCK", block)
        got = {r["doc_id"]: r["class_id"] for r in classes(docs).collect()}
        assert len(alike) > 150 and sum(got[i] == got[j] for i, j in alike) >= 0.97 * len(alike)


def test_alike_documents_whose_other_buckets_differ_are_linked(spark):
    """Documents 4 and 5 are alike and share one bucket; each has another one with more common runs."""
    def doc(doc_id, first, second, *runs):
        held = np.array([r for part in runs for r in part] + [10_000 * doc_id + i for i in range(5)], "<u4")
        return doc_id, doc_id, doc_id, True, [first, second], bytearray(np.sort(held).tobytes())

    left, right = range(1, 46), range(46, 91)
    rows = [doc(4, 7, 8, left, right), doc(5, 7, 9, left, right)]
    rows += [doc(i, 7, 100 + i, half, range(1000 * i, 1000 * i + 50)) for i, half in ((1, left), (2, right), (6, left), (7, right))]
    rows += [doc(i, 100 + i, 8, range(100, 200)) for i in range(10, 16)] + [doc(i, 100 + i, 9, range(200, 300)) for i in range(20, 26)]
    signed = spark.createDataFrame(rows, "doc_id long, digest long, digest2 long, filled boolean, bands array<long>, runs binary")
    assert (4, 5) in {(r["a"], r["b"]) for r in near_copies.links(signed, 0.8).collect()}


def test_signatures_estimate_the_overlap_of_counts():
    a, b = "x y z " * 30 + " ".join(map(str, range(60))), "x y z " * 50 + " ".join(map(str, range(20, 90)))
    text, items, counts = runs(*joined(pa.array([a, b])))
    s = signatures(text, items, counts, 2, size=6000)
    assert abs(np.mean(s[0] == s[1]) - overlap(bag(a), bag(b))) < 0.03


def test_no_documents(no_docs):
    assert classes(no_docs).count() == 0


def test_a_long_chain_is_one_component(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["smallest"] for r in smallest_linked(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 101: 100}
