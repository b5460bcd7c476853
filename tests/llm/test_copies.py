from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from paxtrail.llm.copies import Trie, find_copies
from tests.llm.conftest import odd_rows


def expected(rows):
    groups: dict[str, list] = {}
    for doc, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    return {(doc, min(g)[1], len(g), doc == min(g)[1], hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, doc in g}


def test_equals_grouping_by_whole_texts(odd_docs):
    rows = find_copies(odd_docs.withColumn("keep_id", F.lit("other"))).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {tuple(r) for r in rows} == expected(odd_rows()) and len(rows) == len(odd_rows())


def test_no_documents(no_docs):
    assert find_copies(no_docs).count() == 0


def test_a_small_trie_spills_and_loses_nothing():
    rng = random.Random(3)
    texts = [b"same start " * 30 + bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 9))) for _ in range(3000)] + [b"", b"b"]
    trie, counts = Trie(lambda a, b: a + b, held=5000), {}
    for text in texts:
        trie.insert(text, 1)
        counts[text] = counts.get(text, 0) + 1
    found = list(trie.items())
    assert dict(found) == counts and len(found) == len(counts)


def test_long_texts_that_part_late_survive_a_full_trie():
    rng = random.Random(5)
    opening = bytes(rng.choice(b"abcdefgh") for _ in range(9000))
    texts = [opening[:rng.randrange(0, 9000, 50)] + bytes([rng.choice(b"xyz")]) * rng.randint(0, 40) for _ in range(600)]
    texts = [opening + b"end", *texts, *texts[::3], opening + b"end"]
    trie, counts = Trie(lambda a, b: a + b, held=5000), {}
    for text in texts:
        trie.insert(text, 1)
        counts[text] = counts.get(text, 0) + 1
    found = list(trie.items())
    assert dict(found) == counts and len(found) == len(counts)
