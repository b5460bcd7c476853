from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from paxtrail.llm import passages as module
from paxtrail.llm.passages import LENGTH, drop_repeated, first_copies
from paxtrail.llm.suffixes import common_prefixes, suffix_order
from tests.llm.conftest import odd_rows


def expected(rows):
    """Keep the first place of every 100-byte string, byte by byte."""
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - LENGTH + 1):
            string = data[i:i + LENGTH]
            if string in seen:
                gone[i:i + LENGTH] = True
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(data) else 0, kept)
    return out


@pytest.mark.parametrize("crowd, group", [(64, 12 << 20), (64, 9000), (1, 9000)])
def test_equals_looking_up_every_string(spark, crowd, group):
    rng = random.Random(4)
    rows = [r for r in odd_rows()]
    passages = ["".join(rng.choice("abcde ") for _ in range(n)) for n in (100, 101, 130, 400)]
    for i in range(40):
        parts = ["".join(rng.choice("abcde ") for _ in range(rng.randint(0, 150))) for _ in range(3)]
        rows.append((1000 + i, parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randint(0, 9):] + parts[2], "en", "s", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeated(docs, crowd, group).collect()}
    wanted = expected(rows)
    assert {k: v for k, v in got.items() if v != wanted[k]} == {} and len(got) == len(wanted)


def test_short_periodic_texts_repeat_within_themselves(spark):
    rng, rows = random.Random(6), []
    for i, (period, n) in enumerate((p, n) for p in (1, 2, 7, 50, 60) for n in (101, 110, 140, 168)):
        pattern = chr(48 + i) + "".join(rng.choice("abcdefghij") for _ in range(period - 1))
        rows.append((i, (pattern * n)[:n]))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in drop_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)


def test_equal_hashes_do_not_make_copies():
    data = np.frombuffer(b"abcabcabdabcdabd", np.uint8)
    first, size = np.array([0, 3, 6, 9, 13]), np.array([3, 3, 3, 4, 3])
    assert first_copies(data, first, size, np.zeros(5, np.uint64)).tolist() == [True, False, True, True, True]


@pytest.mark.parametrize("part", [200, 5000])
def test_shards_in_small_portions_find_the_same(part, monkeypatch):
    """Two groups of random texts with shared passages, without Spark."""
    rng = random.Random(part)
    shared = ["".join(rng.choice("abc ") for _ in range(n)) for n in (120, 300, 900)]
    rows = [(i, "".join(rng.choice("abc ") for _ in range(rng.randint(0, 90))) + rng.choice(shared)[rng.randint(0, 20):] + str(i)) for i in range(60)]

    def removed():
        blocks = [[r for r in rows if r[0] % 2 == g] for g in (0, 1)]
        tables = [pa.table({"doc_id": [r[0] for r in b], "text": [r[1] for r in b]}) for b in blocks]
        grams = pa.concat_tables([module._grams(1)((pa.scalar(g),), t) for g, t in enumerate(tables)])
        known = module._repeated(64)((pa.scalar(0),), grams)
        runs = pa.concat_tables([module._candidates(1)((pa.scalar(g),), t, known.filter(pa.array([p == g for p in known["part"].to_pylist()])))
                                 for g, t in enumerate(tables)])
        gone = module._shard((pa.scalar(0),), runs)
        found = [module._without((pa.scalar(g),), t, gone.filter(pa.array([p == g for p in gone["part"].to_pylist()]))) for g, t in enumerate(tables)]
        return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept"]) for t in found for r in t.to_pylist()}

    whole = removed()
    monkeypatch.setattr(module, "PART", part)
    assert removed() == whole == expected(rows)


def test_a_passage_of_many_groups_is_sent_once():
    """Twenty groups with the same random passages: one of them sends texts, the others only places."""
    rng = random.Random(8)
    passages = ["".join(rng.choice("abcdefgh ") for _ in range(2000)) for _ in range(5)]
    tables = [pa.table({"doc_id": [100 * i + g for i in range(5)], "text": passages}) for g in range(20)]
    grams = pa.concat_tables([module._grams(3)((pa.scalar(g),), t) for g, t in enumerate(tables)])
    known = pa.concat_tables([module._repeated(64)((pa.scalar(s),), grams.filter(pa.array([x == s for x in grams["shard"].to_pylist()]))) for s in range(3)])
    runs = [module._candidates(4)((pa.scalar(g),), t, known.filter(pa.array([p == g for p in known["part"].to_pylist()]))) for g, t in enumerate(tables)]
    sent = [sum(map(len, r["texts"].to_pylist())) for r in runs]
    assert sum(sent[1:]) == 0 and sent[0] < 10_000 and all(r.num_rows for r in runs[1:])


def test_no_documents(no_docs):
    assert drop_repeated(no_docs).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffixes_and_common_prefixes(letters):
    rng = np.random.default_rng(letters)
    for n in (0, 1, 2, 7, 60, 300):
        text = np.append(rng.integers(1, letters + 1, n), 0)
        order, data = suffix_order(text, 10**6), bytes(text.tolist())
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = common_prefixes(text, order, np.array([0]), 1000)
        for a, b in zip(order[1:], order[:-1]):
            assert data[a:][:shared[a]] == data[b:][:shared[a]] and data[a:][shared[a]] != data[b:][shared[a]]
