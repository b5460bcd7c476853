from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from paxtrail.llm import blocks
from paxtrail.llm.hard_negatives import mine, summaries

KIND = "vec_id long, embedding array<float>, label int, score string"


def expected(rows: list) -> list[tuple]:
    """The definition, by scoring every pair."""
    held = [(r["vec_id"], [math.floor(256 * x) for x in r["embedding"]], r["label"]) for r in rows
            if r["vec_id"] is not None and r["label"] is not None and r["embedding"] is not None
            and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    out = []
    for i, x, label in held:
        if i % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, other == label) for j, y, other in held if j != i)
        for score, j, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(i, j, rank, s[1], -score, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 170])
def test_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "HELD", block)
    monkeypatch.setattr(blocks, "ASKED", 11 if block < 1000 else 16384)
    rng = random.Random(3)
    middles = [[rng.gauss(0, 0.12) for _ in range(40)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in middles[i % 12]], rng.randrange(4), "x") for i in range(900)]
    rows += [(900 + i, rows[i % 5][1], i % 4, None) for i in range(60)]  # copies: ties by id
    rows += [(1000, None, 1, ""), (1050, [0.1] * 40, None, ""), (1100, [math.nan] * 40, 1, ""), (1150, [None] * 40, 1, ""),
             (None, [0.3] * 40, 1, ""), (1200, [0.5], 2, ""), (1250, [], 2, ""), (1300, [-0.1] * 40, 3, "")]
    frame = spark.createDataFrame(rows, KIND)
    got = sorted(map(tuple, mine(frame, F.col("vec_id") % 50 == 0).collect()))
    assert got == expected(frame.collect())
    assert len(got) > 100


def test_summaries_bound_products():
    import numpy as np
    one, other = np.random.default_rng(0).normal(size=(2, 50, 30))
    for segments in (1, 4, 7):
        (m, a), (n, b) = summaries(one, segments), summaries(other, segments)
        assert (np.abs(one @ other.T - m @ n.T) <= a @ b.T + 1e-9).all()


def test_few_or_no_vectors(spark):
    assert mine(spark.createDataFrame([], KIND), F.lit(True)).count() == 0
    assert mine(spark.createDataFrame([(0, [1.0], 1, "")], KIND), F.lit(True)).count() == 0
    large = [(0, [40000.0] * 8, 1, ""), (1, [40000.0] * 8, 1, ""), (2, [30000.0] * 8, 2, "")]
    assert mine(spark.createDataFrame(large, KIND), F.col("vec_id") == 0).first()["negative_score"] == 8 * 256**2 * 40000 * 30000
