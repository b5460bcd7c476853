from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from paxtrail.llm.nearest import highest

KIND = "vec_id long, embedding array<float>"


def test_equals_scoring_every_pair(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(16)]) for i in range(3000)]
    rows += [(3000 + i, rows[i % 7][1]) for i in range(40)]
    rows += [(4000, None), (4050, [None, 1.0]), (4100, [math.nan] * 16), (4150, [math.inf] * 16), (4200, [0.5]), (4250, [])]
    frame = spark.createDataFrame(rows, KIND)
    held = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in frame.collect()
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    got: dict = {}
    for r in highest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    for q in (i for i in held if i % 50 == 0):
        assert got.pop(q) == sorted((-sum(a * b for a, b in zip(held[q], x)), i) for i, x in held.items() if i != q)[:5]
    assert not got


def test_few_or_no_vectors(spark):
    assert highest(spark.createDataFrame([], KIND), F.lit(True)).count() == 0
    assert highest(spark.createDataFrame([(0, [1.0]), (1, [1.0])], KIND), F.lit(True)).count() == 2
