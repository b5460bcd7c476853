from __future__ import annotations

import random

from pyspark.sql import functions as F

from paxtrail.llm.toxicity import fit, score


def test_held_out_accuracy(spark):
    """Made-up prose in which some texts hold made-up insults."""
    rng = random.Random(1)
    words, bad = [f"w{i}" for i in range(800)], ["blorg", "snarf", "gronk"]
    rows = []
    for i in range(3000):
        text, toxic = [rng.choice(words) for _ in range(rng.randint(5, 120))], i % 7 == 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(bad))
        rows.append((i, " ".join(text), int(toxic)))
    rows += [(9000, None, 0), (9001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(docs.drop("toxic"), docs.where("doc_id % 3 > 0").drop("text"))
    scored = docs.withColumn("score", score(F.col("text"), model))
    assert scored.where("score between 0 and 1").count() == len(rows)
    held_out = scored.where("doc_id % 3 = 0")
    assert held_out.where("(score >= 0.5) = (toxic = 1)").count() >= 0.99 * held_out.count()
    assert {r["score"] for r in scored.where("doc_id >= 9000").collect()} == {scored.where("doc_id = 9000").first()["score"]}


def test_without_labels_nothing_is_known(odd_docs, spark):
    model = fit(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r[0] for r in odd_docs.select(score(F.col("text"), model)).collect()} == {0.5}
