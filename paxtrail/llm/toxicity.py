"""Toxicity scores from hashed words, word pairs and skip pairs.

A logistic regression learns online with the follow-the-regularised-leader
rule: every weight has its own learning rate, and an L1 penalty keeps all but
telling features at exactly 0. The few weights left go to every worker; a text's
features count once each, so length alone moves no score.

Training reads at most ``SAMPLE`` labelled texts, chosen by a hash of their id.
Labels, language, source and id are never features. NULL and empty texts get
the score of no features. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxtrail.llm.shared import joined, mix, pieces, word_hashes

#: Labelled texts to learn from, at most, and passes over them.
SAMPLE, PASSES = 12_000, 6
BUCKETS = 1 << 20
RATE, SMOOTH = 1.0, 1.0
#: The L1 penalty for each example, and the least penalty in all.
L1, LEAST_L1 = 0.001, 1.0


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, neighbours and words two apart, with the text each is in."""
    words, at = word_hashes(data, starts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(at))
    out, texts = [words], [text]
    for apart, salt in ((1, 0xA5), (2, 0x5A)):
        both = text[apart:] == text[:-apart]
        out.append(mix(words[:-apart] * np.uint64(3) + words[apart:] + np.uint64(salt))[both])
        texts.append(text[apart:][both])
    return (np.concatenate(out) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(texts)


def learn(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights of all buckets and the bias, from (distinct buckets, label) pairs."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = max(LEAST_L1, L1 * len(examples))

    def weights(at):
        held = z[at]
        return np.where(np.abs(held) <= penalty, 0, -(held - np.sign(held) * penalty) / (SMOOTH + np.sqrt(n[at])) * RATE)

    for _ in range(PASSES):
        for buckets, label in examples:
            at = np.append(buckets, BUCKETS)  # the last one is the bias
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
            n[at] = grown
    every = weights(np.arange(BUCKETS + 1))
    return every[:-1], float(every[-1])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from the texts of ``docs`` that ``labels`` marks: buckets, weights, bias.

    ``labels`` has doc_id and ``toxic``; pass only rows that may be learned from.
    """
    chosen = (labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def train(batches):
        examples = []
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                buckets, text = features(*joined(part.column("text")))
                order = np.unique(text * BUCKETS + buckets)
                held = np.split((order % BUCKETS).astype(np.int32), np.searchsorted(order // BUCKETS, np.arange(1, part.num_rows)))
                examples += zip(held, part.column("toxic").to_pylist())
        weights, bias = learn(examples) if examples else (np.zeros(BUCKETS), 0.0)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"bucket": [*used.tolist(), -1], "weight": [*weights[used].tolist(), bias]})

    model = (texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")  # SAMPLE texts at most
             .select("text", "toxic").mapInArrow(train, "bucket long, weight double").toArrow().sort_by("bucket"))
    if not len(model):
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    return np.asarray(model["bucket"])[1:], np.asarray(model["weight"])[1:], float(model["weight"][0].as_py())


def score(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Probability that ``text`` is toxic, from 0 to 1."""
    used, values, bias = model

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        weights = np.zeros(BUCKETS)
        weights[used] = values
        out = []
        for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20):
            buckets, text = features(*joined(part.column("text")))
            telling = weights[buckets] != 0
            once = np.unique(text[telling] * BUCKETS + buckets[telling])
            out.append(bias + np.bincount(once // BUCKETS, weights[once % BUCKETS], part.num_rows))
        total = np.concatenate(out) if out else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
    return probability(text)
