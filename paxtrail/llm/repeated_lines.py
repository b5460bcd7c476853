"""Lines that many documents repeat.

A line's key is the line without blanks at its ends, with A-Z in lower case.
Keys of at least ``least`` code points in at least ``documents`` documents lose
all their lines except in the document with the largest id that has them.

Two Bloom filters find the suspects. Every task marks its lines' bits in a
filter of what was seen once, and bits that were all marked before in a filter
of what was seen twice; merging two tasks' filters marks as seen twice what
both saw. Only lines in the merged second filter are shuffled, for an exact
count. The filters have a fixed size of ``BITS`` bits at most: more distinct lines
mean more needless suspects, never a wrong result.

NULL and empty texts are one empty line. A line repeated within a document
counts once, also if rows share its id. Rows without an id lose no line and count
for none. An empty table stays empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.llm.shared import cut

#: Size of each filter, a power of 2: 16 MB, of which one is broadcast.
BITS = 1 << 27
#: The filters are merged in so many slices.
SLICES = 64


def keys(text: str | None, least: int) -> list[bytes | None]:
    """The key of each line of ``text``; None if it is too short to count."""
    out: list[bytes | None] = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip().lower()  # of bytes, so ASCII only
        long = len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)
        out.append(key if long else None)
    return out


def _places(found: list[bytes]) -> np.ndarray:
    """Two bits for each key."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return np.stack([hashes % np.uint64(BITS), (hashes >> np.uint64(32)) % np.uint64(BITS)], 1).astype(np.int64)


def _mark(bits: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def _marked(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether both bits of each key are set."""
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(1)


def seen_twice(docs: DataFrame, least: int) -> np.ndarray:
    """The filter of keys that at least two lines have, as packed bits."""
    part = BITS // 8 // SLICES

    def mark(batches):
        once, twice = np.zeros(BITS // 8, np.uint8), np.zeros(BITS // 8, np.uint8)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                found = [key for text in batch.column("text")[k:k + 500] for key in dict.fromkeys(keys(text.as_py(), least)) if key]
                if not found:
                    continue
                at = _places(found)
                at = at[np.lexsort((at[:, 1], at[:, 0]))]
                again = _marked(once, at)
                again[1:] |= (at[1:] == at[:-1]).all(1)
                _mark(twice, at[again])
                _mark(once, at)
        filters = {name: [zlib.compress(x.tobytes(), 1) for x in bits.reshape(SLICES, part)] for name, bits in (("once", once), ("twice", twice))}
        yield pa.RecordBatch.from_pydict({"slice": list(range(SLICES)), **filters})

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(part, np.uint8), np.zeros(part, np.uint8)
        for batch in batches:
            for a, b in zip(batch.column("once").to_pylist(), batch.column("twice").to_pylist()):
                seen = np.frombuffer(zlib.decompress(a), np.uint8)
                twice |= np.frombuffer(zlib.decompress(b), np.uint8) | once & seen
                once |= seen
        yield pa.RecordBatch.from_pydict({"slice": [key[0].as_py()], "twice": [twice.tobytes()]})

    merged = (docs.select(F.col("text").cast("string")).mapInArrow(mark, "slice long, once binary, twice binary")
              .groupBy("slice").applyInArrow(merge, "slice long, twice binary"))
    bits = np.zeros((SLICES, part), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    return bits.ravel()


def repeated(docs: DataFrame, least: int = 20, documents: int = 3) -> DataFrame:
    """For each text that loses lines: doc_id, a hash of the text and ``lines``, their places from 0."""
    suspect = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, least))
    kind = dict(docs.dtypes)["doc_id"]

    def suspects(batches):
        bits = suspect.value
        for batch in batches:
            out = []
            for doc, text_hash, text in zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(), batch.column("text")):
                lines: dict[bytes, list[int]] = {}
                for i, key in enumerate(keys(text.as_py(), least)):
                    if key:
                        lines.setdefault(key, []).append(i)
                if lines:
                    hit = _marked(bits, _places(list(lines)))
                    out += [(xxhash.xxh3_128_digest(key), doc, text_hash, places) for (key, places), h in zip(lines.items(), hit) if h]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), None, pa.int64(), pa.list_(pa.int32())))], ["key", "doc_id", "text_hash", "places"])

    found = cut(docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
                .mapInArrow(suspects, f"key binary, doc_id {kind}, text_hash long, places array<int>"))
    many = cut(found.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("stays"))
               .where(F.col("n") >= documents).select("key", "stays"))
    return (found.join(many, "key").where(F.col("doc_id") < F.col("stays"))
            .distinct().groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("places")).alias("lines")))


def drop_repeated(docs: DataFrame, least: int = 20, documents: int = 3) -> DataFrame:
    """``docs`` with n_lines, n_dropped and ``kept_text``, the lines that stay."""
    @F.arrow_udf("string")
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(texts, places):
            text = text.as_py() or ""
            if at.is_valid:
                gone = set(at.as_py())
                text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])
            out.append(text)
        return pa.array(out, pa.string())

    lines = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\n]++", "")) + 1
    gone = repeated(docs, least, documents).select("doc_id", F.col("text_hash").alias("_hash"), F.col("lines").alias("_lines"))
    return (docs.withColumn("n_lines", lines.cast("long")).withColumn("_hash", F.xxhash64("text"))
            .join(gone, ["doc_id", "_hash"], "left")
            .withColumn("n_dropped", F.coalesce(F.size("_lines"), F.lit(0)).cast("long"))
            .withColumn("kept_text", without("text", "_lines"))
            .drop("_lines", "_hash"))
