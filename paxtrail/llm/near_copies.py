"""Near copies: documents whose word multisets overlap by at least 0.8.

A document is the multiset of its runs of five words (all its words, if there
are fewer); similarity is weighted Jaccard, the sum of smaller counts over the
sum of larger ones. Signatures are BagMinHash values: each run of words owns
Poisson processes over time and weight, one for each doubling of the weight,
and a component keeps the earliest point below the run's count. A document
follows a process only until no component can still change, so a signature
takes about as many points as it has components, whatever the counts are.

Documents with equal multisets are folded first. Then signatures are cut in
bands; in each bucket all members are compared with the smallest and the
largest id, exactly, on their multisets, and links that hold are joined to
classes. So buckets of any size give at most two pairs for each member.

Where more than three documents of several classes meet in a bucket, two of them
could be alike and both unlike its leaders. Such documents are compared again, with the
smallest and largest id that has any of their runs of words: two that are closer
to each other than to the rest share runs that few others have. Then each bucket joins the
family of its member whose runs are the most common, so the one closest
to a shared template, and members of different classes are compared in blocks
inside tasks, which return only links that join two classes. So all documents that
share a bucket have been compared, or are in one class already.

Texts without words are classes of their own. Repeated ids share a class. Rows
without an id name no class unless they equal a document that has one. Texts of any
length take part whole, an empty table gives an empty one, and columns other than
doc_id and text are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.llm.components import smallest_linked
from paxtrail.llm.shared import cut, joined, mix, pieces, word_hashes

#: Similarity of 0.8 shares at least one of the bands with a chance of 99.7%.
BANDS, ROWS = 20, 6
RUN = 5
#: Bytes of packed multisets that are compared with each other at once.
BLOCK = 1 << 21
_KEPT = np.uint64((1 << 44) - 1)


def runs(data: np.ndarray, starts: np.ndarray, length: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of words of joined texts: the text, a 44-bit hash and the count."""
    words, at = word_hashes(data, starts)
    sizes = np.diff(at)
    text = np.repeat(np.arange(len(sizes)), sizes)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(length):  # past the end of a text nothing is added, and only short texts start there
        part = words[k:] * np.uint64(2 * k + 3)
        hashes[:len(words) - k] += np.where(text[k:] == text[:len(text) - k], mix(part), 0)
    place = np.arange(len(words)) - np.repeat(at[:-1], sizes)
    whole = (place + length <= np.repeat(sizes, sizes)) | (place == 0)
    keys, counts = np.unique(text[whole].astype(np.uint64) << np.uint64(44) | mix(hashes[whole]) & _KEPT, return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & _KEPT, counts


def _uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def signatures(text: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The BagMinHash values of each text; infinite where a text has no items."""
    total = np.bincount(text, counts, texts)
    out = np.full(texts * size, np.inf)
    until = (np.log(size) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        # processes of item x: weights [0, 1), [1, 2), [2, 4), [4, 8) and so on below its count
        mine = todo[text]
        own, item, count = text[mine], items[mine], counts[mine]
        low, high = 0, 1
        while len(item):
            state, when, doc, most = mix(item + np.uint64(high << 44)), np.zeros(len(item)), own, count
            while len(doc):
                state = mix(state + np.uint64(0x632BE59BD9B4E019))
                when = when - np.log(_uniform(state)) / (size * (high - low))
                open_ = when <= until[doc]
                state, when, doc, most = state[open_], when[open_], doc[open_], most[open_]
                where = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
                below = low + _uniform(mix(where)) * (high - low) < most
                np.minimum.at(out, doc[below] * size + (where[below] % np.uint64(size)).astype(np.int64), when[below])
            low, high = high, 2 * high
            larger = count > low
            own, item, count = own[larger], item[larger], count[larger]
        todo = todo & np.isinf(out.reshape(texts, size)).any(1)  # a component is still open: look further
        until[todo] *= 3
    return out.reshape(texts, size)


def _sums(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """Sums modulo 2^64 for each text; ``text`` ascends."""
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    at = np.searchsorted(text, np.arange(texts + 1))
    return (total[at[1:]] - total[at[:-1]]).view(np.int64)


def _packed(text: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int) -> pa.Array:
    """For each text the sorted 32-bit hashes of its multiset, one for each occurrence of a run."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    each = mix(np.repeat(items, counts) + (nth.astype(np.uint64) << np.uint64(44))) >> np.uint64(32)
    key = np.sort(np.repeat(text, counts).astype(np.uint64) << np.uint64(32) | each)
    at = np.searchsorted(key >> np.uint64(32), np.arange(texts + 1)).astype(np.int32)
    held = (key & np.uint64(0xFFFFFFFF)).astype("<u4")
    return pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(at * 4), pa.py_buffer(held)])


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, two halves of a digest of the multiset, a hash of each band, and the packed multiset."""
    def sign(batches):
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                texts = part.num_rows
                text, items, counts = runs(*joined(part.column("text")))
                values = signatures(text, items, counts, texts).view(np.uint64).reshape(texts, BANDS, ROWS)
                bands = np.zeros((texts, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(3) + values[:, :, k])
                weighed = mix(items * np.uint64(0x9E3779B97F4A7C15) + counts.astype(np.uint64))
                filled = np.bincount(text, minlength=texts) > 0
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(_sums(text, weighed, texts)), pa.array(_sums(text, mix(weighed ^ np.uint64(77)), texts)), pa.array(filled),
                    pa.ListArray.from_arrays(np.arange(0, texts * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                    _packed(text, items, counts, texts),
                ], ["doc_id", "digest", "digest2", "filled", "bands", "runs"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        sign, f"doc_id {kind}, digest long, digest2 long, filled boolean, bands array<long>, runs binary")


def _overlap(a: bytes, b: bytes) -> float:
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    same = len(np.intersect1d(x, y, assume_unique=True))
    return same / max(1, len(x) + len(y) - same)


def _pairs(members: DataFrame, leaders: list[str], least: float) -> DataFrame:
    """Pairs a < b of each member and its leaders, unless their sizes alone make them unlike."""
    each = members.select("doc_id", "size", F.explode(F.array(*leaders)).alias("leader")).where("doc_id != leader.doc_id")
    alike = F.least("size", "leader.size") >= least * F.greatest("size", "leader.size")
    return each.where(alike).select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b")).distinct()


def _led(members: DataFrame, by: list[str]) -> DataFrame:
    """Members of each group of two or more with the group's smallest and largest id and its size."""
    one = F.struct("doc_id", "size")
    groups = cut(members.groupBy(*by).agg(F.min(one).alias("low"), F.max(one).alias("high"), F.count("*").alias("n")).where("low.doc_id < high.doc_id"))
    return members.join(groups, by)


def _similar(pairs: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """The pairs whose multisets overlap enough. Only packed multisets travel, by the same way at every size."""
    sets = signed.where("filled").select("doc_id", "runs")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a")).hint("merge"), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b")).hint("merge"), "b"))

    def check(batches):
        for batch in batches:
            alike = [_overlap(a.as_py(), b.as_py()) >= least for a, b in zip(batch.column("runs_a"), batch.column("runs_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    kind = dict(pairs.dtypes)["a"]
    return cut(both.select("a", "b", "runs_a", "runs_b").mapInArrow(check, f"a {kind}, b {kind}").distinct())


def _classed(rows: DataFrame, linked: DataFrame, of: str = "doc_id", name: str = "class") -> DataFrame:
    """``rows`` with the class so far of the document in column ``of``."""
    known = linked.select(F.col("node").alias(of), F.col("smallest").alias(name))
    return rows.join(known, of, "left").withColumn(name, F.coalesce(name, of))


def _run_members(docs: DataFrame) -> DataFrame:
    """A row for each run of each packed multiset."""
    def unpack(batches):
        for batch in batches:
            for part in pieces(batch, "runs", 1 << 20):
                data, at = joined(part.column("runs"))
                row = np.repeat(np.arange(part.num_rows), np.diff(at) // 4)
                yield pa.RecordBatch.from_arrays([pa.array(data.view("<i4")), part.column("doc_id").take(pa.array(row)), part.column("size").take(pa.array(row))],
                                                 ["run", "doc_id", "size"])

    return docs.select("doc_id", "size", "runs").mapInArrow(unpack, f"run int, doc_id {dict(docs.dtypes)['doc_id']}, size int")


def _blocks(members: DataFrame) -> DataFrame:
    """Members once for each two blocks of their family to compare, as ``one`` and ``other``, and on which side.

    A class too large for a block fills blocks of its own, which are not compared with each other.
    """
    sizes = members.groupBy("family", "class").agg(F.sum("size").alias("bytes"))
    sizes = sizes.withColumn("large", F.col("bytes") > BLOCK)
    mixed = sizes.groupBy("family").agg(F.sum(F.when(~F.col("large"), F.col("bytes"))).alias("rest"), F.count("*").alias("classes"))
    sizes = sizes.join(mixed.where("classes > 1"), "family")
    block = F.when(F.col("large"), F.struct(F.col("class").alias("of"), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("bytes") / BLOCK)).alias("part"))).otherwise(
        F.struct(F.lit(None).alias("of"), F.pmod(F.xxhash64("class"), F.ceil(F.col("rest") / BLOCK)).alias("part")))
    placed = cut(members.join(cut(sizes), ["family", "class"]).select("family", "doc_id", "class", block.alias("block")))
    blocks = placed.select("family", F.col("block").alias("one")).distinct()
    both = blocks.join(blocks.withColumnRenamed("one", "other"), "family").where("one <= other and (one.of is null or other.of is null or one.of != other.of)")
    both = cut(both.select("family", "one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block")))
    return placed.join(both, ["family", "block"]).withColumn("left", F.col("block") == F.col("one"))


def _linked_within(members: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """Links that join classes of a family: each member is compared with all others, block by block."""
    rows = _blocks(members).join(signed.where("filled").select("doc_id", "runs").hint("merge"), "doc_id")

    def compare(group: pa.Table) -> pa.Table:
        ids, left = group.column("doc_id").to_pylist(), np.array(group.column("left"))
        data, at = joined(group.column("runs"))
        run, at = np.unique(data.view("<u4"), return_inverse=True)[1], at // 4
        sizes, own = np.diff(at), np.unique(group.column("class").to_pylist(), return_inverse=True)[1]
        held, found = np.zeros(len(run) + 1, bool), []
        for i in np.flatnonzero(left):
            mine = run[at[i]:at[i + 1]]
            held[mine] = True
            same = np.add.reduceat(held[run], at[:-1], dtype=np.int64)
            held[mine] = False
            for j in np.flatnonzero(same >= least * (sizes[i] + sizes - same)):
                if own[i] != own[j]:  # one link joins two classes
                    own[own == own[j]] = own[i]
                    found.append(sorted((ids[i], ids[j])))
        return pa.table({"a": pa.array([a for a, _ in found], group.schema.field("doc_id").type), "b": pa.array([b for _, b in found], group.schema.field("doc_id").type)})

    kind = dict(members.dtypes)["doc_id"]
    return cut(rows.select("family", "one", "other", "doc_id", "class", "left", "runs").groupBy("family", "one", "other").applyInArrow(compare, f"a {kind}, b {kind}"))


def links(signed: DataFrame, least: float) -> DataFrame:
    """Pairs a < b of differing documents that are similar."""
    signed = signed.withColumn("size", F.octet_length("runs"))
    first = signed.where("filled").groupBy("digest", "digest2").agg(F.min_by(F.struct("doc_id", "size", "bands"), "doc_id").alias("first"))
    first = cut(first.select("first.*"))
    met = _led(first.select("doc_id", "size", F.posexplode("bands").alias("band", "bucket")), ["band", "bucket"])
    pairs = cut(_pairs(met, ["low", "high"], least))
    found = _similar(pairs, signed, least)
    linked = smallest_linked(found)

    crowded = cut(_classed(met.where("n > 3").select("doc_id", "size", "band", "bucket", "n"), linked))
    mixed = crowded.groupBy("band", "bucket").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one < other")
    unsettled = cut(crowded.join(mixed.select("band", "bucket"), ["band", "bucket"], "left_semi"))
    own = signed.select("doc_id", "size", "runs").join(unsettled.select("doc_id").distinct(), "doc_id", "left_semi")
    known = cut(_led(cut(_run_members(own)), ["run"]).groupBy("doc_id", "size").agg(
        F.collect_set("low").alias("low"), F.collect_set("high").alias("high"), (F.sum("n") / F.first("size")).alias("common")))
    again = known.select("doc_id", "size", F.explode(F.array_union("low", "high")).alias("leader"))
    again = _classed(_classed(_pairs(again, ["leader"], least).join(pairs, ["a", "b"], "left_anti"), linked, "a", "class_a"), linked, "b", "class_b")
    found = cut(found.unionAll(_similar(cut(again.where("class_a != class_b").select("a", "b")), signed, least)))

    weighed = cut(unsettled.drop("class").join(known.select("doc_id", "size", "common"), ["doc_id", "size"]))
    centres = cut(weighed.groupBy("band", "bucket").agg(F.max(F.struct("common", "doc_id")).alias("centre")))
    # a document joins the family of each of its buckets, so all that share a bucket meet
    families = weighed.join(centres, ["band", "bucket"]).select("doc_id", "size", F.col("centre.doc_id").alias("family")).distinct()
    members = cut(_classed(families, smallest_linked(found)))
    return found.unionAll(_linked_within(members, signed, least))


def classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id and class_id, the smallest id of its class, for every row of ``docs``."""
    signed = cut(_signed(docs))
    linked = smallest_linked(links(signed, least))
    same = signed.where("filled").groupBy("digest", "digest2").agg(F.min("doc_id").alias("first"))
    known = cut(same.join(linked.withColumnRenamed("node", "first"), "first", "left")
                .select("digest", "digest2", F.coalesce("smallest", "first").alias("class_id")))
    return (signed.select("doc_id", "filled", "digest", "digest2").join(known, ["digest", "digest2"], "left")
            .select("doc_id", F.when(F.col("filled"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id")))
