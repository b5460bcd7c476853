"""Passages that appeared before: every string of 100 bytes keeps its first place.

A byte goes if it lies in a 100-byte string that also starts earlier, in a
document with a smaller id or before in the same one. Matches stay within
documents and are judged on the texts as they came.

Equal strings have the same smallest 32-byte gram (by hash). So texts are read
as runs of starts that share their smallest gram. First only digests of the runs travel, by
gram: a run that an earlier document holds too goes whole, and its text is never sent.
Only where different runs share a gram, or one run holds it twice, can there be other
repeats. Each such run goes to a shard once, however many documents hold it. A shard sorts the
suffixes of runs that share a gram by induction, finds common prefixes of neighbours, and
keeps the first place of each string. A gram of very many different runs is split: its strings
travel one by one, by their own hash. Texts are equal when their bytes or their 96-bit
cryptographic digests are; a plain hash never decides.

NULL and empty texts have no bytes. Rows with the same id count in the order of
their texts, rows without an id after all others. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.llm.shared import cut, joined, mix
from paxtrail.llm.suffixes import common_prefixes, suffix_order

LENGTH, GRAM = 100, 32
#: Most starts in a run.
SPAN = LENGTH - GRAM + 1
#: Bytes of text in a group of documents, on average; different runs that may share a gram before it is split.
GROUP, CROWD = 12 << 20, 1 << 13
#: Stands for a missing id.
LAST = (1 << 63) - 1
#: Texts are hashed in parts of so many bytes.
PART = 1 << 20
#: What becomes of a run: it is a copy of an earlier one, its text is compared, or its strings are, one by one.
COPY, COMPARED, SPLIT = 1, 2, 3
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    n = len(data) - GRAM + 1
    words = np.ndarray((n + GRAM - 8,), "<u8", np.ascontiguousarray(data), 0, (1,)).copy()
    out = np.zeros(n, np.uint64)
    for k, odd in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        out += words[8 * k:8 * k + n] * np.uint64(odd)
        out ^= out >> np.uint64(29)
    return mix(out)


def runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest gram, first start and number of starts of each run of joined texts, and whether it holds the gram twice."""
    found = []
    for first in range(0, len(data) - LENGTH + 1, PART):
        part = data[first:first + PART + LENGTH - 1]
        grams = least = _gram_hashes(part)
        span = 1
        while 2 * span <= SPAN:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[:len(least) - (SPAN - span)], least[SPAN - span:])
        new = np.ones(len(least) + 1, bool)
        np.not_equal(least[1:], least[:-1], out=new[1:-1])
        borders = starts[(starts > first) & (starts < first + len(least) + LENGTH)] - first
        new[borders[borders < len(new)]] = True
        ends = borders - LENGTH + 1  # from here on, strings would cross into the next text
        new[ends[(ends > 0) & (ends < len(new))]] = True
        at = np.flatnonzero(new)
        size = np.diff(at)
        at = at[:-1]
        text_end = starts[np.minimum(np.searchsorted(starts, at + first, "right"), len(starts) - 1)]
        good = at + first + LENGTH <= text_end
        at, size = at[good], size[good]
        times = -(-size // SPAN)  # repetitive texts have longer runs
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        begin = np.repeat(at, times) + SPAN * nth
        gram, size = least[begin], np.minimum(SPAN, np.repeat(at + size, times) - begin)
        held = np.zeros(len(begin), np.uint8)
        for k in range(2 * SPAN - 1):
            held += (grams[np.minimum(begin + k, len(grams) - 1)] == gram) & (k < size + SPAN - 1)
        found.append((gram, begin + first, size, held > 1))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool))


def _portions(size: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Neighbouring parts with about ``PART`` bytes together; where each begins and each byte's place in its part.

    Work that needs several numbers for each byte goes portion by portion, so its memory is bounded.
    """
    ends = np.cumsum(size)
    if len(ends):
        edges = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(PART, ends[-1], PART)), [len(ends)]]))
        for a, b in zip(edges[:-1], edges[1:]):
            begins = ends[a:b] - size[a:b] - (ends[a] - size[a])
            yield slice(a, b), begins, np.arange(begins[-1] + size[b - 1]) - np.repeat(begins, size[a:b])


def slices(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The parts of ``data`` that begin at ``first``, end to end."""
    out = [data[place + np.repeat(first[rows], size[rows])] for rows, _, place in _portions(size)]
    return np.concatenate(out) if out else data[:0]


def _string_hashes(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each of the parts of ``data``, which begin in ascending order and are as short as runs."""
    out = np.zeros(len(first), np.uint64)
    longest = int(size.max(initial=0))
    powers = np.cumprod(np.full(min(PART, len(data)) + longest, _BASE, np.uint64), dtype=np.uint64)
    back = np.cumprod(np.full(min(PART, len(data)), pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
    for at in range(0, len(data), PART):
        rows = slice(*np.searchsorted(first, [at, at + PART]))
        letters = _CODES[data[at:at + PART + longest]]
        letters *= powers[:len(letters)]
        sums = np.append(np.uint64(0), np.cumsum(letters, dtype=np.uint64))
        begin = first[rows] - at
        out[rows] = (sums[begin + size[rows]] - sums[begin]) * back[begin]
    return mix(out + size.astype(np.uint64))


def first_copies(data: np.ndarray, first: np.ndarray, size: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which parts of ``data`` are no copy of an earlier one.

    Parts with equal hashes are compared byte by byte with the first of them. One that
    differs from it counts as new, so an accidental hash never makes a copy.
    """
    _, own, same = np.unique(hashes, return_index=True, return_inverse=True)
    own = own[same]
    new = (own == np.arange(len(hashes))) | (size != size[own])
    rest = np.flatnonzero(~new)
    for rows, begins, place in _portions(size[rest]):
        one = rest[rows]
        differs = data[place + np.repeat(first[one], size[one])] != data[place + np.repeat(first[own[one]], size[one])]
        new[one] = np.logical_or.reduceat(differs, begins)
    return new


def _packed(*columns: np.ndarray) -> bytes:
    return np.stack([c.astype(np.int64) for c in columns], 1).tobytes()


def _unpacked(blobs: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(b for b in blobs.to_pylist() if b), np.int64).reshape(-1, width)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if len(rows):
            yield int(buckets[rows[0]]), rows


def _runs_of(docs: pa.Table) -> tuple[np.ndarray, ...]:
    """The texts of a group, their ids and starts, and its runs; whether each is new in the group, and the new ones by gram."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, starts = joined(docs["text"])
    gram, first, size, twice = runs(data, starts)
    new = first_copies(data, first, size + LENGTH - 1, _string_hashes(data, first, size + LENGTH - 1))
    fresh = np.flatnonzero(new)
    by_gram = fresh[np.argsort(mix(gram[fresh] >> np.uint64(1)), kind="stable")]
    return data, np.asarray(docs["doc_id"]), starts, gram, first, size, twice, new, by_gram


def _grams(shards: int):
    """Gram, document and digest of each distinct run of a group; the gram's lowest bit is set if the run repeats it."""
    def grams(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        data, ids, starts, gram, first, size, twice, _, rows = _runs_of(table)
        gram, first, size, twice = gram[rows], first[rows], size[rows], twice[rows]
        text = memoryview(np.ascontiguousarray(data))
        digests = b"".join([blake2b(text[a:b], digest_size=12).digest() for a, b in zip(first.tolist(), (first + size + LENGTH - 1).tolist())])
        digests = np.frombuffer(digests, "<u4").reshape(-1, 3)
        held = ids[np.searchsorted(starts, first, "right") - 1]
        marked = (gram & np.uint64(0xFFFFFFFE)).astype("<u4") | twice
        shard = ((mix(gram >> np.uint64(1)) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        out = [(b, key[0].as_py(), marked[r].tobytes(), held[r].tobytes(), digests[r].tobytes()) for b, r in _by_bucket(shard)]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], ["shard", "part", "grams", "docs", "digests"])
    return grams


def _repeated(crowd: int):
    """What becomes of each group's runs, a byte for each in their order."""
    def repeated(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        held = [len(x) // 4 for x in table["grams"].to_pylist()]
        marked, docs, digests = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("grams", "<u4"), ("docs", np.int64), ("digests", "<u4")))
        digests = digests.reshape(-1, 3)
        low = digests[:, 0].astype(np.uint64) << np.uint64(32) | digests[:, 1]
        order = np.lexsort((docs, digests[:, 2], low, marked >> 1))
        gram, low, high = (marked >> 1)[order], low[order], digests[order, 2]
        other = np.append(True, gram[1:] != gram[:-1])
        first = other | np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        number = np.cumsum(other) - 1
        texts = np.bincount(number, first)[number]
        again = (texts > 1) | (np.bincount(number, marked[order] & 1)[number] > 0)
        fate = np.zeros(len(order), np.uint8)
        fate[order] = np.where(~first, COPY, np.where(texts > crowd, SPLIT, np.where(again, COMPARED, 0)))
        out = [x.tobytes() for x in np.split(fate, np.cumsum(held)[:-1])]
        return pa.table([pa.array([key[0].as_py()] * len(out), pa.int64()), table["part"], pa.array(out, pa.binary())], ["shard", "part", "fates"])
    return repeated


def _candidates(shards: int):
    """Runs that may hold repeats: their places, and the texts to compare, for the shard of the gram."""
    def candidates(key: tuple[pa.Scalar, ...], docs: pa.Table, known: pa.Table) -> pa.Table:
        names = ["shard", "places", "texts"]
        kinds = (pa.int64(), pa.binary(), pa.binary())
        if not docs.num_rows or not known.num_rows:
            return pa.table([pa.array([], t) for t in kinds], names)
        data, ids, starts, gram, first, size, _, new, by_gram = _runs_of(docs)
        fate = np.where(new, 0, COPY)
        fate[by_gram] = np.frombuffer(b"".join(known.sort_by("shard")["fates"].to_pylist()), np.uint8)
        gram, first, size, fate = (x[fate > 0] for x in (gram, first, size, fate))
        times = np.where(fate == SPLIT, size, 1)  # runs of crowded grams, start by start
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        gram, first, size, fate = (np.repeat(x, times) for x in (gram, first, size, fate))
        one = fate == SPLIT
        first, size = first + nth, np.where(one, 1, size)
        new, strings = fate != COPY, np.flatnonzero(one)
        content = _string_hashes(data, first[strings], size[strings] + LENGTH - 1)
        new[strings] = first_copies(data, first[strings], size[strings] + LENGTH - 1, content)
        gram[strings] = content
        route = mix(np.where(one, gram, gram >> np.uint64(1)))
        route = np.where(new, route % np.uint64(shards), np.uint64(key[0].as_py() % shards)).astype(np.int64)
        held = ids[np.searchsorted(starts, first, "right") - 1]
        places = np.stack([np.full(len(held), key[0].as_py()), held, first, np.where(new, size, -size), gram.view(np.int64)], 1)
        out = []
        for shard, rows in _by_bucket(route):
            fresh = rows[new[rows]]
            out.append((shard, places[np.concatenate([fresh, rows[~new[rows]]])].tobytes(), slices(data, first[fresh], size[fresh] + LENGTH - 1).tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)] if out else [pa.array([], t) for t in kinds], names)
    return candidates


def covered(places: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which starts of the runs of a shard hold a string that starts earlier.

    ``places`` has group, document, start within the group's texts and number of starts;
    ``texts`` is their texts in the same order. Returns group, document, first start and
    number of starts.
    """
    size = places[:, 3] + LENGTH - 1
    begins = np.cumsum(size) - size
    order = np.lexsort((places[:, 2], places[:, 1]))
    places, size, begins = places[order], size[order], begins[order]
    spaced = np.cumsum(size + 1) - size - 1
    letters = np.full(int((size + 1).sum()) + 1, 1, np.uint8)  # 1 ends a run, 0 the whole
    letters[-1] = 0
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    code = np.zeros(256, np.uint8)  # of valid UTF-8, so two more values fit in a byte
    code[[*range(0xC0), *range(0xC2, 0xF5)]] = np.arange(2, 2 + 0xC0 + 0x33)
    letters[np.repeat(spaced, size) + within] = code[texts[np.repeat(begins, size) + within]]
    array = suffix_order(letters, 2 * LENGTH)
    prefixes = common_prefixes(letters, array, spaced, SPAN + 2 * LENGTH)
    run = np.repeat(np.arange(len(size)), places[:, 3])
    nth = np.arange(len(run)) - np.repeat(np.cumsum(places[:, 3]) - places[:, 3], places[:, 3])
    starts = np.zeros(len(letters), bool)
    starts[spaced[run] + nth] = True
    new = prefixes[array] < LENGTH
    array_new = np.cumsum(new)  # the number of each string
    of_start = starts[array]
    place, string = array[of_start], array_new[of_start]
    edges = np.flatnonzero(np.diff(string, prepend=-1))
    earliest = np.minimum.reduceat(place, edges)
    later = np.zeros(len(letters) + 1, bool)
    later[place] = place != np.repeat(earliest, np.diff(edges, append=len(place)))
    flips = np.flatnonzero(np.diff(later.astype(np.int8), prepend=0))
    first, last = flips[::2], flips[1::2]
    run = np.searchsorted(spaced, first, "right") - 1
    return np.stack([places[run, 0], places[run, 1], places[run, 2] + first - spaced[run], last - first], 1)


def _undecided(places: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs whose strings may equal others, and runs that are whole copies of earlier ones.

    Equal strings share their gram. So a run that is the only text with its gram
    can at most repeat itself, and then some 8 bytes start it more than once.
    """
    size = places[:, 3] + LENGTH - 1
    begins = np.cumsum(size) - size
    order = np.lexsort((places[:, 2], places[:, 1]))
    distinct = np.zeros(len(places), bool)
    distinct[order] = first_copies(texts, begins[order], size[order], _string_hashes(texts, begins, size)[order])
    own = np.flatnonzero(distinct)
    _, gram, runs_ = np.unique(places[own, 4], return_inverse=True, return_counts=True)
    shared = runs_[gram] > 1
    alone = own[~shared]
    words = np.ndarray((len(texts) - 7,), "<u8", np.ascontiguousarray(texts), 0, (1,))
    open_ = [own[shared]]
    for rows, _, nth in _portions(places[alone, 3]):
        run = np.repeat(alone[rows], places[alone[rows], 3])
        _, at, times = np.unique(mix(words[begins[run] + nth] + mix(run.astype(np.uint64))), return_index=True, return_counts=True)
        open_.append(run[at[times > 1]])
    return np.unique(np.concatenate(open_)), np.flatnonzero(~distinct)


def _shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The starts to remove in a shard, by group."""
    fresh, copies, texts = [], [], []
    for places, text in zip(table["places"].to_pylist(), table["texts"].to_pylist()):
        places = np.frombuffer(places, np.int64).reshape(-1, 5)
        fresh.append(places[places[:, 3] > 0])
        copies.append(places[places[:, 3] < 0, :4] * np.array([1, 1, 1, -1]))
        texts.append(np.frombuffer(text, np.uint8))
    found, places, text = np.concatenate(copies), np.concatenate(fresh), np.concatenate(texts)
    if len(places):
        open_, whole = _undecided(places, text)
        size = places[:, 3] + LENGTH - 1
        begins = np.cumsum(size) - size
        # Runs with different grams share no string, so each suffix array holds about PART bytes.
        _, gram = np.unique(places[open_, 4], return_inverse=True)
        bucket = np.cumsum(np.bincount(gram, size[open_]).astype(np.int64)) // PART
        arrays = [covered(places[open_[rows], :4], slices(text, begins[open_[rows]], size[open_[rows]])) for _, rows in _by_bucket(bucket[gram])]
        found = np.concatenate([found, places[whole, :4], *arrays])
    out = [(group, found[rows, 1:].tobytes()) for group, rows in _by_bucket(found[:, 0])]
    return pa.table([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.binary())], ["part", "gone"])


def _without(key: tuple[pa.Scalar, ...], docs: pa.Table, gone: pa.Table) -> pa.Table:
    """The texts of a group without the strings that start at the places in ``gone``."""
    spans = _unpacked(gone["gone"], 3)
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, starts = joined(docs["text"])
    ids = np.asarray(docs["doc_id"])
    change = np.zeros(len(data) + 1, np.int32)
    if len(spans):
        first = spans[:, 1]
        np.add.at(change, first, 1)
        np.add.at(change, first + spans[:, 2] + LENGTH - 1, -1)
    removed = np.cumsum(change, out=change)[:-1] > 0
    total = np.zeros(len(data) + 1, np.int32)  # a group's texts fit in one Arrow column of 2 GB
    np.cumsum(~removed, out=total[1:])
    edge = removed.copy()
    edge[1:] &= ~removed[:-1]
    inner = starts[:-1][starts[:-1] < len(data)]
    edge[inner] = removed[inner]
    spans_before = change  # no longer needed otherwise
    spans_before[0] = 0
    np.cumsum(edge, out=spans_before[1:])
    at = total[starts].astype(np.int64)
    return pa.table([
        docs["doc_id"], pa.array(np.diff(starts)), pa.array(np.diff(starts) - np.diff(at)), pa.array(np.diff(spans_before[starts]).astype(np.int64)),
        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at), pa.py_buffer(data[~removed])]).cast(pa.binary()),
    ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated(docs: DataFrame, crowd: int = CROWD, group: int = GROUP) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = 1 + total // group
    texts = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("part"), "doc_id", "text")
    grams = texts.groupBy("part").applyInArrow(_grams(shards), "shard long, part long, grams binary, docs binary, digests binary")
    known = cut(grams.groupBy("shard").applyInArrow(_repeated(crowd), "shard long, part long, fates binary"))
    runs_ = texts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_candidates(4 * shards), "shard long, places binary, texts binary")
    gone = cut(runs_.groupBy("shard").applyInArrow(_shard, "part long, gone binary"))
    return texts.groupBy("part").cogroup(gone.groupBy("part")).applyInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))
