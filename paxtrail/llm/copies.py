"""Exact copies, found in compressed radix tries of whole texts.

Texts are compared without their blanks. Each task first folds its own rows in
a trie, so thousands of copies leave it as one row. Then texts go to owners by
length and content hash; an owner's trie holds full byte strings and its end
nodes keep the row that stays. A trie that outgrows ``HELD`` bytes takes no new
strings. It still merges copies of those it has; all others are dealt by their
hash to files in the task's own temporary folder, and each file gets a trie of
its own after the rest.

Of equal texts the row with the most code points stays, then the smallest id,
then one without an id. NULL counts as empty, and all empty texts are copies of
each other. Repeated ids each count as a row, and stay or go together.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of text that a trie keeps in memory.
HELD = 32 << 20
#: Files that take the strings a full trie does not hold.
FILES = 16


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by comparing halves."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        half = (low + high) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            high = half
    return low


class Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, value=None):
        self.label, self.value = label, value
        self.children: dict[int, Node] = {}


class Trie:
    """A radix trie from byte strings to values; values of equal strings are merged."""

    def __init__(self, merge, held: int = HELD, level: int = 0):
        self.root, self.merge, self.limit, self.size = Node(b""), merge, held, 0
        self.level, self.files = level, []

    def insert(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None or not key.startswith(child.label, at):
                if self.size > self.limit:  # no new nodes, so all copies of this string go the same way
                    self._put_off(key, value)
                    return
                if child is None:
                    node.children[key[at]] = Node(key[at:], value)
                    self.size += len(key) - at + 200
                    return
                same = shared_prefix(child.label, key[at:at + len(child.label)])
                middle = Node(child.label[:same])
                child.label = child.label[same:]
                middle.children[child.label[0]] = child
                node.children[key[at]] = child = middle
                self.size += 200
            at += len(child.label)
            node = child
        node.value = value if node.value is None else self.merge(node.value, value)

    def _put_off(self, key: bytes, value) -> None:
        """Write a string that a full trie does not hold to one of its files."""
        if not self.files:
            self.files = [tempfile.TemporaryFile() for _ in range(FILES)]
        pickle.dump((key, value), self.files[xxhash.xxh3_64_intdigest(key, self.level) % FILES])

    def items(self):
        """All strings with their merged values, those in files last. Empties the trie."""
        stack = [(b"", self.root)]
        self.root, self.size = Node(b""), 0
        while stack:
            path, node = stack.pop()
            path += node.label
            if node.value is not None:
                yield path, node.value
            stack += [(path, c) for c in node.children.values()]
        while self.files:
            with self.files.pop() as file:
                file.seek(0)
                rest = Trie(self.merge, self.limit, self.level + 1)
                while True:
                    try:
                        rest.insert(*pickle.load(file))
                    except EOFError:
                        break
            yield from rest.items()


def _better(a: tuple, b: tuple) -> tuple:
    """Values are (-code points, id, rows)."""
    best = min(a, b, key=lambda v: (v[0], v[1] is None, v[1]))
    return (*best[:2], a[2] + b[2])


def _rows(trie: Trie):
    out, size = [], 0
    for body, (points, doc, rows) in trie.items():
        out.append((len(body), xxhash.xxh3_64_intdigest(body) - (1 << 63), body, points, doc, rows))
        size += len(body)
        if size > 4 << 20:
            yield out
            out, size = [], 0
    yield out


_FOLDED = ["n_bytes", "content_hash", "body", "points", "keep_id", "group_size"]


def owners(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: text_sha256, keep_id and group_size."""
    kind = dict(docs.dtypes)["doc_id"]

    def fold(batches):
        trie = Trie(_better)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                trie.insert(text.encode().translate(None, BLANKS), (-len(text), doc, 1))
            if trie.size > HELD // 2:  # what is folded so far can go; its owner merges the rest
                yield from _batches(_rows(trie))
                trie = Trie(_better)
        yield from _batches(_rows(trie))

    def _batches(parts):
        for part in parts:
            if part:
                yield pa.RecordBatch.from_pydict(dict(zip(_FOLDED, map(list, zip(*part)))))

    def own(batches):
        trie = Trie(_better)
        for batch in batches:
            for body, *value in zip(*(batch.column(c).to_pylist() for c in ("body", "points", "keep_id", "group_size"))):
                trie.insert(body, tuple(value))
        found = [(hashlib.sha256(body).hexdigest(), doc, rows) for body, (_, doc, rows) in trie.items()]
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip(("text_sha256", "keep_id", "group_size"), map(list, zip(*found)))))

    folded = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        fold, f"n_bytes long, content_hash long, body binary, points long, keep_id {kind}, group_size long")
    return folded.repartition("n_bytes", "content_hash").mapInArrow(own, f"text_sha256 string, keep_id {kind}, group_size long")


def find_copies(docs: DataFrame) -> DataFrame:
    """Add text_sha256, keep_id, group_size and kept to every row of ``docs``."""
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    rows = docs.drop("keep_id", "group_size", "kept").withColumn("text_sha256", F.sha2(bare, 256))
    return rows.join(owners(docs), "text_sha256").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
