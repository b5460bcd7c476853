"""Byte-level BPE: texts to token ids, token ids to bytes.

The model sees bytes as printable characters, one for each byte value; the
reverse table turns tokens back into bytes. Each distinct match of the split
pattern is encoded once and remembered, so frequent words cost one lookup.
Results equal encoding the whole text at once.

NULL and empty texts have no tokens. A vocabulary is a file of ranks (one
base64 token and its rank a line) or a ``tokenizers`` JSON file; every worker
opens it by its path.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What is encoded separately: contractions, letters, digits, signs, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN)
#: Distinct matches a worker remembers before it starts afresh (some 100 MB).
REMEMBERED = 500_000
#: Longer texts are split in parts of about this many characters.
PART = 1 << 20
#: Between a non-blank and a space there is always a border of the pattern.
_BORDER = regex.compile(r"\S ")


def parts(text: str) -> Iterator[str]:
    """``text`` in parts that can be encoded one by one."""
    first = 0
    while len(text) - first > PART and (m := _BORDER.search(text, first + PART)):
        yield text[first:m.start() + 1]
        first = m.start() + 1
    yield text[first:]


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    own = {b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b != 0xAD}
    other = iter(range(256, 512))
    return {b: chr(b if b in own else next(other)) for b in range(256)}


class Remembered(dict):
    """Values by key, each made when it is first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.make(key)
        return value


class Codec:
    """Encodes and decodes by one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        letters = byte_alphabet()
        self.letters = str.maketrans({chr(b): c for b, c in letters.items()})
        back = {c: b for b, c in letters.items()}
        with open(path, "rb") as file:
            source = file.read()
        if source[:1] == b"{":
            tokenizer = Tokenizer.from_str(source.decode())
            self.model = tokenizer.model
            special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
            vocabulary = tokenizer.get_vocab()
            table = {i: special.get(i) or bytes(back[c] for c in t) for t, i in vocabulary.items()}
        else:
            ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in source.splitlines() if line)}
            named = {t: t.decode("latin-1").translate(self.letters) for t in ranks}
            # any two neighbours that together are a token may merge, at that token's rank
            merges = [(named[t[:k]], named[t[k:]]) for t in sorted(ranks, key=ranks.get)
                      for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
            self.model = models.BPE(vocab={named[t]: r for t, r in ranks.items()}, merges=merges)
            table = {r: t for t, r in ranks.items()}
        self.table = [table.get(i, b"") for i in range(max(table) + 1)]
        self.width = np.dtype("<u2" if len(self.table) <= 1 << 16 else "<u4")
        stored = [np.array(i, self.width).tobytes() for i in range(len(self.table))]
        self.known = Remembered(lambda piece: b"".join([stored[t.id] for t in self.tokens(piece)]))

    def tokens(self, piece: str) -> list:
        """The model's tokens of one match of the pattern, in its alphabet."""
        return self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))

    def packed(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned integers of ``width``."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join([self.known[piece] for part in parts(text or "") for piece in _SPLIT.findall(part)])

    def starts(self, text: str) -> list[int]:
        """For each token, the code point of ``text`` in which its first byte lies."""
        out, before = [], 0
        for piece in _SPLIT.findall(text or ""):
            at, byte = [i for i, c in enumerate(piece) for _ in c.encode()], 0
            for token in self.tokens(piece):
                out.append(before + at[byte])
                byte += len(self.table[token.id])
            before += len(piece)
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.table.__getitem__, ids))


@functools.lru_cache(2)
def codec(path: str) -> Codec:
    return Codec(path)


def _lists(blobs: list[bytes], width: np.dtype) -> pa.Array:
    offsets = np.zeros(len(blobs) + 1, np.int32)
    np.cumsum([len(b) // width.itemsize for b in blobs], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(blobs), width).astype(np.int32)))


def _decoded(lists: pa.ListArray, by: Codec) -> Iterator[bytes]:
    """The bytes of each list of ids."""
    offsets, values = np.asarray(lists.offsets), np.asarray(lists.values)
    for first, last, held in zip(offsets[:-1], offsets[1:], np.asarray(lists.is_valid())):
        yield by.decode(values[first:last].tolist() if held else [])


def _own_step(ids: Column) -> Column:
    """``ids`` behind a built-in expression, so that Spark encodes once for all their uses."""
    return F.coalesce(ids, F.array().cast("array<int>"))


def encode(text: Column, vocabulary: str) -> Column:
    """The token ids of ``text``, an array of int; none for NULL."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        by = codec(vocabulary)
        return _lists([by.packed(x.as_py()) for x in texts], by.width)
    return ids(text)


def token_starts(text: Column, vocabulary: str) -> Column:
    """For each token of ``text``, the code point at which it starts.

    A token that begins inside a character gets that character's place.
    """
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def starts(texts: pa.Array) -> pa.Array:
        return pa.array([codec(vocabulary).starts(x.as_py()) for x in texts], pa.list_(pa.int32()))
    return starts(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The bytes that ``ids`` stand for (NULL: none); whole texts come back exactly."""
    @F.arrow_udf(T.BinaryType())
    def data(lists: pa.Array) -> pa.Array:
        return pa.array(list(_decoded(lists, codec(vocabulary))), pa.binary())
    return data(_own_step(ids))


def decode_text(ids: Column, vocabulary: str) -> Column:
    """Like ``decode``, as text. A character cut at either end becomes U+FFFD."""
    @F.arrow_udf(T.StringType())
    def text(lists: pa.Array) -> pa.Array:
        return pa.array([x.decode("utf-8", "replace") for x in _decoded(lists, codec(vocabulary))], pa.string())
    return text(_own_step(ids))
