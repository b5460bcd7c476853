"""SentencePiece texts to ids and back, with a table of each prefix's last token.

Merging pairs by score gives every prefix of a text one last token: the one
match that ends there and whose pair with the last token before it would
survive the merges. An automaton finds all pieces that end at each character, a test
of the two tokens' own merges settles which pair survives, and the ids are
read backwards from the end of the table. So the work is linear in the text,
also in one word of a million letters.

No piece joins a letter to another sign, or spans a blank after either. So texts
fall into words that are encoded one by one and remembered.

Characters that the model lacks become one id for each of their bytes. A NULL
text is an empty one and has only the begin and end ids. Text that looks like a
control sign is ordinary text. The model is a SentencePiece BPE file with byte pieces
and without text normalisation; others are refused. Every worker opens it by its path.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
#: Letters or other signs, with the blanks before them.
_WORD = regex.compile(rf"{BLANK}*+(?:\p{{L}}++|[^\p{{L}}{BLANK}]++)|{BLANK}++")
#: Distinct words a worker remembers before it starts afresh, and the longest of them.
REMEMBERED, LONGEST = 150_000, 64
_UNKNOWN = -1


@functools.lru_cache(2)
def library(path: str):
    """The SentencePiece library's own processor for a model file."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class Pieces:
    """Encodes and decodes by one model file."""

    def __init__(self, path: str):
        self.model = by = library(path)
        ids = range(by.get_piece_size())
        plain = [i for i in ids if not (by.is_control(i) or by.is_unknown(i) or by.is_byte(i) or by.is_unused(i))]
        self.bytes = [by.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(by.is_byte, self.bytes)) or by.normalize(" ﬁ  a ") != f"{BLANK}{BLANK}ﬁ{BLANK}{BLANK}a{BLANK}":
            raise ValueError(f"{path} needs byte pieces and texts as they are")
        self.ids = {by.id_to_piece(i): i for i in plain}
        self.scores = {i: by.get_score(i) for i in plain}
        self.ends = by.bos_id(), by.eos_id()
        self.separate = all(_WORD.fullmatch(piece) for piece in self.ids)
        self.parts: dict[int, tuple[int, int]] = {}
        self.sizes = {i: len(piece) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        times = Counter(self.scores.values())
        #: Pieces that share a score with others or rank above their own parts.
        self.irregular = {i for i in plain if times[self.scores[i]] > 1}
        for piece, i in self.ids.items():
            merged, last = self.merged(piece)
            if merged == [i]:  # the merges can reach it
                self.automaton.add_word(piece, (i, len(piece)))
                if last:
                    self.parts[i] = last
                    if any(self.scores[i] > self.scores[p] for p in last if self.sizes[p] > 1):
                        self.irregular.add(i)
        self.automaton.make_automaton()
        self.joined = {pair: i for i, pair in self.parts.items()}
        self.follows = functools.lru_cache(1 << 17)(self._follows)
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> tuple[list[int], tuple[int, int] | None]:
        """The ids of a short text by merging its best pair time and again, and the last pair merged."""
        held, last = [self.ids[c] for c in text], None
        names = list(text)
        while True:
            best = max(((self.scores[i], -k) for k in range(len(names) - 1)
                        if (i := self.ids.get(names[k] + names[k + 1])) is not None), default=None)
            if best is None:
                return held, last
            k = -best[1]
            last = held[k], held[k + 1]
            names[k:k + 2] = [names[k] + names[k + 1]]
            held[k:k + 2] = [self.ids[names[k]]]

    def _follows(self, one: int, other: int) -> bool:
        """Whether the merges leave these two tokens side by side.

        The latest merges are undone first, on either side of the border. Two parts
        that met there would have merged if their pair ranks above what parted them.
        """
        if one in self.irregular or other in self.irregular:
            return self.merged(self.model.id_to_piece(one) + self.model.id_to_piece(other))[0] == [one, other]
        scores, parts, until, first = self.scores, self.parts, -np.inf, False
        while True:
            pair = self.joined.get((one, other))
            # of equal scores, the pair further left merges first
            if pair is not None and (scores[pair] > until or first and scores[pair] == until):
                return False
            left, right = parts.get(one), parts.get(other)
            if left is None and right is None:
                return True
            if right is None or left is not None and scores[one] < scores[other]:
                until, first, one = scores[one], False, left[1]
            else:
                until, first, other = scores[other], True, right[0]

    def tokens(self, word: str) -> list[int]:
        """The ids of ``word``, from the table of every prefix's last token."""
        last = [_UNKNOWN] * (len(word) + 1)
        follows = self.follows
        for end, (token, size) in self.automaton.iter(word):  # longer matches first
            if last[end + 1] == _UNKNOWN:
                before = last[end + 1 - size]
                if before == _UNKNOWN or follows(before, token):
                    last[end + 1] = token
        out, at = [], len(word)
        while at:
            token = last[at]
            if token == _UNKNOWN:
                out += [self.bytes[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                out.append(token)
                at -= self.sizes[token]
        return out[::-1]

    def words(self, text: str) -> Iterator[bytes]:
        """The packed ids of each word of ``text``."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in _WORD.findall(text) if self.separate else [text]:
            packed = known.get(word)
            if packed is None:
                packed = np.array(self.tokens(word), "<u4").tobytes()
                if len(word) <= LONGEST:
                    known[word] = packed
            yield packed

    def packed(self, text: str | None) -> bytes:
        """The ids of ``text`` with begin and end, as little-endian unsigned 32-bit integers."""
        first, last = (np.array(i, "<u4").tobytes() for i in self.ends)
        return b"".join([first, *(self.words(BLANK + text.replace(" ", BLANK)) if text else ()), last])


@functools.lru_cache(2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(text: Column, model: str) -> Column:
    """The ids of ``text`` with begin and end, packed as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        by = pieces(model)
        return pa.array([by.packed(x.as_py()) for x in texts], pa.binary())
    return ids(text)


def decode(packed: Column, model: str) -> Column:
    """The text that packed ids stand for, as the model's own library states it; NULL stands for none."""
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        by = library(model)
        return pa.array([by.decode(np.frombuffer(x.as_py(), "<u4").tolist()) for x in lists], pa.string())
    return text(F.coalesce(packed, F.lit(b"")))  # a built-in step between, so that Spark encodes once for all uses
