"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain identifiers are found by patterns. Disguised ones are found in a
normalised copy of the text: look-alike letters and digits of other scripts
become ASCII, spelled digits become digits, and "at", "dot" and "plus"
become their signs. Every part of the copy remembers where it came from, so
spans always name code points of the original text. A disguised find is added
if no plain one of its kind covers it.

NULL and empty texts have no spans. Patterns take time in proportion to the
text, also for very long runs of digits or letters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, and the Latin ones.
_ALIKE = dict(zip("аеорсухіјѕһԁԛԝвкмнтАВЕКМНОРСТУХІЈЅαοντρυικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                  "aeopcyxijshdqwbkmhtABEKMHOPCTYXIJSaovtpuikABEZHIKMNOPTYX"))


def _look_alikes() -> dict[int, str]:
    """One ASCII character for each character that only looks different."""
    table = {ord(a): b for a, b in _ALIKE.items()}
    for code in [*range(0x0660, 0x1100), *range(0x2460, 0x2500), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)]:
        digit = unicodedata.decimal(chr(code), None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii():
            table.setdefault(code, plain)
    return table


LOOK_ALIKES = _look_alikes()
_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_WORD = "(?:" + "|".join(_DIGITS) + ")"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
# What follows a bare "at": names, then a spelled dot or one before a letter, so "at 10.30" is a time.
_SPELLED = rf"[a-z0-9-]++(?:\.[a-z0-9-]++)*(?:\s{{1,3}}dot\s|{_OPEN}dot{_CLOSE})"
_HOST = rf"(?:{_SPELLED}|[a-z0-9-]++\.[a-z])"
_SPELLED_HOST = re.compile(_SPELLED, re.I)
# "Read more at example.com" is prose; with plain dots, "mail" and a name must stand before "at".
_CUE = re.compile(r"\be?-?mail(?:\s+address)?(?:\s+is|\s*:)?\s+(?!(?:us|me|him|her|them|you|it)$)[a-z0-9._%+-]{1,64}$", re.I)
_DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}at{_CLOSE}|(?<=[a-z0-9])\s{{1,3}}at\s{{1,3}}(?={_HOST}))"
    rf"|(?P<dot>{_OPEN}dot{_CLOSE}|(?<=[a-z0-9])\s{{1,3}}dot\s{{1,3}}(?=[a-z0-9]))"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=[0-9]|{_WORD}\b))"
    rf"|(?P<digits>\b{_WORD}(?:[\s-]{{1,3}}{_WORD})*\b)", re.I)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of every plain identifier."""
    out = []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            backwards = text[max(last, text.rfind("@", last, m.start()) + 1):m.start()][::-1]
            start = m.start() - _LOCAL_BACKWARDS.match(backwards).end()
            if start < m.start():
                out.append((start, 0, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append((m.start(), 3, m.end()))
    return out


def normalised(same: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with signs and digits for words, and its parts: start and end there and in ``same``."""
    out, parts, at, size = [], [], 0, 0
    for m in _DISGUISE.finditer(same):
        if m.lastgroup == "at" and m[0].strip().lower() == "at" and not (
                _SPELLED_HOST.match(same, m.end()) or _CUE.search(same[max(0, m.start() - 100):m.start()])):
            continue
        sign = {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or "".join(_DIGITS[w] for w in re.findall(_WORD, m[0].lower()))
        for piece, start, end in ((same[at:m.start()], at, m.start()), (sign, m.start(), m.end())):
            if piece:
                out.append(piece)
                parts.append((size, size + len(piece), start, end))
                size += len(piece)
        at = m.end()
    if at < len(same):
        out.append(same[at:])
        parts.append((size, size + len(same) - at, at, len(same)))
    return "".join(out), parts


def spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, whether it is plain) in order of start, then kind."""
    if not text:
        return []
    found = {x: True for x in plain_spans(text)}

    def add(first: int, kind: int, last: int, over: list) -> None:
        if not any(k == kind and s <= first and last <= e for s, k, e in over):
            found.setdefault((first, kind, last), False)

    same = text if text.isascii() else text.translate(LOOK_ALIKES)
    copy, parts = normalised(same)
    if copy != same:
        plain, starts = list(found), [p[0] for p in parts]
        for start, kind, end in plain_spans(copy):
            a, b = parts[bisect_right(starts, start) - 1], parts[bisect_right(starts, end - 1) - 1]
            first = a[2] + (start - a[0] if a[1] - a[0] == a[3] - a[2] else 0)
            last = b[3] - (b[1] - end if b[1] - b[0] == b[3] - b[2] else 0)
            add(first, kind, last, plain)
    if same != text:  # a number word beside an identifier can spoil it in the copy
        wider = list(found)
        for span in plain_spans(same):
            add(*span, wider)
    return [(KINDS[k], s, e, own) for (s, k, e), own in sorted(found.items())]


def find(text: Column) -> Column:
    """All spans of ``text``: an array of kind, start, end (exclusive) and plain."""
    @F.arrow_udf("array<struct<kind: string, start: int, end: int, plain: boolean>>")
    def column(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        names = ("kind", "start", "end", "plain")
        return pa.array([[dict(zip(names, s)) for s in spans(x.as_py())] for x in texts], kind)
    return column(text)
