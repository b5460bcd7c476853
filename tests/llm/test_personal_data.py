"""All names, addresses and numbers here are made up for the test."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paxtrail.llm.personal_data import find, spans


def plain(text):
    """The patterns applied as they are written."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 12 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0:
            out.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), 3, "phone", m.end()))
    return [(k, s, e, True) for s, _, k, e in sorted(out)]


@pytest.mark.parametrize("text", [
    "", "write to ann.lee+x@mail.example.org, or b@c.d@e.f and @x.y@z.w", "a@b.c_x@y.z a@@b.c a@b", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4",
    "4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (555) 010-9999 +12 +1 555 0100 9", "+1+44 20 7946 0018", "é ü 4111111111111111é",
    "x@a.b.@c.d", "192.0.2.1@example.com", "a%b@c-d.e-f.", "0000000000000.1.1.1",
])
def test_plain_finds_equal_the_patterns(text):
    assert [s for s in spans(text) if s[3]] == plain(text)


@pytest.mark.parametrize("text, kind, part", [
    ("mail jane.roe (at) example (dot) com now", "email", "jane.roe (at) example (dot) com"),
    ("mail jane at example dot org now", "email", "jane at example dot org"),
    ("mail jоhn@example.com now", "email", "jоhn@example.com"),
    ("call plus four four two zero seven nine four six zero zero one eight now", "phone", "plus four four two zero seven nine four six zero zero one eight"),
    ("call ＋４４ 20 7946 0018", "phone", "＋４４ 20 7946 0018"),
    ("host 192 dot 0 dot 2 dot 17 is", "ip", "192 dot 0 dot 2 dot 17"),
    ("call +1 415 five 5 five 0199 now", "phone", "+1 415 five 5 five 0199"),
    ("mail jane at example [dot] com now", "email", "jane at example [dot] com"),
    ("mail jane at example.com now", "email", "jane at example.com"),
    ("mail jane at mail.example dot org now", "email", "jane at mail.example dot org"),
    ("one ４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),
])
def test_disguised_finds_name_the_original_characters(text, kind, part):
    start = text.index(part)
    assert (kind, start, start + len(part), False) in spans(text)


def test_clean_prose_has_none():
    assert spans("We met at noon. One or two dots at the end, at home, plus one more. Zero to three at most.") == []
    assert spans("The train left at 10.30 and arrived at 5.45pm, at 3.5 times the price.") == []


@pytest.mark.parametrize("text", [
    "Visit us at example.com", "Read more at bbc.co.uk", "We met at noon.Then we left", "Please mail us at example.com today",
])
def test_places_and_sites_are_no_addresses(text):
    assert spans(text) == []


def test_long_runs_take_little_time():
    assert spans("1" * 300_000) == spans("a" * 300_000 + " @") == spans("+1" + " " * 300_000) == []


def test_column(odd_docs):
    assert odd_docs.select(find(F.col("text")).alias("found")).where(F.size("found") > 0).count() == 0
