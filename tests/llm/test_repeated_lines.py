from __future__ import annotations

from paxtrail.llm.repeated_lines import drop_repeated
from tests.llm.conftest import odd_rows

BLANKS = " \t\n\x0b\x0c\r"


def test_equals_counting_every_line(odd_docs):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    holders: dict[str, set] = {}
    for doc, text, *_ in odd_rows():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    rows = {r["doc_id"]: r for r in drop_repeated(odd_docs).collect()}
    dropped = 0
    for doc, text, *_ in odd_rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        assert (rows[doc]["n_lines"], rows[doc]["n_dropped"], rows[doc]["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        dropped += len(lines) - len(kept)
    assert dropped and len(rows) == len(odd_rows())


def test_no_documents(no_docs):
    assert drop_repeated(no_docs).count() == 0
