"""Stages of the corpus pipeline on small made-up documents with columns that the operators also use."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from paxtrail.llm.queries import table
from tests.llm.conftest import odd_rows

CLASHING = ("kept", "keep_id", "group_size", "text_sha256", "size", "source_size", "target", "taken", "class_id")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, *[f"{name} {r[0]}" for name in CLASHING]) for r in odd_rows()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in CLASHING)).cache()


@pytest.mark.parametrize("stage", [pipeline.drop_copies, pipeline.drop_near_copies, pipeline.mix])
def test_stages_keep_all_columns_as_they_came(spark, docs, stage):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in CLASHING)


def test_one_copy_stays(spark, docs):
    same = {}
    for doc, text, *_ in odd_rows():
        same.setdefault("".join((text or "").split(" ")).translate({9: None, 10: None, 11: None, 12: None, 13: None}), []).append((-len(text or ""), doc))
    assert {r["doc_id"] for r in pipeline.drop_copies(spark, docs, "").collect()} == {min(group)[1] for group in same.values()}


def test_encoding_decodes(spark, docs, tokenizer_dir):
    rows = pipeline.encode(spark, docs, "").collect()
    assert len(rows) == docs.count() and all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in rows)


def test_encoding_and_decoding_do_not_hold_python_workers_at_once(spark, docs, tokenizer_dir):
    plan = pipeline.encode(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    documents = table(spark, root, "documents")
    kept = pipeline.drop_toxic(spark, documents, root)
    assert kept.columns == documents.columns
    left = {r["doc_id"] for r in kept.select("doc_id").collect()}
    labels = table(spark, root, "labels").select("doc_id", "toxic").collect()
    clean, toxic = ([r["doc_id"] in left for r in labels if r["toxic"] == x] for x in (0, 1))
    assert sum(clean) > 0.95 * len(clean) and sum(toxic) < 0.2 * len(toxic)


def test_long_texts_reach_python_in_bounded_batches(spark):
    """Made-up texts of 10,000 letters: 30 MB in one partition."""
    long = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('a', 10000) as text", "'en' as lang", "'s' as source", "10000L as n_chars")
    pipeline.drop_copies(spark, long, "")
    sizes = long.select("text").mapInArrow(lambda batches: (b.slice(0, 1).set_column(0, "text", [str(b.nbytes)]) for b in batches), "text string")
    assert max(int(r["text"]) for r in sizes.collect()) < 2 * pipeline.BATCH
