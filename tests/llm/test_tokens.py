from __future__ import annotations

import base64
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from paxtrail.llm import token_files, tokens
from tests.llm.conftest import odd_rows


@pytest.fixture(scope="session")
def plain_encoder(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_ids_equal_another_encoder_and_decode_to_the_text(odd_docs, plain_encoder, tokenizer_dir, name):
    ranks = f"{tokenizer_dir}/{name}"
    rows = odd_docs.select("text", tokens.encode(F.col("text"), ranks).alias("ids"))
    for row in rows.withColumn("data", tokens.decode(F.col("ids"), ranks)).collect():
        assert row["ids"] == plain_encoder.encode_ordinary(row["text"] or "")
        assert bytes(row["data"]) == (row["text"] or "").encode()


def test_blanks_special_strings_and_split_characters(tokenizer_dir, plain_encoder):
    codec = tokens.Codec(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    for text in ("  a  b \n c", "x\n y", "　 a", "don't 'tis", " ", "a\x1c b", "<|endoftext|> x", "a\u0085 b ", "1 23  45"):
        ids = np.frombuffer(codec.packed(text), codec.width).tolist()
        assert ids == plain_encoder.encode_ordinary(text)
    assert codec.starts("a \U0001f600") == [0, *[1 if i == 0 else 2 for i in range(len(codec.starts("a \U0001f600")) - 1)]]
    assert codec.starts("") == []


def test_a_character_cut_at_the_end_is_replaced(spark, tokenizer_dir):
    ranks = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    ids = F.slice(tokens.encode(F.lit("ok \U0001f600"), ranks), 1, 2)
    assert spark.range(1).select(tokens.decode_text(ids, ranks)).first()[0].startswith("ok")


def test_token_files_come_back_in_order(odd_docs, tokenizer_dir, plain_encoder):
    manifest = token_files.write(odd_docs, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=0)
    got = {r["doc_id"]: r for r in token_files.read(manifest).collect()}
    start = 0
    for doc, text, *_ in odd_rows():
        ids = [*plain_encoder.encode_ordinary(text or ""), 0]
        row = got.pop(doc)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not got


def test_no_documents_give_no_files(no_docs, tokenizer_dir):
    assert token_files.read(token_files.write(no_docs, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=0)).count() == 0
