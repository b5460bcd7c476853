"""The corpus operators applied to the tables of a folder.

Each function takes the session and a folder of Parquet tables and returns one
row for each document (or query vector) with a digest of the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxtrail.llm import (copies, hard_negatives, mixture, near_copies, nearest, passages, personal_data, pieces,
                          repeated_lines, token_files, tokens, toxicity, whitening)


def held_out() -> Column:
    """Documents whose labels a fit never sees: every fifth by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove bytes in strings of 100 bytes that appeared before."""
    rows = passages.drop_repeated(table(spark, root, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.classes(table(spark, root, "documents")).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text and decode the ids again."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    rows = table(spark, root, "documents").select("doc_id", tokens.encode(F.col("text"), ranks).alias("ids"))
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that at least 3 documents share, but for the newest document."""
    rows = repeated_lines.drop_repeated(table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_copies(spark: SparkSession, root: str) -> DataFrame:
    """Name the document that stays for every document, copies and originals."""
    rows = copies.find_copies(table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every text; labels of held-out documents are not learned from."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, root, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count plain identifiers of each kind; list all spans, disguised ones too."""
    rows = table(spark, root, "documents").select("doc_id", personal_data.find(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["plain"])

    def number(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return rows.select(
        "doc_id", *map(number, personal_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read the files back."""
    manifest = token_files.write(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), end_id=0)
    return token_files.read(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    rows = mixture.mix(table(spark, root, "documents").select("doc_id", "source", "text"))
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth vector."""
    return nearest.highest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the 16 leading principal components, a row for each component."""
    rows = whitening.whiten(table(spark, root, "embeddings"), components=16)
    return rows.select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"), "n", "deviation", "identity_error",
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
             "part.whitened", "part.explained", "identity_error")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text in SentencePiece ids and decode these again."""
    model = vocabulary("piece_bpe_32k.model")
    rows = table(spark, root, "documents").select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return rows.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, where every seventh vector's label is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, root, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
