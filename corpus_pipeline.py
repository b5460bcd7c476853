"""Prepare the documents of a folder for language-model training.

Stages run in order, each on all that the one before kept: toxic documents go,
one document stays of each group of exact copies and then of near copies,
sources are mixed to their weights, and the texts become token ids. All stages
but the last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxtrail.llm import copies, mixture, near_copies, tokens, toxicity
from paxtrail.llm.queries import table, vocabulary
from paxtrail.llm.shared import cut


#: Bytes of texts that a task hands to Python at once.
BATCH = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    """Limit what tasks hand to Python by bytes, as Spark counts rows and texts differ in length.

    A limit that the session states already stays.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH))


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with other names for columns that no stage reads, so a stage cannot overwrite them."""
    return docs.toDF(*[c if c in ("doc_id", "text", "source") else f"_own_{i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that score below 0.5; the labels of the folder teach the score."""
    _bound_batches(spark)
    model = toxicity.fit(table(spark, root, "documents"), table(spark, root, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the longest original of each group of equal texts."""
    _bound_batches(spark)
    rows = _set_aside(docs)
    return copies.find_copies(rows).where("kept").select(*rows.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document that names the class, and rows without an id."""
    _bound_batches(spark)
    copies_ = near_copies.classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(copies_, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share of words."""
    return mixture.mixed_documents(_set_aside(docs)).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    _bound_batches(spark)
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    # stored between the two: in one plan, each would hold Python workers with a vocabulary of their own
    encoded = cut(docs.select("doc_id", "lang", "source", "text", tokens.encode(F.col("text"), ranks).alias("ids")))
    same = tokens.decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
