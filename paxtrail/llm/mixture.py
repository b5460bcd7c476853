"""Mix sources to target weights, by words.

Sources in order of name (no name last) get their weights in turn. Together
they may take ``share`` times all words there are. A source never takes more
than ``most`` times its own words; what it can't take goes to the others by
weight. Within a source, documents stand in the order of a hash of their id. A
source takes whole passes over its documents and then, from the start of that
order, exactly the words that are left, so the last document may be cut.

The running sums are distributed: the leading bits of the hash deal each source
to ``BINS`` ranges, their sums give each range its start, and only the inside
of a range is summed row by row. A source with most of the rows is spread over
all ranges. Only built-in expressions are used.

NULL and empty texts have no words and are never taken. An empty table stays
empty. Repeated rows each count. Columns named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = r"\x20\x09-\x0D"
#: Ranges that each source's documents are dealt to.
BINS = 4096
_SOURCE = ["_nameless", "_source"]


def words(text: Column) -> Column:
    """Number of runs of non-blanks in ``text``."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{BLANK}]++", "x")
    return F.length(F.regexp_replace(marks, f"[{BLANK}]++", "")).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.split(text, f"(?<=[^{BLANK}])(?=[{BLANK}])"), 1, n.cast("int")), "")


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of one source each, by its ``source_size``."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(*_SOURCE)
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), *_SOURCE)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    # In order of room, the level that the rest could reach rises until the first
    # source that keeps below its limit and falls from there on.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return (sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
            .withColumn("_limit", most * F.col("source_size"))
            .withColumn("_level", level)
            .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
            .drop("_weight", "_limit", "_level"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted) to every row."""
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    rows = (docs.drop("source_size", "target", "taken")
            .withColumn("size", words(F.col("text")))
            .withColumn("_nameless", F.col("source").isNull())
            .withColumn("_source", F.coalesce("source", F.lit("")))
            .withColumn("_order", order)
            .withColumn("_bin", F.shiftright("_order", 51)))
    bins = rows.groupBy(*_SOURCE, "_bin").agg(F.sum("size").alias("_sum"))
    planned = targets(bins.groupBy(*_SOURCE).agg(F.sum("_sum").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy(*_SOURCE).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bins.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
              .join(planned, _SOURCE))
    inside = Window.partitionBy(*_SOURCE, "_bin").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.round("target").cast("long") - passes * F.col("source_size") - F.col("_start") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (rows.join(starts, [*_SOURCE, "_bin"])
            .withColumn("taken", (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long"))
            .drop(*_SOURCE, "_order", "_bin", "_start"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: a row for each time a document is taken, the last one cut to its words."""
    rows = mix(docs, **how)
    whole = F.coalesce(F.try_divide("taken", "size").cast("long"), F.lit(0))
    rest = F.col("taken") - whole * F.col("size")
    copies = F.concat(F.array_repeat(F.col("size"), whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    cut = F.when(F.col("_words") < F.col("size"), first_words(F.col("text"), F.col("_words"))).otherwise(F.col("text"))
    return rows.withColumn("_words", F.explode(copies)).withColumn("text", cut).select(*docs.columns)
