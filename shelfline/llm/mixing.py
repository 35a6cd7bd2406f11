"""Mixing sources to target weights, with DataFrame functions only.

The words of each source are added up first. Targets share out a total (``share`` times all words)
by the sources' weights; a source stops at ``most`` times its own words, and what it leaves is
shared out among the others again until none is above. A document's rate is its source's target
over the source's words: it is taken floor(rate) times, and once more when a number drawn from a
hash of the document lies below the rest of the rate. Reruns and other partitionings draw the
same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents, sized, stored, word_count
from shelfline.operators.ordinal import with_ordinal

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``mix_source``, ``mix_size`` and ``mix_target`` for every source in ``sizes`` (source, size).

    Sources take the weights in turn, in code-point order, null last. The table of sources stays
    distributed: they are numbered without a global sort in one task, and each pass of the sharing
    reads two sums."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_ordinal(totals.withColumn("_null", F.col("source").isNull()), ["_null", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("ordinal") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = stored(ranked.select(F.col("source").alias("mix_source"), "source_size", weight.cast("double").alias("weight"),
                                 (F.col("source_size") * most).alias("cap")))
    goal = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:
        # The words per unit of weight that the sources below their cap get.
        left, open_weight, count = table.agg(
            F.lit(goal) - F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight"))), F.count(F.when(~full, 1))).first()
        if not count:
            break
        level = left / open_weight
        full = F.col("weight") * level > F.col("cap")
        if table.filter(~full).count() == count:
            break
    return table.select("mix_source", F.col("source_size").alias("mix_size"),
                        F.when(full, F.col("cap")).otherwise(F.col("weight") * level).alias("mix_target"))


def copies(rate: Column, *identity: Column) -> Column:
    """How often a document is taken at ``rate``, drawn from a hash of what identifies it."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *identity), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """The rows with their source's target and rate. A source without words keeps its rows once."""
    joined = rows.join(sized(targets), rows["source"].eqNullSafe(F.col("mix_source")), "left")
    return joined.withColumn("mix_rate", F.when(F.col("mix_size") > 0, F.col("mix_target") / F.col("mix_size"))
                             .otherwise(1.0))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Every document's size in words, its source's size and target, and the words taken of it.
    Null text has no words; a null source is a source of its own."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("key")))
    rows = _with_targets(sizes, stored(source_targets(sizes)))
    return rows.select("doc_id", "size", F.col("mix_size").alias("source_size"), F.col("mix_target").alias("target"),
                       (F.col("size") * copies(F.col("mix_rate"), F.col("doc_id"), F.col("key"))).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixed_sizes(documents(spark, tables_dir))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    rows = _with_targets(docs, stored(source_targets(sizes)))
    times = copies(F.col("mix_rate"), F.col("doc_id"), F.xxhash64("text"))
    return rows.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(
        *[docs[c] for c in docs.columns])
