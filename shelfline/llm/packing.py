"""Packing texts into batches with little padding.

Sequences are padded to the longest length of their bucket. The bucket boundaries are those that
minimise all padding: dynamic programming over the histogram of lengths, which has at most
``longest`` entries as longer texts are cut into sequences of that length. Within a bucket,
sequences fill batches of at most ``budget`` padded tokens.

Sequences are numbered within their bucket by a hash of what identifies them: counts per bucket and
shard give each shard its first number, so no task ever sees a whole bucket, and only the last
batch of a bucket may be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import documents, sized, stored, values, word_count

LONGEST = 2048
BUCKETS = 12
BUDGET = 65_536
_SHARD_ROWS = 20_000


def boundaries(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` lengths, ascending, that minimise the padding when every sequence is
    padded to the next of them. The last one is the longest length."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    rows = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    count, total = np.append(0, np.cumsum(rows)), np.append(0, np.cumsum(rows * lengths))
    # best[j]: least padding of the first j lengths; one more bucket in each pass.
    best = np.where(np.arange(len(lengths) + 1) == 0, 0.0, np.inf)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        fresh, cut = np.full(len(best), np.inf), np.zeros(len(best), np.int64)
        fresh[0] = 0
        for j in range(1, len(best)):
            cost = best[:j] + lengths[j - 1] * (count[j] - count[:j]) - (total[j] - total[:j])
            cut[j] = cost.argmin()
            fresh[j] = cost[cut[j]]
        best = fresh
        choices.append(cut)
    edges, j = [], len(lengths)
    for cut in reversed(choices):
        if j:
            edges.append(int(lengths[j - 1]))
            j = int(cut[j])
    return edges[::-1]


def cut_text(text: Column, words: int) -> Column:
    """The text in pieces of at most ``words`` words; joined, the pieces are the text again."""

    @F.arrow_udf("array<string>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import re

        word = re.compile(r"[^\x20\x09-\x0D]+")
        for batch in batches:
            out = []
            for text in values(batch):
                if text is None:
                    out.append(None)
                    continue
                cuts = [m.start() for k, m in enumerate(word.finditer(text)) if k and k % words == 0]
                out.append([text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])])
            yield pa.array(out, pa.list_(pa.string()))

    return apply(text)


def sequences(docs: DataFrame, n_words: Column, longest: int = LONGEST) -> DataFrame:
    """``docs`` with one row per sequence: seq_no (from 0 in each text) and seq_words."""
    pieces = F.greatest(F.lit(1), F.ceil(n_words / longest)).cast("int")
    rows = docs.withColumn("seq_all", n_words).withColumn("seq_no", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return rows.withColumn("seq_words", F.least(F.lit(longest), F.col("seq_all") - F.col("seq_no") * longest)).drop("seq_all")


def packed(rows: DataFrame, identity: list[Column], buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """``rows`` (one per sequence, with seq_words) with bucket_words, the padded length of its bucket, batch_no and
    slot (both from 0, batches numbered within the bucket).

    ``identity`` tells sequences apart; ones that it doesn't tell apart must be equal, and then
    which of them gets which slot does not matter. The rows are read twice and must be the same."""
    narrow = stored(rows.select("seq_words", F.xxhash64(*identity).alias("h")).groupBy("seq_words", F.shiftrightunsigned("h", 44).alias("fine"))
                    .agg(F.count("*").alias("n")))
    histogram = {r.seq_words: r.n for r in narrow.groupBy("seq_words").agg(F.sum("n").alias("n")).collect()}
    edges = boundaries(histogram, buckets)
    shards = 1 << max(8, (sum(histogram.values()) // _SHARD_ROWS).bit_length())
    bits = min(20, shards.bit_length() - 1)
    bucket = F.lit(edges[-1] if edges else 0)
    for edge in reversed(edges[:-1]):
        bucket = F.when(F.col("seq_words") <= edge, F.lit(edge)).otherwise(bucket)
    before = Window.partitionBy("bucket_words").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(narrow.groupBy(bucket.alias("bucket_words"), F.shiftrightunsigned("fine", 20 - bits).alias("shard"))
                    .agg(F.sum("n").alias("n"))
                    .select(F.col("bucket_words").alias("_bucket"), F.col("shard").alias("_shard"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first")))
    hashed = rows.withColumn("bucket_words", bucket.cast("long")).withColumn("seq_hash", F.xxhash64(*identity)).withColumn(
        "seq_shard", F.shiftrightunsigned("seq_hash", 64 - bits))
    within = Window.partitionBy("seq_shard", "bucket_words").orderBy("seq_hash")
    numbered = hashed.repartition("seq_shard").withColumn("_at", F.row_number().over(within) - 1).join(
        sized(firsts), (F.col("bucket_words") == F.col("_bucket")) & (F.col("seq_shard") == F.col("_shard")))
    at, room = F.col("_first") + F.col("_at"), F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_words", F.lit(1))))
    return numbered.select(*[rows[c] for c in rows.columns], "bucket_words", F.floor(at / room).cast("long").alias("batch_no"),
                           (at % room).cast("int").alias("slot"))


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch and slot of every sequence of every document. Null and wordless texts are one
    sequence without words."""
    sizes = stored(documents(spark, tables_dir).select("doc_id", word_count(F.col("text")).alias("n_words")))
    return packed(sequences(sizes, F.col("n_words")), [F.col("doc_id"), F.col("seq_no"), F.col("seq_words")])


def training_batches(docs: DataFrame) -> DataFrame:
    """The documents as sequences of at most ``LONGEST`` words, each with its own text and its place in
    a batch. A null text stays null."""
    words = word_count(F.col("text"))
    long_text = F.when(words > LONGEST, F.col("text"))
    cut = docs.withColumn("seq_texts", cut_text(long_text, LONGEST))
    rows = sequences(cut, words).withColumn(
        "text", F.when(F.col("seq_texts").isNull(), F.col("text")).otherwise(F.get("seq_texts", "seq_no"))).drop("seq_texts")
    return packed(rows, [F.col("doc_id"), F.col("seq_no"), F.col("text")])
