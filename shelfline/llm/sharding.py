"""Sharding by extendible hashing.

Documents are hashed; a shard is a prefix of the hash's bits. The directory starts with one
shard, and only a shard above its byte limit is split, on its next bit, until every one fits. Small
shards keep their short prefix however deep others go.

The splits are worked out on a table of bytes per hash cell, a few dozen cells to a shard, and not
on the documents; only cells that are too large themselves are looked at again with more bits.
Rows that are equal in id and text cannot be told apart by any bit: they share a shard, as does a
single document above the limit, which then is the whole of its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents, sized, stored

SHARD_BYTES = 64 * 1024 * 1024
_SPARE_BITS = 5


def _prefix(bits: Column | int, value: str = "hash") -> Column:
    """The leading bits as text, which tells prefixes of different lengths apart."""
    return F.substring(F.lpad(F.conv(F.hex(value), 16, 2), 64, "0"), 1, bits)


def shard_of(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``sizes`` (stored; with hash and n_bytes) with shard, its prefix of hash bits, and shard_bytes.
    An empty table has no shards."""
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(64, (total // limit).bit_length() + _SPARE_BITS)
    done, todo, below = [], sizes.withColumn("bits", _prefix(64)), 0
    while True:
        cell = F.substring("bits", 1, bits)
        cells = stored(todo.groupBy(cell.alias("cell")).agg(
            F.sum("n_bytes").alias("cell_bytes"), (F.min("bits") == F.max("bits")).alias("whole")))
        # Every cell counts towards the prefixes above it; the shortest that fits is its shard.
        above = cells.select("cell", "cell_bytes", F.explode(F.sequence(F.lit(below), F.lit(bits))).alias("depth"))
        above = above.withColumn("prefix", F.expr("substring(cell, 1, depth)"))
        fits = above.groupBy("prefix").agg(F.sum("cell_bytes").alias("shard_bytes")).filter(F.col("shard_bytes") <= limit)
        chosen = above.join(fits, "prefix").groupBy("cell").agg(
            F.min_by(F.struct("prefix", "shard_bytes"), "depth").alias("shard"))
        placed = stored(cells.join(chosen, "cell", "left").select(
            F.col("cell").alias("_cell"), F.when(F.col("shard").isNull() & (F.col("whole") | F.lit(bits == 64)), F.struct(
                F.col("cell").alias("prefix"), F.col("cell_bytes").alias("shard_bytes"))).otherwise(F.col("shard")).alias("shard")))
        joined = todo.join(sized(placed), cell == F.col("_cell")).drop("_cell")
        done.append(joined.filter("shard IS NOT NULL").drop("bits"))
        if not placed.filter("shard IS NULL").limit(1).count():
            break
        todo, below = stored(joined.filter("shard IS NULL").drop("shard")), bits
        bits = min(64, bits + _SPARE_BITS)
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out.select(*sizes.columns, F.col("shard.prefix").alias("shard"), F.col("shard.shard_bytes").alias("shard_bytes"))


def sharded(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The documents with their own columns and ``shard_prefix``, the hash bits that name their shard. Null text has no
    bytes, but its row has a shard like any other."""
    own = F.xxhash64(docs["doc_id"], docs["text"])
    sizes = stored(docs.select(own.alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    placed = stored(shard_of(sizes, limit).select(F.col("hash").alias("_hash"), F.col("shard").alias("shard_prefix")).distinct())
    return docs.join(sized(placed), own == F.col("_hash")).drop("_hash")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the documents into one folder for each shard, ``path``/shard_prefix=<bits>. A shard is written by one
    task, which holds at most a shard's bytes at a time."""
    sharded(docs, limit).repartition("shard_prefix").write.partitionBy("shard_prefix").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by the bytes of its text. Null text has none."""
    sizes = stored(documents(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64("doc_id", "text").alias("hash")))
    return shard_of(sizes).select("doc_id", "n_bytes", "shard", "shard_bytes")
