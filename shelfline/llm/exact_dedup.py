"""Exact deduplication with counting quotient filters.

1. Every text is folded (A-Z to lower case) and hashed; its fingerprint is 64 bits of that hash.
2. Each partition builds counting quotient filters of its fingerprints: the leading bits choose the
   filter, the next ones the quotient, the rest is the remainder, kept sorted, with a counter
   where it repeats. The filters of one leading part merge without loss by walking the sorted
   remainders; a fingerprint repeated a million times is one entry with a counter.
3. Only texts whose fingerprint has a count above one are compared, byte by byte.

Texts that are unique are never shuffled. Null text counts as empty. The row with the largest
doc_id stays; a null doc_id ranks lowest; rows that repeat text and doc_id are one document, whose
rows stay or go together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import documents, sized, stored, values

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Fingerprints that one merged filter holds on average.
FILTER_SIZE = 1 << 16


def text_hash(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case; null text hashes as the empty text."""

    @F.arrow_udf("binary")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import hashlib

        for batch in batches:
            yield pa.array([hashlib.sha256((t or b"").lower()).digest() for t in values(batch.cast(pa.binary()))],
                           pa.binary())

    return apply(text)


def fingerprint(digest: Column) -> Column:
    """The first 64 bits of a hash, as a signed number."""
    return F.conv(F.hex(F.substring(digest, 1, 8)), 16, -10).cast("long")


def _pack(hashes: np.ndarray, counts: np.ndarray, lead: int) -> bytes:
    """One filter from sorted, distinct fingerprints that share their ``lead`` leading bits: marks
    of the occupied quotients, of the last remainder of each quotient's run and of the repeated
    remainders, then the remainders in as few bytes as they need, then the counters."""
    n = len(hashes)
    quotient_bits = max(3, min(n.bit_length(), 56 - lead))
    rest = 64 - lead - quotient_bits
    quotient = (hashes >> np.uint64(rest)) & np.uint64((1 << quotient_bits) - 1)
    occupied = np.zeros(1 << quotient_bits, np.uint8)
    occupied[quotient.astype(np.int64)] = 1
    run_end = np.append(quotient[1:] != quotient[:-1], True)
    width = -(-rest // 8)
    remainder = (hashes & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
    repeated = counts > 1
    return b"".join([
        np.array([n, quotient_bits], "<u4").tobytes(), np.packbits(occupied).tobytes(), np.packbits(run_end).tobytes(),
        np.packbits(repeated).tobytes(), np.ascontiguousarray(remainder).tobytes(), counts[repeated].astype("<u8").tobytes()])


def _unpack(packed: bytes, lead: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts of a filter whose leading bits are ``prefix``."""
    n, quotient_bits = (int(x) for x in np.frombuffer(packed, "<u4", 2))
    rest = 64 - lead - quotient_bits
    width, at = -(-rest // 8), 8

    def bits(size: int) -> np.ndarray:
        nonlocal at
        out = np.unpackbits(np.frombuffer(packed, np.uint8, -(-size // 8), at), count=size)
        at += -(-size // 8)
        return out

    occupied, run_end, repeated = bits(1 << quotient_bits), bits(n), bits(n).astype(bool)
    remainder = np.zeros((n, 8), np.uint8)
    remainder[:, :width] = np.frombuffer(packed, np.uint8, n * width, at).reshape(n, width)
    counts = np.ones(n, np.int64)
    counts[repeated] = np.frombuffer(packed, "<u8", int(repeated.sum()), at + n * width)
    run = np.cumsum(run_end) - run_end  # which run each remainder belongs to
    quotient = np.flatnonzero(occupied)[run].astype(np.uint64)
    head = np.uint64((prefix << (64 - lead)) if lead else 0)
    return head | (quotient << np.uint64(rest)) | remainder.view("<u8").ravel(), counts


def _count(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """``fp`` and ``copies`` of every fingerprint that occurs more than once in the column ``fp``
    of ``prints``, a table of about ``rows`` rows."""
    lead = max(0, (rows // FILTER_SIZE).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def filters() -> pa.RecordBatch:
            hashes, counts = _count(np.concatenate([h for h, _ in held]), np.concatenate([c for _, c in held]))
            part = (hashes >> np.uint64(64 - lead)).astype(np.int64) if lead else np.zeros(len(hashes), np.int64)
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
            ends = np.append(cuts[1:], len(part))
            return pa.RecordBatch.from_arrays(
                [pa.array(part[cuts]), pa.array([_pack(hashes[a:b], counts[a:b], lead) for a, b in zip(cuts, ends)], pa.binary())],
                ["part", "filter"])

        for batch in batches:
            fresh = batch.column("fp").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            held.append(_count(fresh, np.ones(len(fresh), np.int64)))
            size += len(fresh)
            if size > 4_000_000:
                yield filters()
                held, size = [], 0
        if size:
            yield filters()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        [prefix] = key
        merged = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        parts = [_unpack(f, lead, prefix.as_py()) for f in table.column("filter").to_pylist()]
        merged = _count(np.concatenate([h for h, _ in parts]), np.concatenate([c for _, c in parts]))
        again = merged[1] > 1
        return pa.table({"fp": merged[0][again].view(np.int64), "copies": merged[1][again]})

    return (prints.select("fp").mapInArrow(build, "part long, filter binary")
            .groupBy("part").applyInArrow(merge, "fp long, copies long"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row's doc_id with keep_id, group_size, kept and text_sha256 (of the folded text)."""
    hashed = stored(docs.select("doc_id", text_hash(F.col("text")).alias("digest"))
                    .withColumn("fp", fingerprint(F.col("digest"))))
    repeated = stored(repeated_fingerprints(hashed, hashed.count()).select(F.col("fp").alias("again")))
    # Byte verification: equal fingerprints make one group only if hash and text are equal.
    suspects = (docs.select("doc_id", "text", text_hash(F.col("text")).alias("digest"))
                .withColumn("fp", fingerprint(F.col("digest"))).join(sized(repeated), F.col("fp") == F.col("again")))
    folded = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    groups = stored(suspects.groupBy(F.col("digest").alias("same"), folded.alias("folded"))
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("folded"))
    joined = hashed.join(sized(groups), F.col("digest") == F.col("same"), "left")
    alone = F.col("same").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the one that stays of its group of equal texts, and the group's size."""
    return duplicate_groups(documents(spark, tables_dir))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row for each text: that with the largest doc_id, null last. Rows that share an id are told apart by
    their text, and of rows that are equal in both any one stays."""
    folded = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    own = fingerprint(text_hash(F.col("text")))
    prints = stored(docs.select(own.alias("fp")))
    repeated = stored(repeated_fingerprints(prints, prints.count()).select(F.col("fp").alias("_again")))
    alone = docs.join(sized(repeated), own == F.col("_again"), "left_anti")
    # Byte verification: equal texts, and not equal fingerprints, make a group.
    suspects = docs.join(sized(repeated), own == F.col("_again"), "left_semi")
    newest = Window.partitionBy(folded).orderBy(docs["doc_id"].desc_nulls_last())
    chosen = suspects.withColumn("_place", F.row_number().over(newest)).filter("_place = 1").drop("_place")
    return alone.unionByName(chosen)
