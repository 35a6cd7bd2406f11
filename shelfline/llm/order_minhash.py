"""Document fingerprints that are sensitive to edit distance: Order MinHash.

The k-mers of a text (runs of code points) are numbered by occurrence, so that a repeated k-mer
counts as often as it occurs, and hashed with their number. The hashes fall into ``BINS`` bins; of
each bin the smallest ones are selected, put back into the order in which they stand in the text,
and hashed as a tuple. A bin of a short text that has too few k-mers takes others of the text, those with the
smallest hashes for this bin, so that its tuple has an order too. Two texts agree in a bin when they share its minimal k-mers and the order of
them, which moving text around changes and plain MinHash does not notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents

K = 6
BINS = 64
PER_BIN = 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def signature(text: str) -> np.ndarray:
    """One number of 16 bits for each bin; all 0 for empty text only. A text shorter than a k-mer is one k-mer."""
    out = np.zeros(BINS, np.uint16)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return out
    k = min(K, len(codes))
    count = len(codes) - k + 1
    kmers = codes[:count].copy()
    for i in range(1, k):
        kmers *= np.uint64(0x100000001B3)
        kmers += codes[i:i + count]
    kmers = _mix(kmers)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    at = np.arange(count)
    number = np.empty(count, np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    drawn = _mix(kmers + number * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(drawn)
    edges = np.searchsorted(drawn[order], np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))
    ends = np.append(edges[1:], count)
    value, last = np.zeros(BINS, np.uint64), np.full(BINS, count)
    picks = np.stack([np.where(edges + i < ends, order[np.minimum(edges + i, count - 1)], last) for i in range(PER_BIN)])
    few = np.flatnonzero(ends - edges < PER_BIN)
    if len(few):
        picks[:min(PER_BIN, count), few] = _filled(drawn, few.astype(np.uint64)).T
    picks.sort(axis=0)  # text order; missing ones come last
    for row in picks:
        value = np.where(row < count, _mix(value * np.uint64(3) + kmers[np.minimum(row, count - 1)]), value)
    return np.maximum(value >> np.uint64(48), 1).astype(np.uint16)


def _filled(drawn: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """For each of these bins the places of its own k-mers and of those of others that fill it up."""
    bins, lead = bins[:, None], np.uint64(BINS.bit_length() - 1)
    own = drawn >> (np.uint64(64) - lead) == bins
    rank = np.where(own, (drawn << lead) >> np.uint64(1), _mix(drawn + bins * np.uint64(0x9FB21C651E98DF25)) | np.uint64(1 << 63))
    return np.argsort(rank, axis=1)[:, :PER_BIN]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the bins in which two signatures agree."""
    return float((a == b).mean())


def neighbours(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt out in ranges of doc_id, for reading each document with the next
    one in descending order: partitions hold whole ranges in that order, and after a range, marked
    as ``guest``, the first document of the range that follows (after the last range, of the first).

    The texts are shuffled once. Null ids come last; rows with one doc_id are ordered by text."""
    spark = docs.sparkSession
    ranges = min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 20_000)
    bounds = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 50_000)).first()[0] or []
    edges = np.unique(np.array(bounds, np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(0).to_numpy(zero_copy_only=False)
        place = len(edges) - np.searchsorted(edges, known, side="left")
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(edges) + 1, place).astype(np.int32))

    placed = docs.select("doc_id", "text", range_of("doc_id").alias("range"))
    # One row per range, of which there are at most as many as asked for above.
    heads = sorted(docs.select("doc_id", range_of("doc_id").alias("range")).groupBy("range").agg(F.max("doc_id").alias("head")).collect())
    to = spark.createDataFrame([(h.head, heads[k - 1].range) for k, h in enumerate(heads)], "head long, before int")
    with_guests = placed.join(F.broadcast(to), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    copies = F.when(F.col("before").isNull(), F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))))
    return with_guests.select("doc_id", "text", F.inline(copies)).repartition("range").sortWithinPartitions(
        "range", "guest", F.desc_nulls_last("doc_id"), "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Every row's fingerprint, that of an edited text, whose second half is taken from the beginning of the next
    document, and the likeness to both. Null text counts as empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        hold = None  # the document that waits for the next one
        for batch in batches:
            rows = []
            for doc_id, text, part, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "guest"))):
                if guest and hold is None:
                    continue
                text = text or ""
                own = signature(text)
                if hold is not None:
                    before, old, was = hold
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    changed = signature(edited)
                    rows.append((before, len(old), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                 was.astype(">u2").tobytes().hex(), changed.astype(">u2").tobytes().hex(), likeness(was, changed), likeness(was, own)))
                hold = None if guest else (doc_id, text, own)
            columns = list(zip(*rows)) or [()] * len(names)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return neighbours(docs).mapInArrow(apply, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                              "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return edited_fingerprints(documents(spark, tables_dir))
