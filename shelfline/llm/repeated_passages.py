"""Removal of passages that an earlier document has too, by level-wise doubling.

Windows of words are compared at a short length first; only those that are repeated in another document are
extended to (about) twice that length and compared again, until the asked length is reached or no candidate is left.

Of the short windows, one is compared for each full window that contains it: the one with the smallest hash, which
equal windows choose alike. It is then extended within that full window, so equal full windows stay together at
every level.

To compare, every batch of documents asks about its distinct windows, dealt out by their hash. Copies within
a batch are settled there, so a passage that a third of all documents have is asked about once per
batch, not once per document. Answers go back to the documents they concern.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents, stored, values

WINDOW = 13
# Windows shorter than this are too common to tell passages apart.
SHORTEST = 7
# Text whose windows are compared in one group.
PART_BYTES = 32_000_000
# Windows that a batch holds before it asks.
_ASK_AT = 1_500_000
_QUESTION = "part long, hashes binary, checks binary, keys binary, flags binary"
_KNOWN, _NAMELESS = 1, 2  # flags: repeated within the batch; the document has no id


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def levels(length: int) -> list[int]:
    """The lengths to compare, ascending: each is half of the next one, rounded up."""
    sizes = [length]
    while sizes[-1] >= 2 * SHORTEST - 1:
        sizes.append((sizes[-1] + 1) // 2)
    return sizes[::-1]


class Windows:
    """The windows of ``length`` words of a text."""

    def __init__(self, words: list[bytes], length: int):
        from xxhash import xxh3_64_intdigest

        self.length, self.count = length, max(0, len(words) - length + 1)
        self.words = np.fromiter(map(xxh3_64_intdigest, words if self.count else []), np.uint64)

    def hashes(self, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
        """Hashes of all windows of ``size`` words, each made from two windows of half that length."""
        if size == 1 or not self.count:
            return self.words
        half = self.hashes((size + 1) // 2, factor)
        count, step = len(self.words) - size + 1, size // 2
        value = (half[:count] * np.uint64(factor) + half[step:step + count]) * np.uint64(0xD1342543DE82EF95)
        return value ^ (value >> np.uint64(32))

    def checks(self) -> np.ndarray:
        """32 more bits for each full window, as 64 alone would confuse some in a very large corpus."""
        return (self.hashes(self.length, 0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)

    def at_level(self, *sizes: int) -> list[np.ndarray]:
        """For each full window, the hash of the part of it that is compared at each of these lengths."""
        first = levels(self.length)[0]
        short, at = self.hashes(first), np.arange(self.count + self.length - first if self.count else 0)
        # Place of the smallest hash over the short windows inside each full one, doubling the reach.
        reach, inside = 1, self.length - first + 1
        while reach < inside and self.count:
            step = min(reach, inside - reach)
            left, right = at[:len(at) - step], at[step:]
            at, reach = np.where(short[left] <= short[right], left, right), reach + step
        start = np.arange(self.count)
        return [self.hashes(size)[np.minimum(at, start + self.length - size)] for size in sizes]


def _ask(rows: Iterator[tuple[tuple[bool, int], np.ndarray, np.ndarray]], bits: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Questions and ready answers for windows by document (each window once per document)."""
    owners, hashes, checks, size = [], [], [], 0

    def questions(part: np.ndarray, cuts: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        ends = np.append(cuts[1:], len(columns[0]))
        return pa.RecordBatch.from_arrays(
            [pa.array(part), *(pa.array([c[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for c in columns)],
            ["part", "hashes", "checks", "keys", "flags"])

    def settle() -> Iterator[pa.RecordBatch]:
        ranked = sorted(set(owners))
        rank = {owner: k for k, owner in enumerate(ranked)}
        keys = np.array([key for _, key in ranked], np.int64)
        nameless = np.array([_NAMELESS * without for without, _ in ranked], np.uint8)
        doc = np.repeat(np.array([rank[o] for o in owners], np.int32), [len(h) for h in hashes])
        value, check = np.concatenate(hashes), np.concatenate(checks)
        order = np.lexsort((doc, check, value) if last else (doc, value))
        value, check, doc = value[order], check[order], doc[order]
        start = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (check[1:] != check[:-1])))
        own = doc[start]
        again = np.maximum.reduceat(doc, start) != own
        # Later documents of this batch have their answer; the first one asks for all.
        ready = doc != np.repeat(own, np.diff(np.append(start, len(value))))
        if not last:
            ready[start] = again
        part = ((value[start] * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, asked, own = part[order], start[order], own[order]
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        yield questions(part[cuts], cuts, value[asked], check[asked], keys[own], again[order] * np.uint8(_KNOWN) | nameless[own])
        if ready.any():  # in parts of their own, which only pass them on, chosen by document
            value, doc = value[ready], doc[ready]
            order = np.argsort(doc, kind="stable")
            value, doc = value[order], doc[order]
            cuts = np.arange(0, len(value), 100_000)
            part = -1 - ((keys[doc[cuts]].view(np.uint64) * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(64 - bits)).astype(np.int64)
            yield questions(part, cuts, value, np.zeros(len(value), np.uint32), keys[doc], nameless[doc])

    for owner, value, check in rows:
        if len(value):
            owners.append(owner)
            hashes.append(value)
            checks.append(check)
            size += len(value)
        if size > _ASK_AT:
            yield from settle()
            owners, hashes, checks, size = [], [], [], 0
    if size:
        yield from settle()


def _answers(questions: DataFrame, last: bool) -> DataFrame:
    """For each document (``key``, ``nameless``) the windows that another document has too, as ``found``:
    any other one, or, at the last level, an earlier one."""

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        value, check, owner, flags = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (
            ("hashes", np.uint64), ("checks", np.uint32), ("keys", np.int64), ("flags", np.uint8)))
        nameless, known = flags & _NAMELESS > 0, flags & _KNOWN > 0
        if key[0].as_py() >= 0:
            by = [owner, *([nameless] if nameless.any() else []), *([check] if last else []), value]
            order = np.lexsort(by)
            value, check, owner, nameless, known = (c[order] for c in (value, check, owner, nameless, known))
            start = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (check[1:] != check[:-1])))
            fan = np.diff(np.append(start, len(value)))
            later = (owner != np.repeat(owner[start], fan)) | (nameless != np.repeat(nameless[start], fan))
            wanted = later if last else np.repeat(np.logical_or.reduceat(later | known, start), fan) & ~known
            value, owner, nameless = value[wanted], owner[wanted], nameless[wanted]
        order = np.argsort(owner, kind="stable")
        return pa.table({"key": owner[order], "nameless": nameless[order], "found": value[order].view(np.int64)})

    return (questions.groupBy("part").applyInArrow(answer, "key long, nameless boolean, found long")
            .groupBy("key", "nameless").agg(F.collect_set("found").alias("found")))


def _found(hashes: list[int] | None) -> np.ndarray:
    return np.array(hashes or [], np.int64).view(np.uint64)


def _kept(text: str, stay: np.ndarray) -> str:
    """The text without some of its words and the white space after each of them."""
    whole = text.encode("utf-8", "surrogatepass")
    parts = re.findall(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", whole)
    start = len(whole) - len(whole.lstrip())
    return (whole[:start] + b"".join(compress(parts, stay.tolist()))).decode("utf-8", "surrogatepass")


def _repeated(texts: DataFrame, length: int) -> DataFrame:
    """The windows of each document (``key``, ``nameless``, ``text``) that start in an earlier one too, as ``found``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(4 * partitions, size // PART_BYTES).bit_length()

    def level(before: int | None, size: int) -> Callable:
        def candidates(row: dict) -> tuple[tuple[bool, int], np.ndarray, np.ndarray]:
            windows = Windows(words_of(row["text"]), length)
            if before is None:
                value, stay = windows.at_level(size)[0], slice(None)
            else:
                short, value = windows.at_level(before, size)
                stay = np.isin(short, _found(row["found"]))
            value, at = np.unique(value[stay], return_index=True)
            check = windows.checks()[stay][at] if size == length and len(at) else np.zeros(len(at), np.uint32)
            return (row["nameless"], row["key"]), value, check

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (dict(zip(b.schema.names, row)) for b in batches for row in zip(*map(values, b.columns)))
            yield from _ask(map(candidates, rows), bits, size == length)

        return apply

    sizes, found = levels(length), None
    for before, size in zip([None, *sizes], sizes):
        asking = texts if found is None else texts.join(found, ["key", "nameless"])
        found = _answers(asking.mapInArrow(level(before, size), _QUESTION), size == length)
        if size < length:
            found = stored(found)
            if found.isEmpty():
                break
    return found


def without_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """The documents with what stays of their text, its white space included, and with n_words (before)
    and n_removed.

    A word goes when a window of ``length`` words around it also starts in a document with a
    smaller doc_id. Null text has no words. Rows that share a doc_id are one document and don't
    remove each other's words. Rows without a doc_id come after all others, in the order of a hash of their text;
    those with equal texts are one document."""
    docs = docs.withColumns({"_nameless": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.xxhash64("text"))})
    # Columns in the order of ``docs``, so that Spark shuffles the texts once for all joins.
    removed = _repeated(docs.select(F.col("doc_id").alias("key"), "text", F.col("_nameless").alias("nameless")), length)

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        kept, counts, gone = [], [], []
        for own, repeated in zip(values(text), values(found)):
            words = words_of(own)
            stay = np.ones(len(words), bool)
            if repeated:
                starts = np.isin(Windows(words, length).hashes(length), _found(repeated)).astype(np.int64)
                covered = np.append(starts, np.zeros(length - 1, np.int64))[:len(words)]
                covered[length:] -= starts[:len(words) - length]
                stay = np.cumsum(covered) == 0
            counts.append(len(words))
            gone.append(len(words) - int(stay.sum()))
            kept.append(_kept(own, stay) if gone[-1] else own)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_words", "n_removed"])

    removed = removed.select(F.col("key").alias("_key"), F.col("nameless").alias("_without"), F.col("found").alias("_found"))
    joined = docs.join(removed, (F.col("doc_id") == F.col("_key")) & (F.col("_nameless") == F.col("_without")), "left")
    return joined.withColumn("_cut", cut("text", "_found")).withColumns(
        {"doc_id": F.when(~F.col("_nameless"), F.col("doc_id")),
         **{name: F.col("_cut")[name] for name in ("text", "n_words", "n_removed")}}).drop("_nameless", "_key", "_without", "_found", "_cut")


def passage_digests(docs: DataFrame) -> DataFrame:
    """Every row's doc_id with n_words, n_removed and kept_sha256, the hash of the words that stay, with
    one space between them."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the passages of documents before it."""
    return passage_digests(documents(spark, tables_dir))
