"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint's bit is set when it is set in more than half of the hashes of the text's word
shingles, repeats included. Two fingerprints are linked when they differ in at most
``distance`` bits; linked documents form one group.

The index holds distinct fingerprints. Its top nodes fix half of the bits: the 64 bits are cut into
``distance + 2`` blocks, and two fingerprints within the distance agree on at least two blocks, so
for every pair of blocks the fingerprints are dealt out by those two blocks' values. Below a top
node, fingerprints are sorted by Gray rank, which puts similar ones side by side, and runs of them
are factored into nodes that hold the bits all of them share. A search adds up the differences on
the way down and leaves a whole node as soon as they exceed the distance.

What a top node finds is returned as a spanning forest of its links, not as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents, sized, stored
from shelfline.llm.components import components, with_root

SHINGLE_WORDS = 3
DISTANCE = 2
_FAN = 8  # children of an index node


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of whole texts over word shingles, as a signed number.

    A-Z count as lower case; words are runs without ASCII white space; a text with fewer words than
    a shingle has one shingle of all its words; null text and text without words hash to zero."""

    @F.arrow_udf("long")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from itertools import repeat

        from xxhash import xxh64_intdigest

        for batch in batches:
            out = np.zeros(len(batch), np.uint64)
            for k, text in enumerate(batch.cast(pa.binary())):
                words = (text.as_py() or b"").lower().split()
                if not words:
                    continue
                parts = (zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [tuple(words)])
                count = max(1, len(words) - shingle + 1)
                hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(42)), ">u8", count)
                ones = np.zeros(64, np.int64)
                for start in range(0, count, 1 << 16):
                    bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8)).reshape(-1, 64)
                    ones += bits.sum(axis=0, dtype=np.uint32)
                out[k] = np.packbits(2 * ones > count).view(">u8")[0]
            yield pa.array(out.view(np.int64))

    return apply(text)


def _routes(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every pair of blocks: a key of the pair and its bits, and the bits with that pair first."""
    blocks = distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(codes << np.uint64(a)) >> np.uint64(64 - (b - a)) for a, b in zip(cuts, cuts[1:])]
    widths = [b - a for a, b in zip(cuts, cuts[1:])]
    for number, pair in enumerate(combinations(range(blocks), 2)):
        turned, lead = np.zeros_like(codes), sum(widths[i] for i in pair)
        for i in [*pair, *(i for i in range(blocks) if i not in pair)]:
            turned = (turned << np.uint64(widths[i])) | parts[i]
        top = turned >> np.uint64(64 - lead)
        yield (top << np.uint64(8)) | np.uint64(number), turned


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _levels(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The index over Gray-sorted codes, leaves first. A level has, for each node, its shared bits'
    mask and values, its first child in the level below and its group."""
    full = np.full(len(codes), ~np.uint64(0))
    levels = [(full, codes, np.arange(len(codes) + 1), group)]
    low = high = codes
    while True:
        first = np.append(True, group[1:] != group[:-1])
        start = np.maximum.accumulate(np.where(first, np.arange(len(group)), 0))
        cuts = np.flatnonzero((np.arange(len(group)) - start) % _FAN == 0)
        low, high = np.bitwise_and.reduceat(low, cuts), np.bitwise_or.reduceat(high, cuts)
        done = len(cuts) == first.sum()
        levels.append((~(low ^ high), low, np.append(cuts, len(group)), group[cuts]))
        group = group[cuts]
        if done:
            return levels


def _close_pairs(codes: np.ndarray, group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one group within the distance, for slices of the codes."""
    levels = _levels(codes, group)
    roots = np.searchsorted(levels[-1][3], group)
    for begin in range(0, len(codes), 1 << 15):
        query = np.arange(begin, min(begin + (1 << 15), len(codes)))
        node, above = roots[query], np.zeros(len(query), np.uint64)
        gone = np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, value, child, _ = levels[depth]
            # Only the bits that this node adds to those of the nodes above it.
            gone = gone + np.bitwise_count((codes[query] ^ value[node]) & mask[node] & ~above)
            near = gone <= distance
            query, node, gone = query[near], node[near], gone[near]
            if not depth:
                break
            above, fan = mask[node], child[node + 1] - child[node]
            step = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
            node = np.repeat(child[node], fan) + step
            query, gone, above = np.repeat(query, fan), np.repeat(gone, fan), np.repeat(above, fan)
        later = query < node
        yield query[later], node[later]


def _forest(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each position the smallest one that the pairs connect it with."""
    root = np.arange(size)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            root = root[root]
            if np.array_equal(root, before):
                break
    while not np.array_equal(root, root[root]):
        root = root[root]
    return root


def linked_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` values within ``distance`` bits."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("fp").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for key, turned in _routes(codes, distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(_gray_rank(turned).view(np.int64)), pa.array(codes.view(np.int64))],
                    ["top", "gray", "fp"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(top: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
            # Nodes with one fingerprint have nothing to link.
            same = top[1:] == top[:-1]
            some = np.append(False, same) | np.append(same, False)
            top, code = top[some], code[some].view(np.uint64)
            root = _forest(len(code), _close_pairs(code, np.cumsum(np.append(True, top[1:] != top[:-1])), distance)) if len(code) else top
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(code[root[moved]].view(np.int64)), pa.array(code[moved].view(np.int64))], ["a", "b"])

        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            held = tuple(np.concatenate([h, batch.column(c).to_numpy(zero_copy_only=False)]) for h, c in zip(held, ("top", "fp")))
            last = int(np.argmax(held[0] == held[0][-1])) if len(held[0]) else 0  # the last top node may go on
            if last:
                yield links(held[0][:last], held[1][:last])
                held = (held[0][last:], held[1][last:])
        if len(held[0]):
            yield links(*held)

    return (prints.select("fp").mapInArrow(deal, "top long, gray long, fp long")
            .repartition("top").sortWithinPartitions("top", "gray")
            .mapInArrow(search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Every row's doc_id with its fingerprint (16 hex digits) and component_id: the smallest
    doc_id reachable over links, itself included. Null ids are never the smallest; a group of null
    ids alone has a null component."""
    hashed = stored(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")))
    named = _smallest(hashed, F.col("doc_id"), distance).withColumnRenamed("smallest", "component_id")
    return hashed.join(sized(named), F.col("fp") == F.col("_fp")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _smallest(hashed: DataFrame, value: Column, distance: int) -> DataFrame:
    """For every fingerprint (``_fp``) the ``smallest`` value of the rows in its group."""
    distinct = stored(hashed.groupBy("fp").agg(F.min(value).alias("least")))
    rooted = with_root(distinct, "fp", components(linked_fingerprints(distinct, distance)))
    least = rooted.groupBy("root").agg(F.min("least").alias("smallest"))
    return stored(rooted.select("fp", "root").join(least, "root").select(F.col("fp").alias("_fp"), "smallest"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(documents(spark, tables_dir))


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id, null last; of several with
    that id the one with the smallest text hash. Rows that are equal in both count as one document."""
    hashed = stored(docs.select("doc_id", F.xxhash64("text").alias("same"), simhash(F.col("text"), shingle).alias("fp")))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "same")
    chosen = _smallest(hashed, order, distance)
    gone = stored(hashed.join(sized(chosen), F.col("fp") == F.col("_fp")).filter(order != F.col("smallest"))
                  .select(F.col("doc_id").alias("_gone"), F.col("same").alias("_same")).distinct())
    return docs.join(sized(gone), docs["doc_id"].eqNullSafe(F.col("_gone")) & (F.xxhash64(docs["text"]) == F.col("_same")), "left_anti")
