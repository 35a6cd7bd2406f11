"""Exact search for the highest inner products with an impact-ordered index, score at a time.

A block of vectors is indexed by posting segments: a segment holds the components, of all vectors and
dimensions, whose size has the same leading bit, with their impact rounded to four bits. Segments are
processed from the highest impact down, each one for many queries at once, and add up to a partial score for
each vector. What the segments so far have left out of a vector bounds how much its score can still change.

A query stops when that bound proves all but a few vectors to lie below its k-th best score so far. Those
few possible members are then scored exactly, so rounding never decides.

Queries are taken in batches of a bounded number of components, which are sent to every task; the
vectors stay where they are. Each task returns its best k for a query and the best of those are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import stored
from shelfline.llm.vectors import embeddings, matrix, rows_that_fit, whole_vectors

FACTOR = 1024
NEIGHBOURS = 10
QUERY_CELLS = 1 << 20  # components of the queries sent to the tasks at a time
_BLOCK = 2048  # vectors in an index
_GROUP = 512  # queries that share a pass over an index
_SLICE = 1 << 16  # pairs scored exactly at a time


def segments(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Posting segments of the vectors, highest impact first, as (impacts, rest): ``rest`` is the length of
    what the segments so far leave out of each vector."""
    size = np.abs(x).astype(np.float64)
    power = np.frexp(size)[1]
    impact = np.copysign(np.ldexp(np.rint(np.ldexp(size, 4 - power)), power - 4), x)
    rest, out = x.astype(np.float64), []
    rounding = 1e-9 * np.sqrt(np.einsum("ij,ij->i", rest, rest))
    for level in np.unique(power)[::-1]:
        part = np.where(power == level, impact, 0)
        rest = rest - part
        out.append((part, np.sqrt(np.einsum("ij,ij->i", rest, rest)) + rounding))
    return out


def possible_members(index: list[tuple[np.ndarray, np.ndarray]], q: np.ndarray, own: np.ndarray, floor: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (query, vector) of all pairs that may be among a query's k best, given the score ``floor``
    that they must reach. Pairs marked ``own`` are left out."""
    live, score = np.arange(len(q)), np.where(own, -np.inf, 0.0)
    reach, size = np.sqrt(np.einsum("ij,ij->i", q, q)), own.shape[1]
    for number, (part, rest) in enumerate(index, 1):
        score += q[live] @ part.T
        slack, least = reach[live, None] * rest, floor[live]
        if size >= k and np.isinf(least).any():
            least = np.maximum(least, np.partition(score - slack, size - k, axis=1)[:, size - k])
        member = (score + slack >= least[:, None]) & (score > -np.inf)
        # After the last segment whatever is still possible is scored, however much it is.
        done = (member.sum(axis=1) <= 4 * k) | (number == len(index))
        query, vector = np.nonzero(member[done])
        yield live[done][query], vector
        live, score = live[~done], score[~done]
        if not len(live):
            return


class _Best:
    """The k best vectors so far of each query of a group."""

    def __init__(self, q: np.ndarray, q_ids: np.ndarray, k: int):
        self.q, self.ids, self.k = q, q_ids, k
        self.wide = q.astype(np.float64)
        self.floor = np.full(len(q), -np.inf)
        self.query = self.vector = self.score = np.zeros(0, np.int64)

    def add(self, x: np.ndarray, ids: np.ndarray, index: list[tuple[np.ndarray, np.ndarray]]) -> None:
        for query, found in possible_members(index, self.wide, self.ids[:, None] == ids, self.floor, self.k):
            for start in range(0, len(query), _SLICE):
                a, b = query[start:start + _SLICE], found[start:start + _SLICE]
                self._merge(a, ids[b], np.einsum("ij,ij->i", self.q[a], x[b]))

    def _merge(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query, vector, score = (np.concatenate(pair) for pair in zip((self.query, self.vector, self.score), (query, vector, score)))
        order = np.lexsort((vector, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.floor[query[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.query, self.vector, self.score = query[rank < self.k], vector[kept], score[kept]


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: int = FACTOR) -> DataFrame:
    """For every query the ``k`` vectors with the highest inner product: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``; components count as floor(factor * component). Null
    vectors, those with a null or non-finite component and rows without an id take no part; shorter vectors
    are filled up with zeros. Rows with the query's own id are not among its results. Equal query rows
    each get theirs. Without queries, or without other vectors, there are no rows."""
    spark = vectors.sparkSession
    asked = stored(whole_vectors(queries, factor).filter("vec_id IS NOT NULL").withColumn("place", F.monotonically_increasing_id()))
    rows, width = asked.agg(F.count("*"), F.max(F.size("x"))).first()
    width = max(width or 0, 1)
    batches = -(-rows // rows_that_fit(width, QUERY_CELLS))
    base = stored(whole_vectors(vectors, factor).filter("vec_id IS NOT NULL").repartition("vec_id")) if rows else None
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for number in range(batches):
        some = asked.filter(F.pmod(F.xxhash64("place"), F.lit(batches)) == number).select("vec_id", "x").toArrow()
        best = _search(base, some, width, k)
        first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        found = found.unionAll(stored(best) if batches > 1 else best)
    return found


def _search(base: DataFrame, queries: pa.Table, width: int, k: int) -> DataFrame:
    """The best k of every task for each of the queries, which are numbered by ``query``."""
    q_ids = queries.column("vec_id").to_numpy()
    q = matrix(queries.column("x").combine_chunks(), width).astype(np.int32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [_Best(q[i:i + _GROUP].astype(np.int64), q_ids[i:i + _GROUP], k) for i in range(0, len(q), _GROUP)]
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                block = batch.slice(start, _BLOCK)
                column = block.column("x")
                # Components beyond the longest query's meet zeros.
                widest = max(width, column.value_lengths().to_numpy(zero_copy_only=False).max(initial=0))
                x, ids = matrix(column, widest)[:, :width], block.column("vec_id").to_numpy()
                index = segments(x)
                for group in groups:
                    group.add(x, ids, index)
        for number, group in enumerate(groups):
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.query + number * _GROUP), pa.array(group.ids[group.query]), pa.array(group.vector), pa.array(group.score)],
                ["query", "query_id", "vec_id", "score"])

    return base.mapInArrow(search, "query long, query_id long, vec_id long, score long")


def closest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products with every hundredth embedding."""
    vectors = embeddings(spark, tables_dir)
    return highest_products(vectors, vectors.filter("vec_id % 100 = 0"))
