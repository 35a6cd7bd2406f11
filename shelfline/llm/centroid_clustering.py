"""Clustering by nearest centroid, found with a vantage-point tree over the centroids.

Every node of the tree holds one centroid and up to two subtrees: the nearer half of the other centroids
below it, and the farther half, each with the least and greatest distance from the node's own. By the
triangle inequality these bound how near any centroid of a subtree can be to a vector. A vector visits the
node with the smallest bound first and stops when no bound left is within its best distance; a bound equal
to it still counts, as that centroid may tie with a smaller number. Distances at the nodes are exact whole
numbers; bounds give way to rounding.

The tree is built anew from each round's centroids, of which there are few, and sent to every task. Tasks
return sums by cluster, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import stored
from shelfline.llm.vectors import embeddings, matrix, whole_vectors

CLUSTERS = 16
ROUNDS = 3
FACTOR = 64
WIDTH = 64
SEED = 1
_BLOCK = 4096


class VantagePointTree:
    """The nearest of some whole-number points, for many vectors at once."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.int64)
        self.node: list[int] = []  # the point at each node
        self.below: list[list[tuple[int, float, float]]] = []  # its subtrees: node, least and greatest distance
        self._grow(np.arange(len(points)))

    def _grow(self, some: np.ndarray) -> int:
        here = len(self.node)
        self.node.append(int(some[0]))
        self.below.append([])
        gap = np.sqrt(self._squares(self.points[some[1:]], self.points[some[0]]))
        order = np.argsort(gap, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                self.below[here].append((self._grow(some[1:][half]), gap[half].min(), gap[half].max()))
        return here

    @staticmethod
    def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.square(a - b).sum(axis=-1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest point to each row of ``x``; ties to the smaller number."""
        point = np.array(self.node)
        links = [b + [(-1, 0.0, 0.0)] * (2 - len(b)) for b in self.below]
        child = np.array([[c for c, _, _ in b] for b in links])
        least, most = np.array([[[d for _, d, _ in b], [d for _, _, d in b]] for b in links]).transpose(1, 0, 2)
        found = np.full(len(x), len(point))
        best = np.full(len(x), np.iinfo(np.int64).max)
        live, bound = np.arange(len(x)), np.full((len(x), len(point) + 1), np.inf)
        bound[:, 0] = 0
        while len(live):
            at = bound.argmin(axis=1)
            nearest = np.maximum(bound[np.arange(len(live)), at] * (1 - 1e-9) - 1e-5, 0)
            stay = np.isfinite(nearest) & (np.square(nearest) <= best[live])
            live, bound, at, nearest = live[stay], bound[stay], at[stay], nearest[stay]
            square = self._squares(x[live], self.points[point[at]])
            better = (square < best[live]) | ((square == best[live]) & (point[at] < found[live]))
            best[live[better]], found[live[better]] = square[better], point[at[better]]
            row, gap = np.arange(len(live)), np.sqrt(square)
            bound[row, at] = np.inf
            for side in (0, 1):  # a missing subtree is node -1, the spare last column
                bound[row, child[at, side]] = np.maximum.reduce([nearest, least[at, side] - gap, gap - most[at, side]])
            bound[:, -1] = np.inf
        return found, best


def _assigned(x: np.ndarray, tree: VantagePointTree) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for start in range(0, len(x), _BLOCK):
        block = slice(start, start + _BLOCK)
        yield block, *tree.nearest(x[block])


def moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each one the mean of the vectors nearest to it, rounded down by
    component. One without vectors stays."""
    tree, width = VantagePointTree(centroids), centroids.shape[1]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts
        for batch in batches:
            x = matrix(batch.column("x"), width)
            for block, cluster, _ in _assigned(x, tree):
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                rows = np.column_stack([x[block], np.ones(len(cluster), np.int64)])[order]
                sums[present] += np.add.reduceat(rows, first, axis=0)
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, sums)], ["cluster", "place", "total"])

    out, sums = centroids.copy(), np.zeros((len(centroids), width + 1), object)
    for r in kept.mapInArrow(total, "cluster long, place long, total long").groupBy("cluster", "place").agg(
            F.sum("total").alias("total")).collect():
        sums[r.cluster, r.place] = r.total
    some = sums[:, -1] > 0
    out[some] = sums[some, :-1] // sums[some, -1:]
    return out


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, factor: int = FACTOR,
              width: int = WIDTH, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and the final centroids.

    Components count as floor(factor * component). Null vectors, those of another width and those with a null
    or non-finite component are left out. The first centroids are the vectors whose id has the smallest SHA-256
    under the seed, in that order; equal ids go by their components, and rows without an id come last. Fewer
    vectors than clusters make fewer clusters, none an empty result."""
    kept = stored(whole_vectors(vectors, factor, width).repartition("vec_id", "x"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(name.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(len(first), width)
    if not first:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(kept, centroids)
    tree = VantagePointTree(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cluster, distance in _assigned(matrix(batch.column("x"), width), tree):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[block], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(place, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance to the centroid, the sums of these distances over
    the cluster and over all, and a digest of the centroid."""
    found, centroids = clustered(embeddings(spark, tables_dir))
    found = stored(found)
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(n, sums.get(n, 0), sum(sums.values()), ",".join(map(str, c))) for n, c in enumerate(centroids.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    about = about.select("cluster", "cluster_inertia", "inertia", F.sha2(F.col("components").cast("binary"), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
