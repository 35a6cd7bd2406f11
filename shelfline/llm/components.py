"""Connected components of a link table, by hooking every node to its smallest neighbour.

One round joins each link to the smallest node known next to its ends and rewires the link to
it, so that chains shorten geometrically; links that became equal are merged. The table of links
stays distributed and is stored once per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import sized, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node with a link.

    ``links`` has two columns of one orderable type, ``a`` and ``b``. Self-links, repeated and
    reversed links are allowed; links with a null end are ignored. No links give no rows."""
    edges = stored(_ordered(links.select("a", "b")))
    size = _state(edges)
    while size[0]:
        # Large star: neighbours above a node move to its smallest neighbour.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = stored(_ordered(both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b")))
        # Small star: every neighbour below a node, and the node itself, move to the smallest.
        least = moved.groupBy("b").agg(F.min("a").alias("m"))
        joined = moved.join(least, "b")
        edges = stored(_ordered(joined.select(F.col("m").alias("a"), "b")
                                .unionAll(joined.select(F.col("m").alias("a"), F.col("a").alias("b")))))
        now = _state(edges)
        if now == size:
            break
        size = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionAll(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the smaller to the larger end, without self-links."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                        (F.col("a") != F.col("b")).alias("_real")).filter("_real").drop("_real").distinct()


def _state(edges: DataFrame) -> tuple:
    """A summary that changes whenever the set of links does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first())


def with_root(rows: DataFrame, key: str, roots: DataFrame, name: str = "root") -> DataFrame:
    """``rows`` with the root of ``key``; a key without links is its own root."""
    side = stored(roots.select(F.col("node").alias("_node"), F.col("root").alias("_root")))
    joined = rows.join(sized(side), rows[key] == F.col("_node"), "left")
    return joined.withColumn(name, F.coalesce("_root", F.col(key))).drop("_node", "_root")
