"""A row order in which rows close in any of several columns lie close together, so that lookups by each of them
skip most files.

Each column's values are ranked roughly, against boundaries taken from a bounded sample, and the bits of the
ranks are interleaved to one key (a Z-order). A row's place depends on the boundaries alone: a poor sample makes
files less even, never wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_BITS = 6
SAMPLE_ROWS = 10_000


def _boundaries(rows: DataFrame, columns: list[str], bits: int) -> list[list]:
    """For each column the values that cut the sample into 2**bits parts. The sample is the rows with the smallest
    hashes, so it is the same whenever the rows are."""
    sample = rows.select(*columns).orderBy(F.xxhash64(*columns)).limit(SAMPLE_ROWS).collect()
    cuts = []
    for c in columns:
        values = sorted(r[c] for r in sample if r[c] is not None)
        cuts.append(sorted({values[len(values) * i // (1 << bits)] for i in range(1, 1 << bits)}) if values else [])
    return cuts


def z_order(rows: DataFrame, columns: list[str], bits: int = RANK_BITS) -> Column:
    """The key by which ``rows`` are to be laid out. Nulls rank lowest."""
    key = F.lit(0).cast("long")
    for place, (column, cuts) in enumerate(zip(columns, _boundaries(rows, columns, bits))):
        known = F.array(*[F.lit(v) for v in cuts]) if cuts else F.array().cast(f"array<{rows.schema[column].dataType.simpleString()}>")
        rank = F.coalesce(F.size(F.filter(known, lambda v: v <= F.col(column))), F.lit(0))
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(columns) + place)
    return key


def clustered(rows: DataFrame, columns: list[str], files: int | None = None) -> DataFrame:
    """``rows`` in Z-order of ``columns``, ready to be written as at most ``files`` files (by default as many as Spark finds
    fit for their size)."""
    key = "_z"
    ordered = rows.withColumn(key, z_order(rows, columns))
    ordered = ordered.repartitionByRange(files, key) if files else ordered.repartitionByRange(key)
    return ordered.sortWithinPartitions(key).drop(key)
