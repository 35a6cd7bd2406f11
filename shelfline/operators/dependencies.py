"""Which text columns determine which others, searched from single columns up to sets of three."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import TEXT_COLUMNS
from shelfline.session import checkpoint_root

LARGEST_SET = 3
TOLERANCE = 0.05
STRETCH_ROWS = 250_000  # combinations that a task compares at once


def column_dependencies(raw: DataFrame, columns: list[str] = TEXT_COLUMNS, largest: int = LARGEST_SET, tolerance: float = TOLERANCE) -> DataFrame:
    """Sets of columns that determine another column: ``determinants``, ``dependent``, ``rows`` that share their
    combination of determinants with another row, and ``exceptions``, the fewest of these that would have to go so
    that rows with one combination agree. Exceptions are at most ``tolerance`` of the rows.

    Rows that are equal in id and ``columns`` count once. Null equals null. A set is left out, and never looked
    at, if a part of it already determines the column.

    Rows are dealt out once, by the column with the most values, and reduced to distinct combinations. A set with that
    column is then settled within the tasks. For any other set the exceptions that each task finds among its own rows add up
    to a lower bound, which rules out nearly all sets; only the rest is counted across tasks."""
    spark = raw.sparkSession
    checkpoint_root(spark)
    values = raw.agg(*(F.approx_count_distinct(c).alias(c) for c in columns)).first()
    widest = max(columns, key=lambda c: values[c])
    # From here on a hash stands for each value, as only equality counts.
    rows = raw.select("id", *(F.xxhash64(c).alias(c) for c in columns)).repartition(widest).distinct()
    rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions(widest).checkpoint(eager=True)
    total = rows.agg(F.sum("n")).first()[0] or 0
    found: list[tuple[list[str], str, int, int]] = []
    for size in range(1, largest + 1):
        known = [(set(s), c) for s, c, _, _ in found]
        asked = [(s, c) for s in combinations(sorted(columns), size) for c in columns
                 if c not in s and not any(c == d and part < set(s) for part, d in known)]
        if not asked:
            continue
        near = _within_tasks(rows, columns, widest, asked)
        found += [(list(s), c, *near[s, c]) for s, c in asked if widest in s and near[s, c][0] and near[s, c][1] <= tolerance * near[s, c][0]]
        open_pairs = [(s, c) for s, c in asked if widest not in s and near[s, c][1] <= tolerance * total]
        if open_pairs:
            found += _exceptions(rows, columns, open_pairs, tolerance)
    return spark.createDataFrame(found, "determinants array<string>, dependent string, rows bigint, exceptions bigint")


def _within_tasks(rows: DataFrame, columns: list[str], widest: str, asked: list[tuple[tuple[str, ...], str]]) -> dict:
    """For each asked (set, column) pair the rows that count and the exceptions, summed over stretches of ``rows``. A
    value of ``widest`` never lies in two stretches."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = np.zeros((len(asked), 2), np.int64), []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= STRETCH_ROWS:
                table = pa.Table.from_batches(held)
                order = table[widest].to_numpy()
                cut = int(np.searchsorted(order, order[-1]))
                if cut:
                    sums += _exceptions_among(table.slice(0, cut), columns, asked)
                held = table.slice(cut).to_batches()
        if held:
            sums += _exceptions_among(pa.Table.from_batches(held), columns, asked)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked), dtype=np.int32)), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                         ["pair", "rows", "exceptions"])

    sums = rows.mapInArrow(count, "pair int, rows long, exceptions long").groupBy("pair").agg(F.sum("rows"), F.sum("exceptions"))
    found = {asked[pair]: (counted, exceptions) for pair, counted, exceptions in sums.collect()}
    return {pair: found.get(pair, (0, 0)) for pair in asked}


def _exceptions_among(table: pa.Table, columns: list[str], asked: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """Rows that count and exceptions of each asked pair, from these combinations and their numbers ``n`` alone."""
    n = table["n"].to_numpy()
    codes = {c: np.unique(table[c].to_numpy(), return_inverse=True)[1] for c in columns}
    out = []
    for determinants, pairs in groupby(asked, key=lambda p: p[0]):
        key = codes[determinants[0]]
        for c in determinants[1:]:
            key = np.unique(key * (codes[c].max() + 1) + codes[c], return_inverse=True)[1]
        shared = np.bincount(key, weights=n)[key] > 1
        key, weights = key[shared], n[shared]
        for _, c in pairs:
            if not len(key):
                out.append((0, 0))
                continue
            width = int(codes[c].max()) + 1
            both, place = np.unique(key * width + codes[c][shared], return_inverse=True)
            sizes = np.bincount(place, weights=weights)
            first = np.flatnonzero(np.diff(both // width, prepend=-1))
            out.append((weights.sum(), weights.sum() - int(np.maximum.reduceat(sizes, first).sum())))
    return np.array(out, np.int64)


def _exceptions(rows: DataFrame, columns: list[str], asked: list[tuple[tuple[str, ...], str]], tolerance: float) -> list[tuple]:
    """Those of the asked (set, column) pairs that hold, one small row for each."""
    groups = sorted({tuple(sorted({*s, c})) for s, c in asked})
    # Every group of columns is counted once, and serves all pairs that it is made of.
    counted = rows.groupingSets([[F.col(c) for c in g] for g in groups], *columns).agg(F.grouping_id().alias("gid"), F.sum("n").alias("n"))
    bit = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}
    gid = {g: sum(bit[c] for c in columns if c not in g) for g in groups}
    # A row for each pair, with the places of its determinants among the columns; pairs are few.
    size = len(asked[0][0])
    places = [f"key{i}" for i in range(size)]
    pairs = rows.sparkSession.createDataFrame(
        [(gid[tuple(sorted({*s, c}))], number, *(columns.index(d) for d in s)) for number, (s, c) in enumerate(asked)],
        "gid bigint, pair int, " + ", ".join(f"{k} int" for k in places))
    values = counted.select("gid", "n", F.array(*columns).alias("values")).join(F.broadcast(pairs), "gid")
    groups_of = values.select("n", "pair", *(F.get("values", F.col(k)).alias(k) for k in places)).groupBy("pair", *places).agg(
        F.sum("n").alias("n"), F.max("n").alias("top")).where("n > 1")
    sums = groups_of.groupBy("pair").agg(F.sum("n").alias("rows"), F.sum(F.col("n") - F.col("top")).alias("exceptions"))
    return [(list(asked[r.pair][0]), asked[r.pair][1], r["rows"], r.exceptions) for r in sums.collect() if r.exceptions <= tolerance * r["rows"]]
