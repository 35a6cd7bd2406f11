"""Helpers shared by the text operators: the documents table, word counts, held-out splits, and
joins against a side whose size is measured first."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"

# A side of a join is broadcast only when it was counted and has at most this many narrow rows
# (some tens of megabytes); larger sides are joined by shuffling both.
BROADCAST_ROWS = 300_000


def small_batches(spark: SparkSession) -> None:
    """Rows that go to Python workers hold whole texts, so few of them go at a time, and fewer
    where they are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by the CRC-32 of its id's text. A null id
    is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def values(column: pa.Array) -> Iterator:
    """The column's values as Python objects, a few at a time, as texts can be long."""
    for start in range(0, len(column), 64):
        yield from column.slice(start, 64).to_pylist()


def stored(rows: DataFrame) -> DataFrame:
    """The rows written once to the cluster's shared checkpoint folder and read back: later steps
    see the same rows even when an executor is lost."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def sized(side: DataFrame, rows: int | None = None) -> DataFrame:
    """``side`` (already stored) marked for broadcast when it has at most ``BROADCAST_ROWS`` rows;
    otherwise as it is, so that Spark shuffles both sides and splits skewed keys."""
    rows = side.count() if rows is None else rows
    return F.broadcast(side) if rows <= BROADCAST_ROWS else side
