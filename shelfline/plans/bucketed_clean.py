"""The cleaned table in hash buckets, of which a merge rewrites only those that it touches.

A SKU's bucket follows from its hash. Each write puts its buckets into a folder of its own, and a small log names the
folder in which the current version of every bucket lies. Readers turn to a merge when its rows are in that log,
all at once; a merge that fails leaves every bucket as it was. Folders that are no longer named stay in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.contract import CLEAN_COLUMNS
from shelfline.operators import clean
from shelfline.plans.store import CLEAN_SCHEMA, read_or_empty

BUCKETS = 64

# The folder of each bucket's version; the highest version counts. A new table has a new generation, as its
# number of buckets may differ.
_LOG = T.StructType([T.StructField(n, t, True) for n, t in (
    ("version", T.LongType()), ("generation", T.LongType()), ("buckets", T.IntegerType()), ("bucket", T.IntegerType()), ("folder", T.StringType()))])


@dataclass(frozen=True)
class BucketedClean:
    """A cleaned table under ``root``."""

    root: str

    def _log(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.root}/versions", _LOG)

    def current(self, spark: SparkSession) -> list[dict]:
        """The current version of each bucket that has rows: one small row for each."""
        log = self._log(spark)
        newest = log.groupBy("generation", "buckets", "bucket").agg(F.max("version").alias("version"), F.max_by("folder", "version").alias("folder"))
        rows = [r.asDict() for r in newest.collect()]
        last = max((r["generation"] for r in rows), default=0)
        return [r for r in rows if r["generation"] == last]

    def _rows(self, spark: SparkSession, buckets: list[dict]) -> DataFrame:
        paths = [f"{self.root}/data/{b['folder']}/bucket={b['bucket']}" for b in buckets]
        return spark.read.schema(CLEAN_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CLEAN_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, self.current(spark))

    def _write(self, rows: DataFrame, buckets: int, generation: int, version: int) -> None:
        spark, folder = rows.sparkSession, uuid.uuid4().hex
        placed = rows.select(*CLEAN_COLUMNS, _bucket(buckets))
        placed.repartitionByRange("bucket", "sku").write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
        present = read_or_empty(spark, f"{self.root}/data/{folder}", T.StructType([*CLEAN_SCHEMA.fields, T.StructField("bucket", T.IntegerType(), True)]))
        log = present.select("bucket").distinct().select(
            F.lit(version).cast("long").alias("version"), F.lit(generation).cast("long").alias("generation"), F.lit(buckets).alias("buckets"),
            "bucket", F.lit(folder).alias("folder"))
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def replace(self, rows: DataFrame, buckets: int = BUCKETS) -> None:
        """Start the table anew from cleaned rows, one for each SKU."""
        last = self._log(rows.sparkSession).agg(F.max("generation"), F.max("version")).first()
        self._write(rows, buckets, (last[0] or 0) + 1, (last[1] or 0) + 1)

    def merge(self, batch: DataFrame) -> list[int]:
        """Merge typed raw rows by SKU, the newer id winning and ties keeping the stored row. Only buckets that the
        batch's SKUs fall into are read and written; returns their numbers."""
        spark, now = batch.sparkSession, self.current(batch.sparkSession)
        buckets = now[0]["buckets"] if now else BUCKETS
        named = clean.fill_text(batch.select(*CLEAN_COLUMNS))
        touched = {r["bucket"] for r in named.select(_bucket(buckets)).distinct().collect()}
        if touched:
            stored = self._rows(spark, [b for b in now if b["bucket"] in touched])
            self._write(clean.upsert_clean(stored, batch), buckets, now[0]["generation"] if now else 1, max((b["version"] for b in now), default=0) + 1)
        return sorted(touched)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("sku"), F.lit(buckets)).cast("int").alias("bucket")
