"""Product, supplier and logistics metrics kept up to date from stored sums of each raw batch.

A batch's sums are worked out once. A refresh looks at the names of the raw table's files, which change whenever a
batch is written, and reads only batches whose files are not those that their stored sums came from. So an appended
batch is added, a retried one takes the place of its first try, and a table that was replaced as a whole starts
anew; other batches are not read again. The metrics themselves are sums over a few rows for each batch.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.plans.store import LoadStore, read_or_empty

# For each view its keys, then for each output column how it is worked out, and from what.
METRICS = {
    "product_metrics": (["product_type"], {
        "total_orders": ("rows", ""), "total_products_sold": ("sum", "number_of_products_sold"), "total_revenue": ("sum", "revenue_generated"),
        "avg_price": ("avg", "price"), "avg_defect_rate": ("avg", "defect_rates")}),
    "supplier_metrics": (["supplier_name", "location"], {
        "total_orders": ("rows", ""), "total_revenue": ("sum", "revenue_generated"), "avg_shipping_cost": ("avg", "shipping_costs"),
        "avg_defect_rate": ("avg", "defect_rates")}),
    "logistics_metrics": (["transportation_modes", "routes"], {
        "avg_shipping_time": ("avg", "shipping_times"), "avg_shipping_cost": ("avg", "shipping_costs")}),
}

_STAMPS = T.StructType([T.StructField("batch_lo", T.LongType(), True), T.StructField("files", T.StringType(), True), T.StructField("refresh", T.LongType(), True)])


def _sums(view: str) -> list[Column]:
    measures = sorted({c for _, c in METRICS[view][1].values() if c})
    return [F.count(F.lit(1)).alias("rows"), *(F.sum(c).alias(f"{c}_sum") for c in measures), *(F.count(c).alias(f"{c}_count") for c in measures)]


def _batch_files(store: LoadStore, spark: SparkSession) -> dict[int, str]:
    """A digest of each raw batch's file names. Only the names are looked at, no file is read."""
    files = defaultdict(list)
    for name in store.read_raw(spark).inputFiles():
        files[int(re.search(r"/batch_lo=(-?\d+)/", name)[1])].append(name.rsplit("/", 1)[1])
    return {batch: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for batch, names in files.items()}


def refresh_metrics(spark: SparkSession, store: LoadStore) -> list[int]:
    """Bring the stored sums in line with raw; returns the batches that were read for it."""
    root, files = store.metric_parts_path(spark), _batch_files(store, spark)
    known = {r.batch_lo: r.files for r in read_or_empty(spark, f"{root}/batches", _STAMPS).groupBy("batch_lo").agg(
        F.max_by("files", "refresh").alias("files")).collect()}
    last = read_or_empty(spark, f"{root}/batches", _STAMPS).agg(F.max("refresh")).first()[0] or 0
    stale = sorted(b for b, names in files.items() if known.get(b) != names)
    if not stale:
        return []
    raw = store.read_raw(spark)
    if len(stale) < len(files):
        raw = raw.where(F.col("batch_lo").isin(stale))
    for view, (keys, _) in METRICS.items():
        (raw.groupBy("batch_lo", *keys).agg(*_sums(view)).repartition("batch_lo").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_lo").parquet(f"{root}/{view}"))
    # Last, so that sums that broke off are worked out again.
    spark.createDataFrame([(b, files[b], last + 1) for b in stale], _STAMPS).coalesce(1).write.mode("append").parquet(f"{root}/batches")
    return stale


def read_metrics(spark: SparkSession, store: LoadStore, view: str) -> DataFrame:
    """The metrics of ``view`` as of the last refresh."""
    keys, outputs = METRICS[view]
    parts = spark.read.parquet(f"{store.metric_parts_path(spark)}/{view}")
    ways = {"rows": lambda c: F.sum("rows"), "sum": lambda c: F.sum(f"{c}_sum"), "avg": lambda c: F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count"))}
    return parts.groupBy(*keys).agg(*(ways[way](column).alias(name) for name, (way, column) in outputs.items()))
