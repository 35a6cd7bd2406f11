"""Summaries of single deliveries that answer questions about many without reading their lines again.

A summary holds a theta sketch of the delivery's SKUs and a KLL quantile sketch of each numeric column. Sketches
merge, so a month's or all earlier deliveries' sketch comes from those of its deliveries. With the sizes below a
count of SKUs is exact up to 65,536 and then within about 1%, and a share of values is within about 0.3%.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.contract import NUMERIC_COLUMNS
from shelfline.session import checkpoint_root

SKU_ENTRIES = 16  # the base-2 logarithm of the hashes that a SKU sketch holds
QUANTILE_ITEMS = 1600
_POINTS = 500  # quantiles at which a delivery is compared

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType(), True), T.StructField("arrived_at", T.TimestampType(), True), T.StructField("skus", T.BinaryType(), True)]
    + [f for c in NUMERIC_COLUMNS for f in (T.StructField(f"{c}_count", T.LongType(), True), T.StructField(c, T.BinaryType(), True))])


def summaries(conformed: DataFrame, accepted: DataFrame) -> DataFrame:
    """One summary for each accepted delivery (``file_id``, ``arrived_at``), also for those without lines. A
    column without values has no sketch."""
    numbers = [a for c in NUMERIC_COLUMNS for a in (
        F.count(c).alias(f"{c}_count"), F.kll_sketch_agg_double(F.col(c).cast("double"), QUANTILE_ITEMS).alias(c))]
    lines = accepted.join(conformed.select("file_id", "sku", *NUMERIC_COLUMNS), "file_id", "left")
    found = lines.groupBy("file_id", "arrived_at").agg(F.theta_sketch_agg("sku", SKU_ENTRIES).alias("skus"), *numbers)
    return found.withColumns({c: F.when(F.col(f"{c}_count") > 0, F.col(c)) for c in NUMERIC_COLUMNS})


def sku_turnover(found: DataFrame) -> DataFrame:
    """For every two months, by time of arrival in UTC, that have deliveries: the SKUs found in both, only in
    the later and only in the earlier one."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))
    months = found.groupBy(F.trunc(day, "month").alias("month")).agg(F.theta_union_agg("skus", SKU_ENTRIES).alias("skus"))
    # One row for each month: the list of months is short, whatever they hold.
    checkpoint_root(found.sparkSession)
    months = months.checkpoint(eager=True)
    earlier = months.select(F.col("month").alias("from_month"), F.col("skus").alias("before"))
    pairs = earlier.join(months.withColumnRenamed("month", "to_month"), F.col("from_month") < F.col("to_month"))

    def count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    return pairs.select("from_month", "to_month", count(F.theta_intersection("before", "skus")).alias("kept_skus"),
                        count(F.theta_difference("skus", "before")).alias("new_skus"), count(F.theta_difference("before", "skus")).alias("lost_skus"))


def _merged_before(found: DataFrame) -> DataFrame:
    """``found`` by column, with the merged sketch and the number of values of all earlier deliveries.

    Deliveries are dealt out in order; each task merges its own ones, and what lies before a task is one sketch for
    each column."""
    order = ["arrived_at", "file_id"]
    checkpoint_root(found.sparkSession)
    dealt = found.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).select("part", *order, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_count").alias("value_count"), F.col(c).alias("own")) for c in NUMERIC_COLUMNS])))
    dealt = dealt.checkpoint(eager=True)

    def before(window) -> tuple[Column, Column]:
        past = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.sum("value_count").over(past), F.kll_merge_agg_double("own", QUANTILE_ITEMS).over(past)

    parts = dealt.groupBy("part", "column_name").agg(F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("own", QUANTILE_ITEMS).alias("own"))
    count, sketch = before(Window.partitionBy("column_name").orderBy("part"))
    parts = parts.select("part", "column_name", count.alias("parts_count"), sketch.alias("parts_sketch"))
    count, sketch = before(Window.partitionBy("part", "column_name").orderBy(*order))
    joined = dealt.withColumns({"near_count": count, "near_sketch": sketch}).join(parts, ["part", "column_name"])
    near, far = (F.when(F.col(f"{s}_count") > 0, F.col(f"{s}_sketch")) for s in ("near", "parts"))
    return joined.select("file_id", "column_name", "value_count", "own", (F.coalesce("near_count", F.lit(0)) + F.coalesce("parts_count", F.lit(0))).alias("earlier_count"),
                         F.coalesce(F.kll_sketch_merge_double(near, far), near, far).alias("earlier"))


@F.arrow_udf(T.DoubleType())
def _widest_gap(own: pa.Array, earlier: pa.Array) -> pa.Array:
    """The largest difference between the shares of two sorted lists of equal length that lie at or below a number."""
    import numpy as np

    gaps = []
    for a, b in zip(own, earlier):
        if not (a.is_valid and b.is_valid):
            gaps.append(None)
            continue
        a, b = a.values.to_numpy(), b.values.to_numpy()
        both = np.concatenate([a, b])
        gaps.append(np.abs(np.searchsorted(a, both, "right") - np.searchsorted(b, both, "right")).max() / len(a))
    return pa.array(gaps, pa.float64())


def numeric_drift(found: DataFrame) -> DataFrame:
    """For each delivery and numeric column the largest difference, over all numbers, between the share of its values up
    to that number and the same share of all earlier deliveries' values; null where either has none. Both are compared
    at evenly spaced quantiles."""
    shares = F.array(*[F.lit((i + 0.5) / _POINTS) for i in range(_POINTS)])
    quantiles = [F.kll_sketch_get_quantile_double(c, shares) for c in ("own", "earlier")]
    return _merged_before(found).select("file_id", "column_name", "value_count", "earlier_count", _widest_gap(*quantiles).alias("drift"))
