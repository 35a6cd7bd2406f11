"""Product history: a dated version of each SKU's product type, supplier and location whenever one
of them changes from one delivery to the next.

Lines are first reduced to one record per SKU and delivery on the map side, so that a SKU on a large
share of all lines brings at most one row per delivery to its window. New deliveries extend the stored
history: only its current versions take part, and closed ones are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.sources.feed import FEED_INGEST_SQL

TRACKED_COLUMNS = ["product_type", "supplier_name", "location"]


def delivery_records(conformed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One record per SKU and delivery: its largest id, ties going to the later line. Lines without an
    id are left out; a missing SKU is one of its own."""
    newest = F.max(F.struct("id", "line_no", *TRACKED_COLUMNS)).alias("newest")
    per_delivery = conformed.where(F.col("id").isNotNull()).groupBy("sku", "file_id").agg(newest)
    return per_delivery.join(deliveries.select("file_id", "arrived_at"), "file_id").select(
        "sku", "file_id", "arrived_at", F.col("newest.id").alias("id"), *[F.col(f"newest.{c}").alias(c) for c in TRACKED_COLUMNS])


def extend_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """The stored history with the records of further deliveries applied in order of arrival, then
    file. A record counts only if its id is above all earlier ids of its SKU (``last_id``), so late
    and repeated deliveries change nothing."""
    stored = history.where("is_current").select(
        "sku", F.lit(0).alias("turn"), F.lit(None).cast("bigint").alias("file_id"), F.col("valid_from").alias("arrived_at"),
        F.col("last_id").alias("id"), *TRACKED_COLUMNS, "version")
    fresh = records.select("sku", F.lit(1).alias("turn"), "file_id", "arrived_at", "id", *TRACKED_COLUMNS,
                           F.lit(1).cast("bigint").alias("version"))
    in_order = Window.partitionBy("sku").orderBy("turn", "arrived_at", "file_id")
    above = F.max("id").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    newer = stored.unionByName(fresh).withColumn("_above", above).where(F.col("_above").isNull() | (F.col("id") > F.col("_above")))

    values = F.struct(*TRACKED_COLUMNS)
    changed = F.lag("id").over(in_order).isNotNull() & ~values.eqNullSafe(F.lag(values).over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = newer.withColumn("_changed", changed.cast("bigint")).withColumn(
        "version", F.first("version").over(so_far) + F.sum("_changed").over(so_far))
    opened = numbered.groupBy("sku", "version").agg(
        F.min(F.struct("turn", "arrived_at", "file_id", *TRACKED_COLUMNS)).alias("first"), F.max("id").alias("last_id"))
    by_version = Window.partitionBy("sku").orderBy("version")
    dated = opened.select(
        "sku", "version", *[F.col(f"first.{c}").alias(c) for c in TRACKED_COLUMNS], F.col("first.arrived_at").alias("valid_from"),
        F.lead("first.arrived_at").over(by_version).alias("valid_to"), F.lead("version").over(by_version).isNull().alias("is_current"),
        "last_id")
    return history.where("NOT is_current").select(*dated.columns).unionByName(dated)


PRODUCT_HISTORY_SQL = f"""
WITH records AS (
    SELECT f.sku, f.file_id, f.id, f.product_type, f.supplier_name, f.location, h.arrived_at
    FROM ({FEED_INGEST_SQL}) f JOIN feed_headers h ON f.file_id = h.file_id WHERE f.id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY f.sku, f.file_id ORDER BY f.id DESC, f.line_no DESC) = 1),
newer AS (
    SELECT * FROM (SELECT *, MAX(id) OVER (PARTITION BY sku ORDER BY arrived_at, file_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM records)
    WHERE above IS NULL OR id > above),
opened AS (
    SELECT * FROM newer WINDOW w AS (PARTITION BY sku ORDER BY arrived_at, file_id)
    QUALIFY LAG(id) OVER w IS NULL OR LAG(product_type) OVER w IS DISTINCT FROM product_type
         OR LAG(supplier_name) OVER w IS DISTINCT FROM supplier_name OR LAG(location) OVER w IS DISTINCT FROM location)
SELECT sku, ROW_NUMBER() OVER w AS version, product_type, supplier_name, location, arrived_at AS valid_from,
       LEAD(arrived_at) OVER w AS valid_to, LEAD(id) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY sku ORDER BY arrived_at, file_id)
"""
