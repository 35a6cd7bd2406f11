"""Audits of deliveries against the raw table and the checkpoint: late rows, redelivered files,
id reconciliation and header layouts.

Joins against raw use only its distinct ids, reduced on the map side, and are left to adaptive
execution (broadcast when measured small, otherwise a shuffle on ``id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.ordinal import with_max_before
from shelfline.sources.feed import is_accepted


def late_rows_skipped(conformed: DataFrame, raw: DataFrame, watermark: int) -> DataFrame:
    """Conformed rows with an id at or below the checkpoint that raw never received: the rows an
    incremental load skips for good. ``conformed`` must carry arrived_at."""
    at_or_below = conformed.where(F.col("id").isNotNull() & (F.col("id") <= F.lit(watermark)))
    raw_ids = raw.where(F.col("id") <= F.lit(watermark)).select("id")
    return at_or_below.join(raw_ids, "id", "left_anti").select("id", "file_id", "line_no", "arrived_at")


def redelivered_files(deliveries: DataFrame) -> DataFrame:
    """File names delivered more than once: deliveries, their file ids ascending, arrival span."""
    return (
        deliveries.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.array_sort(F.collect_list("file_id")).alias("file_ids"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("deliveries") >= 2)
    )


def load_reconciliation(spark: SparkSession, conformed: DataFrame, raw: DataFrame,
                        watermark: int) -> DataFrame:
    """Each distinct delivered id is 'loaded' (raw holds it), else 'pending' (above the
    checkpoint), else 'lost'. Three rows, one per category, with distinct ids and delivered rows."""
    per_id = conformed.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    raw_ids = raw.select("id").distinct().withColumn("_loaded", F.lit(True))
    category = (
        F.when(F.col("_loaded"), F.lit("loaded"))
        .when(F.col("id") > F.lit(watermark), F.lit("pending"))
        .otherwise(F.lit("lost"))
    )
    counted = (
        per_id.join(raw_ids, "id", "left")
        .groupBy(category.alias("category"))
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("rows").alias("rows"))
    )
    # The three categories, so that an empty one still reports zero.
    categories = spark.createDataFrame([("loaded",), ("pending",), ("lost",)], "category string")
    return categories.join(F.broadcast(counted), "category", "left").select(
        "category",
        F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def header_variant_profile(deliveries: DataFrame) -> DataFrame:
    """Deliveries grouped by their exact header list: count, arrival span and acceptance."""
    return (
        deliveries.groupBy("headers")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumn("accepted", is_accepted(F.col("headers")))
    )


def raw_batch_audit(raw: DataFrame) -> DataFrame:
    """Per raw batch (``batch_lo``): rows, distinct ids and their range, first and last write,
    rows written twice within one write (same id and write time) and ids written at more than one
    time (a retried load that appended its batch again). Rows are first reduced to one row per
    (batch, id), so the per-batch step sees only ids, never whole batches of rows."""
    per_id = raw.groupBy("batch_lo", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("inserted_at").alias("writes"),
        F.min("inserted_at").alias("first_write"),
        F.max("inserted_at").alias("last_write"),
    )
    return per_id.groupBy("batch_lo").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
        F.sum(F.col("rows") - F.col("writes")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("writes") > 1).alias("reappended_ids"),
    )


def delivery_id_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: lines, lines without id, distinct ids, id range, lines whose id is not above
    the id of the line before (by line number, copies of one line counted once) and whether the
    delivery's smallest id lies above the largest id of every delivery that arrived earlier.
    Checkpointed loads rely on ids that rise this way.

    Each line is paired with the line before it by a join on (file_id, line_no - 1), which
    shuffles on both keys, so one very large delivery is spread over many tasks; a window per
    delivery would put it in one. The maximum over earlier deliveries uses the range-partitioned
    prefix of ``operators.ordinal``, never a window over all deliveries in one task."""
    distinct_lines = lines.select("file_id", "line_no", "id").distinct()
    previous = distinct_lines.select(
        "file_id", (F.col("line_no") + 1).alias("line_no"), F.col("id").alias("previous_id")
    )
    paired = distinct_lines.join(previous, ["file_id", "line_no"], "left")
    per_file = paired.groupBy("file_id").agg(
        F.count_if(F.col("id") <= F.col("previous_id")).alias("not_rising"),
    )
    totals = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    per_delivery = (
        deliveries.select("file_id", "arrived_at")
        .join(totals, "file_id", "inner")
        .join(per_file, "file_id", "left")
    )
    ordered = with_max_before(per_delivery, ["arrived_at", "file_id"], "max_id", "_earlier_max")
    return ordered.select(
        "file_id", "lines", "null_ids", "distinct_ids", "min_id", "max_id",
        F.coalesce(F.col("not_rising"), F.lit(0)).alias("not_rising"),
        F.coalesce(F.col("min_id") > F.col("_earlier_max"), F.col("_earlier_max").isNull()).alias("after_earlier"),
    )


DELIVERY_ID_ORDER_SQL = """
WITH d AS (SELECT DISTINCT file_id, line_no, id FROM supply_feed),
p AS (SELECT a.file_id, COUNT(*) FILTER (WHERE a.id <= b.id) AS not_rising
      FROM d a LEFT JOIN d b ON a.file_id = b.file_id AND a.line_no = b.line_no + 1 GROUP BY a.file_id),
t AS (SELECT file_id, COUNT(*) AS lines, COUNT(*) - COUNT(id) AS null_ids, COUNT(DISTINCT id) AS distinct_ids,
             MIN(id) AS min_id, MAX(id) AS max_id FROM supply_feed GROUP BY file_id),
o AS (SELECT h.file_id, h.arrived_at, t.*, p.not_rising,
             MAX(t.max_id) OVER (ORDER BY h.arrived_at, h.file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em
      FROM feed_headers h JOIN t USING (file_id) LEFT JOIN p USING (file_id))
SELECT file_id, lines, null_ids, distinct_ids, min_id, max_id, COALESCE(not_rising, 0) AS not_rising,
       COALESCE(min_id > em, em IS NULL) AS after_earlier
FROM o
"""


RAW_BATCH_AUDIT_SQL = """
SELECT batch_lo, CAST(SUM(rows) AS BIGINT) AS rows, COUNT(id) AS distinct_ids, MIN(id) AS min_id,
       MAX(id) AS max_id, MIN(first_write) AS first_write, MAX(last_write) AS last_write,
       CAST(SUM(rows - writes) AS BIGINT) AS repeated_rows, COUNT(*) FILTER (WHERE writes > 1) AS reappended_ids
FROM (SELECT batch_lo, id, COUNT(*) AS rows, COUNT(DISTINCT inserted_at) AS writes,
             MIN(inserted_at) AS first_write, MAX(inserted_at) AS last_write
      FROM raw_supply GROUP BY batch_lo, id)
GROUP BY batch_lo
"""

REDELIVERED_FILES_SQL = """
SELECT file_name, COUNT(*) AS deliveries, list_sort(list(file_id)) AS file_ids,
       MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival
FROM feed_headers GROUP BY file_name HAVING COUNT(*) >= 2
"""


def _accepted_sql() -> str:
    from shelfline.sources.feed import ACCEPTED_DELIVERIES_SQL
    return ACCEPTED_DELIVERIES_SQL


def _feed_ingest_sql() -> str:
    from shelfline.sources.feed import FEED_INGEST_SQL
    return FEED_INGEST_SQL


_CURRENT_MARK_SQL = (
    "COALESCE((SELECT last_processed_id FROM watermark_log WHERE table_name = 'supply_chain_data' "
    "ORDER BY version DESC LIMIT 1), 0)"
)

HEADER_VARIANT_PROFILE_SQL = (
    "SELECT headers, COUNT(*) AS deliveries, MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival, "
    "bool_or(file_id IN (SELECT file_id FROM (" + _accepted_sql() + "))) AS accepted FROM feed_headers GROUP BY headers"
)

LATE_ROWS_SKIPPED_SQL = (
    "SELECT f.id, f.file_id, f.line_no, h.arrived_at FROM (" + _feed_ingest_sql() + ") f "
    "JOIN feed_headers h USING (file_id) WHERE f.id IS NOT NULL AND f.id <= " + _CURRENT_MARK_SQL +
    " AND f.id NOT IN (SELECT id FROM raw_supply)"
)

LOAD_RECONCILIATION_SQL = (
    "WITH ids AS (SELECT id, COUNT(*) AS rows FROM (" + _feed_ingest_sql() + ") WHERE id IS NOT NULL GROUP BY id), "
    "cat AS (SELECT CASE WHEN id IN (SELECT id FROM raw_supply) THEN 'loaded' WHEN id > " + _CURRENT_MARK_SQL +
    " THEN 'pending' ELSE 'lost' END AS category, rows FROM ids) "
    "SELECT c.category, COUNT(cat.rows) AS ids, CAST(COALESCE(SUM(cat.rows), 0) AS BIGINT) AS rows "
    "FROM (VALUES ('loaded'), ('pending'), ('lost')) c(category) LEFT JOIN cat USING (category) GROUP BY c.category"
)
