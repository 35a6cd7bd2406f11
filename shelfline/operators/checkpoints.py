"""Checkpoint log: an append-only table of high-water marks per source.

A source's current state is its row with the highest ``version``; earlier rows are history and
never change. Advancing, resetting and registering a source each append rows. The log holds a few
rows per source and load, so its per-source windows are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.contract import (
    CHECKPOINT_SCHEMA,
    DEFAULT_SOURCE,
    MAX_SOURCE_NAME_LENGTH,
    SOURCE_STATUSES,
)
from shelfline.operators.ordinal import with_ordinal


def current_checkpoints(log: DataFrame) -> DataFrame:
    """One row per source name (exact): its highest version, the mark of that row (0 when
    null) and its status as stored."""
    latest = log.groupBy("table_name").agg(
        F.max("version").alias("version"),
        F.max_by(F.struct("last_processed_id", "status"), "version").alias("_row"),
    )
    return latest.select(
        "table_name",
        "version",
        F.coalesce(F.col("_row.last_processed_id"), F.lit(0)).cast("bigint").alias("watermark"),
        F.col("_row.status").alias("status"),
    )


def checkpoint_state(log: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Exactly one row for one source: watermark (0 when the source has no row or a null mark),
    status of its current row (null when absent), its current version and the log's largest
    version (both null on an empty log)."""
    mine = F.col("table_name") == F.lit(source)
    state = log.agg(
        F.max_by(F.when(mine, F.struct("last_processed_id", "status")), F.when(mine, F.col("version")))
        .alias("_row"),
        F.max(F.when(mine, F.col("version"))).alias("source_version"),
        F.max("version").alias("log_version"),
    )
    return state.select(
        F.coalesce(F.col("_row.last_processed_id"), F.lit(0)).cast("bigint").alias("watermark"),
        F.col("_row.status").alias("status"),
        "source_version",
        "log_version",
    )


def read_checkpoint(log: DataFrame, source: str = DEFAULT_SOURCE) -> dict:
    """The state of one source as a small dict: a single row reaches the driver."""
    return checkpoint_state(log, source).first().asDict()


def checkpoint_row(spark: SparkSession, version: int, source: str, mark: int,
                   stamped: bool, status: str) -> DataFrame:
    """One new log row; ``stamped`` sets last_processed_timestamp to the write time too. The write
    time is fixed on the driver, so the row is the same however often it is evaluated."""
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    return spark.range(1).select(
        F.lit(version).cast("bigint").alias("version"),
        F.lit(source).alias("table_name"),
        F.lit(mark).cast("bigint").alias("last_processed_id"),
        (now if stamped else F.lit(None).cast("timestamp")).alias("last_processed_timestamp"),
        now.alias("updated_at"),
        F.lit(status).alias("status"),
    )


def advance_row(spark: SparkSession, log: DataFrame | None, mark: int,
                source: str = DEFAULT_SOURCE, state: dict | None = None) -> DataFrame | None:
    """The row that advances a source to ``mark``, or None when the mark is not above the
    current checkpoint (a checkpoint never moves backwards here). An unknown source is inserted
    as 'active'. ``state`` (from ``read_checkpoint``) spares reading the log again."""
    state = state or read_checkpoint(log, source)
    if mark is None or mark <= state["watermark"]:
        return None
    version = (state["log_version"] or 0) + 1
    return checkpoint_row(spark, version, source, mark, True, state["status"] or "active")


def reset_row(spark: SparkSession, log: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The row that resets a source to 0, keeping its current status ('active' if none)."""
    state = read_checkpoint(log, source)
    version = (state["log_version"] or 0) + 1
    return checkpoint_row(spark, version, source, 0, False, state["status"] or "active")


def set_row(spark: SparkSession, log: DataFrame, mark: int, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The row that sets a source to ``mark`` in either direction (used by a full refresh)."""
    state = read_checkpoint(log, source)
    version = (state["log_version"] or 0) + 1
    return checkpoint_row(spark, version, source, mark, True, state["status"] or "active")


def _previous_mark() -> Column:
    w = Window.partitionBy("table_name").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    return F.last("last_processed_id", ignorenulls=True).over(w)


def _moved_back() -> Column:
    prev = _previous_mark()
    return F.coalesce(F.col("last_processed_id") < prev, F.lit(False))


def watermark_history(log: DataFrame) -> DataFrame:
    """Per source: versions, current mark (0 when null) and status, resets (marks below the last
    non-null mark of an earlier version) and first and last update."""
    marked = log.withColumn("_back", _moved_back())
    return marked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.coalesce(F.max_by("last_processed_id", "version"), F.lit(0)).cast("bigint").alias("current_mark"),
        F.max_by("status", "version").alias("current_status"),
        F.count_if("_back").alias("resets"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
    )


def watermark_anomalies(log: DataFrame) -> DataFrame:
    """Log rows with an invalid status, a missing mark or a mark that moved backwards."""
    issues = F.array_compact(
        F.array(
            F.when(~F.coalesce(F.col("status").isin(SOURCE_STATUSES), F.lit(False)), F.lit("bad_status")),
            F.when(F.col("last_processed_id").isNull(), F.lit("null_mark")),
            F.when(_moved_back(), F.lit("moved_back")),
        )
    )
    return log.select("version", "table_name", issues.alias("issues")).where(F.size("issues") > 0)


def watermark_sync_delay(log: DataFrame, target_s: float = 5.0, alert_s: float = 60.0) -> DataFrame:
    """Delay between setting a mark and writing its row, against the target and alert limits."""
    delay = (F.unix_micros("updated_at") - F.unix_micros("last_processed_timestamp")) / F.lit(1e6)
    level = (
        F.when(F.abs(F.col("delay_s")) <= target_s, F.lit("ok"))
        .when(F.abs(F.col("delay_s")) <= alert_s, F.lit("warn"))
        .otherwise(F.lit("alert"))
    )
    return (
        log.where(F.col("last_processed_timestamp").isNotNull())
        .select("version", "table_name", delay.alias("delay_s"))
        .withColumn("level", level)
    )


def registration_outcomes(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Apply registration requests in request order: rejected (null or too long a name, or an
    invalid status; null status means 'active'), exists (the exact name is in the log or an
    earlier request registered it), else registered. One row per request."""
    status = F.coalesce(F.col("status"), F.lit("active"))
    valid = (
        F.col("table_name").isNotNull()
        & (F.length("table_name") <= MAX_SOURCE_NAME_LENGTH)
        & status.isin(SOURCE_STATUSES)
    )
    known = log.select("table_name").distinct().withColumn("_known", F.lit(True))
    first_valid = F.row_number().over(Window.partitionBy("table_name", "_valid").orderBy("request_id"))
    tagged = (
        requests.withColumn("_valid", valid)
        .withColumn("_status", status)
        .join(known, "table_name", "left")
        .withColumn("_first", first_valid == 1)
    )
    outcome = (
        F.when(~F.col("_valid"), F.lit("rejected"))
        .when(F.col("_known").isNotNull() | ~F.col("_first"), F.lit("exists"))
        .otherwise(F.lit("registered"))
    )
    return tagged.select(
        "request_id",
        "table_name",
        outcome.alias("outcome"),
        F.when(outcome == "registered", F.col("_status")).alias("status"),
    )


def registration_rows(outcomes: DataFrame, log_version: int) -> DataFrame:
    """Log rows for registered requests: new versions in request order, mark 0, no timestamp.
    Versions are one running sequence over all requests, numbered without a sort in one task."""
    registered = with_ordinal(outcomes.where(F.col("outcome") == "registered"), ["request_id"], name="_order")
    return registered.select(
        (F.lit(log_version) + F.col("_order")).cast("bigint").alias("version"),
        "table_name",
        F.lit(0).cast("bigint").alias("last_processed_id"),
        F.lit(None).cast("timestamp").alias("last_processed_timestamp"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("updated_at"),
        "status",
    ).select(*CHECKPOINT_SCHEMA.fieldNames())


WATERMARK_READ_SQL = """
SELECT table_name, version, COALESCE(last_processed_id, 0) AS watermark, status
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY version DESC) AS rn FROM watermark_log)
WHERE rn = 1
"""

WATERMARK_ANOMALIES_SQL = """
SELECT version, table_name, issues FROM (
  SELECT version, table_name,
         list_filter([
           CASE WHEN status IS NULL OR status NOT IN ('active', 'paused', 'archived') THEN 'bad_status' END,
           CASE WHEN last_processed_id IS NULL THEN 'null_mark' END,
           CASE WHEN last_processed_id < prev THEN 'moved_back' END], lambda x: x IS NOT NULL) AS issues
  FROM (SELECT *, last(last_processed_id IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY version
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM watermark_log))
WHERE len(issues) > 0
"""

WATERMARK_HISTORY_SQL = """
SELECT table_name, COUNT(*) AS versions,
       COALESCE(arg_max_null(last_processed_id, version), 0) AS current_mark,
       arg_max_null(status, version) AS current_status,
       COUNT(*) FILTER (WHERE last_processed_id < prev) AS resets,
       MIN(updated_at) AS first_update, MAX(updated_at) AS last_update
FROM (SELECT *, last(last_processed_id IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY version
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM watermark_log)
GROUP BY table_name
"""

WATERMARK_SYNC_DELAY_SQL = """
SELECT version, table_name, delay_s,
       CASE WHEN abs(delay_s) <= 5 THEN 'ok' WHEN abs(delay_s) <= 60 THEN 'warn' ELSE 'alert' END AS level
FROM (SELECT version, table_name,
             (epoch_us(updated_at) - epoch_us(last_processed_timestamp)) / 1e6 AS delay_s
      FROM watermark_log WHERE last_processed_timestamp IS NOT NULL)
"""

WATERMARK_REGISTER_SQL = """
WITH r AS (
  SELECT request_id, table_name, COALESCE(status, 'active') AS st,
         COALESCE(table_name IS NOT NULL AND length(table_name) <= 100
                  AND COALESCE(status, 'active') IN ('active', 'paused', 'archived'), FALSE) AS valid
  FROM source_registry),
ranked AS (
  SELECT r.*, ROW_NUMBER() OVER (PARTITION BY table_name, valid ORDER BY request_id) AS rn,
         COALESCE(table_name IN (SELECT table_name FROM watermark_log), FALSE) AS known
  FROM r)
SELECT request_id, table_name,
       CASE WHEN NOT valid THEN 'rejected' WHEN known OR rn > 1 THEN 'exists' ELSE 'registered' END AS outcome,
       CASE WHEN valid AND NOT known AND rn = 1 THEN st END AS status
FROM ranked
"""
