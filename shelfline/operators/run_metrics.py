"""Operational metrics over the load-run log: durations, SLAs, success and pass rates.

Durations are end minus start in seconds (microsecond precision). Days and months are UTC
calendar dates computed from epoch microseconds, so they do not depend on the session time zone.
All metrics are grouped aggregates with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.quality import utc_day

SNAPSHOT_PIPELINE = "supply_chain_snapshot"
INCREMENTAL_PIPELINE = "supply_chain_incremental"

# Duration target and alert threshold per pipeline, in seconds.
DURATION_LIMITS = {
    INCREMENTAL_PIPELINE: (45.0, 120.0),
    SNAPSHOT_PIPELINE: (120.0, 180.0),
}

# Open runs older than these many seconds are stale.
STALE_AFTER_S = {SNAPSHOT_PIPELINE: 180.0, INCREMENTAL_PIPELINE: 120.0}

# Quality gate pass-rate target and alert threshold.
GATE_PASS_TARGET = 0.99
GATE_PASS_ALERT = 0.95


def duration_s() -> Column:
    return (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)


def utc_month(ts: Column) -> Column:
    return F.trunc(utc_day(ts), "month")


def _limit(limits: dict[str, float], pipeline: Column) -> Column:
    expr = None
    for name, value in limits.items():
        expr = (F.when(pipeline == name, F.lit(value)) if expr is None
                else expr.when(pipeline == name, F.lit(value)))
    return expr


def finished_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("end_time").isNotNull()).withColumn("duration_s", duration_s())


def run_sla_breaches(runs: DataFrame) -> DataFrame:
    """Finished runs slower than their pipeline's target: 'alert' above the threshold, else 'warn'."""
    target = _limit({k: v[0] for k, v in DURATION_LIMITS.items()}, F.col("pipeline_name"))
    alert = _limit({k: v[1] for k, v in DURATION_LIMITS.items()}, F.col("pipeline_name"))
    return (
        finished_runs(runs)
        .where(F.col("duration_s") > target)
        .select(
            "run_id", "pipeline_name", "duration_s",
            F.when(F.col("duration_s") > alert, F.lit("alert")).otherwise(F.lit("warn")).alias("level"),
        )
    )


def run_success_rate_daily(runs: DataFrame) -> DataFrame:
    """Per UTC start day and pipeline: runs, succeeded, failed and the success rate."""
    status = F.upper("status")
    return (
        runs.groupBy(utc_day(F.col("start_time")).alias("day"), "pipeline_name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(status.startswith("SUCCESS")).alias("succeeded"),
            F.count_if(status == "FAILED").alias("failed"),
        )
        .withColumn("success_rate", F.col("succeeded") / F.col("runs"))
    )


def quality_gate_pass_rate(runs: DataFrame) -> DataFrame:
    """Monthly pass rate of the incremental gate (failed runs whose error is a ValueError)."""
    done = runs.where((F.col("pipeline_name") == INCREMENTAL_PIPELINE) & (F.col("status") != "RUNNING"))
    monthly = done.groupBy(utc_month(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(
            (F.col("status") == "FAILED") & F.coalesce(F.col("error_message").startswith("ValueError"), F.lit(False))
        ).alias("gate_failures"),
    )
    rate = F.lit(1.0) - F.col("gate_failures") / F.col("runs")
    return monthly.withColumn("pass_rate", rate).withColumn(
        "level",
        F.when(F.col("pass_rate") > GATE_PASS_TARGET, F.lit("ok"))
        .when(F.col("pass_rate") < GATE_PASS_ALERT, F.lit("alert"))
        .otherwise(F.lit("warn")),
    )


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pipeline: finished runs and approximate 50th and 95th percentile durations, from a
    mergeable quantile sketch (rank error at most runs / accuracy)."""
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (
        finished_runs(runs)
        .groupBy("pipeline_name")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select("pipeline_name", "runs", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))
    )


def failure_reasons(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by the first line of their error, spaces trimmed."""
    first_line = F.trim(F.regexp_extract(F.col("error_message"), r"^([^\r\n]*)", 1))
    reason = F.when(F.col("error_message").isNotNull(), first_line)
    return (
        runs.where(F.col("status") == "FAILED")
        .groupBy(reason.alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max("start_time").alias("last_seen"),
            F.array_sort(F.collect_set("pipeline_name")).alias("pipelines"),
        )
    )


def stale_running_runs(runs: DataFrame) -> DataFrame:
    """Runs without an end time, aged against the latest start in the log (a scalar subquery,
    evaluated once), and stale when older than their pipeline's alert threshold."""
    as_of = runs.select(F.max("start_time")).scalar()
    age = (F.unix_micros(as_of) - F.unix_micros("start_time")) / F.lit(1e6)
    limit = _limit(STALE_AFTER_S, F.col("pipeline_name"))
    return (
        runs.where(F.col("end_time").isNull())
        .select("run_id", "pipeline_name", "status", age.alias("age_s"), limit.alias("_limit"))
        .select(
            "run_id", "pipeline_name", "status", "age_s",
            F.coalesce(F.col("age_s") > F.col("_limit"), F.lit(False)).alias("stale"),
        )
    )


def incremental_savings(runs: DataFrame) -> DataFrame:
    """Per UTC month with a finished run: mean successful snapshot and incremental durations and
    the share of time saved by incremental runs."""
    snapshot = (F.col("pipeline_name") == SNAPSHOT_PIPELINE) & (F.col("status") == "SUCCESS")
    incremental = (F.col("pipeline_name") == INCREMENTAL_PIPELINE) & F.col("status").isin(
        "SUCCESS", "SUCCESS: No new data"
    )
    monthly = finished_runs(runs).groupBy(utc_month(F.col("start_time")).alias("month")).agg(
        F.avg(F.when(snapshot, F.col("duration_s"))).alias("snapshot_avg_s"),
        F.avg(F.when(incremental, F.col("duration_s"))).alias("incremental_avg_s"),
    )
    return monthly.withColumn("saving", F.lit(1.0) - F.col("incremental_avg_s") / F.col("snapshot_avg_s"))


def rows_processed_daily(runs: DataFrame) -> DataFrame:
    """Per UTC start day and pipeline: runs that reported a row count, and the rows."""
    return (
        runs.where(F.col("rows_processed").isNotNull())
        .groupBy(utc_day(F.col("start_time")).alias("day"), "pipeline_name")
        .agg(F.count(F.lit(1)).alias("runs"), F.sum("rows_processed").alias("rows"))
    )


_DURATION_SQL = "(epoch_us(end_time) - epoch_us(start_time)) / 1e6"

RUN_SLA_BREACHES_SQL = f"""
SELECT run_id, pipeline_name, d AS duration_s,
       CASE WHEN d > CASE pipeline_name WHEN 'supply_chain_incremental' THEN 120 ELSE 180 END
            THEN 'alert' ELSE 'warn' END AS level
FROM (SELECT *, {_DURATION_SQL} AS d FROM load_runs WHERE end_time IS NOT NULL)
WHERE (pipeline_name = 'supply_chain_incremental' AND d > 45)
   OR (pipeline_name = 'supply_chain_snapshot' AND d > 120)
"""

RUN_SUCCESS_RATE_DAILY_SQL = """
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, pipeline_name, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE upper(status) LIKE 'SUCCESS%') AS succeeded,
       COUNT(*) FILTER (WHERE upper(status) = 'FAILED') AS failed,
       (COUNT(*) FILTER (WHERE upper(status) LIKE 'SUCCESS%')) / COUNT(*) AS success_rate
FROM load_runs GROUP BY 1, 2
"""

QUALITY_GATE_PASS_RATE_SQL = """
SELECT month, runs, gate_failures, pass_rate,
       CASE WHEN pass_rate > 0.99 THEN 'ok' WHEN pass_rate < 0.95 THEN 'alert' ELSE 'warn' END AS level
FROM (SELECT CAST(date_trunc('month', CAST(timezone('UTC', start_time) AS DATE)) AS DATE) AS month,
             COUNT(*) AS runs,
             COUNT(*) FILTER (WHERE status = 'FAILED' AND starts_with(error_message, 'ValueError')) AS gate_failures,
             1 - (COUNT(*) FILTER (WHERE status = 'FAILED' AND starts_with(error_message, 'ValueError'))) / COUNT(*) AS pass_rate
      FROM load_runs WHERE pipeline_name = 'supply_chain_incremental' AND status <> 'RUNNING' GROUP BY 1)
"""

FAILURE_REASONS_SQL = r"""
SELECT trim(regexp_extract(error_message, '^([^\r\n]*)', 1)) AS reason, COUNT(*) AS runs,
       MAX(start_time) AS last_seen, list_sort(list_distinct(list(pipeline_name))) AS pipelines
FROM load_runs WHERE status = 'FAILED' GROUP BY 1
"""

STALE_RUNNING_RUNS_SQL = """
SELECT run_id, pipeline_name, status, age_s,
       COALESCE(age_s > CASE pipeline_name WHEN 'supply_chain_snapshot' THEN 180
                                          WHEN 'supply_chain_incremental' THEN 120 END, FALSE) AS stale
FROM (SELECT *, (epoch_us((SELECT MAX(start_time) FROM load_runs)) - epoch_us(start_time)) / 1e6 AS age_s
      FROM load_runs WHERE end_time IS NULL)
"""

INCREMENTAL_SAVINGS_SQL = f"""
SELECT month, s AS snapshot_avg_s, i AS incremental_avg_s, 1 - i / s AS saving
FROM (SELECT CAST(date_trunc('month', CAST(timezone('UTC', start_time) AS DATE)) AS DATE) AS month,
             AVG({_DURATION_SQL}) FILTER (WHERE pipeline_name = 'supply_chain_snapshot' AND status = 'SUCCESS') AS s,
             AVG({_DURATION_SQL}) FILTER (WHERE pipeline_name = 'supply_chain_incremental'
                                      AND status IN ('SUCCESS', 'SUCCESS: No new data')) AS i
      FROM load_runs WHERE end_time IS NOT NULL GROUP BY 1)
"""

ROWS_PROCESSED_DAILY_SQL = """
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, pipeline_name, COUNT(*) AS runs,
       CAST(SUM(rows_processed) AS BIGINT) AS rows
FROM load_runs WHERE rows_processed IS NOT NULL GROUP BY 1, 2
"""
