"""Run-log metrics over made-up runs."""

import datetime as dt
import math
import random

from shelfline.operators import marts, run_metrics

RUNS = ("run_id string, pipeline_name string, source_name string, start_time timestamp, end_time timestamp, "
        "status string, rows_processed long, error_message string")
T = dt.datetime(2026, 3, 31, 23, 59, 0, tzinfo=dt.timezone.utc)


def _run(i, pipeline, seconds, status="SUCCESS", rows=10, error=None, start=T):
    end = None if seconds is None else start + dt.timedelta(seconds=seconds)
    return (f"r{i}", pipeline, "supply_chain_data", start, end, status, rows, error)


def test_sla_and_daily_rates(spark):
    inc, snap = run_metrics.INCREMENTAL_PIPELINE, run_metrics.SNAPSHOT_PIPELINE
    runs = spark.createDataFrame([
        _run(1, inc, 30), _run(2, inc, 60), _run(3, inc, 121, "FAILED", None, "ValueError: Found 2 duplicate IDs"),
        _run(4, snap, 150), _run(5, snap, 200, "success"), _run(6, snap, None, "RUNNING", None),
        _run(7, "other", 999), _run(8, inc, 10, "SUCCESS: No new data", 0, start=T + dt.timedelta(minutes=5)),
    ], RUNS)
    levels = {r["run_id"]: r["level"] for r in run_metrics.run_sla_breaches(runs).collect()}
    assert levels == {"r2": "warn", "r3": "alert", "r4": "warn", "r5": "alert"}
    daily = {(r["day"], r["pipeline_name"]): (r["runs"], r["succeeded"], r["failed"]) for r in
             run_metrics.run_success_rate_daily(runs).collect()}
    assert daily[(dt.date(2026, 3, 31), inc)] == (3, 2, 1)
    assert daily[(dt.date(2026, 4, 1), inc)] == (1, 1, 0)
    gate = {r["month"]: (r["runs"], r["gate_failures"], r["level"]) for r in
            run_metrics.quality_gate_pass_rate(runs).collect()}
    assert gate == {dt.date(2026, 3, 1): (3, 1, "alert"), dt.date(2026, 4, 1): (1, 0, "ok")}
    stale = {r["run_id"]: (r["age_s"], r["stale"]) for r in run_metrics.stale_running_runs(runs).collect()}
    assert stale == {"r6": (300.0, True)}
    saving = {r["month"]: r["saving"] for r in run_metrics.incremental_savings(runs).collect()}
    assert saving[dt.date(2026, 3, 1)] == 1 - 45 / 150


def test_failure_reasons_first_line(spark):
    runs = spark.createDataFrame([
        # Made-up error texts, the second a multi-line traceback.
        _run(1, "a", 1, "FAILED", None, "  ValueError: bad  \nmore"),
        _run(2, "b", 1, "FAILED", None, "ValueError: bad\r\nTraceback"),
        _run(3, "a", 1, "FAILED", None, None), _run(4, "a", 1, "failed", None, "x"),
    ], RUNS)
    got = {r["reason"]: (r["runs"], r["pipelines"]) for r in run_metrics.failure_reasons(runs).collect()}
    assert got == {"ValueError: bad": (2, ["a", "b"]), None: (1, ["a"])}


def test_duration_quantiles_within_five_percent(spark):
    rnd = random.Random(3)
    durations = [rnd.lognormvariate(3, 1) for _ in range(5000)]
    runs = spark.createDataFrame([_run(i, "p", d) for i, d in enumerate(durations)], RUNS)
    [row] = run_metrics.run_duration_quantiles(runs).collect()
    ordered = sorted(round(d, 6) for d in durations)
    for q, got in ((0.5, row["p50_s"]), (0.95, row["p95_s"])):
        exact = ordered[math.ceil(q * len(ordered)) - 1]
        assert abs(got - exact) <= 0.05 * exact
    assert row["runs"] == 5000


def test_distinct_sku_estimate_within_five_percent(spark):
    rnd = random.Random(5)
    rows = [(f"S{rnd.randint(0, 3)}", f"SKU-{rnd.randint(0, 40000)}") for _ in range(60000)]
    rows += [("S9", None)] * 5
    raw = spark.createDataFrame(rows, "supplier_name string, sku string")
    exact = {}
    for s, k in rows:
        exact.setdefault(s, set())
        if k is not None:
            exact[s].add(k)
    for r in marts.approx_distinct_skus_by_supplier(raw).collect():
        want = len(exact[r["supplier_name"]])
        assert abs(r["skus"] - want) <= 0.05 * max(want, 1)
