"""Plan properties of the read-only queries: no Python evaluation in any plan, and a
single-partition exchange only of already aggregated rows."""

import re

import pytest

from shelfline import tasks

READ_ONLY = [
    "raw_typed_scan", "fill_numeric_zero", "fill_text_unknown", "null_negatives", "staging_clean",
    "staging_null_price", "dedup_keep_last", "analytics_clean", "fact_raw", "fact_staged", "product_metrics",
    "product_metrics_staged", "supplier_metrics", "logistics_metrics", "dim_product", "dim_supplier",
    "dim_location", "sku_type_conflicts", "approx_distinct_skus_by_supplier", "negative_value_audit",
    "rename_headers", "enforce_columns", "feed_ingest", "cast_text", "coerce_numeric", "null_counts",
    "duplicate_key_count", "invalid_numeric_count", "quality_report", "quality_gate", "quality_report_by_file",
    "quality_trend_daily", "missing_token_profile", "unparseable_value_profile", "redelivered_files",
    "header_variant_profile", "raw_batch_audit", "delivery_id_order", "late_rows_skipped", "load_reconciliation", "watermark_read",
    "watermark_history", "watermark_anomalies", "watermark_sync_delay", "run_sla_breaches",
    "run_success_rate_daily", "quality_gate_pass_rate", "run_duration_quantiles", "failure_reasons",
    "stale_running_runs", "incremental_savings", "rows_processed_daily", "incremental_delta", "high_water_mark",
]

# Tables promised to stay small: a window over all of their rows is acceptable.
SMALL_TABLES = ("watermark_log",)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_properties(spark, data_dir, name):
    plan = _plan(getattr(tasks, name)(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF)", plan)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            small = any(t in plan for t in SMALL_TABLES)
            assert re.search(r"(HashAggregate|ObjectHashAggregate|SortAggregate)", child) or small, (name, child)
