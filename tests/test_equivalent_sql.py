"""Each query with equivalent SQL, compared with DuckDB over the odd tables (nulls, repeated rows
and repeated keys)."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from shelfline import tasks
from shelfline.operators import checkpoints, clean, feed_audit, history, marts, ordinal, quality, run_metrics
from shelfline.plans import loads
from shelfline.sources import feed

TABLES = ["supply_feed", "feed_headers", "raw_supply", "watermark_log", "source_registry", "load_runs", "clean_supply"]

PAIRS = {
    "fill_numeric_zero": clean.FILL_NUMERIC_ZERO_SQL,
    "fill_text_unknown": clean.FILL_TEXT_UNKNOWN_SQL,
    "null_negatives": clean.NULL_NEGATIVES_SQL,
    "staging_clean": clean.STAGING_CLEAN_SQL,
    "staging_null_price": clean.STAGING_NULL_PRICE_SQL,
    "dedup_keep_last": clean.DEDUP_KEEP_LAST_SQL,
    "analytics_clean_table": clean.ANALYTICS_CLEAN_SQL,
    "fact_raw": marts.FACT_RAW_SQL,
    "fact_staged": marts.FACT_STAGED_SQL,
    "product_metrics": marts.PRODUCT_METRICS_SQL,
    "product_metrics_staged": marts.PRODUCT_METRICS_STAGED_SQL,
    "supplier_metrics": marts.SUPPLIER_METRICS_SQL,
    "logistics_metrics": marts.LOGISTICS_METRICS_SQL,
    "dim_product": marts.DIM_PRODUCT_SQL,
    "dim_supplier": marts.DIM_SUPPLIER_SQL,
    "dim_location": marts.DIM_LOCATION_SQL,
    "sku_type_conflicts": marts.SKU_TYPE_CONFLICTS_SQL,
    "negative_value_audit": marts.NEGATIVE_VALUE_AUDIT_SQL,
    "revenue_concentration": marts.REVENUE_CONCENTRATION_SQL,
    "clean_table_drift": clean.CLEAN_TABLE_DRIFT_SQL,
    "spelling_variants": quality.SPELLING_VARIANTS_SQL,
    "product_history": history.PRODUCT_HISTORY_SQL,
    "raw_repair": loads.RAW_REPAIR_SQL,
    "rename_headers": feed.RENAME_HEADERS_SQL,
    "enforce_columns": feed.ENFORCE_COLUMNS_SQL,
    "feed_ingest": feed.FEED_INGEST_SQL,
    "row_ordinal": ordinal.ROW_ORDINAL_SQL,
    "null_counts": quality.NULL_COUNTS_SQL,
    "duplicate_key_count": quality.DUPLICATE_KEY_COUNT_SQL,
    "invalid_numeric_count": quality.INVALID_NUMERIC_COUNT_SQL,
    "quality_gate": quality.QUALITY_GATE_SQL,
    "quality_report_by_file": quality.QUALITY_REPORT_BY_FILE_SQL,
    "quality_trend_daily": quality.QUALITY_TREND_DAILY_SQL,
    "missing_token_profile": quality.MISSING_TOKEN_PROFILE_SQL,
    "unparseable_value_profile": quality.UNPARSEABLE_VALUE_PROFILE_SQL,
    "quarantine_invalid_rows": quality.QUARANTINE_INVALID_ROWS_SQL,
    "redelivered_files": feed_audit.REDELIVERED_FILES_SQL,
    "header_variant_profile": feed_audit.HEADER_VARIANT_PROFILE_SQL,
    "late_rows_skipped": feed_audit.LATE_ROWS_SKIPPED_SQL,
    "late_rows_by_bitmap": feed_audit.LATE_ROWS_SKIPPED_SQL,
    "raw_batch_audit": feed_audit.RAW_BATCH_AUDIT_SQL,
    "delivery_id_order": feed_audit.DELIVERY_ID_ORDER_SQL,
    "load_reconciliation": feed_audit.LOAD_RECONCILIATION_SQL,
    "watermark_read": checkpoints.WATERMARK_READ_SQL,
    "watermark_history": checkpoints.WATERMARK_HISTORY_SQL,
    "watermark_anomalies": checkpoints.WATERMARK_ANOMALIES_SQL,
    "watermark_sync_delay": checkpoints.WATERMARK_SYNC_DELAY_SQL,
    "run_sla_breaches": run_metrics.RUN_SLA_BREACHES_SQL,
    "run_success_rate_daily": run_metrics.RUN_SUCCESS_RATE_DAILY_SQL,
    "quality_gate_pass_rate": run_metrics.QUALITY_GATE_PASS_RATE_SQL,
    "failure_reasons": run_metrics.FAILURE_REASONS_SQL,
    "stale_running_runs": run_metrics.STALE_RUNNING_RUNS_SQL,
    "incremental_savings": run_metrics.INCREMENTAL_SAVINGS_SQL,
    "rows_processed_daily": run_metrics.ROWS_PROCESSED_DAILY_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def con(odd):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_equals_equivalent_sql(spark, odd, con, name):
    got = _rows(getattr(tasks, name)(spark, odd).collect())
    want = _rows(con.sql(PAIRS[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
