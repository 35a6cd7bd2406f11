"""Named entry points: each takes a session and a folder of stored tables and returns a DataFrame.

The folder holds one Parquet table per name (``supply_feed``, ``feed_headers``, ``raw_supply``,
``clean_supply``, ``watermark_log``, ``source_registry``, ``load_runs``). Read-only tasks build a lazy plan over those
tables. Tasks that load data (snapshot, incremental, views, JDBC, streams) first copy the tables
they change into a fresh folder under the session's shared checkpoint folder, run the job there,
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.contract import CHECKPOINT_SCHEMA, CLEAN_COLUMNS, DEFAULT_SOURCE, RUN_RECORD_SCHEMA
from shelfline.operators import (
    checkpoints,
    clean,
    clustering,
    delivery_summaries,
    dependencies,
    feed_audit,
    id_bitmaps,
    marts,
    ordinal,
    quality,
    run_metrics,
)
from shelfline.operators import name_typos as typos
from shelfline.sources import feed as feed_src
from shelfline.sources.tables import raw_typed_scan as _raw_typed_scan
from shelfline.plans import loads, metric_parts, views
from shelfline.plans.bucketed_clean import BucketedClean
from shelfline.plans.store import RAW_COLUMNS, LoadStore
from shelfline.session import fresh_workspace
from shelfline.sources import jdbc
from shelfline.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_typed_scan(spark, tables_dir)


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "supply_feed"), read_table(spark, tables_dir, "feed_headers")


# Raw-table views and marts.

def raw_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed raw table, checked against its declared schema."""
    return _raw(spark, tables_dir)


def fill_numeric_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with missing numbers as 0: id, inserted_at and the fifteen numeric columns."""
    return clean.fill_numeric_zero(_raw(spark, tables_dir))


def fill_text_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with missing text as 'UNKNOWN': id, inserted_at and the nine text columns."""
    return clean.fill_text_unknown(_raw(spark, tables_dir))


def null_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw prices and costs with negative values as null: id, inserted_at and the three columns."""
    return clean.null_negatives(_raw(spark, tables_dir))


def staging_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view: thirteen columns of every raw row, negative prices and costs as null."""
    return clean.staging_clean(_raw(spark, tables_dir))


def staging_null_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose price is missing, because it was negative or never given."""
    return clean.staging_null_price(_raw(spark, tables_dir))


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest raw row per exact SKU (largest id, then latest write), without fills."""
    return clean.dedup_keep_last(_raw(spark, tables_dir))


def analytics_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table computed from raw, without writing it."""
    return clean.analytics_clean(_raw(spark, tables_dir))


def fact_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fact table: five keys and seven measures of every raw row."""
    return marts.fact_raw(_raw(spark, tables_dir))


def fact_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table over staging: negative prices and costs are null."""
    return marts.fact_staged(_raw(spark, tables_dir))


def product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product type over raw: rows, units sold, revenue, mean price and mean defect rate."""
    return marts.product_metrics(_raw(spark, tables_dir))


def product_metrics_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product metrics over staging, where negative prices are null."""
    return marts.product_metrics_staged(_raw(spark, tables_dir))


def supplier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier and location over raw: rows, revenue, mean shipping cost and defect rate."""
    return marts.supplier_metrics(_raw(spark, tables_dir))


def logistics_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transport mode and route over raw: mean shipping time and cost."""
    return marts.logistics_metrics(_raw(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (sku, product_type) pairs of raw."""
    return marts.dim_product(_raw(spark, tables_dir))


def dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (supplier_name, location) pairs of raw."""
    return marts.dim_supplier(_raw(spark, tables_dir))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct locations of raw."""
    return marts.dim_location(_raw(spark, tables_dir))


def sku_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs recorded under two or more product types in raw."""
    return marts.sku_type_conflicts(_raw(spark, tables_dir))


def approx_distinct_skus_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: estimated distinct SKUs (HyperLogLog++) and exact rows."""
    return marts.approx_distinct_skus_by_supplier(_raw(spark, tables_dir))


def negative_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative, zero, missing and total counts of price and costs in raw."""
    return marts.negative_value_audit(_raw(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs ranked by revenue, with the share of all revenue of the leading ones."""
    return marts.revenue_concentration(_raw(spark, tables_dir))


def clean_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cleaned table against a rebuild from raw: stale, lost and left-over SKUs."""
    return clean.clean_table_drift(read_table(spark, tables_dir, "clean_supply"), analytics_clean(spark, tables_dir))


# Delivered feed: headers and conforming.

def rename_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered header cell with the column name it maps to."""
    return feed_src.header_cells(read_table(spark, tables_dir, "feed_headers"))


def enforce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: accepted or not, with the missing and extra columns."""
    return feed_src.header_checks(read_table(spark, tables_dir, "feed_headers"))


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines of accepted deliveries conformed to the 24 typed columns."""
    return feed_src.feed_ingest(*_feed(spark, tables_dir))


def cast_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine text columns of accepted lines, missing tokens as null."""
    return feed_src.cast_text(*_feed(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen numeric columns of accepted lines, parsed."""
    return feed_src.coerce_numeric(*_feed(spark, tables_dir))


# Quality of the conformed feed.

def _conformed(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    lines, deliveries = _feed(spark, tables_dir)
    return feed_src.feed_ingest(lines, deliveries, keep)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and null count per conformed column."""
    return quality.null_counts(_conformed(spark, tables_dir))


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows and the surplus rows per exact SKU."""
    return quality.duplicate_key_count(_conformed(spark, tables_dir))


def invalid_numeric_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or unparseable numeric cells of the conformed feed."""
    return quality.invalid_numeric_count(_conformed(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row advisory quality report of the conformed feed."""
    return quality.quality_report(_conformed(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id gate per accepted delivery: passed and error."""
    lines, deliveries = _feed(spark, tables_dir)
    return quality.quality_gate_by_delivery(feed_src.feed_ingest(lines, deliveries), deliveries)


def quality_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of each accepted delivery on its own."""
    lines, deliveries = _feed(spark, tables_dir)
    return quality.quality_report_by_file(feed_src.feed_ingest(lines, deliveries), deliveries)


def quality_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: deliveries, rejections, rows, invalid numbers and missing SKUs."""
    lines, deliveries = _feed(spark, tables_dir)
    return quality.quality_trend_daily(feed_src.feed_ingest(lines, deliveries), deliveries)


def missing_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered column and missing token (or true null): the cells holding it."""
    return quality.missing_token_profile(read_table(spark, tables_dir, "supply_feed"))


def unparseable_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unparseable numeric texts with cells and deliveries."""
    lines, deliveries = _feed(spark, tables_dir)
    return quality.unparseable_value_profile(feed_src.lines_of_accepted(lines, deliveries))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names delivered in several spellings, with the spelling to use."""
    return quality.spelling_variants(_conformed(spark, tables_dir))


def layer_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six checks of the raw, staging and analytics layers, with what they looked at and what failed."""
    return quality.layer_checks(_raw(spark, tables_dir), read_table(spark, tables_dir, "clean_supply"))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of up to three text columns of raw that determine another one, with the exceptions."""
    return dependencies.column_dependencies(_raw(spark, tables_dir))


def name_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs, suppliers and locations one or two characters away from another one."""
    return typos.name_typos(_conformed(spark, tables_dir))


def stockout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs with their sales a day and how long their stock lasts against their lead time."""
    _, deliveries = _feed(spark, tables_dir)
    return marts.stockout_risk(_conformed(spark, tables_dir, ["arrived_at"]), feed_src.accepted_deliveries(deliveries))


# Delivery audits and ordinals.

def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense ordinal for every delivered line in arrival, file and line order."""
    return ordinal.row_ordinal(*_feed(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once, with their deliveries and arrival span."""
    return feed_audit.redelivered_files(read_table(spark, tables_dir, "feed_headers"))


def header_variant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered header layouts with their deliveries, arrival span and acceptance."""
    return feed_audit.header_variant_profile(read_table(spark, tables_dir, "feed_headers"))


def _watermark(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> int:
    return checkpoints.read_checkpoint(read_table(spark, tables_dir, "watermark_log"), source)["watermark"]


def delivery_id_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: id counts and range, non-rising ids and order against earlier arrivals."""
    return feed_audit.delivery_id_order(*_feed(spark, tables_dir))


def raw_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw batch: rows, ids, write span, repeated rows and re-appended ids."""
    return feed_audit.raw_batch_audit(_raw(spark, tables_dir))


def late_rows_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows at or below the checkpoint that raw never received."""
    wm = _watermark(spark, tables_dir)
    return feed_audit.late_rows_skipped(_conformed(spark, tables_dir, ["arrived_at"]), _raw(spark, tables_dir), wm)


def late_rows_by_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late rows above, found from stored bitmaps of each raw batch's ids, which loads keep up to date batch by
    batch, instead of from raw."""
    path = f"{fresh_workspace(spark, 'raw-ids')}/bitmaps"
    id_bitmaps.write_id_bitmaps(_raw(spark, tables_dir), path)
    late = _conformed(spark, tables_dir, ["arrived_at"]).where(F.col("id") <= _watermark(spark, tables_dir))
    return id_bitmaps.without_loaded_ids(late.select("id", "file_id", "line_no", "arrived_at"), spark.read.parquet(path))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered ids that are loaded, pending above the checkpoint, or lost below it."""
    wm = _watermark(spark, tables_dir)
    return feed_audit.load_reconciliation(spark, _conformed(spark, tables_dir), _raw(spark, tables_dir), wm)


# Checkpoint log.

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watermark_log")


def watermark_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's current checkpoint (0 when its mark is null)."""
    return checkpoints.current_checkpoints(_log(spark, tables_dir))


def watermark_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's checkpoint history: versions, current state, resets and update span."""
    return checkpoints.watermark_history(_log(spark, tables_dir))


def watermark_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint log rows with an invalid status, a null mark or a mark moved back."""
    return checkpoints.watermark_anomalies(_log(spark, tables_dir))


def watermark_sync_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between setting each mark and writing its row, with a level."""
    return checkpoints.watermark_sync_delay(_log(spark, tables_dir))


# Load-run metrics.

def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def run_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs slower than their pipeline's target, with warn or alert."""
    return run_metrics.run_sla_breaches(_runs(spark, tables_dir))


def run_success_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and pipeline: runs, successes, failures and success rate."""
    return run_metrics.run_success_rate_daily(_runs(spark, tables_dir))


def quality_gate_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pass rate of the incremental gate with its level."""
    return run_metrics.quality_gate_pass_rate(_runs(spark, tables_dir))


def run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipeline: finished runs and approximate median and 95th percentile duration."""
    return run_metrics.run_duration_quantiles(_runs(spark, tables_dir))


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs grouped by the first line of their error."""
    return run_metrics.failure_reasons(_runs(spark, tables_dir))


def stale_running_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs without an end time, aged against the latest start, with staleness."""
    return run_metrics.stale_running_runs(_runs(spark, tables_dir))


def incremental_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean snapshot and incremental durations and the share saved."""
    return run_metrics.incremental_savings(_runs(spark, tables_dir))


def rows_processed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and pipeline: runs that reported rows, and the rows."""
    return run_metrics.rows_processed_daily(_runs(spark, tables_dir))


# Loads and writes. Each task works in a fresh store seeded from the tables it changes.

def _store(spark: SparkSession, tables_dir: str, label: str, raw: bool = True, log: bool = True) -> LoadStore:
    store = LoadStore(fresh_workspace(spark, label))
    if raw:
        store.seed_raw(_raw(spark, tables_dir))
    if log:
        store.append_log(_log(spark, tables_dir))
    return store


def _empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def incremental_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed feed rows above the current supply-chain checkpoint (pushed into the scan)."""
    wm = _watermark(spark, tables_dir)
    return _conformed(spark, tables_dir).where(F.col("id") > F.lit(wm))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the checkpoint before, the new high-water mark (the old one for an empty delta)
    and the delta's row count."""
    wm = _watermark(spark, tables_dir)
    delta = _conformed(spark, tables_dir).where(F.col("id") > F.lit(wm))
    return delta.agg(
        F.lit(wm).cast("bigint").alias("watermark_before"),
        F.coalesce(F.max("id"), F.lit(wm)).cast("bigint").alias("high_water_mark"),
        F.count(F.lit(1)).alias("delta_rows"),
    )


def raw_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a raw table (seeded with the stored raw rows) by every conformed feed row."""
    store = _store(spark, tables_dir, "raw-overwrite", log=False)
    store.overwrite_raw(_conformed(spark, tables_dir), batch_lo=0)
    return store.read_raw(spark).select(*RAW_COLUMNS)


def raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the delta above the checkpoint to raw as batch ``batch_lo = checkpoint``."""
    store = _store(spark, tables_dir, "raw-append")
    wm = checkpoints.read_checkpoint(store.read_log(spark))["watermark"]
    store.write_raw_batch(_conformed(spark, tables_dir).where(F.col("id") > F.lit(wm)), batch_lo=wm)
    return store.read_raw(spark).select(*RAW_COLUMNS)


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delta as its raw batch, then append the advanced checkpoint row and return it
    (no row when the mark does not move forward)."""
    store = _store(spark, tables_dir, "watermark-advance", raw=False)
    wm = checkpoints.read_checkpoint(store.read_log(spark))["watermark"]
    delta = _conformed(spark, tables_dir).where(F.col("id") > F.lit(wm))
    mark = delta.agg(F.max("id")).first()[0]
    if mark is None:
        return _empty_like(spark, CHECKPOINT_SCHEMA)
    store.write_raw_batch(delta, batch_lo=wm)
    row = checkpoints.advance_row(spark, store.read_log(spark), mark)
    if row is None:
        return _empty_like(spark, CHECKPOINT_SCHEMA)
    store.append_log(row)
    return store.read_log(spark).where(F.col("version") == row.first()["version"])


def watermark_reset_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a reset of the supply-chain checkpoint to 0 and return the appended row."""
    store = _store(spark, tables_dir, "watermark-reset", raw=False)
    row = loads.reset_checkpoint(spark, store).first()
    return store.read_log(spark).where(F.col("version") == row["version"])


def watermark_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the registration queue to the checkpoint log and return each request's outcome."""
    store = _store(spark, tables_dir, "watermark-register", raw=False)
    log = store.read_log(spark)
    outcomes = checkpoints.registration_outcomes(read_table(spark, tables_dir, "source_registry"), log)
    outcomes = outcomes.checkpoint(eager=True)
    version = log.agg(F.max("version")).first()[0] or 0
    store.append_log(checkpoints.registration_rows(outcomes, version))
    return outcomes


def analytics_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the cleaned table from all of raw, replace it, and return it read back."""
    store = LoadStore(fresh_workspace(spark, "analytics-clean"))
    store.write_clean(clean.analytics_clean(_raw(spark, tables_dir)))
    return store.read_clean(spark)


def clean_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned table from raw, then the incremental delta merged into it by SKU."""
    store = _store(spark, tables_dir, "clean-upsert", raw=False)
    store.write_clean(clean.analytics_clean(_raw(spark, tables_dir)))
    wm = checkpoints.read_checkpoint(store.read_log(spark))["watermark"]
    loads.upsert_clean_table(spark, store, _conformed(spark, tables_dir).where(F.col("id") > F.lit(wm)))
    return store.read_clean(spark)


def clean_table_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``clean_table_upsert``, with the cleaned table in buckets of which only those of the delta's SKUs are
    rewritten."""
    table = BucketedClean(fresh_workspace(spark, "clean-buckets"))
    table.replace(clean.analytics_clean(_raw(spark, tables_dir)))
    table.merge(incremental_delta(spark, tables_dir))
    return table.read(spark)


def metrics_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product metrics over raw and the delta appended to it, from the stored sums of each batch."""
    store = _store(spark, tables_dir, "metric-parts")
    metric_parts.refresh_metrics(spark, store)
    store.write_raw_batch(incremental_delta(spark, tables_dir), batch_lo=_watermark(spark, tables_dir))
    metric_parts.refresh_metrics(spark, store)  # reads the new batch only
    return metric_parts.read_metrics(spark, store, "product_metrics")


def snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh from the feed; returns the rebuilt cleaned table. A full refresh replaces
    raw whatever it held, so only the checkpoint log is copied in."""
    store = _store(spark, tables_dir, "snapshot", raw=False)
    lines, deliveries = _feed(spark, tables_dir)
    loads.snapshot_load(spark, lines, deliveries, store)
    return store.read_clean(spark)


def run_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot run; returns the audit record it appended."""
    store = _store(spark, tables_dir, "run-log", raw=False)
    lines, deliveries = _feed(spark, tables_dir)
    loads.snapshot_load(spark, lines, deliveries, store)
    return store.read_runs(spark)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every delivery in arrival order as its own incremental run; one row per run."""
    store = _store(spark, tables_dir, "incremental")
    lines, deliveries = _feed(spark, tables_dir)
    results = loads.replay_deliveries(spark, lines, deliveries, store)
    rows = [
        (file_id, r.status, r.error, r.delta_rows, r.watermark_before, r.watermark_after)
        for file_id, r in results
    ]
    return spark.createDataFrame(
        rows,
        "file_id bigint, status string, error string, delta_rows bigint, "
        "watermark_before bigint, watermark_after bigint",
    )


def incremental_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery in one pass, with the outcome of a replay; one row per delivery."""
    store = _store(spark, tables_dir, "catch-up")
    return loads.catch_up(spark, *_feed(spark, tables_dir), store).select(
        "file_id", "status", "error", "delta_rows", "watermark_before", "watermark_after")


def incremental_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every delivery as its own incremental run; returns the run log that the runs wrote, numbered
    in their order."""
    store = _store(spark, tables_dir, "incremental-log")
    results = loads.replay_deliveries(spark, *_feed(spark, tables_dir), store)
    order = spark.createDataFrame([(n, r.run_id) for n, (_, r) in enumerate(results, 1)], "run_no bigint, id string")
    return store.read_runs(spark).join(order, "id").select("run_no", *RUN_RECORD_SCHEMA.fieldNames()[1:])


def raw_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair a raw table seeded with the stored rows: one row per id, skipped deliveries added."""
    store = _store(spark, tables_dir, "raw-repair")
    loads.repair_raw(spark, *_feed(spark, tables_dir), store)
    return store.read_raw(spark).select(*CLEAN_COLUMNS)


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LoadStore(fresh_workspace(spark, "delivery-summaries"))
    return loads.summarise_deliveries(spark, *_feed(spark, tables_dir), store)


def sku_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs that stayed, came and went between any two months, from stored summaries of the deliveries."""
    return delivery_summaries.sku_turnover(_summaries(spark, tables_dir))


def numeric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric column of a delivery lies from all earlier ones, from stored summaries."""
    return delivery_summaries.numeric_drift(_summaries(spark, tables_dir))


def changed_rows_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new and changed rows from every delivery; their numbers by delivery."""
    return loads.load_changes(spark, *_feed(spark, tables_dir), _store(spark, tables_dir, "changed-rows"))


def delivery_recall(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Take a delivered file back after a finished load, by default the one with the largest id; the SKUs that
    fall back to an earlier record."""
    store = _store(spark, tables_dir, "recall")
    lines, deliveries = _feed(spark, tables_dir)
    store.write_raw_batch(incremental_delta(spark, tables_dir), batch_lo=_watermark(spark, tables_dir))
    store.write_clean(clean.analytics_clean(store.read_raw(spark)))
    if file_name is None:
        accepted = deliveries.where(feed_src.is_accepted(F.col("headers"))).select("file_id", "file_name")
        last = lines.where("id IS NOT NULL").join(accepted, "file_id").orderBy(F.desc("id"), "file_name").select("file_name").first()
        file_name = last["file_name"] if last else ""
    return loads.recall_file(spark, lines, deliveries, store, file_name)


def raw_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw written so that lookups by id and by SKU both skip files, and read back."""
    path = f"{fresh_workspace(spark, 'raw-clustered')}/raw"
    raw = _raw(spark, tables_dir)
    clustering.clustered(raw, ["id", "sku"]).write.parquet(path)
    return spark.read.schema(raw.schema).parquet(path)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of each SKU's product type, supplier and location over all deliveries."""
    store = LoadStore(fresh_workspace(spark, "product-history"))
    loads.extend_product_history(spark, *_feed(spark, tables_dir), store)
    return store.read_history(spark).drop("last_id")


def load_entry(spark: SparkSession, tables_dir: str, mode: str = "snapshot") -> DataFrame:
    """Run one load in ``mode`` ('snapshot', the default, or 'incremental') in a store seeded
    from the tables, and return its final status as one row."""
    lines, deliveries = _feed(spark, tables_dir)
    store = _store(spark, tables_dir, f"load-{mode}", raw=mode == "incremental")
    r = loads.load_entry(spark, mode, lines, deliveries, store)
    return spark.createDataFrame(
        [(mode, r.status, r.error, r.rows_processed)],
        "mode string, status string, error string, rows_processed bigint",
    )


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the layer views over a raw table seeded with the stored raw rows."""
    store = _store(spark, tables_dir, "views", log=False)
    return views.publish_views(spark, store, f"{store.root}/catalog")


def jdbc_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the cleaned table into an embedded database and read it back."""
    url = jdbc.embedded_database_url()
    jdbc.write_table(clean.analytics_clean(_raw(spark, tables_dir)), url, "supplier_summary",
                     driver=jdbc.EMBEDDED_DERBY_DRIVER)
    return jdbc.read_table(spark, url, "supplier_summary", driver=jdbc.EMBEDDED_DERBY_DRIVER)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split accepted lines into loadable and quarantined; load the former into raw, write the
    latter with reasons, and return the quarantine read back."""
    store = LoadStore(fresh_workspace(spark, "quarantine"))
    lines, deliveries = _feed(spark, tables_dir)
    accepted = feed_src.lines_of_accepted(lines, deliveries)
    loads.quarantine_load(spark, accepted, store)
    return store.read_quarantine(spark)
