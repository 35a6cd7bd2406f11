"""Load jobs: full snapshot, checkpointed incremental runs, and their run records.

Commit order of an incremental run: gate the delta (one aggregate, before any write), write the
delta as its own raw batch, rebuild the cleaned table, and only then append the advanced
checkpoint. A failure at any step leaves the checkpoint where it was, and the retry rewrites the
same ``batch_lo`` partition, so nothing is lost or loaded twice. Only small results reach the
driver: the checkpoint, one row of batch statistics and the run record.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.contract import BUSINESS_COLUMNS, CLEAN_COLUMNS, DEFAULT_SOURCE, RUN_RECORD_SCHEMA
from shelfline.operators import checkpoints, clean, history, quality
from shelfline.operators.delivery_steps import marks_by_delivery
from shelfline.operators.delivery_summaries import SUMMARY_SCHEMA, summaries
from shelfline.operators.quality import utc_day
from shelfline.plans.store import DELTA, FULL, LoadStore, few_rows, read_or_empty
from shelfline.session import checkpoint_root
from shelfline.sources import feed as feed_src

SNAPSHOT = "supply_chain_snapshot"
INCREMENTAL = "supply_chain_incremental"

SUCCESS = "SUCCESS"
NO_NEW_DATA = "SUCCESS: No new data"
FAILED = "FAILED"

# So many ids or SKUs of one file are sent to every executor.
SENT_IDS = 2_000_000


@dataclass
class RunResult:
    """Outcome of one load run."""

    pipeline: str
    status: str
    error: str | None = None
    rows_processed: int | None = None
    watermark_before: int | None = None
    watermark_after: int | None = None
    delta_rows: int = 0
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None
    state: dict | None = None
    gate_failed: bool = False


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def record_run(spark: SparkSession, store: LoadStore, result: RunResult) -> None:
    """Append the run's audit record to the run log. A failed check of the delivery, of its header or
    its ids, is logged as a ``ValueError``, by which the gate's pass rate tells it from other failures."""
    row = (
        result.run_id, result.pipeline, result.start_time, result.end_time or _now(),
        result.status, result.rows_processed, f"ValueError: {result.error}" if result.gate_failed else result.error,
    )
    store.append_run(few_rows(spark, [row], RUN_RECORD_SCHEMA))


def snapshot_recency() -> list:
    """Newest first for delivered rows: larger id (null lowest), later arrival, later line."""
    return [
        F.col("id").desc_nulls_last(),
        F.col("arrived_at").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]


def snapshot_load(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore,
                  source: str = DEFAULT_SOURCE, fail_on_quality: bool = False) -> RunResult:
    """Full refresh from every accepted delivery: replace raw with all conformed rows as batch
    0, keep an advisory quality report, rebuild the cleaned table, set the source checkpoint to
    the largest loaded id, and record the run.

    The delivered text is parsed once, while raw is written; the report and the cleaned table
    are then computed from the typed, columnar raw table, with arrival times joined back from the
    per-delivery table for the recency order. With ``fail_on_quality`` the report is computed
    from the conformed feed first, and a FAIL stops the load before any write.
    """
    result = RunResult(SNAPSHOT, FAILED, start_time=_now())
    try:
        conformed = feed_src.feed_ingest(lines, deliveries)
        if fail_on_quality:
            report = quality.quality_report(conformed).first()
            if report["quality_status"] == "FAIL":
                raise quality.GateFailure("; ".join(report["issues"]))

        written = Observation("raw_write")
        store.overwrite_raw(
            conformed.observe(written, F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id")),
            batch_lo=0,
        )
        stats = written.get
        result.rows_processed = stats["rows"]

        raw = store.read_raw(spark)
        store.append_quality(
            quality.quality_report(raw.select(*CLEAN_COLUMNS))
            .withColumn("run_id", F.lit(result.run_id))
            .withColumn("reported_at", F.current_timestamp())
        )
        arrivals = deliveries.select("file_id", "arrived_at")
        store.write_clean(clean.analytics_clean(raw.join(arrivals, "file_id", "left"),
                                                recency=snapshot_recency()))

        if stats["max_id"] is not None:
            log = store.read_log(spark)
            store.append_log(checkpoints.set_row(spark, log, stats["max_id"], source))
        result.status = SUCCESS
    except Exception as exc:
        result.status, result.error = FAILED, f"{type(exc).__name__}: {exc}"
        raise
    finally:
        result.end_time = _now()
        record_run(spark, store, result)
    return result


def _rebuild_clean(spark: SparkSession, store: LoadStore) -> None:
    store.write_clean(clean.analytics_clean(store.read_raw(spark)))


def upsert_clean_table(spark: SparkSession, store: LoadStore, batch: DataFrame) -> None:
    """Merge a batch into the stored cleaned table by SKU (newer id wins, ties keep the stored
    row). The merge reads the table it replaces, so it is checkpointed to the shared checkpoint
    folder first."""
    merged = clean.upsert_clean(store.read_clean(spark), batch).checkpoint(eager=True)
    store.write_clean(merged)


def reset_pending(store: LoadStore, spark: SparkSession, source: str = DEFAULT_SOURCE) -> bool:
    """Whether the source was set back to 0 from a higher mark and nothing was loaded since. Only a stored 0
    counts: a missing or null mark reads as 0 too, but nobody asked for a reload then."""
    mine = store.read_log(spark).where(F.col("table_name") == source)
    now, highest = mine.agg(F.max_by("last_processed_id", "version"), F.max("last_processed_id")).first()
    return now == 0 and highest > 0


def incremental_run(spark: SparkSession, conformed: DataFrame, store: LoadStore,
                    source: str = DEFAULT_SOURCE, refresh: str = "rebuild",
                    record: bool = True, state: dict | None = None, reload: bool = False,
                    gate: dict | None = None) -> RunResult:
    """One checkpointed incremental run over conformed rows.

    The delta is the rows with an id strictly above the source's checkpoint (null ids never
    qualify). An empty delta writes nothing. A delta with repeated ids fails the gate and writes
    nothing. Otherwise the delta is written as raw batch ``batch_lo = checkpoint``, the cleaned
    table is refreshed (``rebuild`` from all of raw, or ``upsert`` of the batch), and the
    checkpoint advances to the delta's largest id, last.

    With ``reload`` the delta replaces all of raw instead of being added to it; the caller vouches that
    it is the whole feed, as after a reset.

    ``state`` is the source's checkpoint state when the caller already knows it (a caller that
    runs loads one after another and is the only writer of the source); ``result.state`` holds
    the state after the run. ``gate`` holds the delta's numbers when they are known already (see
    ``_gates``); they count only if the run starts from the checkpoint that they were worked out for.
    """
    result = RunResult(INCREMENTAL, FAILED, start_time=_now())
    try:
        state = state or checkpoints.read_checkpoint(store.read_log(spark), source)
        result.state = dict(state)
        wm = state["watermark"]
        result.watermark_before = result.watermark_after = wm
        # Unless its gate is known, the delta is read twice (gate, then write). Its filter on id reaches the scan.
        delta = conformed.where(F.col("id") > F.lit(wm))
        stats = gate if gate and gate["watermark_before"] == wm else delta.agg(
            F.count(F.lit(1)).alias("delta_rows"),
            (F.count(F.lit(1)) - F.count_distinct("id")).alias("surplus"),
            F.max("id").alias("largest_id"),
        ).first()
        result.delta_rows = stats["delta_rows"]
        if stats["delta_rows"] == 0:
            result.status, result.rows_processed = NO_NEW_DATA, 0
            return result
        if stats["surplus"]:
            raise quality.GateFailure(f"Found {stats['surplus']} duplicate IDs")
        if reload:
            store.overwrite_raw(delta, batch_lo=0)
        else:
            store.write_raw_batch(delta, batch_lo=wm)
        if refresh == "upsert":
            upsert_clean_table(spark, store, delta)
        else:
            _rebuild_clean(spark, store)
        advance = checkpoints.advance_row(spark, None, stats["largest_id"], source, state=state)
        if advance is not None:
            store.append_log(advance)
            version = (state["log_version"] or 0) + 1
            result.state = {"watermark": stats["largest_id"], "status": state["status"] or "active",
                            "source_version": version, "log_version": version}
        result.status, result.rows_processed = SUCCESS, stats["delta_rows"]
        result.watermark_after = stats["largest_id"]
    except ValueError as exc:
        # A failed gate: the run fails and nothing of the delta was written.
        result.status, result.error, result.rows_processed = FAILED, str(exc), None
        result.gate_failed = isinstance(exc, quality.GateFailure)
    except Exception as exc:
        result.status, result.error, result.rows_processed = FAILED, f"{type(exc).__name__}: {exc}", None
        raise
    finally:
        result.end_time = _now()
        if record:
            record_run(spark, store, result)
    return result


def run_delivery(spark: SparkSession, conformed: DataFrame, delivery: dict, store: LoadStore,
                 source: str = DEFAULT_SOURCE, refresh: str = "rebuild",
                 state: dict | None = None) -> RunResult:
    """One incremental run for one delivery (a dict with file_id and its missing columns) out of conformed lines.
    A rejected delivery stops with an error naming every missing column, before its lines are
    read, and the run is recorded as failed. The dict may hold the numbers of the delivery's gate."""
    try:
        feed_src.require_accepted(delivery["missing"])
    except feed_src.RejectedDelivery as exc:
        now = _now()
        state = state or checkpoints.read_checkpoint(store.read_log(spark), source)
        result = RunResult(
            INCREMENTAL, FAILED, str(exc),
            watermark_before=state["watermark"], watermark_after=state["watermark"],
            start_time=now, end_time=now, state=dict(state), gate_failed=True,
        )
        record_run(spark, store, result)
        return result
    mine = conformed.where(F.col("file_id") == F.lit(delivery["file_id"]))
    return incremental_run(spark, mine, store, source, refresh, state=state, gate=delivery if "surplus" in delivery else None)


def stage_by_arrival_day(lines: DataFrame, deliveries: DataFrame, path: str) -> DataFrame:
    """Conform the lines of accepted deliveries and write them once, partitioned by the UTC day their delivery arrived and sorted
    by file_id and line_no within each file, and return a reader over them. The lines are dealt out in
    ranges, so that one very large delivery is written by many tasks. A later run for one
    delivery reads only its day's folder, and Parquet row-group statistics on file_id skip the
    other deliveries of that day. Days keep the number of folders bounded by the time span,
    whatever the number of deliveries."""
    days = feed_src.accepted_deliveries(deliveries).select("file_id", utc_day(F.col("arrived_at")).alias("arrival_day"))
    order = ["arrival_day", "file_id", "line_no"]
    dealt = lines.join(days, "file_id", "inner").repartitionByRange(*order).sortWithinPartitions(*order)
    # Cells are parsed after the lines are dealt out: finding the ranges reads all lines once more.
    staged = dealt.select("id", "file_id", "line_no", *feed_src.conformed_cells(), "arrival_day")
    (staged.write.mode("overwrite").partitionBy("arrival_day").parquet(path))
    return read_or_empty(lines.sparkSession, path, staged.schema)


def replay_deliveries(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore,
                      source: str = DEFAULT_SOURCE, refresh: str = "rebuild") -> list[tuple[int | None, RunResult]]:
    """Run one incremental load per delivery in arrival order (arrived_at, then file_id).

    The runs are sequential by nature: each one starts from the checkpoint the previous one left.
    Only the delivery list (one small row per delivery: id, missing columns and gate) reaches the
    driver; each run's work is a few Spark jobs over that delivery's lines, and over raw to rebuild the cleaned
    table. Cells are parsed, gates worked out and stored tables looked up for all runs at once.

    After a reset, raw is replaced by the whole feed in one pass (see ``catch_up``), with the same result
    for each delivery as if it had been loaded alone.
    """
    if reset_pending(store, spark, source):
        return [(r["file_id"], RunResult(
            INCREMENTAL, r["status"], r["error"], r["rows_processed"], r["watermark_before"], r["watermark_after"], r["delta_rows"],
            run_id=r["run_id"])) for r in catch_up(spark, lines, deliveries, store, source).orderBy("arrived_at", "file_id").collect()]
    staged = stage_by_arrival_day(lines, deliveries, f"{store.root}/landing/by_arrival_day")
    state, store = checkpoints.read_checkpoint(store.read_log(spark), source), store.held()
    _, gates = _gates(lines, deliveries, state["watermark"])
    order = gates.orderBy("arrived_at", "file_id").withColumn("arrival_day", utc_day(F.col("arrived_at"))).drop("arrived_at")
    results = []
    for row in order.collect():
        delivery = row.asDict()
        day_lines = staged.where(F.col("arrival_day") == F.lit(delivery["arrival_day"]))
        result = run_delivery(spark, day_lines, delivery, store, source, refresh, state=state)
        state = result.state
        results.append((delivery["file_id"], result))
    return results


def _gates(lines: DataFrame, deliveries: DataFrame, mark: int) -> tuple[DataFrame, DataFrame]:
    """How often each accepted delivery holds each id; and for every delivery the numbers by which its incremental run is
    judged, when all are run in order of arrival from the checkpoint ``mark``: the rows of its delta, those beyond the
    first of their id, its largest id, and the checkpoint before and after. They follow from the ids alone (see
    ``marks_by_delivery``)."""
    checks = feed_src.header_checks(deliveries).join(deliveries.select("file_id", "arrived_at"), "file_id")
    accepted = checks.where("accepted").select("file_id", "arrived_at")
    ids = lines.where("id IS NOT NULL").join(accepted, "file_id").groupBy("file_id", "id").agg(F.count(F.lit(1)).alias("copies"))
    checkpoint_root(lines.sparkSession)
    ids = ids.checkpoint(eager=True)
    reach = ids.groupBy("file_id").agg(F.max("id").alias("largest_id"), F.max(F.when(F.col("copies") > 1, F.col("id"))).alias("repeated_id"))
    marks = marks_by_delivery(checks.select("file_id", "arrived_at").join(reach, "file_id", "left"), mark)
    marks = marks.checkpoint(eager=True)
    delta = ids.join(marks, "file_id").where(F.col("id") > F.col("watermark_before")).groupBy("file_id").agg(
        F.sum("copies").alias("delta_rows"), F.sum(F.col("copies") - 1).alias("surplus"), F.max("id").alias("largest_id"))
    return ids, checks.join(marks, "file_id").join(delta, "file_id", "left").select(
        "file_id", "arrived_at", "accepted", "missing", F.coalesce("delta_rows", F.lit(0)).alias("delta_rows"), F.coalesce("surplus", F.lit(0)).alias("surplus"),
        "largest_id", "watermark_before", "watermark_after")


def catch_up(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore,
             source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load all waiting deliveries in one pass, with the outcome of one incremental run for each in order of
    arrival: the same raw batches, statuses, cleaned table and checkpoint, in a number of Spark jobs that does
    not grow with the deliveries. Returns one row per delivery, which the run log gets too.

    Every run's start follows from the ids alone (see ``_gates``), so the lines of all passing
    deliveries are written together, each under its own ``batch_lo``. As in single runs the checkpoint comes
    last: a pass that fails is run again and replaces its batches.

    After a reset the pass starts from 0 and replaces raw. Ids that arrived too late to pass the checkpoint are
    then loaded as well, from the latest delivery that holds them, so no id of a passing delivery is lost.
    Readers turn to the new table when it is complete; if no delivery passes, the old one stays."""
    started, reload = _now(), reset_pending(store, spark, source)
    state = checkpoints.read_checkpoint(store.read_log(spark), source)
    ids, gates = _gates(lines, deliveries, state["watermark"])
    passed = F.col("watermark_after") > F.col("watermark_before")
    error = F.when(~F.col("accepted"), feed_src.missing_columns_error(F.col("missing"))).when(
        ~passed & (F.col("delta_rows") > 0), F.concat(F.lit("Found "), F.col("surplus"), F.lit(" duplicate IDs")))
    runs = gates.withColumn("error", error).select(
        "file_id", "arrived_at", F.expr("uuid()").alias("run_id"),
        F.when(F.col("error").isNotNull(), FAILED).when(passed, SUCCESS).otherwise(NO_NEW_DATA).alias("status"), "error",
        "delta_rows", "watermark_before", "watermark_after").withColumn(
        "rows_processed", F.when(F.col("status") != FAILED, F.col("delta_rows"))).checkpoint(eager=True)

    mark = runs.agg(F.max("watermark_after")).first()[0]
    if mark is not None and mark > state["watermark"]:
        sound = runs.where(F.col("status") != FAILED).select("file_id", "arrived_at", "status", "watermark_before")
        waiting = lines.join(sound.withColumnRenamed("watermark_before", "batch_lo"), "file_id")
        conformed = ["id", "file_id", "line_no", *feed_src.conformed_cells(), "batch_lo"]
        fresh = (F.col("status") == SUCCESS) & (F.col("id") > F.col("batch_lo"))
        if reload:
            rows = waiting.select(*conformed, "arrived_at", "status")
            loaded = ids.join(sound.where(F.col("status") == SUCCESS), "file_id").where(F.col("id") > F.col("watermark_before")).select("id")
            late = rows.where(F.col("id").isNotNull() & ~fresh).join(loaded, "id", "left_anti")
            late = clean.keep_latest(late, ["id"], _latest_delivery()).withColumn("batch_lo", F.lit(0).cast("bigint"))
            store.replace_raw(rows.where(fresh).withColumn("load_kind", F.lit(DELTA)).unionByName(late.withColumn("load_kind", F.lit(FULL))))
        else:
            store.write_raw_batches(waiting.where(fresh), conformed)
        _rebuild_clean(spark, store)
        store.append_log(checkpoints.advance_row(spark, None, mark, source, state=state))
    store.append_runs(runs.select(
        F.col("run_id").alias("id"), F.lit(INCREMENTAL).alias("pipeline_name"), F.lit(started).alias("start_time"), F.lit(_now()).alias("end_time"),
        "status", "rows_processed", F.concat(F.lit("ValueError: "), "error").alias("error_message")))
    return runs


def _latest_delivery() -> list:
    return [F.col(c).desc_nulls_last() for c in ("arrived_at", "file_id", "line_no")]


def incremental_load_all(spark: SparkSession, lines: DataFrame, deliveries: DataFrame,
                         store: LoadStore, source: str = DEFAULT_SOURCE) -> RunResult:
    """One incremental run over every accepted delivery at once."""
    conformed = feed_src.feed_ingest(lines, deliveries)
    return incremental_run(spark, conformed, store, source, reload=reset_pending(store, spark, source))


def load_entry(spark: SparkSession, mode: str, lines: DataFrame, deliveries: DataFrame,
               store: LoadStore, source: str = DEFAULT_SOURCE) -> RunResult:
    """Run one load in the chosen mode ('snapshot' or 'incremental') and return its outcome;
    a failure is reported as a FAILED result, never as a silent success."""
    if mode == "snapshot":
        try:
            return snapshot_load(spark, lines, deliveries, store, source)
        except Exception as exc:
            return RunResult(SNAPSHOT, FAILED, f"{type(exc).__name__}: {exc}")
    if mode == "incremental":
        try:
            return incremental_load_all(spark, lines, deliveries, store, source)
        except Exception as exc:
            return RunResult(INCREMENTAL, FAILED, f"{type(exc).__name__}: {exc}")
    raise ValueError(f"unknown load mode {mode!r}; use 'snapshot' or 'incremental'")


def reset_checkpoint(spark: SparkSession, store: LoadStore, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Append a reset of the source's checkpoint to 0 and return the appended row. The next
    incremental run then starts from 0 and replaces the raw table with the whole feed."""
    row = checkpoints.reset_row(spark, store.read_log(spark), source)
    store.append_log(row)
    return row


def repair_raw(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore,
               source: str = DEFAULT_SOURCE) -> None:
    """Replace raw by a table with one row per id, and rebuild the cleaned table from it. Rows without an
    id all stay. The source's checkpoint stays.

    Of rows that share an id the last written one stays, in its own batch, so that a retried load
    still replaces it. Delivered ids at or below the checkpoint that raw lacks are added with the rows
    of full loads, which no later increment touches; of several lines the latest delivery's last one
    counts."""
    mark = checkpoints.read_checkpoint(store.read_log(spark), source)["watermark"]
    raw = store.read_raw(spark, "load_kind")
    last = [F.col(c).desc_nulls_last() for c in ("inserted_at", "batch_lo", "load_kind", "file_id", "line_no")]
    kept = clean.keep_latest(raw.where("id IS NOT NULL"), ["id"], last).unionByName(raw.where("id IS NULL"))
    skipped = feed_src.feed_ingest(lines, deliveries, ["arrived_at"]).where(F.col("id") <= F.lit(mark)).join(
        raw.select("id"), "id", "left_anti")
    added = clean.keep_latest(skipped, ["id"], _latest_delivery()).drop("arrived_at")
    added = added.withColumns({"batch_lo": F.lit(0).cast("bigint"), "inserted_at": F.current_timestamp(), "load_kind": F.lit(FULL)})
    store.seed_raw(kept.unionByName(added))
    _rebuild_clean(spark, store)


def load_changes(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load new and changed rows from all accepted deliveries, late ones included, and return for each delivery how many
    of its ids were new, changed and unchanged when it was applied in order of arrival.

    Of an id's lines in one delivery the last counts, of its stored rows the last written one. The delivery's
    values replace the stored ones where any differs. All records of an id meet in one small group, so deliveries
    need not be applied one by one; they are compared by two hashes of their values. Raw is replaced by a table with one
    row per id, plus the rows without an id; rows whose values stay keep their batch and write time. Then the cleaned
    table follows and the checkpoint rises to the largest loaded id, if that is above it."""
    raw = store.read_raw(spark, "load_kind")

    def records(rows: DataFrame, step: int, time: str, *later: str) -> DataFrame:
        # A stored row comes before all delivered ones; ``_load`` is what an id takes one record from.
        return rows.where("id IS NOT NULL").withColumns({
            "_order": F.struct(F.col(time).alias("time"), *(F.col(c).cast("bigint").alias(f"then{i}") for i, c in enumerate(later))),
            "_load": F.struct(F.lit(step).alias("step"), (F.col("file_id") if step else F.lit(None).cast("bigint")).alias("file_id"))})

    delivered = feed_src.feed_ingest(lines, deliveries, ["arrived_at"]).withColumns({
        "batch_lo": F.lit(0).cast("bigint"), "inserted_at": F.current_timestamp(), "load_kind": F.lit(FULL)})
    both = records(raw, 0, "inserted_at", "batch_lo", "file_id", "line_no").unionByName(
        records(delivered, 1, "arrived_at", "file_id", "line_no", "line_no").drop("arrived_at"))
    missing = [F.col(c).isNull() for c in BUSINESS_COLUMNS]
    values = F.struct(F.xxhash64(*BUSINESS_COLUMNS, *missing).alias("a"), F.xxhash64(*missing, *BUSINESS_COLUMNS).alias("b"))

    by_id = Window.partitionBy("id").orderBy("_load.step", "_order")
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = both.withColumns({"_values": values, "_next": F.lead("_load").over(by_id)}).where(~F.col("_next").eqNullSafe(F.col("_load")))
    ends = F.struct("_load.step", "_values")
    steps = steps.withColumns({"_before": F.lag("_values").over(by_id), "_first": F.first(ends).over(whole), "_last": F.last(ends).over(whole)})
    is_stored, same = F.col("_load.step") == 0, F.col("_first._values") == F.col("_last._values")
    stays = F.when(is_stored, same).otherwise(F.col("_next").isNull() & ~((F.col("_first.step") == 0) & same))
    change = F.when(F.col("_before").isNull(), "new").when(F.col("_before") != F.col("_values"), "changed").otherwise("unchanged")
    # Only rows that stay keep their values.
    path = f"{store.root}/staging/changes/{uuid.uuid4().hex}"
    steps.where(stays | ~is_stored).select(
        F.when(~is_stored, F.col("id")).alias("loaded_id"), "_load.file_id", change.alias("change"), F.when(stays, F.struct(*raw.columns)).alias("row")
    ).write.parquet(path)
    steps = spark.read.parquet(path)

    counts = steps.where("loaded_id IS NOT NULL").groupBy("file_id").agg(
        *(F.count_if(F.col("change") == c).alias(f"{c}_ids") for c in ("new", "changed", "unchanged")), F.max("loaded_id").alias("largest_id"))
    result = feed_src.accepted_deliveries(deliveries).join(counts, "file_id", "left").select(
        "file_id", *(F.coalesce(f"{c}_ids", F.lit(0)).alias(f"{c}_ids") for c in ("new", "changed", "unchanged")), "largest_id").checkpoint(eager=True)

    store.seed_raw(steps.where("row IS NOT NULL").select("row.*").unionByName(raw.where("id IS NULL")))
    _rebuild_clean(spark, store)
    row = checkpoints.advance_row(spark, store.read_log(spark), result.agg(F.max("largest_id")).first()[0], source)
    if row is not None:
        store.append_log(row)
    return result.drop("largest_id")


def recall_file(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore, file_name: str) -> DataFrame:
    """Take back a delivered file: every id that its deliveries hold leaves raw, and the SKUs whose cleaned row came from
    one fall back to their latest remaining record. Returns these SKUs with the removed and the restored id (null if
    nothing is left of the SKU).

    The checkpoint stays, so later increments do not bring the file back. Both tables are replaced by new versions;
    a recall that breaks off is simply run again."""
    named = deliveries.where(F.col("file_name") == F.lit(file_name))
    ids = lines.join(feed_src.accepted_deliveries(named), "file_id").select("id").distinct().checkpoint(eager=True)
    if ids.count() <= SENT_IDS:  # then neither table is shuffled to find them
        ids = F.broadcast(ids)
    raw, cleaned = store.read_raw(spark, "load_kind"), store.read_clean(spark)
    left = raw.join(ids, "id", "left_anti")
    removed = cleaned.join(ids, "id", "left_semi").select("sku", F.col("id").alias("recalled_id")).checkpoint(eager=True)
    if removed.count() <= SENT_IDS:
        removed = F.broadcast(removed)
    affected = clean.fill_text(left).join(removed, "sku", "left_semi")
    restored = clean.analytics_clean(affected).checkpoint(eager=True)
    store.seed_raw(left)
    store.write_clean(cleaned.join(removed, "sku", "left_anti").unionByName(restored))
    return removed.join(restored.select("sku", F.col("id").alias("restored_id")), "sku", "left")


def extend_product_history(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore) -> None:
    """Apply deliveries to the stored product history. Applying them one by one in order of arrival, or
    again, gives the same history."""
    records = history.delivery_records(feed_src.feed_ingest(lines, deliveries), deliveries)
    store.write_history(history.extend_history(store.read_history(spark), records))


def summarise_deliveries(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LoadStore) -> DataFrame:
    """Store a summary of each accepted delivery that has none yet, reading only their lines, and return all
    stored summaries."""
    known = read_or_empty(spark, store.summaries_path, SUMMARY_SCHEMA)
    fresh = deliveries.join(known.select("file_id"), "file_id", "left_anti").checkpoint(eager=True)
    if not fresh.isEmpty():
        found = summaries(feed_src.feed_ingest(lines, fresh), feed_src.accepted_deliveries(fresh))
        found.select(*SUMMARY_SCHEMA.fieldNames()).write.mode("append").parquet(store.summaries_path)
    return read_or_empty(spark, store.summaries_path, SUMMARY_SCHEMA)


def quarantine_load(spark: SparkSession, accepted_lines: DataFrame, store: LoadStore) -> int:
    """Write quarantined lines with their reasons, then load only the other lines into raw as a
    full batch. Both outputs come from one tagging projection; returns the loaded row count."""
    loadable, quarantined = quality.split_quarantine(accepted_lines)
    quarantined.write.mode("overwrite").parquet(store.quarantine_path)
    written = Observation("loadable")
    conformed = loadable.select("id", "file_id", "line_no", *feed_src.conformed_cells())
    store.overwrite_raw(conformed.observe(written, F.count(F.lit(1)).alias("rows")), batch_lo=0)
    return written.get["rows"]


def _filled_sql(source: str, extra: str = "") -> str:
    from shelfline.contract import BUSINESS_COLUMNS, TEXT_COLUMNS, spark_type
    from pyspark.sql import types as T
    cols = ", ".join(
        f"COALESCE({c}, 'UNKNOWN') AS {c}" if c in TEXT_COLUMNS
        else f"COALESCE({c}, {'0.0' if spark_type(c) == T.DoubleType() else '0'}) AS {c}"
        for c in BUSINESS_COLUMNS
    )
    return f"SELECT id{extra}, {cols} FROM ({source})"


def _current_mark_sql(source: str = DEFAULT_SOURCE) -> str:
    return (
        f"COALESCE((SELECT last_processed_id FROM watermark_log WHERE table_name = '{source}' "
        "ORDER BY version DESC LIMIT 1), 0)"
    )


def _equivalent_sql() -> dict[str, str]:
    from shelfline.operators.clean import ANALYTICS_CLEAN_SQL
    from shelfline.sources.feed import FEED_INGEST_SQL
    cols = ", ".join(CLEAN_COLUMNS)
    mark = _current_mark_sql()
    delta = f"SELECT * FROM ({FEED_INGEST_SQL}) WHERE id > {mark}"
    with_arrival = f"SELECT f.*, h.arrived_at FROM ({FEED_INGEST_SQL}) f JOIN feed_headers h USING (file_id)"
    snapshot = (
        f"SELECT {cols} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY id DESC NULLS LAST, "
        f"arrived_at DESC NULLS LAST, line_no DESC NULLS LAST) AS rn FROM "
        f"({_filled_sql(with_arrival, ', arrived_at, line_no')})) WHERE rn = 1"
    )
    upsert = (
        f"SELECT {cols} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY id DESC NULLS LAST, origin) AS rn "
        f"FROM (SELECT *, 0 AS origin FROM ({ANALYTICS_CLEAN_SQL}) UNION ALL "
        f"SELECT *, 1 AS origin FROM ({_filled_sql(delta)}))) WHERE rn = 1"
    )
    hwm = (
        f"SELECT {mark} AS watermark_before, COALESCE(MAX(id), {mark}) AS high_water_mark, "
        f"COUNT(*) AS delta_rows FROM ({delta})"
    )
    repair = (
        f"SELECT {cols} FROM raw_supply QUALIFY id IS NULL OR ROW_NUMBER() OVER (PARTITION BY id ORDER BY inserted_at DESC) = 1 "
        f"UNION ALL SELECT {cols} FROM ({with_arrival}) WHERE id <= {mark} AND id NOT IN (SELECT id FROM raw_supply WHERE id IS NOT NULL) "
        "QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1"
    )
    both = ", ".join(("product_type", "number_of_products_sold", "revenue_generated", "price", "defect_rates"))
    metrics = (
        "SELECT product_type, COUNT(*) AS total_orders, CAST(SUM(number_of_products_sold) AS BIGINT) AS total_products_sold, "
        "SUM(revenue_generated) AS total_revenue, AVG(price) AS avg_price, AVG(defect_rates) AS avg_defect_rate "
        f"FROM (SELECT {both} FROM raw_supply UNION ALL SELECT {both} FROM ({delta})) GROUP BY product_type"
    )
    return {"metrics": metrics, "snapshot": snapshot, "upsert": upsert, "delta": delta, "high_water_mark": hwm, "repair": repair}


# Equivalent SQL (DuckDB) of the deterministic load results.
SNAPSHOT_LOAD_SQL = _equivalent_sql()["snapshot"]
CLEAN_TABLE_UPSERT_SQL = _equivalent_sql()["upsert"]
INCREMENTAL_DELTA_SQL = _equivalent_sql()["delta"]
HIGH_WATER_MARK_SQL = _equivalent_sql()["high_water_mark"]
RAW_REPAIR_SQL = _equivalent_sql()["repair"]
METRICS_BY_BATCH_SQL = _equivalent_sql()["metrics"]
