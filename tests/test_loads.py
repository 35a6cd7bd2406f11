"""Load jobs over a small made-up feed of three deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators import checkpoints, clean, run_metrics
from shelfline.plans import loads
from shelfline.plans.store import LoadStore
from shelfline.sources import feed

from helpers import CONTRACT_HEADER, deliveries, feed_rows

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _line(i, file_id, line_no, sku, price="1.5"):
    return {"id": i, "file_id": file_id, "line_no": line_no, "sku": sku, "product_type": "skincare",
            "price": price, "availability": "3"}


def _feed(spark):
    # Made-up lines: a negative and an unparseable price, a null id and a null SKU.
    lines = feed_rows(spark, [
        _line(1, 1, 1, "A"), _line(2, 1, 2, "B"), _line(3, 1, 3, "A", "-2"),
        _line(4, 2, 1, "B"), _line(5, 2, 2, "C", "oops"), _line(None, 2, 3, "D"),
        _line(6, 3, 1, "A"), _line(7, 3, 2, None),
    ])
    d = deliveries(spark, [(1, "a.csv", T0, CONTRACT_HEADER), (2, "b.csv", T0 + dt.timedelta(days=1), CONTRACT_HEADER),
                           (3, "c.csv", T0 + dt.timedelta(days=2), CONTRACT_HEADER)])
    return lines, d


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_twice_is_stable(spark, store):
    lines, d = _feed(spark)
    first = loads.snapshot_load(spark, lines, d, store)
    clean1 = _rows(store.read_clean(spark))
    second = loads.snapshot_load(spark, lines, d, store)
    assert first.status == second.status == "SUCCESS" and first.rows_processed == 8
    assert _rows(store.read_clean(spark)) == clean1
    assert store.read_raw(spark).count() == 8
    assert store.read_runs(spark).count() == 2
    assert checkpoints.read_checkpoint(store.read_log(spark))["watermark"] == 7
    skus = {r["sku"]: r["id"] for r in store.read_clean(spark).collect()}
    # The null-id line of D is kept (null ids rank lowest), the null SKU becomes UNKNOWN.
    assert skus == {"A": 6, "B": 4, "C": 5, "D": None, "UNKNOWN": 7}


def test_increments_equal_one_full_load(spark, store):
    lines, d = _feed(spark)
    results = loads.replay_deliveries(spark, lines, d, store)
    assert [r.status for _, r in results] == ["SUCCESS"] * 3
    assert [r.watermark_after for _, r in results] == [3, 5, 7]
    full = clean.analytics_clean(
        feed.feed_ingest(lines, d).where(F.col("id").isNotNull()).withColumn("inserted_at", F.current_timestamp())
    )
    assert _rows(store.read_clean(spark)) == _rows(full)
    # A rerun finds nothing new and changes nothing.
    again = loads.replay_deliveries(spark, lines, d, store)
    assert [r.status for _, r in again] == ["SUCCESS: No new data"] * 3
    assert store.read_raw(spark).count() == 7


def test_retried_batch_replaces_itself(spark, store):
    lines, d = _feed(spark)
    conformed = feed.feed_ingest(lines, d)
    store.write_raw_batch(conformed.where("id > 3"), batch_lo=3)
    store.write_raw_batch(conformed.where("id > 3"), batch_lo=3)
    assert store.read_raw(spark).count() == 4


def test_gate_failure_writes_nothing(spark, store):
    lines, d = _feed(spark)
    dup = feed.feed_ingest(lines, d).where("file_id = 1")
    dup = dup.unionByName(dup)
    result = loads.incremental_run(spark, dup, store)
    assert result.status == "FAILED" and result.error == "Found 3 duplicate IDs"
    assert store.read_raw(spark).count() == 0 and store.read_log(spark).count() == 0
    [rate] = run_metrics.quality_gate_pass_rate(store.read_runs(spark)).collect()
    assert (rate["gate_failures"], rate["pass_rate"]) == (1, 0.0)


def test_large_delivery_is_staged_by_many_tasks(spark, tmp_path):
    lines = feed_rows(spark, [_line(i, 1, i, f"S{i}") for i in range(1, 4001)])
    d = deliveries(spark, [(1, "a.csv", T0, CONTRACT_HEADER)])
    # Adaptive execution would join partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        staged = loads.stage_by_arrival_day(lines, d, str(tmp_path / "staged"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert staged.count() == 4000
    assert len(staged.inputFiles()) > 1


def test_reset_reloads_everything(spark, store):
    lines, d = _feed(spark)
    loads.replay_deliveries(spark, lines, d, store)
    row = loads.reset_checkpoint(spark, store).first()
    assert row["last_processed_id"] == 0
    result = loads.incremental_load_all(spark, lines, d, store)
    assert result.status == "SUCCESS" and result.rows_processed == 7
    assert store.read_raw(spark).count() == 7
    assert {r["batch_lo"] for r in store.read_raw(spark).collect()} == {0}


def test_rejected_delivery_fails_with_missing_columns(spark, store):
    lines, _ = _feed(spark)
    d = deliveries(spark, [(1, "a.csv", T0, CONTRACT_HEADER[2:])])
    [(file_id, result)] = loads.replay_deliveries(spark, lines, d, store)
    assert result.status == "FAILED"
    assert result.error == "Colunas ausentes no CSV: ['product_type', 'sku']"


def test_upsert_merge_rules(spark, store):
    from shelfline.contract import CLEAN_COLUMNS
    from shelfline.plans.store import CLEAN_SCHEMA

    def row(i, sku, price):
        values = {c: None for c in CLEAN_COLUMNS}
        values.update({"id": i, "sku": sku, "price": price, "product_type": "skincare"})
        return tuple(values[c] for c in CLEAN_COLUMNS)

    stored = spark.createDataFrame([row(5, "A", 1.0), row(9, "B", 2.0)], CLEAN_SCHEMA)
    store.write_clean(clean.fill_text(clean.fill_numeric(stored)))
    batch = spark.createDataFrame([row(5, "A", 7.0), row(10, "B", 3.0), row(8, "B", 4.0), row(11, "C", None),
                                   row(12, None, 5.0)], CLEAN_SCHEMA)
    loads.upsert_clean_table(spark, store, batch)
    got = {r["sku"]: (r["id"], r["price"]) for r in store.read_clean(spark).collect()}
    assert got == {"A": (5, 1.0), "B": (10, 3.0), "C": (11, 0.0), "UNKNOWN": (12, 5.0)}


def test_snapshot_quality_is_advisory_unless_asked(spark, store):
    import pytest

    from shelfline.operators.quality import GateFailure

    lines, d = _feed(spark)
    assert loads.snapshot_load(spark, lines, d, store).status == "SUCCESS"
    report = store.read_quality(spark).first()
    assert report["quality_status"] == "FAIL"
    strict = store.__class__(store.root + "-strict")
    with pytest.raises(GateFailure):
        loads.snapshot_load(spark, lines, d, strict, fail_on_quality=True)
    assert strict.read_raw(spark).count() == 0
    assert [r["status"] for r in strict.read_runs(spark).collect()] == ["FAILED"]


def test_unreadable_checkpoint_log_is_an_error(spark, store, tmp_path):
    import os

    import pytest

    os.makedirs(store.log_path)
    # A made-up file that is not Parquet, standing in for a damaged log.
    with open(f"{store.log_path}/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        checkpoints.read_checkpoint(store.read_log(spark))


def test_retry_after_failure_between_writes(spark, store, monkeypatch):
    """A run that dies after writing its raw batch but before advancing the checkpoint is simply
    run again: the batch is replaced, not added twice, and the checkpoint then advances."""
    import pytest

    lines, d = _feed(spark)
    first = feed.feed_ingest(lines, d).where("file_id = 1")
    assert loads.incremental_run(spark, first, store).status == "SUCCESS"
    second = feed.feed_ingest(lines, d).where("file_id = 2")

    def broken_write(self, df):
        raise OSError("made-up storage failure")

    monkeypatch.setattr(LoadStore, "write_clean", broken_write)
    with pytest.raises(OSError):
        loads.incremental_run(spark, second, store)
    monkeypatch.undo()
    assert checkpoints.read_checkpoint(store.read_log(spark))["watermark"] == 3
    assert store.read_raw(spark).count() == 5

    retried = loads.incremental_run(spark, second, store)
    assert retried.status == "SUCCESS" and retried.watermark_after == 5
    ids = sorted(r["id"] for r in store.read_raw(spark).collect())
    assert ids == [1, 2, 3, 4, 5]
    assert [r["status"] for r in store.read_runs(spark).orderBy("start_time").collect()] == ["SUCCESS", "FAILED", "SUCCESS"]


def test_raw_overwrite_twice_leaves_one_copy(spark, store):
    lines, d = _feed(spark)
    conformed = feed.feed_ingest(lines, d)
    store.write_raw_batch(conformed.where("id > 5"), batch_lo=5)
    store.overwrite_raw(conformed)
    first = _rows(store.read_raw(spark).drop("inserted_at"))
    store.overwrite_raw(conformed)
    assert _rows(store.read_raw(spark).drop("inserted_at")) == first
    assert {r["batch_lo"] for r in store.read_raw(spark).collect()} == {0}
    assert store.read_raw(spark).count() == 8


def test_increment_from_zero_keeps_stored_rows(spark, store):
    """Without a stored checkpoint, rows of earlier full loads stay beside the increment."""
    lines, d = _feed(spark)
    conformed = feed.feed_ingest(lines, d)
    store.overwrite_raw(conformed.where("file_id = 1"))
    before = store.read_raw(spark).count()
    later = conformed.where("file_id = 2")
    assert loads.incremental_run(spark, later, store).status == "SUCCESS"
    assert store.read_raw(spark).count() == before + later.where("id > 0").count()


def test_replay_after_a_reset_loses_and_doubles_nothing(spark, store):
    lines, d = _feed(spark)
    loads.replay_deliveries(spark, lines, d, store)
    rows = _rows(store.read_raw(spark).select("id", "file_id", "line_no"))
    loads.reset_checkpoint(spark, store)
    results = loads.replay_deliveries(spark, lines, d, store)
    assert [(f, r.status) for f, r in results] == [(1, "SUCCESS"), (2, "SUCCESS"), (3, "SUCCESS")]
    assert {r.status for _, r in loads.replay_deliveries(spark, lines, d, store)} == {"SUCCESS: No new data"}
    assert _rows(store.read_raw(spark).select("id", "file_id", "line_no")) == rows


def test_failed_write_leaves_the_cleaned_table(spark, store):
    import pytest
    from pyspark.sql import functions as F

    lines, d = _feed(spark)
    loads.replay_deliveries(spark, lines, d, store)
    before = store.read_clean(spark)
    rows = _rows(before)
    with pytest.raises(Exception):
        store.write_clean(before.withColumn("price", F.raise_error(F.lit("made-up failure")).cast("double")))
    assert _rows(store.read_clean(spark)) == rows


def test_failed_write_leaves_the_raw_table(spark, store):
    import pytest

    lines, d = _feed(spark)
    conformed = feed.feed_ingest(lines, d)
    store.overwrite_raw(conformed)
    rows = _rows(store.read_raw(spark))
    with pytest.raises(Exception):
        store.overwrite_raw(conformed.withColumn("price", F.raise_error(F.lit("made-up failure")).cast("double")))
    assert _rows(store.read_raw(spark)) == rows


def test_repair_then_increments_keep_the_added_rows(spark, store):
    lines, d = _feed(spark)
    conformed = feed.feed_ingest(lines, d)
    # Deliveries 1 and 3 are loaded, 2 comes late; the last load wrote its batch, but not its checkpoint.
    loads.incremental_run(spark, conformed.where("file_id = 1"), store)
    store.write_raw_batch(conformed.where("id = 6"), batch_lo=3)
    store.append_log(checkpoints.set_row(spark, store.read_log(spark), 6))
    store.write_raw_batch(conformed.where("id = 7"), batch_lo=6)
    store.append_log(checkpoints.set_row(spark, store.read_log(spark), 6))
    for _ in range(2):
        loads.repair_raw(spark, lines, d, store)
        assert sorted(r["id"] for r in store.read_raw(spark).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert checkpoints.read_checkpoint(store.read_log(spark))["watermark"] == 6
    assert {r["sku"] for r in store.read_clean(spark).collect()} == {"A", "B", "C", "UNKNOWN"}
    assert loads.incremental_load_all(spark, lines, d, store).rows_processed == 1
    assert sorted(r["id"] for r in store.read_raw(spark).collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_repair_keeps_all_rows_without_an_id(spark, store):
    lines, d = _feed(spark)
    lines = lines.unionByName(feed_rows(spark, [_line(None, 2, 4, "E"), _line(None, 2, 5, "F")]))
    loads.snapshot_load(spark, lines, d, store)
    raw, cleaned = _rows(store.read_raw(spark)), _rows(store.read_clean(spark))
    loads.repair_raw(spark, lines, d, store)
    assert _rows(store.read_raw(spark)) == raw and _rows(store.read_clean(spark)) == cleaned


def test_run_log_tells_failed_checks(spark, store):
    lines, _ = _feed(spark)
    d = deliveries(spark, [(1, "a.csv", T0, CONTRACT_HEADER[1:]), (2, "b.csv", T0, CONTRACT_HEADER)])
    loads.replay_deliveries(spark, lines, d, store)
    errors = [r["error_message"] for r in store.read_runs(spark).orderBy("start_time").collect()]
    assert errors == ["ValueError: Colunas ausentes no CSV: ['product_type']", None]


def test_a_run_takes_few_jobs(spark, store):
    d = deliveries(spark, [(f, f"{f}.csv", T0 + dt.timedelta(hours=f), CONTRACT_HEADER) for f in range(1, 7)])
    lines = feed_rows(spark, [{"id": f, "file_id": f, "line_no": 1, "sku": "A", "price": "1"} for f in range(1, 7)])
    jobs = []
    for last in (2, 6):
        spark.sparkContext.setJobGroup(group := f"{store.root}-{last}", "replay")
        results = loads.replay_deliveries(spark, lines.where(F.col("file_id") <= last), d.where(F.col("file_id") <= last), LoadStore(group))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [r.status for _, r in results] == ["SUCCESS"] * last
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    assert (jobs[1] - jobs[0]) / 4 <= 8, jobs


def test_gates_known_beforehand_equal_those_of_each_run(spark, store):
    ids = {1: [1, 2, 3], 2: [2, 3], 3: [3, 5, 5, None], 4: [4, 4, 9], 5: [2, 2, 6], 6: [7, 8, None], 7: [8, 9, 9]}
    d = deliveries(spark, [(f, f"{f}.csv", T0 + dt.timedelta(hours=f), CONTRACT_HEADER) for f in ids])
    lines = feed_rows(spark, [{"id": i, "file_id": f, "line_no": n, "sku": f"S{n}"} for f in ids for n, i in enumerate(ids[f])])
    alone, conformed = LoadStore(f"{store.root}-alone"), feed.feed_ingest(lines, d)

    def outcome(r):
        return r.status, r.error, r.delta_rows, r.rows_processed, r.watermark_before, r.watermark_after

    want = [outcome(loads.incremental_run(spark, conformed.where(F.col("file_id") == f), alone)) for f in ids]
    assert [outcome(r) for _, r in loads.replay_deliveries(spark, lines, d, store)] == want
    assert [w[0] for w in want] == ["SUCCESS", "SUCCESS: No new data", "FAILED", "FAILED", "SUCCESS", "SUCCESS", "FAILED"]
    assert _rows(store.read_clean(spark)) == _rows(alone.read_clean(spark))
