"""Loading all deliveries in one pass against loading them one by one, on made-up feeds."""

import datetime as dt
import random

import pytest

from shelfline.operators import checkpoints
from shelfline.plans import loads
from shelfline.plans.store import LoadStore

from helpers import CONTRACT_HEADER, deliveries, feed_rows

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _feed(spark, seed):
    """Made-up deliveries: rising ids, with late, repeated and missing ones, a rejected header and an empty file."""
    draw, rows, heads, top = random.Random(seed), [], [], 0
    for f in range(1, 8):
        ids = [max(1, top + draw.randint(-6, 8)) for _ in range(draw.randint(1, 5))] if f != 4 else []
        ids = list(dict.fromkeys(ids)) if draw.random() < 0.6 else ids
        top = max([top, *ids])
        rows += [{"id": i, "file_id": f, "line_no": n, "sku": f"S{(i or 0) % 7}", "price": str(f)} for n, i in enumerate([*ids, None][:6], 1)]
        heads.append((f, f"{f}.csv", T0 + dt.timedelta(hours=f // 2), CONTRACT_HEADER[1:] if f == 6 else CONTRACT_HEADER))
    return feed_rows(spark, rows), deliveries(spark, heads)


def _state(spark, store):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    return (rows(store.read_raw(spark).drop("inserted_at")), rows(store.read_clean(spark)),
            checkpoints.read_checkpoint(store.read_log(spark))["watermark"])


@pytest.mark.parametrize("seed", [33])
def test_one_pass_equals_single_runs(spark, store, seed):
    lines, d = _feed(spark, seed)
    single = LoadStore(store.root + "-single")
    want = [(f, r.status, r.error, r.delta_rows, r.rows_processed, r.watermark_before, r.watermark_after)
            for f, r in loads.replay_deliveries(spark, lines, d, single)]
    columns = ["file_id", "status", "error", "delta_rows", "rows_processed", "watermark_before", "watermark_after"]
    got = loads.catch_up(spark, lines, d, store).orderBy("arrived_at", "file_id").select(*columns)
    assert [tuple(r) for r in got.collect()] == want
    assert {s for _, s, *_ in want} == {"SUCCESS", "FAILED", "SUCCESS: No new data"}
    assert _state(spark, store) == _state(spark, single)

    def logged(s):
        return sorted((r.pipeline_name, r.status, str(r.rows_processed), str(r.error_message)) for r in s.read_runs(spark).collect())

    assert logged(store) == logged(single)
    before = _state(spark, store)
    loads.catch_up(spark, lines, d, store)
    assert _state(spark, store) == before


def test_reset_with_repeated_ids_loses_nothing(spark, store):
    lines, d = _feed(spark, 33)
    runs = loads.replay_deliveries(spark, lines, d, store)
    loads.reset_checkpoint(spark, store)
    again = loads.replay_deliveries(spark, lines, d, store)
    assert [f for f, _ in again] == [f for f, _ in runs]
    failed = {f for f, r in again if r.status == "FAILED"}
    delivered = {r.id for r in lines.collect() if r.id is not None and r.file_id not in failed}
    ids = [r.id for r in store.read_raw(spark).collect()]
    assert sorted(ids) == sorted(delivered)
    assert not loads.reset_pending(store, spark)


def test_reload_that_breaks_off_leaves_the_old_table(spark, store, monkeypatch):
    lines, d = _feed(spark, 33)
    loads.replay_deliveries(spark, lines, d, store)
    loads.reset_checkpoint(spark, store)
    before = _state(spark, store)

    def broken(*args):
        raise OSError("made-up storage failure")

    monkeypatch.setattr(LoadStore, "_turn_to", broken)
    with pytest.raises(OSError):
        loads.catch_up(spark, lines, d, store)
    monkeypatch.undo()
    assert _state(spark, store) == before and loads.reset_pending(store, spark)


@pytest.mark.parametrize("load", ["entry", "replay", "catch_up"])
def test_null_checkpoint_keeps_stored_rows(spark, store, load):
    """An earlier mark above 0 and a null newest one are no reset."""
    from pyspark.sql import functions as F

    lines, d = _feed(spark, 3)
    stored = loads.feed_src.feed_ingest(lines, d).limit(4).withColumn("id", F.lit(1000) + F.col("line_no"))
    store.overwrite_raw(stored)
    log = checkpoints.set_row(spark, store.read_log(spark), 900)
    store.append_log(log)
    store.append_log(log.withColumns({"version": F.col("version") + 1, "last_processed_id": F.lit(None).cast("long")}))
    first = lines.where("file_id = 1").dropDuplicates(["id"])
    run = {"entry": lambda: loads.load_entry(spark, "incremental", first, d, store),
           "replay": lambda: loads.replay_deliveries(spark, first, d, store), "catch_up": lambda: loads.catch_up(spark, first, d, store)}
    run[load]()
    assert store.read_raw(spark).where("id > 1000").count() == 4
    assert store.read_raw(spark).where("id <= 1000").count() == first.where("id IS NOT NULL").count()


def test_batches_work_out_their_columns_once(spark, store):
    from pyspark.sql import functions as F

    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def name(i):
        calls.add(1)
        return f"S{i}"

    rows = spark.range(50).withColumn("batch_lo", F.col("id") % 3)
    store.write_raw_batches(rows, ["id", "batch_lo", name("id").alias("sku")])
    assert calls.value == 50
    assert {(r.id, r.batch_lo, r.sku) for r in store.read_raw(spark).collect()} == {(i, i % 3, f"S{i}") for i in range(50)}
