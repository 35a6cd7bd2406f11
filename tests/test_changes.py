"""Loading changed rows and taking files back, on made-up deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators import checkpoints, clean
from shelfline.plans import loads
from shelfline.sources import feed

from helpers import CONTRACT_HEADER, deliveries, feed_rows

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _feed(spark):
    # (file, line, id, sku, price): file 2 repeats file 1 with other prices, file 3 is late, file 4 has no lines.
    rows = [(1, 1, 10, "A", "1"), (1, 2, 11, "B", "2"), (1, 3, 12, None, "3"), (2, 1, 10, "A", "1.0"), (2, 2, 11, "B", "9"), (2, 3, 11, "B", "8"),
            (2, 4, 13, "A", None), (3, 1, 5, "C", "4"), (3, 2, 10, "A", "7"), (3, 3, None, "D", "1")]
    lines = feed_rows(spark, [{"file_id": f, "line_no": n, "id": i, "sku": s, "price": p} for f, n, i, s, p in rows])
    names = {1: "a.csv", 2: "b.csv", 3: "a.csv", 4: "d.csv"}
    return lines, deliveries(spark, [(f, n, T0 + dt.timedelta(days=f), CONTRACT_HEADER) for f, n in names.items()])


def _values(df):
    return sorted(((r.id, r.sku, r.price) for r in df.collect()), key=repr)


def test_changed_rows_replace_stored_ones(spark, store):
    lines, d = _feed(spark)
    store.overwrite_raw(feed.feed_ingest(lines, d).where("file_id = 1 AND line_no < 3"))
    got = loads.load_changes(spark, lines, d, store)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0, 2), (2, 1, 1, 1), (3, 1, 1, 0), (4, 0, 0, 0)]
    want = [(5, "C", 4.0), (10, "A", 7.0), (11, "B", 8.0), (12, None, 3.0), (13, "A", None)]
    assert _values(store.read_raw(spark)) == sorted(want, key=repr)
    assert _values(store.read_clean(spark)) == _values(clean.analytics_clean(store.read_raw(spark)))
    assert checkpoints.read_checkpoint(store.read_log(spark))["watermark"] == 13
    rows = sorted(map(tuple, store.read_raw(spark).collect()), key=repr)
    again = loads.load_changes(spark, lines, d, store)
    assert again.agg(F.sum("new_ids")).first()[0] == 0
    assert sorted(map(tuple, store.read_raw(spark).collect()), key=repr) == rows


def test_recalled_file_leaves_no_trace(spark, store):
    lines, d = _feed(spark)
    store.overwrite_raw(feed.feed_ingest(lines, d).where("file_id < 3").dropDuplicates(["id"]).unionByName(feed.feed_ingest(lines, d).where("id IS NULL")))
    store.write_clean(clean.analytics_clean(store.read_raw(spark)))
    store.append_log(checkpoints.set_row(spark, store.read_log(spark), 13))
    got = loads.recall_file(spark, lines, d, store, "b.csv")
    assert sorted(map(tuple, got.collect())) == [("A", 13, None), ("B", 11, None)]
    for _ in range(2):
        assert sorted((r.id for r in store.read_raw(spark).collect()), key=str) == [12, None]
        assert _values(store.read_clean(spark)) == _values(clean.analytics_clean(store.read_raw(spark)))
        assert checkpoints.read_checkpoint(store.read_log(spark))["watermark"] == 13
        assert loads.recall_file(spark, lines, d, store, "b.csv").count() == 0
    assert loads.recall_file(spark, lines, d, store, "a.csv").first()["sku"] == "UNKNOWN"


def test_recall_restores_the_record_before(spark, store):
    lines, d = _feed(spark)
    loads.catch_up(spark, lines.where("file_id != 2 OR line_no IN (2, 4)"), d, store)
    single = lines.where("file_id = 2 AND line_no = 4")
    got = loads.recall_file(spark, single, d, store, "b.csv")
    assert list(map(tuple, got.collect())) == [("A", 13, 10)]
