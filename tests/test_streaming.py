"""A stream of landed deliveries, stopped midway and restarted, loads each delivery once."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.contract import FEED_SCHEMA

from helpers import CONTRACT_HEADER, deliveries

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _land(folder, seq, file_id, ids):
    cols = {f.name: [None] * len(ids) for f in FEED_SCHEMA.fields}
    cols["id"], cols["file_id"], cols["line_no"] = ids, [file_id] * len(ids), list(range(1, len(ids) + 1))
    cols["sku"] = [f"S{(i or 0) % 4}" for i in ids]
    cols["product_type"] = ["haircare" if (i or 0) % 2 else "skincare" for i in ids]
    cols["price"] = [str(i) for i in ids]
    types = {"bigint": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(f.name, types.get(f.dataType.simpleString(), pa.string())) for f in FEED_SCHEMA.fields])
    path = f"{folder}/{seq:04d}.parquet"
    pq.write_table(pa.table(cols, schema=schema), path)
    os.utime(path, (1_700_000_000 + seq, 1_700_000_000 + seq))


def test_redelivered_lines_pass_once_within_a_week(spark, store):
    from shelfline.streaming import redeliveries

    landing, out = f"{store.root}/landing", f"{store.root}/lines"
    os.makedirs(landing)
    # File a comes at once, after 7 days, again a day later and after 16 days; file b holds the same lines.
    days = {1: ("a.csv", 0), 2: ("b.csv", 1), 3: ("a.csv", 7), 4: ("a.csv", 8), 5: ("a.csv", 16)}
    d = deliveries(spark, [(f, name, T0 + dt.timedelta(days=day), CONTRACT_HEADER) for f, (name, day) in days.items()])
    for seq in (1, 2, 3):
        _land(landing, seq, seq, [10, None] if seq < 3 else [10, 11])
    redeliveries.redelivery_stream(spark, landing, d, out, f"{store.root}/cp", per_trigger=2)
    seen = [(r.file_id, r.line_no, r.id) for r in redeliveries.read_lines(spark, out).collect()]
    assert sorted(seen) == [(1, 1, 10), (1, 2, None), (2, 1, 10), (2, 2, None), (3, 2, 11)]
    _land(landing, 4, 4, [10, 11])
    _land(landing, 5, 5, [10, 11])
    redeliveries.redelivery_stream(spark, landing, d, out, f"{store.root}/cp", per_trigger=1)
    seen = [(r.file_id, r.line_no, r.id) for r in redeliveries.read_lines(spark, out).collect()]
    assert sorted(seen)[5:] == [(4, 1, 10), (5, 1, 10), (5, 2, 11)]


def _first_batch(checkpoint):
    with open(f"{checkpoint}/sources/0/0", encoding="utf-8") as log:
        return sum(line.startswith("{") for line in log)
