"""Product history, applied one delivery at a time and all at once."""

import datetime as dt

from pyspark.sql import functions as F

from shelfline.plans import loads
from shelfline.plans.store import LoadStore

from helpers import CONTRACT_HEADER, deliveries, feed_rows

T0 = dt.datetime(2026, 5, 1)


def _feed(spark):
    def line(i, file_id, line_no, sku, place):
        return {"id": i, "file_id": file_id, "line_no": line_no, "sku": sku, "product_type": "skincare", "location": place}

    # Made-up lines: a move, a late line, a return, a location that goes missing, and a missing SKU.
    lines = feed_rows(spark, [
        line(1, 1, 1, "A", "Rome"), line(2, 1, 2, "A", "Oslo"), line(3, 1, 3, None, "Rome"), line(None, 1, 4, "A", "Bonn"),
        line(9, 2, 1, "A", "Oslo"), line(10, 2, 2, "B", None),
        line(5, 3, 1, "A", "Bonn"), line(11, 3, 2, "B", None),
        line(12, 4, 1, "A", "Rome"), line(13, 4, 2, "B", "Rome"), line(14, 4, 3, None, "Oslo"),
    ])
    return lines, deliveries(spark, [(f, f"{f}.csv", T0 + dt.timedelta(days=f), CONTRACT_HEADER) for f in range(1, 5)])


def _rows(store, spark):
    rows = store.read_history(spark).drop("last_id", "product_type", "supplier_name").collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_versions(spark, store):
    lines, d = _feed(spark)
    loads.extend_product_history(spark, lines, d, store)
    day = {f: r["arrived_at"] for f, r in ((r["file_id"], r) for r in d.collect())}
    want = [("A", 1, "Oslo", day[1], day[4], False), ("A", 2, "Rome", day[4], None, True),
            ("B", 1, None, day[2], day[4], False), ("B", 2, "Rome", day[4], None, True),
            (None, 1, "Rome", day[1], day[4], False), (None, 2, "Oslo", day[4], None, True)]
    assert _rows(store, spark) == sorted(want, key=repr)

    single = LoadStore(f"{store.root}/single")
    for f in (1, 2, 3, 4, 2):  # the second one comes again
        loads.extend_product_history(spark, lines, d.where(F.col("file_id") == f), single)
    assert _rows(single, spark) == _rows(store, spark)
