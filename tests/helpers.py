"""Small builders shared by the tests."""

from __future__ import annotations

from shelfline.contract import BUSINESS_COLUMNS, FEED_SCHEMA


def feed_rows(spark, rows: list[dict]):
    """Delivered lines from dicts: missing business cells are null text."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(full, FEED_SCHEMA)


def deliveries(spark, items: list[tuple]):
    """feed_headers rows from (file_id, file_name, arrived_at, headers)."""
    return spark.createDataFrame(
        [(f, n, a, h, 100) for f, n, a, h in items],
        "file_id long, file_name string, arrived_at timestamp, headers array<string>, byte_size long",
    )


CONTRACT_HEADER = list(BUSINESS_COLUMNS)
