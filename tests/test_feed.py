import datetime as dt

from shelfline.contract import BUSINESS_COLUMNS, display_name
from shelfline.sources import feed

from helpers import CONTRACT_HEADER, deliveries, feed_rows

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def test_display_names():
    assert display_name("number_of_products_sold") == "Number of products sold"
    assert display_name("sku") == "SKU"
    assert display_name("price") == "Price"


def test_header_checks(spark):
    display = [display_name(c) for c in BUSINESS_COLUMNS]
    aliased = ["number_products_sold" if c == "number_of_products_sold" else c for c in BUSINESS_COLUMNS]
    shuffled = list(reversed(display)) + ["Notes"]
    spaced = [" Price" if h == "Price" else h for h in display]
    short = [h for h in display if h not in ("Price", "Routes")]
    d = deliveries(spark, [
        (1, "a.csv", T0, display), (2, "b.csv", T0, aliased), (3, "c.csv", T0, shuffled),
        (4, "d.csv", T0, spaced), (5, "e.csv", T0, short),
    ])
    got = {r["file_id"]: r for r in feed.header_checks(d).collect()}
    assert got[1]["accepted"] and got[1]["missing"] == [] and got[1]["extra"] == []
    assert got[2]["accepted"]
    assert got[3]["accepted"] and got[3]["extra"] == ["Notes"]
    assert not got[4]["accepted"] and got[4]["missing"] == ["price"] and got[4]["extra"] == [" Price"]
    assert got[5]["missing"] == ["price", "routes"]
    cells = feed.header_cells(d).where("file_id = 4 and header_position = 3").first()
    assert (cells["header"], cells["column_name"]) == (" Price", " Price")
    assert feed.missing_columns_message(["price"]) == "Colunas ausentes no CSV: ['price']"


def test_feed_ingest_keeps_repeats_and_drops_rejected(spark):
    # Made-up delivered lines with a repeated line, a missing-token SKU and unparseable numbers.
    lines = feed_rows(spark, [
        {"id": 1, "file_id": 1, "line_no": 1, "sku": " SKU-1", "price": " 4.50 ", "availability": "1e3",
         "notes": "made-up note"},
        {"id": 1, "file_id": 1, "line_no": 1, "sku": " SKU-1", "price": " 4.50 ", "availability": "1e3",
         "notes": "made-up note"},
        {"id": 2, "file_id": 1, "line_no": 2, "sku": "NA", "price": "oops", "availability": "3.7"},
        {"id": 3, "file_id": 2, "line_no": 1, "sku": "SKU-3", "price": "1"},
    ])
    d = deliveries(spark, [(1, "a.csv", T0, CONTRACT_HEADER), (2, "b.csv", T0, CONTRACT_HEADER[1:])])
    rows = sorted(feed.feed_ingest(lines, d).collect(), key=lambda r: (r["id"], r["line_no"]))
    assert "notes" not in feed.feed_ingest(lines, d).columns
    assert [r["id"] for r in rows] == [1, 1, 2]
    assert rows[0]["sku"] == " SKU-1" and rows[0]["price"] == 4.5 and rows[0]["availability"] == 1000
    assert rows[2]["sku"] is None and rows[2]["price"] is None and rows[2]["availability"] is None


def test_header_with_a_null_cell(spark):
    headers = [display_name(c) for c in BUSINESS_COLUMNS if c != "routes"] + [None]
    d = deliveries(spark, [(1, "a.csv", T0, headers)])
    [row] = feed.header_checks(d).collect()
    assert not row["accepted"] and row["missing"] == ["routes"] and row["extra"] == [None]
