import datetime as dt

from pyspark.sql import functions as F
from shelfline.plans import views
from shelfline.sources.csv import read_delivery_folder

from helpers import CONTRACT_HEADER, deliveries, feed_rows


def _raw(spark, n=5):
    from shelfline.sources import feed
    lines = feed_rows(spark, [{"id": i, "file_id": 1, "line_no": i, "sku": f"S{i % 3}", "product_type": "skincare",
                               "price": str(i - 2), "location": "Loc", "supplier_name": "Sup"} for i in range(1, n + 1)])
    d = deliveries(spark, [(1, "a.csv", dt.datetime(2026, 5, 1), CONTRACT_HEADER)])
    return feed.feed_ingest(lines, d)


def test_views_follow_raw_overwrite(spark, store):
    store.overwrite_raw(_raw(spark, 5))
    counts = {r["view_name"]: r["row_count"] for r in views.publish_views(spark, store, f"{store.root}/catalog").collect()}
    assert counts["staging.supply_chain_clean"] == 5 and counts["analytics.dim_location"] == 1
    assert spark.table("staging.supply_chain_clean").where("price IS NULL").count() == 1
    store.overwrite_raw(_raw(spark, 9))
    assert spark.table("analytics.fact_supply_chain").count() == 9
    # Publishing again replaces the views, and a table holding a view name is dropped first.
    spark.sql("DROP VIEW analytics.dim_location")
    spark.range(3).write.saveAsTable("analytics.dim_location")
    counts = {r["view_name"]: r["row_count"] for r in views.publish_views(spark, store).collect()}
    assert counts["analytics.dim_location"] == 1


def test_csv_folder(spark, tmp_path):
    header = ",".join(CONTRACT_HEADER)
    blank = [""] * 24
    # Made-up delivery cells: a quoted comma, doubled quotes, a quoted line break, spaces kept.
    first = list(blank)
    first[1], first[14], first[0] = "SKU-1", '"Lisbon, PT"', ' skincare '
    second = list(blank)
    second[1], second[14], second[2] = "NA", '"say ""hi"""', "N/A"
    third = list(blank)
    third[1], third[14] = "SKU-3", '"two\nlines"'
    (tmp_path / "17.csv").write_text(
        header + "\n" + ",".join(first) + "\n\n" + ",".join(second) + "\n" + ",".join(third) + "\n", encoding="utf-8")
    (tmp_path / "18.csv").write_text(header + "\n", encoding="utf-8")
    rows = sorted(read_delivery_folder(spark, str(tmp_path)).collect(), key=lambda r: repr(r["sku"]))
    assert [r["file_id"] for r in rows] == [17, 17, 17]
    got = {r["sku"]: (r["location"], r["product_type"], r["price"]) for r in rows}
    assert got == {"SKU-1": ("Lisbon, PT", " skincare ", None), None: ('say "hi"', None, None),
                   "SKU-3": ("two\nlines", None, None)}


def test_load_delivery_csv_renames_and_checks(spark, tmp_path):
    import pytest

    from shelfline.contract import display_name
    from shelfline.sources.csv import load_delivery_csv
    from shelfline.sources.feed import RejectedDelivery

    header = [display_name(c) for c in reversed(CONTRACT_HEADER)] + ["Notes"]
    header = ["number_products_sold" if h == "Number of products sold" else h for h in header]
    # Made-up delivery cells with a padded price, an exponent and a fraction in whole columns.
    cells = {h: "" for h in header}
    cells.update({"SKU": "SKU-9", "Price": " 12.50 ", "Availability": "1e3", "number_products_sold": "3.7",
                  "Location": "NA", "Notes": "made-up note"})
    (tmp_path / "d.csv").write_text(",".join(header) + "\n" + ",".join(cells[h] for h in header) + "\n",
                                    encoding="utf-8")
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "31.csv").write_text((tmp_path / "d.csv").read_text(encoding="utf-8"), encoding="utf-8")
    [row] = load_delivery_csv(spark, [str(tmp_path / "d" / "31.csv")]).collect()
    assert list(row.asDict()) == ["file_id"] + CONTRACT_HEADER and row["file_id"] == 31
    assert (row["sku"], row["price"], row["availability"], row["number_of_products_sold"], row["location"]) == (
        "SKU-9", 12.5, 1000, None, None)
    bad = [h for h in header if h not in ("Price", "Routes")]
    (tmp_path / "e.csv").write_text(",".join(bad) + "\n" + ",".join("1" for _ in bad) + "\n", encoding="utf-8")
    with pytest.raises(RejectedDelivery, match=r"Colunas ausentes no CSV: \['price', 'routes'\]"):
        load_delivery_csv(spark, str(tmp_path / "e.csv"))


def test_load_delivery_csv_reads_each_file_by_its_own_header(spark, tmp_path):
    import csv

    import pytest

    from shelfline.sources.csv import load_delivery_csv
    from shelfline.sources.feed import RejectedDelivery

    turned = CONTRACT_HEADER[5:] + CONTRACT_HEADER[:5]
    # Made-up headers: another order, extra columns (one with a line break in its name), repeated names and a missing column.
    headers = {
        1: CONTRACT_HEADER, 2: turned, 3: ["Notes"] + turned, 4: ["Line\nbreak"] + CONTRACT_HEADER,
        5: CONTRACT_HEADER + ["SKU"], 6: [c for c in turned if c != "routes"],
    }
    for file_id, header in headers.items():
        with open(tmp_path / f"{file_id}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows([header, [f"{file_id}" if c == "price" else f"a {c},\n{file_id}" for c in header]])
    rows = load_delivery_csv(spark, str(tmp_path), skip_rejected=True).collect()
    assert sorted((r["file_id"], r["price"], r["sku"], r["routes"]) for r in rows) == [
        (i, float(i), f"a sku,\n{i}", f"a routes,\n{i}") for i in (1, 2, 3, 4)]
    with pytest.raises(RejectedDelivery):
        load_delivery_csv(spark, str(tmp_path))


def test_stored_column_of_another_type_is_an_error(spark, tmp_path):
    import pytest

    from shelfline.contract import RAW_SCHEMA
    from shelfline.sources.tables import SchemaMismatch, raw_typed_scan

    rows = spark.createDataFrame([], RAW_SCHEMA)
    rows.withColumn("price", F.col("price").cast("string")).write.parquet(f"{tmp_path}/raw_supply.parquet")
    with pytest.raises(SchemaMismatch, match="price: stored string, declared double"):
        raw_typed_scan(spark, str(tmp_path))
