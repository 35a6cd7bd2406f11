"""The six-row edge case: a repeated key, a missing key, a 'NA' key, an unparseable price,
an empty price and a NaN price."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import clean, marts, quality
from shelfline.sources import feed

from helpers import CONTRACT_HEADER, deliveries, feed_rows

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

# Made-up delivered cells, some deliberately malformed.
EDGE = [
    (1, "A", "x", "10.5"),
    (2, "B", "", "-3"),
    (3, "A", "y", "oops"),
    (4, "", "x", ""),
    (5, "NA", "x", "0"),
    (6, "C", "y", "NaN"),
]


@pytest.fixture()
def conformed(spark):
    lines = feed_rows(spark, [
        {"id": i, "file_id": 1, "line_no": i, "sku": s, "product_type": t, "price": p} for i, s, t, p in EDGE
    ])
    d = deliveries(spark, [(1, "edge.csv", T0, CONTRACT_HEADER)])
    return feed.feed_ingest(lines, d).select("id", "sku", "product_type", "price")


def test_counts(conformed):
    nulls = {r["column_name"]: r["null_count"] for r in quality.null_counts(
        conformed, ["id", "sku", "product_type", "price"]).collect()}
    assert nulls == {"id": 0, "sku": 2, "product_type": 1, "price": 3}
    assert quality.duplicate_key_count(conformed).first().asDict() == {"row_count": 6, "duplicate_count": 2}
    assert quality.invalid_numeric_count(conformed, ["price"]).first()[0] == 3


def test_report(conformed):
    r = quality.quality_report(conformed, columns=["sku", "product_type", "price"], numeric=["price"]).first()
    assert r["quality_status"] == "FAIL"
    assert r["issues"] == [
        "Valores nulos encontrados em algumas colunas.",
        "2 linhas duplicadas baseadas em ['sku'].",
        "3 valores inválidos em colunas numéricas.",
    ]
    assert r["row_count"] == 6 and r["null_counts"] == {"sku": 2, "product_type": 1, "price": 3}


def test_clean_paths(conformed):
    raw = conformed.withColumn("inserted_at", F.current_timestamp())
    staged = raw.withColumns({c: F.lit(None).cast("string") for c in ["supplier_name", "location",
                              "transportation_modes", "routes"]}).withColumns(
        {c: F.lit(None).cast("double") for c in ["shipping_costs", "manufacturing_costs", "revenue_generated",
                                                  "defect_rates"]}).withColumns(
        {c: F.lit(None).cast("bigint") for c in ["number_of_products_sold", "stock_levels"]})
    null_price = {r["sku"] for r in clean.staging_null_price(staged).collect()}
    assert null_price == {"B", "A", None, "C"}
    assert clean.staging_null_price(staged).count() == 4

    filled = clean.fill_text(clean.fill_numeric(raw))
    kept = clean.keep_latest(filled, ["sku"], clean.raw_recency())
    got = sorted((r["id"], r["sku"], r["product_type"], r["price"]) for r in kept.collect())
    assert got == [(2, "B", "UNKNOWN", -3.0), (3, "A", "y", 0.0), (5, "UNKNOWN", "x", 0.0), (6, "C", "y", 0.0)]

    metrics = {r["product_type"]: (r["total_orders"], r["avg_price"]) for r in marts.product_metrics(
        staged.withColumn("price", F.col("price"))).collect()}
    assert metrics == {"x": (3, 5.25), "y": (2, None), None: (1, -3.0)}


GATE_SCHEMA = "id long, file_id long"


def test_gate_reports_one_id_given_three_times(spark):
    batch = spark.createDataFrame([(7, 1), (7, 1), (8, 1), (7, 2)], GATE_SCHEMA)
    with pytest.raises(quality.GateFailure, match="Found 2 duplicate IDs"):
        quality.enforce_gate(batch)


def test_gate_fails_a_null_id_beside_a_repeated_one(spark):
    with pytest.raises(quality.GateFailure):
        quality.enforce_gate(spark.createDataFrame([(None, 1), (4, 1), (4, 1)], GATE_SCHEMA))


def test_gate_judges_each_delivery_by_itself(spark):
    rows = spark.createDataFrame([(1, 1), (1, 1), (2, 3)], GATE_SCHEMA)
    passed = {f: quality.batch_gate(rows.where(F.col("file_id") == f)).first()["passed"] for f in (1, 2, 3)}
    assert passed == {1: False, 2: True, 3: True}
