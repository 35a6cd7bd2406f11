"""Tables that are kept up to date piece by piece, on made-up rows: buckets of the cleaned table, sums by raw batch."""

import pytest
from pyspark.sql import functions as F

from shelfline.operators import clean, marts
from shelfline.plans import metric_parts
from shelfline.plans.bucketed_clean import BucketedClean
from shelfline.plans.store import CLEAN_SCHEMA


def _typed(spark, ids, price=1.0):
    """Made-up typed rows: SKU S<id % 40>, with some null keys and values."""
    values = {"sku": F.when(F.col("id") % 11 != 0, F.concat(F.lit("S"), F.col("id") % 40)), "price": F.when(F.col("id") % 3 != 0, F.col("id") * price),
              "product_type": F.when(F.col("id") % 5 != 0, F.concat(F.lit("type "), F.col("id") % 4)), "number_of_products_sold": F.col("id"),
              "revenue_generated": F.col("id") * 2.5, "shipping_costs": F.lit(price), "supplier_name": F.lit("a")}
    return spark.range(*ids).select(*(values.get(f.name, F.col("id") if f.name == "id" else F.lit(None)).cast(f.dataType).alias(f.name)
                                      for f in CLEAN_SCHEMA.fields))


def _rows(df):
    return sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in df.collect()), key=repr)


def test_merge_rewrites_touched_buckets_only(spark, store):
    table = BucketedClean(store.root)
    assert table.read(spark).count() == 0
    first = clean.analytics_clean(_typed(spark, (0, 100)).withColumn("inserted_at", F.current_timestamp()))
    table.replace(first, buckets=16)
    before = {b["bucket"]: b["folder"] for b in table.current(spark)}
    batch = _typed(spark, (95, 98), 7.0).unionByName(_typed(spark, (200, 202), 7.0))
    touched = table.merge(batch)
    after = {b["bucket"]: b["folder"] for b in table.current(spark)}
    assert 0 < len(touched) < 8
    assert {b for b in after if after[b] != before.get(b)} == set(touched)
    assert _rows(table.read(spark)) == _rows(clean.upsert_clean(first, batch))
    state = _rows(table.read(spark))
    table.merge(batch)  # again: nothing changes
    assert table.merge(batch.limit(0)) == [] and _rows(table.read(spark)) == state


def test_failed_merge_leaves_the_buckets(spark, store):
    table = BucketedClean(store.root)
    table.replace(_typed(spark, (1, 10)).where("sku IS NOT NULL"))
    state = _rows(table.read(spark))
    with pytest.raises(Exception):
        table.merge(_typed(spark, (50, 60)).withColumn("price", F.raise_error(F.lit("made-up failure")).cast("double")))
    assert _rows(table.read(spark)) == state


def test_metrics_after_an_append_a_retry_and_a_replacement(spark, store):
    views = {"product_metrics": marts.product_metrics, "supplier_metrics": marts.supplier_metrics, "logistics_metrics": marts.logistics_metrics}

    def check(read):
        assert metric_parts.refresh_metrics(spark, store) == read
        for view, whole in views.items():
            assert _rows(metric_parts.read_metrics(spark, store, view)) == _rows(whole(store.read_raw(spark)))

    store.overwrite_raw(_typed(spark, (0, 100)))
    check([0])
    store.write_raw_batch(_typed(spark, (100, 150)), 99)
    check([99])
    store.write_raw_batch(_typed(spark, (100, 140), 3.0), 99)
    check([99])
    check([])
    store.write_raw_batch(_typed(spark, (150, 160)), 0)  # beside the full load's rows
    check([0])
    store.overwrite_raw(_typed(spark, (500, 600)))
    check([0])
