"""Every operator on an empty table, on rows of nulls and repeats, and beside columns with clashing names."""

import pytest
from pyspark.sql import functions as F

from shelfline.llm import (
    exact_dedup,
    language_id,
    language_model,
    licenses,
    mixing,
    near_dedup,
    order_minhash,
    packing,
    repeated_passages,
    sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WHOLE = {
    "exact": exact_dedup.duplicate_groups,
    "near": near_dedup.near_duplicate_groups,
    "passages": repeated_passages.without_repeats,
    "licenses": licenses.license_findings,
    "order": order_minhash.edited_fingerprints,
    "sizes": mixing.mixed_sizes,
    "model": lambda d: language_model.scored(d.withColumn("held_out", F.lit(False))),
}
FILTERS = {
    "language": language_id.identified,
    "copies": exact_dedup.without_copies,
    "groups": near_dedup.one_of_each_group,
    "mix": mixing.mixed,
    "batches": packing.training_batches,
    "shards": sharding.sharded,
}


@pytest.mark.parametrize("name", [*WHOLE, *FILTERS])
def test_empty_table(spark, name):
    assert (WHOLE | FILTERS)[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", [*WHOLE, *FILTERS])
def test_nulls_repeats_and_clashing_columns(spark, name):
    rows = [(None, None, None, None, None)] * 2 + [(1, "same words here", "en", "a", 1)] * 3 + [(2, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for extra in ("key", "fp", "digest", "size", "target", "root", "part", "words", "shard", "kept", "pick"):
        docs = docs.withColumn(extra, F.lit("clash"))
    out = (WHOLE | FILTERS)[name](docs)
    if name in WHOLE:
        assert out.count() == len(rows)
    else:
        assert set(docs.columns) <= set(out.columns) and {r.doc_id for r in out.collect()} <= {None, 1, 2}
