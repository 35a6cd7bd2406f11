"""A table in Z-order holds the same rows, and lookups by either column need few of its files."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfline.operators.clustering import clustered


def _files_to_read(folder, column, value):
    """Files whose statistics do not rule the value out."""
    needed = 0
    for name in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        at = meta.schema.names.index(column)
        groups = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        needed += any(s.min <= value <= s.max for s in groups if s.has_min_max)
    return needed


def test_lookups_by_both_columns_skip_files(spark, tmp_path):
    rows = spark.range(6400).select("id", F.when(F.col("id") % 50 != 0, F.format_string("S%05d", F.abs(F.xxhash64("id")) % 5000)).alias("sku"))
    clustered(rows, ["id", "sku"], 16).write.parquet(str(tmp_path / "z"))
    back = spark.read.parquet(str(tmp_path / "z"))
    assert back.exceptAll(rows).count() == 0 and back.count() == 6400
    assert len(glob.glob(f"{tmp_path}/z/*.parquet")) == 16
    for i, sku in ((5, "S00005"), (3200, "S02500"), (6390, "S04990")):
        assert _files_to_read(tmp_path / "z", "id", i) <= 8 and _files_to_read(tmp_path / "z", "sku", sku) <= 8


def test_null_and_missing_rows(spark):
    rows = spark.createDataFrame([(None, None), (1, None)], "id long, sku string")
    assert clustered(rows, ["id", "sku"]).count() == 2
    assert clustered(rows.limit(0), ["id", "sku"]).count() == 0
