"""Results do not depend on how many shuffle partitions Spark uses."""

import pytest

from shelfline import tasks

NAMES = ["analytics_clean", "quality_report_by_file", "sku_type_conflicts", "row_ordinal", "load_reconciliation"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", NAMES)
def test_partition_count_does_not_change_results(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(getattr(tasks, name)(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(getattr(tasks, name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
