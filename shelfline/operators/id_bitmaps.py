"""Which ids each raw batch holds, as bitmaps, to find delivered ids that raw lacks without reading raw.

A bitmap covers a range of 32,768 ids in one batch. Bitmaps are exact, take a bit per id where ids
are dense, and are stored by batch, so that a new or retried batch writes only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_bitmaps(raw: DataFrame) -> DataFrame:
    """One row per batch and range of ids (``bucket``), with the batch's ids in it as ``ids``. Rows without an id
    are left out."""
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy("batch_lo", F.bitmap_bucket_number("id").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))
    )


def write_id_bitmaps(batches: DataFrame, path: str) -> None:
    """Store the bitmaps of whole raw batches, replacing those of the same batches and no others."""
    (
        id_bitmaps(batches).repartition("batch_lo").write.partitionBy("batch_lo")
        .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    )


def without_loaded_ids(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The rows whose id is in no batch, rows without an id included."""
    loaded = bitmaps.groupBy(F.col("bucket").alias("_bucket")).agg(F.bitmap_or_agg("ids").alias("_ids"))
    place = F.bitmap_bit_position("id")
    byte = F.conv(F.hex(F.substring("_ids", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_loaded = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.join(loaded, F.bitmap_bucket_number("id") == F.col("_bucket"), "left").where(~is_loaded).drop("_bucket", "_ids")
