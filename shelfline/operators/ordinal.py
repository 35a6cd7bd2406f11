"""Dense, 1-based row ordinals in a global order, computed without a single-partition sort.

A global ``row_number()`` without a partition key moves every row into one task. Instead:

1. range-partition the rows on the order keys (Spark samples the keys to pick balanced bounds,
   so even one huge delivery is split over many partitions) and sort within each partition;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are the partition index
   and lower bits the row's position within the sorted partition;
3. write the tagged rows once with a reliable ``checkpoint()`` (range bounds come from sampling
   and may differ between two executions, so the counts and the numbering must read the same
   materialised rows; this also survives the loss of an executor);
4. count rows per partition (one row per partition), turn the counts into offsets with a running
   sum over those few rows, and broadcast the offsets back: ordinal = offset + position + 1.

The offsets table has exactly one row per range partition, a bound the caller fixes. The same
scheme gives running maxima over everything earlier in the order (``with_max_before``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

_POSITION_BITS = 33


def _ranged(rows: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with their range partition
    (``_part``) and position in it (``_pos``), written once with a reliable checkpoint."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys: list[Column] = [F.col(c).asc_nulls_first() for c in order]
    ranged = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    checkpoint_root(spark)
    return ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    ).drop("_mid").checkpoint(eager=True)


def _per_partition_prefix(tagged: DataFrame, value: Column, combine: str, name: str) -> DataFrame:
    """One row per range partition with ``name``: the ``combine`` ('sum' or 'max') of ``value``
    over all earlier partitions. A window over these few rows gives the prefix."""
    per_part = tagged.groupBy("_part").agg(getattr(F, combine)(value).alias("_v"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_part", getattr(F, combine)("_v").over(before).alias(name))


def with_ordinal(rows: DataFrame, order: list[str], partitions: int | None = None,
                 name: str = "ordinal") -> DataFrame:
    """Add a dense ordinal column in the order of ``order`` (ascending, nulls first). Rows that
    tie on every order key get consecutive ordinals in an unspecified order among themselves."""
    tagged = _ranged(rows, order, partitions)
    offsets = _per_partition_prefix(tagged, F.lit(1), "sum", "_offset")
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1
    ).drop("_part", "_pos", "_offset")


def with_max_before(rows: DataFrame, order: list[str], value: str, name: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly before each row in the order
    of ``order`` (null for the first row). Within a range partition a window over that partition
    gives the local part; earlier partitions contribute one broadcast maximum each."""
    tagged = _ranged(rows, order, partitions)
    earlier_parts = _per_partition_prefix(tagged, F.col(value), "max", "_part_before")
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local_before", F.max(value).over(within))
    joined = local.join(F.broadcast(earlier_parts), "_part")
    return joined.withColumn(name, F.greatest("_local_before", "_part_before")).drop(
        "_part", "_pos", "_local_before", "_part_before"
    )


def with_running_total(rows: DataFrame, order: list[str], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``ordinal``, ``name`` (the sum of ``value`` up to and including each row in the order of
    ``order``) and ``total`` (the sum over all rows)."""
    tagged = _ranged(rows, order, partitions)
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.sum("_rows").over(before).alias("_rows_before"), F.sum("_sum").over(before).alias("_sum_before"),
                              F.sum("_sum").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = tagged.withColumn("_local", F.sum(value).over(within)).join(F.broadcast(offsets), "_part")
    return joined.withColumns({
        "ordinal": F.coalesce("_rows_before", F.lit(0)) + F.col("_pos") + 1,
        name: F.col("_local") + F.coalesce("_sum_before", F.lit(0)),
    }).drop("_part", "_pos", "_local", "_rows_before", "_sum_before")


def row_ordinal(feed: DataFrame, deliveries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number every delivered line in delivery order (arrival time, then file id) and line order.
    Lines that share file_id and line_no are identical copies, so their relative order is moot."""
    lines = feed.select("file_id", "line_no", "id").join(
        deliveries.select("file_id", "arrived_at"), "file_id", "left"
    )
    numbered = with_ordinal(lines, ["arrived_at", "file_id", "line_no"], partitions)
    return numbered.select("ordinal", "file_id", "line_no", "id")


ROW_ORDINAL_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY h.arrived_at NULLS FIRST, f.file_id, f.line_no) AS ordinal,
       f.file_id, f.line_no, f.id
FROM supply_feed f LEFT JOIN feed_headers h USING (file_id)
"""
