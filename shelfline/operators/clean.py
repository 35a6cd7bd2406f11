"""Cleaning: fills, negative values, staging, and keeping the latest row per key.

Keeping the latest row is ``row_number() == 1`` over a window per key. Spark plans this with a
partial group limit before the shuffle, so each map task forwards at most one row per key and a
hot key (one SKU can hold a large share of all rows) does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.contract import (
    BUSINESS_COLUMNS,
    CLEAN_COLUMNS,
    KEY_COLUMNS,
    NON_NEGATIVE_COLUMNS,
    NUMERIC_COLUMNS,
    STAGING_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN_TEXT,
    spark_type,
)


def _zero_for(column: str) -> Column:
    return F.lit(0.0) if isinstance(spark_type(column), T.DoubleType) else F.lit(0).cast("bigint")


def fill_numeric(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Missing numbers become 0 (0.0 in fractional columns); present columns only."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c), _zero_for(c)) for c in present})


def fill_text(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Missing text becomes 'UNKNOWN', the key included; present columns only."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN_TEXT)) for c in present})


def fill_numeric_zero(raw: DataFrame) -> DataFrame:
    """id, inserted_at and the fifteen numeric columns with missing values as 0."""
    return fill_numeric(raw.select("id", "inserted_at", *NUMERIC_COLUMNS))


def fill_text_unknown(raw: DataFrame) -> DataFrame:
    """id, inserted_at and the nine text columns with missing values as 'UNKNOWN'."""
    return fill_text(raw.select("id", "inserted_at", *TEXT_COLUMNS))


def non_negative(c: str) -> Column:
    """The value, or null when it is below zero."""
    return F.when(F.col(c) >= 0, F.col(c)).otherwise(F.lit(None).cast(spark_type(c))).alias(c)


def null_negatives(raw: DataFrame) -> DataFrame:
    """id, inserted_at, price, shipping_costs and manufacturing_costs with negatives as null."""
    return raw.select("id", "inserted_at", *[non_negative(c) for c in NON_NEGATIVE_COLUMNS])


def staging_clean(raw: DataFrame) -> DataFrame:
    """Staging view: thirteen columns of every raw row, negative prices and costs as null."""
    return raw.select(
        *[non_negative(c) if c in NON_NEGATIVE_COLUMNS else F.col(c) for c in STAGING_COLUMNS]
    )


def staging_null_price(raw: DataFrame) -> DataFrame:
    """Staged rows whose price is missing: it was negative or never given."""
    return staging_clean(raw).where(F.col("price").isNull())


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order``. Null keys form one group."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def raw_recency() -> list[Column]:
    """Newest first: the larger source id wins, then the later write."""
    return [F.col("id").desc_nulls_last(), F.col("inserted_at").desc_nulls_last()]


def dedup_keep_last(raw: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """The latest whole row per SKU, without fills: id and the 24 business columns."""
    return keep_latest(raw, keys, raw_recency()).select(*CLEAN_COLUMNS)


def analytics_clean(raw: DataFrame, keys: list[str] = KEY_COLUMNS,
                    recency: list[Column] | None = None) -> DataFrame:
    """Cleaned table: fills first, then the latest row per SKU, so rows whose key was missing
    collapse into one 'UNKNOWN' row."""
    filled = fill_text(fill_numeric(raw))
    return keep_latest(filled, keys, recency or raw_recency()).select(*CLEAN_COLUMNS)


def upsert_clean(clean: DataFrame, batch: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """Merge a batch into the cleaned table by key: a batch row replaces the stored row when its
    id is larger, ties keep the stored row, new keys are inserted. The batch gets the same fills.
    """
    stored = clean.select(*CLEAN_COLUMNS).withColumn("_origin", F.lit(0))
    incoming = fill_text(fill_numeric(batch.select(*CLEAN_COLUMNS))).withColumn("_origin", F.lit(1))
    merged = stored.unionByName(incoming)
    return keep_latest(merged, keys, [F.col("id").desc_nulls_last(), F.col("_origin")]).select(
        *CLEAN_COLUMNS
    )


def clean_table_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The stored cleaned table against a fresh rebuild: one row per SKU of either, 'missing' from the
    stored table, 'extra' in it, 'drifted' where any column differs (a null from every value), else
    'current', with the ids on both sides."""
    sides = [df.select("sku", F.struct("id", *[c for c in BUSINESS_COLUMNS if c != "sku"]).alias(name))
             for df, name in ((stored, "_stored"), (rebuilt, "_rebuilt"))]
    state = (
        F.when(F.col("_stored").isNull(), F.lit("missing"))
        .when(F.col("_rebuilt").isNull(), F.lit("extra"))
        .when(F.col("_stored").eqNullSafe(F.col("_rebuilt")), F.lit("current"))
        .otherwise(F.lit("drifted"))
    )
    return sides[0].join(sides[1], "sku", "full").select(
        "sku", state.alias("state"), F.col("_stored.id").alias("stored_id"), F.col("_rebuilt.id").alias("raw_id"))


FILL_NUMERIC_ZERO_SQL = (
    "SELECT id, inserted_at, "
    + ", ".join(
        f"COALESCE({c}, {'0.0' if spark_type(c) == T.DoubleType() else '0'}) AS {c}"
        for c in NUMERIC_COLUMNS
    )
    + " FROM raw_supply"
)

FILL_TEXT_UNKNOWN_SQL = (
    "SELECT id, inserted_at, "
    + ", ".join(f"COALESCE({c}, 'UNKNOWN') AS {c}" for c in TEXT_COLUMNS)
    + " FROM raw_supply"
)

NULL_NEGATIVES_SQL = """
SELECT id, inserted_at,
       CASE WHEN price < 0 THEN NULL ELSE price END AS price,
       CASE WHEN shipping_costs < 0 THEN NULL ELSE shipping_costs END AS shipping_costs,
       CASE WHEN manufacturing_costs < 0 THEN NULL ELSE manufacturing_costs END AS manufacturing_costs
FROM raw_supply
"""

STAGING_CLEAN_SQL = """
SELECT sku, product_type, supplier_name, location, transportation_modes, routes,
       CASE WHEN price < 0 THEN NULL ELSE price END AS price,
       CASE WHEN shipping_costs < 0 THEN NULL ELSE shipping_costs END AS shipping_costs,
       CASE WHEN manufacturing_costs < 0 THEN NULL ELSE manufacturing_costs END AS manufacturing_costs,
       number_of_products_sold, revenue_generated, defect_rates, stock_levels
FROM raw_supply
"""

STAGING_NULL_PRICE_SQL = f"SELECT * FROM ({STAGING_CLEAN_SQL}) s WHERE price IS NULL"

DEDUP_KEEP_LAST_SQL = (
    "SELECT "
    + ", ".join(CLEAN_COLUMNS)
    + " FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY id DESC NULLS LAST, "
    "inserted_at DESC NULLS LAST) AS rn FROM raw_supply) WHERE rn = 1"
)

_FILLED_RAW_SQL = (
    "SELECT id, inserted_at, "
    + ", ".join(
        f"COALESCE({c}, 'UNKNOWN') AS {c}" if c in TEXT_COLUMNS
        else f"COALESCE({c}, {'0.0' if spark_type(c) == T.DoubleType() else '0'}) AS {c}"
        for c in BUSINESS_COLUMNS
    )
    + " FROM raw_supply"
)

ANALYTICS_CLEAN_SQL = (
    "SELECT "
    + ", ".join(CLEAN_COLUMNS)
    + f" FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY id DESC NULLS LAST, "
    f"inserted_at DESC NULLS LAST) AS rn FROM ({_FILLED_RAW_SQL}) f) WHERE rn = 1"
)

CLEAN_TABLE_DRIFT_SQL = (
    "SELECT COALESCE(s.sku, r.sku) AS sku, CASE WHEN s.sku IS NULL THEN 'missing' WHEN r.sku IS NULL THEN 'extra' WHEN "
    + " OR ".join(f"s.{c} IS DISTINCT FROM r.{c}" for c in CLEAN_COLUMNS if c != "sku")
    + " THEN 'drifted' ELSE 'current' END AS state, s.id AS stored_id, r.id AS raw_id "
    f"FROM clean_supply s FULL JOIN ({ANALYTICS_CLEAN_SQL}) r ON s.sku = r.sku"
)
