"""Readers for the stored tables, each checked against its declared schema.

A folder of tables holds one Parquet table per name (``<folder>/<name>.parquet``). Reading by
name keeps the readers independent of where the tables live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfline.contract import (
    CHECKPOINT_SCHEMA,
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    RAW_SCHEMA,
    REGISTRATION_SCHEMA,
    RUN_SCHEMA,
)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "supply_feed": FEED_SCHEMA,
    "feed_headers": DELIVERY_SCHEMA,
    "raw_supply": RAW_SCHEMA,
    "watermark_log": CHECKPOINT_SCHEMA,
    "source_registry": REGISTRATION_SCHEMA,
    "load_runs": RUN_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than declared."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    return type(stored) is type(declared)


def conform_to_schema(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on an absent column or another
    stored type instead of converting silently. Extra stored columns are left out."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))
    return df.select(*schema.fieldNames())


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table by name, checked against its declared schema when it has one."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = DECLARED_SCHEMAS.get(name)
    return conform_to_schema(df, schema, name) if schema is not None else df


def raw_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed raw table as stored: id, batch_lo, inserted_at and the 24 business columns."""
    return read_table(spark, tables_dir, "raw_supply")
