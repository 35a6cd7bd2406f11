"""Table layout of the load jobs under one root folder, and their Parquet reads and writes.

- ``raw/supply_chain_data``: typed raw rows, partitioned by ``batch_lo`` (the checkpoint the
  writing load started from; 0 for a full load). An incremental batch overwrites only its own
  partition (dynamic partition overwrite), so a retried batch replaces itself. A load that replaces
  the whole table writes a new version beside the old one.
- ``analytics/supply_chain_clean``: the cleaned table, one row per SKU.
- ``analytics/product_history``: dated versions of each SKU's type, supplier and location.
- ``control/*_versions``: which version of a replaced table counts; the old ones stay in place.
- ``control/watermarks``: the append-only checkpoint log.
- ``analytics/pipeline_runs``: one audit record per load run, append-only.
- ``analytics/quality_reports``: quality reports kept by the loads.
- ``analytics/delivery_summaries``: sketches of each delivery's SKUs and numbers, append-only.
- ``analytics/metric_parts``: sums of each raw batch, from which the metrics are made.
- ``staging/quarantine``: delivered lines that cannot load, with their reasons.

There is no UPDATE or MERGE on plain Parquet; state changes are appends or partition
overwrites, and the checkpoint is written last.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.contract import (
    CHECKPOINT_SCHEMA,
    CLEAN_COLUMNS,
    RAW_SCHEMA,
    RUN_RECORD_SCHEMA,
    business_fields,
)

# Raw rows as stored by the loads: the typed raw schema plus the delivery and line a row came
# from (null for rows loaded before lineage was kept).
STORED_RAW_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("file_id", T.LongType(), True), T.StructField("line_no", T.IntegerType(), True)]
)

CLEAN_SCHEMA = T.StructType([T.StructField("id", T.LongType(), True)] + business_fields())

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("reasons", T.ArrayType(T.StringType(), True), True),
    ]
)

# Where the current version of a replaced table lies; the highest version counts.
VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType(), True), T.StructField("folder", T.StringType(), True)])

# Rows of full loads and of increments lie apart, so that an increment from checkpoint 0, or its
# retry, never replaces rows of a full load, which are batch 0 too.
FULL, DELTA = "full", "delta"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
        T.StructField("product_type", T.StringType(), True),
        T.StructField("supplier_name", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("valid_from", T.TimestampType(), True),
        T.StructField("valid_to", T.TimestampType(), True),
        T.StructField("is_current", T.BooleanType(), True),
        T.StructField("last_id", T.LongType(), True),
    ]
)

RAW_COLUMNS = ["batch_lo", "id"] + [f.name for f in business_fields()] + ["inserted_at"]


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def few_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows that the caller holds, without Python work in tasks."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.fieldNames(), r)) for r in rows], to_arrow_schema(schema)), schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; a table never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return _empty(spark, schema)
        raise


def _ensure_raw_schema(spark: SparkSession, path: str) -> None:
    """Give a raw table without data files an empty, typed file in batch 0, so that readers
    that infer the schema from the files (the published SQL views) work on an empty table."""
    if read_or_empty(spark, path, STORED_RAW_SCHEMA).inputFiles():
        return
    body = T.StructType([f for f in STORED_RAW_SCHEMA.fields if f.name != "batch_lo"])
    _empty(spark, body).write.mode("append").parquet(f"{path}/batch_lo=0/load_kind={FULL}")


@dataclass(frozen=True)
class LoadStore:
    """The tables of the load jobs under ``root`` (a shared folder on a cluster)."""

    root: str
    # Last version and folder of each replaced table, for a job that need not look them up each time.
    known: dict[str, tuple[int, str | None]] | None = field(default=None, compare=False, repr=False)

    def held(self) -> LoadStore:
        """This store for a job that alone replaces its tables while it runs: which version counts is looked up once."""
        return LoadStore(self.root, {})

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw/supply_chain_data"

    @property
    def clean_path(self) -> str:
        return f"{self.root}/analytics/supply_chain_clean"

    @property
    def history_path(self) -> str:
        return f"{self.root}/analytics/product_history"

    @property
    def log_path(self) -> str:
        return f"{self.root}/control/watermarks"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/analytics/pipeline_runs"

    @property
    def quality_path(self) -> str:
        return f"{self.root}/analytics/quality_reports"

    @property
    def summaries_path(self) -> str:
        return f"{self.root}/analytics/delivery_summaries"

    def metric_parts_path(self, spark: SparkSession) -> str:
        """Where the sums of the raw batches lie; a raw table that replaced another has its own."""
        return f"{self.root}/analytics/metric_parts/{self._current(spark, 'raw')}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/staging/quarantine"

    def _read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(spark, path, schema)

    # Tables that are replaced whole: a new version is written beside the old one, and readers turn to it
    # only when it is complete. A write that fails leaves the old version in place.

    def _versions(self, table: str) -> str:
        return f"{self.root}/control/{table}_versions"

    def _last(self, spark: SparkSession, table: str) -> tuple[int, str | None]:
        if self.known and table in self.known:
            return self.known[table]
        last = self._read(spark, self._versions(table), VERSION_SCHEMA).agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
        return self._keep(table, (last["version"], last["folder"]) if last else (0, None))

    def _keep(self, table: str, last: tuple[int, str | None]) -> tuple[int, str | None]:
        if self.known is not None:
            self.known[table] = last
        return last

    def _current(self, spark: SparkSession, table: str) -> str | None:
        return self._last(spark, table)[1]

    def _turn_to(self, spark: SparkSession, table: str, folder: str) -> None:
        last = (self._last(spark, table)[0] + 1, folder)
        few_rows(spark, [last], VERSION_SCHEMA).write.mode("append").parquet(self._versions(table))
        self._keep(table, last)

    # Raw table.

    def _raw_version(self, folder: str) -> str:
        return f"{self.raw_path}/load_version={folder}"

    def read_raw(self, spark: SparkSession, *extra: str) -> DataFrame:
        """All stored raw rows, with lineage columns; ``extra`` may name load_kind, which tells rows of
        full loads and of increments apart."""
        schema = T.StructType(STORED_RAW_SCHEMA.fields + [T.StructField(c, T.StringType(), True) for c in extra])
        folder = self._current(spark, "raw")
        return self._read(spark, self._raw_version(folder), schema).select(*schema.fieldNames()) if folder else _empty(spark, schema)

    def raw_relation(self, spark: SparkSession) -> str:
        """The raw table as SQL, for views: each query that reads it sees the rows of that moment, also
        after the table was appended to or replaced."""
        if not self._current(spark, "raw"):
            self.overwrite_raw(_empty(spark, STORED_RAW_SCHEMA))
        return (f"(SELECT * FROM parquet.`{self.raw_path}` WHERE load_version = "
                f"(SELECT max_by(folder, version) FROM parquet.`{self._versions('raw')}`))")

    @staticmethod
    def _raw_rows(rows: DataFrame, batch_lo: int | Column, kind: str | Column) -> DataFrame:
        present = set(rows.columns)
        cols = [
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in STORED_RAW_SCHEMA.fields
            if f.name not in ("batch_lo", "inserted_at")
        ]
        return rows.select(
            *cols, F.lit(batch_lo).cast("bigint").alias("batch_lo"), F.current_timestamp().alias("inserted_at"), F.lit(kind).alias("load_kind")
        ).select(*STORED_RAW_SCHEMA.fieldNames(), "load_kind")

    def _replace_raw(self, rows: DataFrame) -> None:
        spark, folder = rows.sparkSession, f"v{uuid.uuid4().hex}"
        rows.write.partitionBy("batch_lo", "load_kind").parquet(self._raw_version(folder))
        _ensure_raw_schema(spark, self._raw_version(folder))
        self._turn_to(spark, "raw", folder)

    def overwrite_raw(self, rows: DataFrame, batch_lo: int = 0) -> None:
        """Replace the whole raw table, contents and schema, with ``rows`` as one batch."""
        self._replace_raw(self._raw_rows(rows, batch_lo, FULL))

    def write_raw_batch(self, rows: DataFrame, batch_lo: int) -> None:
        """Write ``rows`` as the batch ``batch_lo``: only that partition is replaced, so writing
        the same batch again replaces it instead of adding it twice."""
        self._write_batches(self._raw_rows(rows, batch_lo, DELTA))

    def write_raw_batches(self, rows: DataFrame, columns: list[str | Column] = ("*",)) -> None:
        """Write ``columns`` of ``rows``, which name their ``batch_lo``, as one batch each, as ``write_raw_batch`` does.
        Rows are dealt out in ranges before the columns are worked out: finding the ranges reads all rows once more."""
        self._write_batches(self._raw_rows(rows.repartitionByRange("batch_lo", "id").select(*columns), F.col("batch_lo"), DELTA))

    def replace_raw(self, rows: DataFrame) -> None:
        """Replace the whole raw table by ``rows``, which name their ``batch_lo`` and ``load_kind``."""
        self._replace_raw(self._raw_rows(rows, F.col("batch_lo"), F.col("load_kind")).repartitionByRange("batch_lo", "id"))

    def _write_batches(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        current = self._current(spark, "raw")
        folder = current or f"v{uuid.uuid4().hex}"
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_lo", "load_kind")
            .parquet(self._raw_version(folder))
        )
        if not current:
            self._turn_to(spark, "raw", folder)

    def seed_raw(self, raw: DataFrame) -> None:
        """Replace the raw table with typed rows, each of which keeps its batch, its write time and, where
        given, its load_kind. Rows are dealt out in ranges, so that small batches have few files and
        a large one is written by many tasks."""
        present = set(raw.columns)
        cols = [
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in STORED_RAW_SCHEMA.fields
        ]
        kind = F.col("load_kind") if "load_kind" in present else F.lit(FULL).alias("load_kind")
        self._replace_raw(raw.select(*cols, kind).repartitionByRange("batch_lo", "id"))

    # Cleaned table and product history.

    def read_clean(self, spark: SparkSession) -> DataFrame:
        folder = self._current(spark, "clean")
        return self._read(spark, f"{self.clean_path}/{folder}", CLEAN_SCHEMA) if folder else _empty(spark, CLEAN_SCHEMA)

    def write_clean(self, clean: DataFrame) -> None:
        """Replace the cleaned table."""
        folder = uuid.uuid4().hex
        clean.select(*CLEAN_COLUMNS).write.parquet(f"{self.clean_path}/{folder}")
        self._turn_to(clean.sparkSession, "clean", folder)

    def read_history(self, spark: SparkSession) -> DataFrame:
        folder = self._current(spark, "history")
        return self._read(spark, f"{self.history_path}/{folder}", HISTORY_SCHEMA) if folder else _empty(spark, HISTORY_SCHEMA)

    def write_history(self, history: DataFrame) -> None:
        """Replace the product history, which may be read from its present version."""
        folder = uuid.uuid4().hex
        history.select(*HISTORY_SCHEMA.fieldNames()).write.parquet(f"{self.history_path}/{folder}")
        self._turn_to(history.sparkSession, "history", folder)

    # Checkpoint log.

    def read_log(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.log_path, CHECKPOINT_SCHEMA)

    def append_log(self, rows: DataFrame) -> None:
        rows.select(*CHECKPOINT_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.log_path)

    # Run log and reports.

    def read_runs(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.runs_path, RUN_RECORD_SCHEMA)

    def append_run(self, record: DataFrame) -> None:
        record.select(*RUN_RECORD_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.runs_path)

    def append_runs(self, records: DataFrame) -> None:
        """Add the records of many runs at once."""
        records.select(*RUN_RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(self.runs_path)

    def append_quality(self, report: DataFrame) -> None:
        report.coalesce(1).write.mode("append").parquet(self.quality_path)

    def read_quality(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quality_path)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)
