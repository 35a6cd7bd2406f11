"""Read a folder of delivered CSV files as text cells.

Every cell is read as a string against the declared header (``enforceSchema=False`` makes a file
whose header differs fail instead of being bound by position). Doubled quotes escape a quote,
quoted line breaks are allowed, and blank lines are skipped. Cells equal to a missing-value token
become null; all other text is kept exactly, spaces included. The delivery id comes from the file
name (``<file_id>.csv``).

``multiLine`` is on by default because quoted cells may hold line breaks; it makes each file one
task. Feeds known to have no quoted line breaks can turn it off so large files split.
"""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.contract import BUSINESS_COLUMNS, business_fields, header_map
from shelfline.functions.cells import text_or_null
from shelfline.sources.feed import conformed_cells, require_accepted


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_delivery_folder(spark: SparkSession, folder: str, columns: list[str] = BUSINESS_COLUMNS,
                         multiline: bool = True) -> DataFrame:
    """One row per data line of every CSV file in ``folder``: file_id, then the columns as text
    with missing tokens as null."""
    lines = (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(folder)
    )
    file_id = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)", 1).cast("bigint")
    return lines.select(file_id.alias("file_id"), *[text_or_null(F.col(c)).alias(c) for c in columns])



def _header_cells(spark: SparkSession, line: str, file: str) -> list[str]:
    """The header cells of a file that starts with ``line``. Where a quoted cell goes on in the next line, Spark's
    reader finds the header's end."""
    if line.count('"') % 2:
        return _csv_reader(spark, True).csv(file).columns
    cells = next(csv.reader([line]))
    seen = Counter(c.lower() for c in cells)
    return [c if seen[c.lower()] == 1 else "" for c in cells]  # a repeated header names no column


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )


def load_delivery_csv(spark: SparkSession, path: str | list[str], multiline: bool = True,
                      skip_rejected: bool = False) -> DataFrame:
    """Contract-checked load of delivered CSV files (one file, a folder, or a list of files), each with
    its own header layout: header cells are renamed from display names or aliases to
    column names, a layout lacking a contract column is stopped with an error naming every
    missing one (or its files are left out, with ``skip_rejected``), extra columns are dropped, missing
    tokens become null and the numeric columns are parsed. ``file_id`` comes from each file's name
    (``<file_id>.csv``).

    One job finds the headers of all files; only the distinct ones and the files' names reach the driver. Files with
    equally many columns are then read together, whatever their order and spelling."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"))
    first = lines.where("start = 0 AND value != ''").groupBy("file").agg(F.min_by("value", "place").alias("line"))
    # A header that goes on in the next line is looked up file by file.
    whole = F.when(F.regexp_count("line", F.lit('"')) % 2 == 1, F.col("file"))
    headers = first.groupBy("line", whole).agg(F.sort_array(F.collect_list("file")).alias("files")).collect()

    mapping = header_map()
    places_by_width = defaultdict(list)
    for header in headers:
        cells = _header_cells(spark, header["line"], header["files"][0])
        names = [mapping.get(c, c) for c in cells]
        missing = [c for c in BUSINESS_COLUMNS if c not in names]
        if missing and skip_rejected:
            continue
        require_accepted(missing)
        places = [names.index(c) for c in BUSINESS_COLUMNS]
        places_by_width[len(names)] += [(file, places) for file in header["files"]]
    if not headers and not skip_rejected:
        require_accepted(BUSINESS_COLUMNS)

    file_id = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)", 1).try_cast("bigint")
    parts = []
    for width, places in places_by_width.items():
        columns = [f"_{i}" for i in range(width)]
        rows = _csv_reader(spark, multiline).schema(text_schema(columns)).csv([file for file, _ in places]).select(
            F.col("_metadata.file_path").alias("file"), file_id.alias("file_id"), F.array(*columns).alias("cells"))
        rows = rows.join(F.broadcast(spark.createDataFrame(places, "file string, places array<int>")), "file")
        parts.append(rows.select("file_id", *(F.get("cells", F.col("places")[i]).alias(c) for i, c in enumerate(BUSINESS_COLUMNS))))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("file_id", T.LongType(), True), *business_fields()]))
    return reduce(DataFrame.unionByName, parts).select("file_id", *conformed_cells())


def _csv_scan_sql() -> str:
    from shelfline.contract import MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    cells = ", ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" for c in BUSINESS_COLUMNS)
    return f"SELECT file_id, {cells} FROM supply_feed"


# Equivalent SQL (DuckDB): the cells of every delivered line with missing tokens as null, which is
# what reading the deliveries back from CSV must give.
CSV_SCAN_SQL = _csv_scan_sql()
