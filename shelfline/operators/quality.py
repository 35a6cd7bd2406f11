"""Data quality: profiles, the advisory quality report and the fail-fast batch gate.

Every check of a batch is one aggregate pass over it. Distinct counts (duplicate keys) are planned
by Spark as a two-level aggregation, so a hot key is de-duplicated on the map side. Per-delivery
checks group by ``file_id``; per-column profiles unpivot cells with ``stack`` and aggregate with
partial aggregation, never collecting a column or a delivery into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.contract import (
    BUSINESS_COLUMNS,
    KEY_COLUMNS,
    MISSING_TOKENS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    spark_type,
)
from shelfline.functions.cells import composed, is_missing_token, is_unparseable
from shelfline.operators import clean, marts
from shelfline.sources.feed import accepted_deliveries, is_accepted

# Issue texts of the quality report, as the load monitoring expects them.
NULLS_ISSUE = "Valores nulos encontrados em algumas colunas."
DUPLICATES_ISSUE = " linhas duplicadas baseadas em "
INVALID_ISSUE = " valores inválidos em colunas numéricas."

# Gate error texts.
NULL_ID_ERROR = "Null values found in 'id' column"
MISSING_ID_ERROR = "Required column 'id' missing from DataFrame"


def _nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def _distinct_keys(keys: list[str]) -> Column:
    # A struct of the keys is never null, so a missing key counts as one value.
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def _invalid_cells(columns: list[str]) -> Column:
    total = None
    for c in columns:
        one = F.col(c).isNull().cast("bigint")
        total = one if total is None else total + one
    return total


def null_counts(conformed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: column_name, row_count and null_count, from one pass."""
    columns = columns or ["id"] + BUSINESS_COLUMNS
    totals = conformed.agg(
        F.count(F.lit(1)).alias("row_count"), *[_nulls(c).alias(f"n__{c}") for c in columns]
    )
    stacked = ", ".join(f"'{c}', `n__{c}`" for c in columns)
    return totals.selectExpr(
        f"stack({len(columns)}, {stacked}) AS (column_name, null_count)", "row_count"
    ).select("column_name", "row_count", "null_count")


def duplicate_key_count(conformed: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """row_count and the surplus rows per key: rows minus distinct keys, a null key being one."""
    return conformed.agg(
        F.count(F.lit(1)).alias("row_count"), _distinct_keys(keys).alias("_keys")
    ).select("row_count", (F.col("row_count") - F.col("_keys")).alias("duplicate_count"))


def invalid_numeric_count(conformed: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Null numeric cells after conforming: missing and unparseable cells alike."""
    return conformed.agg(
        F.coalesce(F.sum(_invalid_cells(columns)), F.lit(0)).cast("bigint").alias("invalid_numeric_count")
    )


def quality_report(conformed: DataFrame, keys: list[str] = KEY_COLUMNS,
                   columns: list[str] = BUSINESS_COLUMNS,
                   numeric: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """One-row advisory report: status, issues, row count, null count per column, duplicate keys
    and invalid numbers. Keys are counted on their own, so that no other counter is shuffled with them."""
    numeric = [c for c in numeric if c in columns]
    agg = conformed.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[_nulls(c).alias(f"n__{c}") for c in columns],
    ).withColumn("_keys", conformed.agg(_distinct_keys(keys)).scalar())
    null_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(f"n__{c}"))])
    any_nulls = F.greatest(*[F.col(f"n__{c}") for c in columns]) > 0 if len(columns) > 1 \
        else F.col(f"n__{columns[0]}") > 0
    invalid = sum((F.col(f"n__{c}") for c in numeric), F.lit(0)).cast("bigint")
    key_list = "[" + ", ".join(f"'{k}'" for k in keys) + "]"
    report = agg.select(
        "row_count",
        null_map.alias("null_counts"),
        (F.col("row_count") - F.col("_keys")).alias("duplicate_count"),
        invalid.alias("invalid_numeric_count"),
        any_nulls.alias("_any_nulls"),
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("_any_nulls"), F.lit(NULLS_ISSUE)),
            F.when(
                F.col("duplicate_count") > 0,
                F.concat(F.col("duplicate_count").cast("string"), F.lit(DUPLICATES_ISSUE + key_list + ".")),
            ),
            F.when(
                F.col("invalid_numeric_count") > 0,
                F.concat(F.col("invalid_numeric_count").cast("string"), F.lit(INVALID_ISSUE)),
            ),
        )
    )
    return report.select(
        F.when(F.size(issues) > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("quality_status"),
        issues.alias("issues"),
        "row_count",
        "null_counts",
        "duplicate_count",
        "invalid_numeric_count",
    )


def gate_verdict(rows: Column, null_ids: Column, distinct_ids: Column) -> tuple[Column, Column]:
    """(passed, error) of the id gate from a batch's row count, null ids and distinct ids."""
    error = (
        F.when(rows == 0, F.lit(None).cast("string"))
        .when(null_ids > 0, F.lit(NULL_ID_ERROR))
        .when(
            rows - distinct_ids > 0,
            F.concat(F.lit("Found "), (rows - distinct_ids).cast("string"), F.lit(" duplicate IDs")),
        )
    )
    return error.isNull(), error


def batch_gate(batch: DataFrame) -> DataFrame:
    """One-row verdict of the id gate for a whole batch: rows, passed and error. An empty batch
    passes even without columns; otherwise an absent id column, a null id or a repeated id fails,
    in that order."""
    if "id" not in batch.columns:
        counted = batch.agg(F.count(F.lit(1)).alias("rows"))
        return counted.select(
            "rows",
            (F.col("rows") == 0).alias("passed"),
            F.when(F.col("rows") > 0, F.lit(MISSING_ID_ERROR)).alias("error"),
        )
    counted = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    passed, error = gate_verdict(F.col("rows"), F.col("null_ids"), F.col("distinct_ids"))
    return counted.select("rows", passed.alias("passed"), error.alias("error"))


class GateFailure(ValueError):
    """A batch failed the id gate; nothing of it may be written."""


def enforce_gate(batch: DataFrame) -> int:
    """Run the gate and raise ``GateFailure`` with its error; returns the batch row count."""
    verdict = batch_gate(batch).first()
    if not verdict["passed"]:
        raise GateFailure(verdict["error"])
    return verdict["rows"]


def per_delivery_stats(conformed: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """Counts per delivery. Keys are counted on their own, so that no other counter is shuffled per key."""
    counts = conformed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(_invalid_cells(BUSINESS_COLUMNS)).alias("null_cells"),
        F.sum(_invalid_cells(NUMERIC_COLUMNS)).alias("invalid_numeric_count"),
    )
    distinct = conformed.groupBy("file_id").agg(_distinct_keys(keys).alias("distinct_keys"))
    return counts.join(distinct, "file_id")


def quality_gate_by_delivery(conformed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The id gate per accepted delivery: file_id, passed and error; an empty delivery passes."""
    stats = conformed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    joined = accepted_deliveries(deliveries).select("file_id").join(stats, "file_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    passed, error = gate_verdict(rows, F.col("null_ids"), F.col("distinct_ids"))
    return joined.select("file_id", passed.alias("passed"), error.alias("error"))


def quality_report_by_file(conformed: DataFrame, deliveries: DataFrame,
                           keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """Per accepted delivery: rows, null cells, duplicate keys, invalid numbers and PASS/FAIL."""
    stats = per_delivery_stats(conformed, keys)
    joined = accepted_deliveries(deliveries).select("file_id").join(stats, "file_id", "left")
    return report_rows(joined)


def report_rows(stats: DataFrame) -> DataFrame:
    """Shape per-delivery statistics into report rows (zeros for a delivery without lines)."""
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint")
    dups = (rows - F.coalesce(F.col("distinct_keys"), F.lit(0))).cast("bigint")
    invalid = F.coalesce(F.col("invalid_numeric_count"), F.lit(0)).cast("bigint")
    status = F.when((nulls > 0) | (dups > 0) | (invalid > 0), F.lit("FAIL")).otherwise(F.lit("PASS"))
    return stats.select(
        "file_id",
        rows.alias("row_count"),
        nulls.alias("null_cells"),
        dups.alias("duplicate_count"),
        invalid.alias("invalid_numeric_count"),
        status.alias("quality_status"),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def quality_trend_daily(conformed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per UTC arrival day: deliveries, rejected deliveries, conformed rows, invalid numeric cells
    and rows without SKU. Lines are first reduced to one row per delivery."""
    per_file = conformed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_invalid_cells(NUMERIC_COLUMNS)).alias("invalid_numeric_cells"),
        F.count_if(F.col("sku").isNull()).alias("null_sku_rows"),
    )
    per_delivery = deliveries.select(
        "file_id", utc_day(F.col("arrived_at")).alias("day"),
        (~is_accepted(F.col("headers"))).alias("rejected"),
    ).join(per_file, "file_id", "left")
    return per_delivery.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("rejected").alias("rejected"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("invalid_numeric_cells"), F.lit(0)).cast("bigint").alias("invalid_numeric_cells"),
        F.coalesce(F.sum("null_sku_rows"), F.lit(0)).cast("bigint").alias("null_sku_rows"),
    )


def _stack(columns: list[str], values: list[str], names: tuple[str, ...]) -> str:
    parts = ", ".join(f"'{c}', " + ", ".join(v.format(c=c) for v in values) for c in columns)
    return f"stack({len(columns)}, {parts}) AS ({', '.join(names)})"


def unpivoted(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per cell of ``columns``: column_name and value."""
    return rows.selectExpr(_stack(columns, ["`{c}`"], ("column_name", "value")))


def missing_token_profile(feed: DataFrame, columns: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Per column and missing token (a true null being the null token): cells equal to it.
    Cells are unpivoted, filtered to tokens and nulls, and counted with partial aggregation."""
    cells = feed.selectExpr(_stack(columns, ["`{c}`"], ("column_name", "token")))
    hits = cells.where(F.col("token").isNull() | is_missing_token(F.col("token")))
    return hits.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("cells"))


def unparseable_flags(columns: list[str] = NUMERIC_COLUMNS) -> dict[str, Column]:
    return {c: is_unparseable(F.col(c), spark_type(c)) for c in columns}


def unparseable_value_profile(lines: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Distinct unparseable texts per numeric column of accepted lines: cells and deliveries. Each line
    becomes as many rows as it has bad cells, mostly none."""
    bad = [F.when(flag, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
           for c, flag in unparseable_flags(columns).items()]
    cells = lines.select("file_id", F.inline(F.array_compact(F.array(*bad))))
    return cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("file_id").alias("deliveries")
    )


def spelling_variants(conformed: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Names delivered in several spellings, which differ only in case, outer spaces or the Unicode
    form of accents: each spelling with its rows and the one to use (the most frequent; of equally
    frequent ones the smallest). Cells are counted first, so that only distinct spellings are compared."""
    cells = unpivoted(conformed, columns).where("value IS NOT NULL")
    counted = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    name = Window.partitionBy("column_name", "_name")
    return (
        counted.withColumn("_name", F.trim(F.lower(composed("value"))))
        .withColumn("preferred", F.min(F.struct(-F.col("rows"), "value")).over(name)["value"])
        .withColumn("_spellings", F.count(F.lit(1)).over(name))
        .where(F.col("_spellings") > 1)
        .select("column_name", "value", "rows", "preferred")
    )


def layer_checks(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The checks of each layer after a load, with the rows or SKUs that they look at and those that fail. A
    check over nothing passes."""
    def count(flag: Column) -> Column:
        return F.coalesce(F.count_if(flag), F.lit(0))

    keys = raw.select(F.coalesce("sku", F.lit("UNKNOWN")).alias("sku")).distinct()
    types = marts.dim_product(raw).where("sku IS NOT NULL").groupBy("sku").agg(F.count("product_type").alias("types"))
    negative = F.least(*[F.coalesce(c, F.lit(0.0)) for c in ("price", "shipping_costs", "manufacturing_costs")]) < 0
    checks = [
        ("raw", "unique_id", raw.groupBy("id").agg(F.count(F.lit(1)).alias("n")), F.sum("n"), F.sum(F.col("n") - 1)),
        ("raw", "filled_sku", raw, F.count(F.lit(1)), count(F.col("sku").isNull())),
        ("staging", "no_negatives", clean.staging_clean(raw), F.count(F.lit(1)), count(negative)),
        ("analytics", "one_type_per_sku", types, F.count(F.lit(1)), count(F.col("types") > 1)),
        ("analytics", "clean_from_raw", cleaned.join(raw.select("id", F.lit(True).alias("_there")).distinct(), "id", "left"),
         F.count(F.lit(1)), count(F.col("_there").isNull())),
        ("analytics", "clean_complete", keys.join(cleaned.select("sku", F.lit(True).alias("_there")).distinct(), "sku", "left"),
         F.count(F.lit(1)), count(F.col("_there").isNull())),
    ]
    found = [rows.agg(F.coalesce(checked, F.lit(0)).alias("checked"), F.coalesce(failed, F.lit(0)).alias("failed"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("check_name"), "checked", "failed", (F.col("failed") == 0).alias("passed"))
             for layer, name, rows, checked, failed in checks]
    return reduce(DataFrame.unionAll, found)


def quarantine_reasons(columns: list[str] = NUMERIC_COLUMNS) -> Column:
    """Reasons a delivered line cannot load: 'bad:<column>' per unparseable numeric cell in
    contract order, then 'no_sku' when the SKU is null or a missing token."""
    flags = unparseable_flags(columns)
    reasons = [F.when(flags[c] & ~is_missing_token(F.trim(c)), F.lit(f"bad:{c}")) for c in columns]
    no_sku = F.col("sku").isNull() | is_missing_token(F.col("sku"))
    reasons.append(F.when(no_sku, F.lit("no_sku")))
    return F.array_compact(F.array(*reasons))


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split accepted lines (cells as text) into (loadable lines, quarantined lines with
    reasons). Both come from one projection of the same input."""
    tagged = lines.withColumn("reasons", quarantine_reasons())
    loadable = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0).select("file_id", "line_no", "id", "reasons")
    return loadable, quarantined


def _feed_cte() -> str:
    from shelfline.sources.feed import FEED_INGEST_SQL
    return f"WITH feed_ingest AS ({FEED_INGEST_SQL}) "


def _sql_nulls(columns: list[str]) -> str:
    return " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in columns)


def _sql_accepted() -> str:
    from shelfline.sources.feed import ACCEPTED_DELIVERIES_SQL
    return ACCEPTED_DELIVERIES_SQL


def _sql_tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


# Equivalent SQL (DuckDB) of the feed quality checks.
NULL_COUNTS_SQL = _feed_cte() + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count FROM feed_ingest"
    for c in ["id"] + BUSINESS_COLUMNS
)

DUPLICATE_KEY_COUNT_SQL = _feed_cte() + (
    "SELECT COUNT(*) AS row_count, COUNT(*) - COUNT(DISTINCT sku) - MAX(CASE WHEN sku IS NULL THEN 1 ELSE 0 END) "
    "AS duplicate_count FROM feed_ingest"
)

INVALID_NUMERIC_COUNT_SQL = _feed_cte() + (
    f"SELECT CAST(COALESCE(SUM({_sql_nulls(NUMERIC_COLUMNS)}), 0) AS BIGINT) AS invalid_numeric_count FROM feed_ingest"
)

QUALITY_GATE_SQL = _feed_cte() + (
    "SELECT a.file_id, error IS NULL AS passed, error FROM (" + _sql_accepted() + ") a LEFT JOIN ("
    "SELECT file_id, CASE WHEN COUNT(*) - COUNT(id) > 0 THEN 'Null values found in ''id'' column' "
    "WHEN COUNT(*) - COUNT(DISTINCT id) > 0 THEN 'Found ' || CAST(COUNT(*) - COUNT(DISTINCT id) AS VARCHAR) "
    "|| ' duplicate IDs' END AS error FROM feed_ingest GROUP BY file_id) g USING (file_id)"
)

QUALITY_REPORT_BY_FILE_SQL = _feed_cte() + (
    "SELECT file_id, row_count, null_cells, duplicate_count, invalid_numeric_count, "
    "CASE WHEN null_cells > 0 OR duplicate_count > 0 OR invalid_numeric_count > 0 THEN 'FAIL' ELSE 'PASS' END "
    "AS quality_status FROM (SELECT a.file_id, COALESCE(g.row_count, 0) AS row_count, "
    "COALESCE(g.null_cells, 0) AS null_cells, COALESCE(g.duplicate_count, 0) AS duplicate_count, "
    "COALESCE(g.invalid_numeric_count, 0) AS invalid_numeric_count FROM (" + _sql_accepted() + ") a LEFT JOIN ("
    f"SELECT file_id, COUNT(*) AS row_count, CAST(SUM({_sql_nulls(BUSINESS_COLUMNS)}) AS BIGINT) AS null_cells, "
    "COUNT(*) - COUNT(DISTINCT sku) - MAX(CASE WHEN sku IS NULL THEN 1 ELSE 0 END) AS duplicate_count, "
    f"CAST(SUM({_sql_nulls(NUMERIC_COLUMNS)}) AS BIGINT) AS invalid_numeric_count "
    "FROM feed_ingest GROUP BY file_id) g USING (file_id))"
)

QUALITY_TREND_DAILY_SQL = _feed_cte() + (
    "SELECT CAST(timezone('UTC', h.arrived_at) AS DATE) AS day, COUNT(*) AS deliveries, "
    "COUNT(*) FILTER (WHERE a.file_id IS NULL) AS rejected, CAST(COALESCE(SUM(g.rows), 0) AS BIGINT) AS rows, "
    "CAST(COALESCE(SUM(g.invalid_numeric_cells), 0) AS BIGINT) AS invalid_numeric_cells, "
    "CAST(COALESCE(SUM(g.null_sku_rows), 0) AS BIGINT) AS null_sku_rows "
    "FROM feed_headers h LEFT JOIN (" + _sql_accepted() + ") a USING (file_id) LEFT JOIN ("
    f"SELECT file_id, COUNT(*) AS rows, SUM({_sql_nulls(NUMERIC_COLUMNS)}) AS invalid_numeric_cells, "
    "COUNT(*) FILTER (WHERE sku IS NULL) AS null_sku_rows FROM feed_ingest GROUP BY file_id) g USING (file_id) "
    "GROUP BY 1"
)

MISSING_TOKEN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, COUNT(*) AS cells FROM supply_feed "
    f"WHERE {c} IS NULL OR {c} IN ({_sql_tokens()}) GROUP BY {c}"
    for c in BUSINESS_COLUMNS
)


def _sql_unparseable(c: str) -> str:
    from shelfline.sources.feed import _sql_cell
    parsed = _sql_cell(c).rsplit(" AS ", 1)[0]
    return f"({c} IS NOT NULL AND {c} NOT IN ({_sql_tokens()}) AND ({parsed}) IS NULL)"


_ACCEPTED_LINES_SQL = "SELECT * FROM supply_feed JOIN (" + _sql_accepted() + ") a USING (file_id)"

UNPARSEABLE_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS cells, COUNT(DISTINCT file_id) AS deliveries "
    f"FROM ({_ACCEPTED_LINES_SQL}) WHERE {_sql_unparseable(c)} GROUP BY {c}"
    for c in NUMERIC_COLUMNS
)

QUARANTINE_INVALID_ROWS_SQL = (
    "SELECT file_id, line_no, id, reasons FROM (SELECT file_id, line_no, id, list_filter(["
    + ", ".join(f"CASE WHEN {_sql_unparseable(c)} THEN 'bad:{c}' END" for c in NUMERIC_COLUMNS)
    + f", CASE WHEN sku IS NULL OR sku IN ({_sql_tokens()}) THEN 'no_sku' END], lambda x: x IS NOT NULL) AS reasons "
    f"FROM ({_ACCEPTED_LINES_SQL})) WHERE len(reasons) > 0"
)

SPELLING_VARIANTS_SQL = _feed_cte() + (
    ", spellings AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS rows FROM feed_ingest WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in TEXT_COLUMNS)
    + "), named AS (SELECT *, trim(lower(nfc_normalize(value))) AS name FROM spellings) "
    "SELECT column_name, value, rows, FIRST_VALUE(value) OVER (PARTITION BY column_name, name ORDER BY rows DESC, value) AS preferred "
    "FROM named QUALIFY COUNT(*) OVER (PARTITION BY column_name, name) > 1"
)
