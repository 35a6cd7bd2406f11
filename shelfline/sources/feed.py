"""Delivered feed: header checks and conforming of delivered lines to the record contract.

A delivery is one CSV file, described by a row of ``feed_headers`` (its header cells in file
order); its lines are rows of ``supply_feed`` with every cell as text under the contract column
name. Header checks work on the small per-delivery table with array expressions (no explode and no
shuffle); lines are then kept for accepted deliveries with one join on ``file_id`` and conformed
by a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.contract import (
    BUSINESS_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    header_map,
    spark_type,
)
from shelfline.functions.cells import parse_number, text_or_null

# Error text of a delivery that lacks contract columns, followed by the missing names as a list.
MISSING_COLUMNS_MESSAGE = "Colunas ausentes no CSV: "


def _header_lookup() -> Column:
    pairs = []
    for header, column in header_map().items():
        pairs += [F.lit(header), F.lit(column)]
    return F.create_map(*pairs)


def column_name_of(header: Column) -> Column:
    """Contract name of a header cell: display names and aliases map exactly; any other text,
    contract names included, passes through unchanged."""
    return F.coalesce(_header_lookup()[header], header)


def header_cells(deliveries: DataFrame) -> DataFrame:
    """One row per header cell of each delivery: file_id, header_position (1-based), header as
    written, and the contract column_name it maps to."""
    return deliveries.select(
        "file_id", F.posexplode("headers").alias("pos", "header")
    ).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("header_position"),
        "header",
        column_name_of(F.col("header")).alias("column_name"),
    )


def renamed_headers(headers: Column) -> Column:
    return F.transform(headers, column_name_of)


def missing_columns(headers: Column, columns: list[str] = BUSINESS_COLUMNS) -> Column:
    """Contract columns absent from the renamed header, in contract order."""
    renamed = renamed_headers(headers)
    expected = F.array(*[F.lit(c) for c in columns])
    # array_contains is null, not false, for an absent value when the array holds a null cell.
    return F.filter(expected, lambda c: ~F.coalesce(F.array_contains(renamed, c), F.lit(False)))


def extra_columns(headers: Column, columns: list[str] = BUSINESS_COLUMNS) -> Column:
    """Renamed header names outside the contract, in file order."""
    expected = F.array(*[F.lit(c) for c in columns])
    return F.filter(renamed_headers(headers), lambda h: ~F.coalesce(F.array_contains(expected, h), F.lit(False)))


def header_checks(deliveries: DataFrame, columns: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """One row per delivery: file_id, file_name, accepted, missing and extra columns."""
    missing = missing_columns(F.col("headers"), columns)
    return deliveries.select(
        "file_id",
        "file_name",
        (F.size(missing) == 0).alias("accepted"),
        missing.alias("missing"),
        extra_columns(F.col("headers"), columns).alias("extra"),
    )


def is_accepted(headers: Column, columns: list[str] = BUSINESS_COLUMNS) -> Column:
    return F.size(missing_columns(headers, columns)) == 0


def missing_columns_error(missing: Column) -> Column:
    """Error text naming every missing column, as a bracketed, quoted list."""
    return F.concat(
        F.lit(MISSING_COLUMNS_MESSAGE + "['"), F.array_join(missing, "', '"), F.lit("']")
    )


def missing_columns_message(missing: list[str]) -> str:
    return MISSING_COLUMNS_MESSAGE + str(list(missing))


class RejectedDelivery(ValueError):
    """A delivery whose header lacks contract columns; the message names every missing one."""


def require_accepted(missing: list[str]) -> None:
    """Stop the load of a delivery whose renamed header lacks contract columns."""
    if missing:
        raise RejectedDelivery(missing_columns_message(missing))


def accepted_deliveries(deliveries: DataFrame, columns: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Deliveries whose header holds every contract column, with their arrival time."""
    return deliveries.where(is_accepted(F.col("headers"), columns)).select("file_id", "arrived_at")


def conformed_cells(columns: list[str] = BUSINESS_COLUMNS) -> list[Column]:
    """Projection of text cells to contract types: missing tokens become null, text is kept
    exactly, numbers are parsed (anything else becomes null)."""
    out = []
    for c in columns:
        if c in NUMERIC_COLUMNS:
            out.append(parse_number(F.col(c), spark_type(c)).alias(c))
        else:
            out.append(text_or_null(F.col(c)).alias(c))
    return out


def lines_of_accepted(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines of accepted deliveries, cells still as text, with arrived_at attached.

    The per-delivery side is one row per file; the join is left to adaptive execution, which
    broadcasts it when its measured size is small and otherwise shuffles both sides on file_id,
    splitting a skewed delivery across tasks.
    """
    return feed.join(accepted_deliveries(deliveries), "file_id", "inner")


def feed_ingest(feed: DataFrame, deliveries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Conformed lines of accepted deliveries: id, file_id, line_no and the 24 typed business
    columns; extra columns such as notes are dropped, repeats are kept. ``keep`` adds columns of
    the joined lines (for example arrived_at) after the contract columns."""
    lines = lines_of_accepted(feed, deliveries)
    return lines.select("id", "file_id", "line_no", *conformed_cells(), *(keep or []))


def cast_text(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The nine text columns of accepted lines with missing tokens as null."""
    lines = lines_of_accepted(feed, deliveries)
    return lines.select("id", "file_id", "line_no", *conformed_cells(TEXT_COLUMNS))


def coerce_numeric(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The fifteen numeric columns of accepted lines, parsed; non-numbers become null."""
    lines = lines_of_accepted(feed, deliveries)
    return lines.select("id", "file_id", "line_no", *conformed_cells(NUMERIC_COLUMNS))


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _sql_missing_tokens() -> str:
    from shelfline.contract import MISSING_TOKENS
    return ", ".join(_sql_text(t) for t in MISSING_TOKENS)


def _sql_renamed(headers: str) -> str:
    cases = " ".join(f"WHEN {_sql_text(h)} THEN {_sql_text(c)}" for h, c in header_map().items())
    return f"list_transform({headers}, lambda h: CASE h {cases} ELSE h END)"


def _sql_contract_list() -> str:
    return "[" + ", ".join(_sql_text(c) for c in BUSINESS_COLUMNS) + "]"


def _sql_cell(c: str) -> str:
    from shelfline.contract import INTEGER_PATTERN, NUMBER_PATTERN
    from pyspark.sql import types as T
    if c not in NUMERIC_COLUMNS:
        return f"CASE WHEN {c} IN ({_sql_missing_tokens()}) THEN NULL ELSE {c} END AS {c}"
    t = f"trim({c}, ' ')"
    number = f"regexp_full_match({t}, {_sql_text(NUMBER_PATTERN)})"
    if isinstance(spark_type(c), T.DoubleType):
        return f"CASE WHEN {number} THEN TRY_CAST({t} AS DOUBLE) END AS {c}"
    integer = f"regexp_full_match({t}, {_sql_text(INTEGER_PATTERN)})"
    sign = f"regexp_extract({t}, '^([+-]?)', 1)"
    int_part = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    frac_part = f"regexp_extract({t}, '^[+-]?[0-9]*\\.([0-9]*)', 1)"
    exp_text = f"regexp_extract({t}, '[eE]([+-]?[0-9]+)$', 1)"
    exponent = (
        f"least(greatest(CASE WHEN {exp_text} = '' THEN 0 ELSE COALESCE(TRY_CAST({exp_text} AS INTEGER), "
        f"CASE WHEN starts_with({exp_text}, '-') THEN -1000 ELSE 1000 END) END, -1000), 1000)"
    )
    digits = f"({int_part} || {frac_part})"
    point = f"(length({int_part}) + {exponent})"
    after = f"(CASE WHEN {point} <= 0 THEN {digits} ELSE substr({digits}, {point} + 1) END)"
    before = (
        f"(CASE WHEN {point} <= 0 THEN '' WHEN {point} >= length({digits}) "
        f"THEN {digits} || repeat('0', {point} - length({digits})) ELSE substr({digits}, 1, {point}) END)"
    )
    magnitude = f"regexp_replace({before}, '^0+', '')"
    whole = f"TRY_CAST({sign} || CASE WHEN {magnitude} = '' THEN '0' ELSE {magnitude} END AS BIGINT)"
    return (
        f"CASE WHEN {integer} THEN TRY_CAST({t} AS BIGINT) "
        f"WHEN {number} AND regexp_full_match({after}, '0*') THEN {whole} END AS {c}"
    )


# Equivalent SQL (DuckDB) of the header checks and of conforming delivered lines.
ENFORCE_COLUMNS_SQL = (
    f"SELECT file_id, file_name, len(missing) = 0 AS accepted, missing, "
    f"list_filter(renamed, lambda h: NOT list_contains({_sql_contract_list()}, h)) AS extra FROM ("
    f"SELECT *, list_filter({_sql_contract_list()}, lambda c: NOT list_contains(renamed, c)) AS missing FROM ("
    f"SELECT file_id, file_name, {_sql_renamed('headers')} AS renamed FROM feed_headers))"
)

RENAME_HEADERS_SQL = (
    "SELECT file_id, CAST(pos AS INTEGER) AS header_position, header, "
    f"{_sql_renamed('[header]')}[1] AS column_name FROM ("
    "SELECT file_id, generate_subscripts(headers, 1) AS pos, unnest(headers) AS header FROM feed_headers)"
)

ACCEPTED_DELIVERIES_SQL = (
    f"SELECT file_id, arrived_at FROM feed_headers "
    f"WHERE list_has_all({_sql_renamed('headers')}, {_sql_contract_list()})"
)

FEED_INGEST_SQL = (
    "SELECT id, file_id, line_no, " + ", ".join(_sql_cell(c) for c in BUSINESS_COLUMNS)
    + f" FROM supply_feed JOIN ({ACCEPTED_DELIVERIES_SQL}) a USING (file_id)"
)

CAST_TEXT_SQL = (
    "SELECT id, file_id, line_no, " + ", ".join(_sql_cell(c) for c in TEXT_COLUMNS)
    + f" FROM supply_feed JOIN ({ACCEPTED_DELIVERIES_SQL}) a USING (file_id)"
)

COERCE_NUMERIC_SQL = (
    "SELECT id, file_id, line_no, " + ", ".join(_sql_cell(c) for c in NUMERIC_COLUMNS)
    + f" FROM supply_feed JOIN ({ACCEPTED_DELIVERIES_SQL}) a USING (file_id)"
)
