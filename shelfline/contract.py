"""The supply-chain record contract: column names, types, header names and missing-value tokens.

Every operator takes its column lists from here by default, so a change of contract is a change
of this one module.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 business columns of a supply-chain record, in contract order.
BUSINESS_COLUMNS = [
    "product_type", "sku", "price", "availability", "number_of_products_sold", "revenue_generated",
    "customer_demographics", "stock_levels", "lead_times", "order_quantities", "shipping_times",
    "shipping_carriers", "shipping_costs", "supplier_name", "location", "lead_time",
    "production_volumes", "manufacturing_lead_time", "manufacturing_costs", "inspection_results",
    "defect_rates", "transportation_modes", "routes", "costs",
]

# The nine text columns.
TEXT_COLUMNS = [
    "product_type", "sku", "customer_demographics", "shipping_carriers", "supplier_name",
    "location", "inspection_results", "transportation_modes", "routes",
]

# The nine whole-number columns.
WHOLE_COLUMNS = [
    "availability", "number_of_products_sold", "stock_levels", "lead_times", "order_quantities",
    "shipping_times", "lead_time", "production_volumes", "manufacturing_lead_time",
]

# The six fractional columns.
FRACTIONAL_COLUMNS = [
    "price", "revenue_generated", "shipping_costs", "manufacturing_costs", "defect_rates", "costs",
]

# The fifteen numeric columns, in contract order.
NUMERIC_COLUMNS = [c for c in BUSINESS_COLUMNS if c in WHOLE_COLUMNS or c in FRACTIONAL_COLUMNS]

# The record key.
KEY_COLUMNS = ["sku"]

# Columns whose negative values staging treats as missing.
NON_NEGATIVE_COLUMNS = ["price", "shipping_costs", "manufacturing_costs"]

# Text used to fill a missing text cell in the cleaned table.
UNKNOWN_TEXT = "UNKNOWN"

# Cell texts read as missing, compared exactly: the empty string and the usual spreadsheet and
# dataframe spellings of "no value".
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A decimal number: optional sign, digits with an optional fraction or a fraction alone, and an
# optional exponent. Only ASCII digits count.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A plain integer, parsed exactly rather than through a decimal.
INTEGER_PATTERN = r"[+-]?[0-9]+"

# Header alias that older deliveries use for the units-sold column.
HEADER_ALIASES = {"number_products_sold": "number_of_products_sold"}

# Checkpoint states a source may have.
SOURCE_STATUSES = ["active", "paused", "archived"]

# Default source name of the supply-chain feed in the checkpoint log.
DEFAULT_SOURCE = "supply_chain_data"

# Longest source name the checkpoint log accepts.
MAX_SOURCE_NAME_LENGTH = 100


def display_name(column: str) -> str:
    """Header text a delivered file uses for a column: 'Number of products sold' for
    number_of_products_sold, and 'SKU' for sku."""
    if column == "sku":
        return "SKU"
    text = column.replace("_", " ")
    return text[:1].upper() + text[1:]


def header_map() -> dict[str, str]:
    """Every header text that maps to a contract column: display names and aliases."""
    mapping = {display_name(c): c for c in BUSINESS_COLUMNS}
    mapping.update(HEADER_ALIASES)
    return mapping


def spark_type(column: str) -> T.DataType:
    """Spark type of a business column."""
    if column in WHOLE_COLUMNS:
        return T.LongType()
    if column in FRACTIONAL_COLUMNS:
        return T.DoubleType()
    return T.StringType()


def business_fields() -> list[T.StructField]:
    return [T.StructField(c, spark_type(c), True) for c in BUSINESS_COLUMNS]


# Typed raw table: the id of the source row, the checkpoint its load started from, the write
# time, then the business columns.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("batch_lo", T.LongType(), True),
        T.StructField("inserted_at", T.TimestampType(), True),
    ]
    + business_fields()
)

# Delivered lines as stored: every business cell is text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [T.StructField("notes", T.StringType(), True)]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("headers", T.ArrayType(T.StringType(), True), True),
        T.StructField("byte_size", T.LongType(), True),
    ]
)

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("last_processed_id", T.LongType(), True),
        T.StructField("last_processed_timestamp", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

REGISTRATION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("pipeline_name", T.StringType(), True),
        T.StructField("source_name", T.StringType(), True),
        T.StructField("start_time", T.TimestampType(), True),
        T.StructField("end_time", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_processed", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

# Audit record written by the load jobs themselves.
RUN_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("pipeline_name", T.StringType(), True),
        T.StructField("start_time", T.TimestampType(), True),
        T.StructField("end_time", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_processed", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

# Columns of the cleaned table: the source id and the business columns.
CLEAN_COLUMNS = ["id"] + BUSINESS_COLUMNS

# Staging view columns, in order.
STAGING_COLUMNS = [
    "sku", "product_type", "supplier_name", "location", "transportation_modes", "routes",
    "price", "shipping_costs", "manufacturing_costs", "number_of_products_sold",
    "revenue_generated", "defect_rates", "stock_levels",
]

# Fact table columns, in order: five keys, then seven measures.
FACT_COLUMNS = [
    "sku", "supplier_name", "location", "transportation_modes", "routes",
    "number_of_products_sold", "revenue_generated", "price", "shipping_costs",
    "manufacturing_costs", "defect_rates", "stock_levels",
]
