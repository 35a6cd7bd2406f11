"""Star schema over the raw table: facts, dimensions and KPI aggregates.

Every aggregate here is a ``groupBy`` with partial aggregation before the shuffle, so a hot group
is combined on the map side and the shuffle carries at most one row per group per task. KPIs read
raw, not staging: negative values count and repeated SKUs are not removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.contract import FACT_COLUMNS, NON_NEGATIVE_COLUMNS
from shelfline.operators.clean import keep_latest, staging_clean
from shelfline.operators.ordinal import with_running_total


def fact_raw(raw: DataFrame) -> DataFrame:
    """First fact table: five keys and seven measures of every raw row, negatives included."""
    return raw.select(*FACT_COLUMNS)


def fact_staged(raw: DataFrame) -> DataFrame:
    """Final fact table: the same twelve columns from staging, negative prices and costs null."""
    return staging_clean(raw).select(*FACT_COLUMNS)


def product_metrics(rows: DataFrame) -> DataFrame:
    """Per product type: rows, units sold, revenue, mean price and mean defect rate."""
    return rows.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("number_of_products_sold").alias("total_products_sold"),
        F.sum("revenue_generated").alias("total_revenue"),
        F.avg("price").alias("avg_price"),
        F.avg("defect_rates").alias("avg_defect_rate"),
    )


def product_metrics_staged(raw: DataFrame) -> DataFrame:
    """Product metrics over staging, so negative prices no longer pull down the mean price."""
    return product_metrics(staging_clean(raw))


def supplier_metrics(raw: DataFrame) -> DataFrame:
    """Per supplier and location: rows, revenue, mean shipping cost and mean defect rate."""
    return raw.groupBy("supplier_name", "location").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue_generated").alias("total_revenue"),
        F.avg("shipping_costs").alias("avg_shipping_cost"),
        F.avg("defect_rates").alias("avg_defect_rate"),
    )


def logistics_metrics(raw: DataFrame) -> DataFrame:
    """Per transport mode and route: mean shipping time and mean shipping cost."""
    return raw.groupBy("transportation_modes", "routes").agg(
        F.avg("shipping_times").alias("avg_shipping_time"),
        F.avg("shipping_costs").alias("avg_shipping_cost"),
    )


def stockout_risk(delivered: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per SKU: units sold a day over the days of the feed, its latest stock and lead time, the days that the stock
    lasts, and whether that is less than the lead time.

    ``delivered`` has conformed lines with ``arrived_at``. Of lines that share an id the last one of the latest delivery counts, so
    repeated deliveries add no sales."""
    lines = keep_latest(delivered.where("id IS NOT NULL"), ["id"], [F.col(c).desc_nulls_last() for c in ("arrived_at", "file_id", "line_no")])
    micros = 86_400_000_000
    first, last = accepted.agg(*(F.floor(f(F.unix_micros("arrived_at")) / F.lit(micros)) for f in (F.min, F.max))).first()
    days = last - first + 1 if last is not None else 1
    per_sku = lines.where("sku IS NOT NULL").groupBy("sku").agg(
        (F.sum(F.coalesce("number_of_products_sold", F.lit(0))) / F.lit(days)).alias("daily_units"),
        F.max_by(F.struct("stock_levels", "lead_times"), "id").alias("_now"))
    days_left = F.when(F.col("daily_units") > 0, F.col("stock_levels") / F.col("daily_units"))
    return per_sku.select("sku", "daily_units", "_now.*").withColumn("days_left", days_left).withColumn(
        "at_risk", F.coalesce(F.col("days_left") < F.col("lead_times"), F.lit(False)))


def dim_product(raw: DataFrame) -> DataFrame:
    """Distinct (sku, product_type) pairs; a SKU may appear with several types."""
    return raw.select("sku", "product_type").distinct()


def dim_supplier(raw: DataFrame) -> DataFrame:
    """Distinct (supplier_name, location) pairs."""
    return raw.select("supplier_name", "location").distinct()


def dim_location(raw: DataFrame) -> DataFrame:
    """Distinct locations; null is one row."""
    return raw.select("location").distinct()


def sku_type_conflicts(raw: DataFrame) -> DataFrame:
    """SKUs recorded under two or more distinct product types, with the types sorted by code
    point and the SKU's raw row count. Type sets are combined on the map side, so a hot SKU
    sends only its few distinct types through the shuffle."""
    per_sku = raw.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.array_sort(F.collect_set("product_type")).alias("types"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_sku.where(F.size("types") >= 2).select(
        "sku", F.size("types").cast("bigint").alias("type_count"), "types", "rows"
    )


def approx_distinct_skus_by_supplier(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per supplier: an estimate of its distinct non-null SKUs from a HyperLogLog++ sketch with
    the given relative standard error (merged on the map side), and its exact row count."""
    return raw.groupBy("supplier_name").agg(
        F.approx_count_distinct("sku", relative_error).cast("bigint").alias("skus"),
        F.count(F.lit(1)).alias("rows"),
    )


def negative_value_audit(raw: DataFrame, columns: list[str] = NON_NEGATIVE_COLUMNS) -> DataFrame:
    """Per column: negative, zero, missing and total row counts, from one pass over raw."""
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.col(c) < 0).alias(f"{c}__neg"),
            F.count_if(F.col(c) == 0).alias(f"{c}__zero"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    totals = raw.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    stacked = ", ".join(f"'{c}', `{c}__neg`, `{c}__zero`, `{c}__null`" for c in columns)
    return totals.selectExpr(
        f"stack({len(columns)}, {stacked}) AS (column_name, negative_rows, zero_rows, null_rows)",
        "total_rows",
    )


FACT_RAW_SQL = "SELECT " + ", ".join(FACT_COLUMNS) + " FROM raw_supply"

FACT_STAGED_SQL = """
SELECT sku, supplier_name, location, transportation_modes, routes,
       number_of_products_sold, revenue_generated,
       CASE WHEN price < 0 THEN NULL ELSE price END AS price,
       CASE WHEN shipping_costs < 0 THEN NULL ELSE shipping_costs END AS shipping_costs,
       CASE WHEN manufacturing_costs < 0 THEN NULL ELSE manufacturing_costs END AS manufacturing_costs,
       defect_rates, stock_levels
FROM raw_supply
"""

PRODUCT_METRICS_SQL = """
SELECT product_type,
       COUNT(*) AS total_orders,
       CAST(SUM(number_of_products_sold) AS BIGINT) AS total_products_sold,
       SUM(revenue_generated) AS total_revenue,
       AVG(price) AS avg_price,
       AVG(defect_rates) AS avg_defect_rate
FROM raw_supply
GROUP BY product_type
"""

PRODUCT_METRICS_STAGED_SQL = """
SELECT product_type,
       COUNT(*) AS total_orders,
       CAST(SUM(number_of_products_sold) AS BIGINT) AS total_products_sold,
       SUM(revenue_generated) AS total_revenue,
       AVG(CASE WHEN price < 0 THEN NULL ELSE price END) AS avg_price,
       AVG(defect_rates) AS avg_defect_rate
FROM raw_supply
GROUP BY product_type
"""

SUPPLIER_METRICS_SQL = """
SELECT supplier_name, location,
       COUNT(*) AS total_orders,
       SUM(revenue_generated) AS total_revenue,
       AVG(shipping_costs) AS avg_shipping_cost,
       AVG(defect_rates) AS avg_defect_rate
FROM raw_supply
GROUP BY supplier_name, location
"""

LOGISTICS_METRICS_SQL = """
SELECT transportation_modes, routes,
       AVG(shipping_times) AS avg_shipping_time,
       AVG(shipping_costs) AS avg_shipping_cost
FROM raw_supply
GROUP BY transportation_modes, routes
"""

DIM_PRODUCT_SQL = "SELECT DISTINCT sku, product_type FROM raw_supply"

DIM_SUPPLIER_SQL = "SELECT DISTINCT supplier_name, location FROM raw_supply"

DIM_LOCATION_SQL = "SELECT DISTINCT location FROM raw_supply"

SKU_TYPE_CONFLICTS_SQL = """
SELECT sku, COUNT(DISTINCT product_type) AS type_count,
       list_sort(list_distinct(list(product_type) FILTER (WHERE product_type IS NOT NULL))) AS types,
       COUNT(*) AS rows
FROM raw_supply
WHERE sku IS NOT NULL
GROUP BY sku
HAVING COUNT(DISTINCT product_type) >= 2
"""

APPROX_DISTINCT_SKUS_BY_SUPPLIER_SQL = """
SELECT supplier_name, COUNT(DISTINCT sku) AS skus, COUNT(*) AS rows
FROM raw_supply
GROUP BY supplier_name
"""

NEGATIVE_VALUE_AUDIT_SQL = """
SELECT 'price' AS column_name, COUNT(*) FILTER (WHERE price < 0) AS negative_rows,
       COUNT(*) FILTER (WHERE price = 0) AS zero_rows, COUNT(*) FILTER (WHERE price IS NULL) AS null_rows,
       COUNT(*) AS total_rows FROM raw_supply
UNION ALL
SELECT 'shipping_costs', COUNT(*) FILTER (WHERE shipping_costs < 0), COUNT(*) FILTER (WHERE shipping_costs = 0),
       COUNT(*) FILTER (WHERE shipping_costs IS NULL), COUNT(*) FROM raw_supply
UNION ALL
SELECT 'manufacturing_costs', COUNT(*) FILTER (WHERE manufacturing_costs < 0),
       COUNT(*) FILTER (WHERE manufacturing_costs = 0), COUNT(*) FILTER (WHERE manufacturing_costs IS NULL),
       COUNT(*) FROM raw_supply
"""


def revenue_concentration(raw: DataFrame) -> DataFrame:
    """SKUs ranked by revenue, with the share of all revenue that each and those before it bring in.
    Revenue is added up as exact decimals of two places, so that the order of adding never changes a
    rank; ties go by SKU, a missing one last."""
    cents = F.coalesce(F.col("revenue_generated").try_cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))
    totals = raw.groupBy("sku").agg(F.sum(cents).alias("revenue"))
    ordered = totals.withColumns({"_falling": -F.col("revenue"), "_no_sku": F.col("sku").isNull()})
    ranked = with_running_total(ordered, ["_falling", "_no_sku", "sku"], "revenue", "so_far")
    share = F.when(F.col("total") != 0, F.col("so_far").cast("double") / F.col("total").cast("double"))
    return ranked.select("sku", F.col("revenue").cast("double").alias("total_revenue"), F.col("ordinal").alias("revenue_rank"),
                         share.alias("cumulative_share"))


REVENUE_CONCENTRATION_SQL = """
WITH totals AS (SELECT sku, SUM(COALESCE(CAST(revenue_generated AS DECIMAL(28, 2)), 0)) AS revenue FROM raw_supply GROUP BY sku)
SELECT sku, CAST(revenue AS DOUBLE) AS total_revenue, ROW_NUMBER() OVER w AS revenue_rank,
       CAST(SUM(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0) AS cumulative_share
FROM totals WINDOW w AS (ORDER BY revenue DESC, sku ASC NULLS LAST)
"""
