"""Publish the staging, fact, KPI and dimension views over the raw table.

Views are SQL views in the session catalog under the ``staging`` and ``analytics`` namespaces.
They look up the raw table's current version on each query: a later append or a full
replacement of raw shows up without publishing again. Catalyst inlines a view into the
query that reads it, so the scan is pruned to the columns the view needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.contract import FACT_COLUMNS, NON_NEGATIVE_COLUMNS, STAGING_COLUMNS
from shelfline.plans.store import LoadStore

NAMESPACES = ("staging", "analytics")


def _non_negative_sql(c: str) -> str:
    return f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}"


def view_definitions(raw_table: str) -> dict[str, str]:
    """SQL of each published view over ``raw_table`` (a table name or a query in brackets)."""
    staged = ", ".join(_non_negative_sql(c) if c in NON_NEGATIVE_COLUMNS else c for c in STAGING_COLUMNS)
    staging_view = f"SELECT {staged} FROM {raw_table}"
    return {
        "staging.supply_chain_clean": staging_view,
        "analytics.fact_supply_chain": f"SELECT {', '.join(FACT_COLUMNS)} FROM staging.supply_chain_clean",
        "analytics.product_metrics": (
            "SELECT product_type, COUNT(*) AS total_orders, "
            "SUM(number_of_products_sold) AS total_products_sold, "
            "SUM(revenue_generated) AS total_revenue, AVG(price) AS avg_price, "
            f"AVG(defect_rates) AS avg_defect_rate FROM {raw_table} GROUP BY product_type"
        ),
        "analytics.supplier_metrics": (
            "SELECT supplier_name, location, COUNT(*) AS total_orders, "
            "SUM(revenue_generated) AS total_revenue, AVG(shipping_costs) AS avg_shipping_cost, "
            f"AVG(defect_rates) AS avg_defect_rate FROM {raw_table} GROUP BY supplier_name, location"
        ),
        "analytics.logistics_metrics": (
            "SELECT transportation_modes, routes, AVG(shipping_times) AS avg_shipping_time, "
            f"AVG(shipping_costs) AS avg_shipping_cost FROM {raw_table} GROUP BY transportation_modes, routes"
        ),
        "analytics.dim_product": f"SELECT DISTINCT sku, product_type FROM {raw_table}",
        "analytics.dim_supplier": f"SELECT DISTINCT supplier_name, location FROM {raw_table}",
        "analytics.dim_location": f"SELECT DISTINCT location FROM {raw_table}",
    }


def _drop_existing(spark: SparkSession, name: str) -> None:
    """Remove a table or view already holding ``name``; the object kind is looked up first,
    because dropping with the wrong kind fails."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {name}")


def publish_views(spark: SparkSession, store: LoadStore, catalog_root: str | None = None) -> DataFrame:
    """Create the namespaces if absent, replace each view over the store's raw table,
    and return one row per view with the row count it returns now."""
    for ns in NAMESPACES:
        location = f" LOCATION '{catalog_root}/{ns}.db'" if catalog_root else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{location}")
    definitions = view_definitions(store.raw_relation(spark))
    for name, sql in definitions.items():
        _drop_existing(spark, name)
        spark.sql(f"CREATE VIEW {name} AS {sql}")
    counts = [(name, spark.table(name).count()) for name in definitions]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def _publish_views_sql() -> str:
    parts = [
        f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM ({sql})"
        for name, sql in view_definitions("raw_supply").items()
    ]
    return " UNION ALL ".join(parts).replace(
        "FROM staging.supply_chain_clean", "FROM (" + view_definitions("raw_supply")["staging.supply_chain_clean"] + ")"
    )


# Equivalent SQL (DuckDB) of the published views' row counts over raw_supply.
PUBLISH_VIEWS_SQL = _publish_views_sql()
