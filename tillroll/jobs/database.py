"""Persist the store and its three sales views in a catalog so later sessions can query them.

The tables are external. Each update writes a new copy and switches the table location to it, so
readers see either the old or the new snapshot, and no files are deleted.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.cluster.concurrency import run_concurrently
from tillroll.plans.changes import apply_line_changes, latest_changes
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import Source, Store

# Catalog views are stored as SQL. Like the plans in ``plans.views``, they aggregate before joining.
_LINE_TOTALS_SQL = """(
    SELECT {key}, sum(quantity) AS units_sold, sum(unit_price * quantity) AS revenue
    FROM {{database}}.invoice_lines GROUP BY {key}
)"""
_VIEWS = {
    "v_sales_by_country": f"""
        SELECT country, count(*) AS n_customers, sum(n_invoices) AS n_invoices,
            CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue
        FROM (
            SELECT customer_id, count(*) AS n_invoices, sum(revenue) AS revenue
            FROM {_LINE_TOTALS_SQL.format(key="invoice_id")} JOIN {{database}}.invoices USING (invoice_id)
            GROUP BY customer_id
        ) JOIN {{database}}.customers USING (customer_id)
        GROUP BY country
    """,
    "v_monthly_sales": f"""
        SELECT substring_index(string(date(invoice_date)), '-', 2) AS year_month,
            bigint(year(invoice_date)) AS year, bigint(month(invoice_date)) AS month,
            count(*) AS n_invoices, sum(units_sold) AS units_sold,
            CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue
        FROM {_LINE_TOTALS_SQL.format(key="invoice_id")} JOIN {{database}}.invoices USING (invoice_id)
        GROUP BY ALL
    """,
    "v_product_sales": f"""
        SELECT track_id, track_name, artist_name, genre_name AS genre, units_sold,
            CAST(revenue AS DECIMAL(20, 2)) AS revenue
        FROM {_LINE_TOTALS_SQL.format(key="track_id")} JOIN {{database}}.tracks USING (track_id)
        LEFT JOIN {{database}}.albums USING (album_id)
        LEFT JOIN {{database}}.artists USING (artist_id)
        LEFT JOIN {{database}}.genres USING (genre_id)
    """,
}


def save_to_catalog(
    spark: SparkSession,
    source: Source,
    database: str,
    output: str,
    tables: Iterable[str] = STORE_TABLES,
) -> None:
    """Copy tables to ``output`` and register them in ``database``, replacing earlier copies."""
    tables = list(tables)
    store = Store.of(spark, source).check(tables)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{path}}",
        path=output,
    )
    run_concurrently(
        spark,
        lambda name: _publish_table(store.table(name), database, name, output),
        tables,
    )


def create_persistent_views(spark: SparkSession, database: str) -> None:
    """Create or replace the sales views over the database's tables."""
    quoted_database = _quote_identifier(database)
    for name, query in _VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_database}.{name} AS {query.format(database=quoted_database)}"
        )


def merge_into_catalog(changes: DataFrame, database: str, output: str) -> None:
    """Apply a change log to the database's ``invoice_lines``. The views reflect it immediately."""
    lines = changes.sparkSession.table(f"{_quote_identifier(database)}.invoice_lines")
    _publish_table(
        apply_line_changes(lines, latest_changes(changes)),
        database,
        "invoice_lines",
        output,
    )


def _publish_table(df: DataFrame, database: str, name: str, output: str) -> None:
    spark = df.sparkSession
    table = f"{_quote_identifier(database)}.{name}"
    path = f"{output}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {{path}}", path=path)
    else:
        spark.catalog.createTable(table, path, "parquet", df.schema)


def _quote_identifier(database: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in database.split("."))
