"""Build the denormalized sales fact table, which analysts can query without joins."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.cluster.scratch import new_scratch_path
from tillroll.functions.money import MONEY_TYPE, line_cents, cents_to_money
from tillroll.functions.periods import format_month, month_of
from tillroll.plans.catalog import with_artist, with_genre, with_track
from tillroll.plans.sales import invoices_with_country, with_invoice
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable


def sales_fact_build(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every invoice line with its date, country and catalog details, and return the table.

    No lines are dropped: a null or orphaned foreign key yields null attributes. A rerun overwrites
    the table.
    """
    store = Store.of(spark, source)
    lines = store.invoice_lines
    tracks = store.tracks.select("track_id", "track_name", "album_id", "genre_id")
    catalog = with_genre(store, with_artist(store, tracks))
    # Join the catalog last to avoid shuffling its long string columns with every line.
    invoiced_lines = with_invoice(
        store, lines, invoices_with_country(store, "left"), "left"
    )
    enriched_lines = with_track(store, invoiced_lines, catalog, "left")
    derived_columns = {
        "year_month": format_month(month_of("invoice_date")),
        "revenue": cents_to_money(line_cents()),
    }

    table = get_sales_fact_table(spark, output or new_scratch_path(spark, "fact"))
    fact_df = enriched_lines.withColumns(derived_columns)
    # For a large store, write directly from the last join's tasks (one file per portion and month),
    # because reshuffling the wide rows would cost more than all the joins. Otherwise, rebalance to
    # write few files per month while still splitting skewed months across tasks.
    table.replace(
        fact_df if store.portions() else fact_df.hint("rebalance", "year_month")
    )
    return table.read()


def get_sales_fact_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the sales fact table, partitioned by ``year_month`` for partition pruning."""
    schema = f"""
        invoice_line_id bigint, invoice_id bigint, invoice_date timestamp_ntz, year_month string,
        customer_id bigint, country string, track_id bigint, track_name string, album_title string,
        artist_name string, genre string, unit_price decimal(12,2), quantity int, revenue {MONEY_TYPE}
    """
    path = f"{output}/sales_fact"
    return VersionedTable(
        spark, path, schema, partition_by=["year_month"], compression="zstd"
    )
