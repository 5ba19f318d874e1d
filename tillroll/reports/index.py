"""Registry of all reports by number and topic."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import countries, exploration, months, rankings, top_sellers
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import Source

# Output folder for each topic's exported reports.
TOPIC_FOLDERS = {
    1: "1_database_exploration",
    2: "2_top_selling_products",
    3: "3_revenue_by_country",
    4: "4_monthly_sales_analysis",
    5: "5_product_ranking",
}


@dataclass(frozen=True)
class Report:
    """A report definition: its number (such as ``2.4``), builder function and input tables."""

    number: str
    build: Callable[[SparkSession, Source], DataFrame]
    tables: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def topic(self) -> int:
        return int(self.number.partition(".")[0])

    @property
    def folder(self) -> str:
        return TOPIC_FOLDERS[self.topic]

    @property
    def path(self) -> str:
        """The report's output path, relative to the export root."""
        return f"{self.folder}/{self.number}_{self.name}"


_INVOICE_TABLES = ("invoice_lines", "invoices")
_CUSTOMER_TABLES = (*_INVOICE_TABLES, "customers")
_TRACK_TABLES = ("invoice_lines", "tracks")
_ARTIST_TABLES = (*_TRACK_TABLES, "albums", "artists")

REPORTS = (
    Report("1.1", exploration.table_row_counts, tuple(STORE_TABLES)),
    Report("1.2", exploration.sales_date_range, ("invoices",)),
    Report(
        "1.3",
        exploration.sales_line_preview,
        (*_CUSTOMER_TABLES, *_ARTIST_TABLES, "genres"),
    ),
    Report("1.4", exploration.line_vs_invoice_revenue, _INVOICE_TABLES),
    Report("1.5", exploration.null_orphan_audit, (*_TRACK_TABLES, "customers")),
    Report("1.6", exploration.catalog_coverage, _TRACK_TABLES),
    Report("1.7", exploration.price_quantity_profile, ("invoice_lines",)),
    Report("1.8", exploration.join_safety_audit, (*_CUSTOMER_TABLES, "tracks")),
    Report("1.9", exploration.month_coverage, ("invoices",)),
    Report("2.1", top_sellers.top_tracks, _ARTIST_TABLES),
    Report("2.2", top_sellers.top_albums, _ARTIST_TABLES),
    Report("2.3", top_sellers.top_artists, _ARTIST_TABLES),
    Report("2.4", top_sellers.genre_revenue_share, (*_TRACK_TABLES, "genres")),
    Report("2.5", top_sellers.media_type_revenue, (*_TRACK_TABLES, "media_types")),
    Report("2.6", top_sellers.unsold_tracks, (*_TRACK_TABLES, "genres")),
    Report("3.1", countries.country_sales, _CUSTOMER_TABLES),
    Report("3.2", countries.country_kpis, _CUSTOMER_TABLES),
    Report("3.3", countries.country_pareto, _CUSTOMER_TABLES),
    Report("3.4", countries.region_rollup, _CUSTOMER_TABLES),
    Report(
        "3.5",
        countries.top_genres_in_top_countries,
        (*_CUSTOMER_TABLES, "tracks", "genres"),
    ),
    Report("4.1", months.monthly_sales, _INVOICE_TABLES),
    Report("4.2", months.monthly_growth, _INVOICE_TABLES),
    Report("4.3", months.yearly_growth, _INVOICE_TABLES),
    Report("4.4", months.running_revenue, _INVOICE_TABLES),
    Report("4.5", months.moving_average, _INVOICE_TABLES),
    Report("4.6", months.seasonality, _INVOICE_TABLES),
    Report("4.7", months.best_worst_months, _INVOICE_TABLES),
    Report("5.1", rankings.track_sales, (*_ARTIST_TABLES, "genres")),
    Report("5.2", rankings.track_rank_comparison, _ARTIST_TABLES),
    Report("5.3", rankings.top_tracks_per_genre, (*_ARTIST_TABLES, "genres")),
    Report("5.4", rankings.best_track_per_country, (*_CUSTOMER_TABLES, "tracks")),
    Report("5.5", rankings.top_artists_per_genre, (*_ARTIST_TABLES, "genres")),
    Report("5.6", rankings.artist_abc_classes, _ARTIST_TABLES),
    Report("5.7", rankings.top_artist_per_year, (*_ARTIST_TABLES, "invoices")),
    Report(
        "5.8", rankings.revenue_reconciliation, (*_CUSTOMER_TABLES, "tracks", "genres")
    ),
)


def select_reports(selection: Iterable[str]) -> list[Report]:
    """Return the reports selected by number, name or ``all``, ordered by report number."""
    requested = set(selection)
    if "all" in requested:
        requested = requested - {"all"} | {report.number for report in REPORTS}
    unknown = requested - {
        label for report in REPORTS for label in (report.number, report.name)
    }
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown))}")
    return [report for report in REPORTS if requested & {report.number, report.name}]
