"""Run all reports of one topic, or of all five, as a job.

A run computes each report once, sharing scans of the invoice lines. It writes every report as CSV
with a header to the topic's directory under ``output``, and returns a sorted, human-readable
listing with columns ``report``, ``row_no`` and ``line``. Topics are independent of each other.
"""

import functools
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from tillroll.cluster.concurrency import run_concurrently
from tillroll.cluster.scratch import checkpoint, new_scratch_path, stage
from tillroll.functions.text import format_listing_line
from tillroll.jobs.export import log_row_counts, publish
from tillroll.operators.combine import union_by_name
from tillroll.operators.ordered import (
    RANGE_ID,
    index_in_partition,
    running_totals_across_ranges,
)
from tillroll.plans.catalog import sold_artists
from tillroll.plans.sales import (
    catalog_sales,
    country_track_sales,
    invoice_sales,
    invoice_summary,
    line_counts,
)
from tillroll.plans.views import define_views
from tillroll.reports.index import REPORTS, Report
from tillroll.sources.csv_files import read_csv
from tillroll.sources.store import Source, Store

# Aggregations shared by reports across topics.
_CROSS_TOPIC_PLANS = (
    line_counts,
    catalog_sales,
    sold_artists,
    invoice_summary,
    invoice_sales,
    country_track_sales,
)


def exploration_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run topic 1: table profiles and audits. The preview is written but not in the listing."""
    results = run_topic(spark, source, 1, output)
    return listing(
        {r: df for r, df in results.items() if r.name != "sales_line_preview"}
    )


def top_sellers_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run topic 2: top tracks, albums, artists, genres and media types, plus unsold tracks."""
    return listing(run_topic(spark, source, 2, output))


def country_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run topic 3: country and region reports. Also registers ``v_sales_by_country``."""
    store = Store.of(spark, source)
    define_views(spark, store, "v_sales_by_country")
    return listing(run_topic(spark, store, 3, output))


def monthly_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run topic 4: growth, trend and seasonality. Also registers ``v_monthly_sales``."""
    store = Store.of(spark, source)
    define_views(spark, store, "v_monthly_sales")
    return listing(run_topic(spark, store, 4, output))


def ranking_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run topic 5: rankings and reconciliation. Report 5.1 is only a view, ``v_product_sales``."""
    store = Store.of(spark, source)
    define_views(spark, store, "v_product_sales")
    return listing(run_topic(spark, store, 5, output, skip=["track_sales"]))


def all_topics_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run all five topics: write the 34 reports, register the three views, and return a listing.

    The listing is read back from the files. It also includes each report's ``folder``, and its
    header as row 0. The preview's lines are null because its ten rows are arbitrary.
    """
    reports = [report for report in REPORTS if report.name != "track_sales"]
    store, output = Store.of(spark, source).check(), output or new_scratch_path(
        spark, "topics"
    )
    define_views(spark, store)
    results = _run_reports(spark, store, reports, output, _CROSS_TOPIC_PLANS)

    def read_report_lines(report: Report) -> DataFrame:
        df = read_csv(spark, f"{output}/{report.path}", results[report].schema)
        line = when(lit(report.name != "sales_line_preview"), format_listing_line(df))
        return _format_report_lines(report, df, input_file_name(), line)

    headers = spark.createDataFrame(
        [
            (r.number, r.folder, "", 0, "|".join(df.columns))
            for r, df in results.items()
        ],
        f"report string, folder string, {RANGE_ID} string, index bigint, line string",
    )
    lines = stage(
        union_by_name([headers, *run_concurrently(spark, read_report_lines, reports)])
    )
    log_row_counts(output, reports, lines.groupBy("report").agg(count("*") - 1))
    return _add_row_numbers(lines).select(
        "report", "folder", expr("row_no - 1 AS row_no"), "line"
    )


def run_topic(
    spark: SparkSession,
    source: Source,
    topic: int,
    output: str | None = None,
    skip: Collection[str] = (),
) -> dict[Report, DataFrame]:
    """Compute and write a topic's reports, and return their DataFrames in report number order."""
    reports = [
        report
        for report in REPORTS
        if report.topic == topic and report.name not in skip
    ]
    return _run_reports(
        spark, source, reports, output or new_scratch_path(spark, "topic")
    )


def listing(results: Mapping[Report, DataFrame]) -> DataFrame:
    """Number the rows of checkpointed reports and format each row as a line of text."""
    lines = union_by_name(
        _format_report_lines(report, df, spark_partition_id(), format_listing_line(df))
        for report, df in results.items()
    )
    return _add_row_numbers(lines).select("report", "row_no", "line")


def _run_reports(
    spark: SparkSession,
    source: Source,
    reports: Sequence[Report],
    output: str,
    extra_shared_plans: Sequence[Callable[[Store], DataFrame]] = (),
) -> dict[Report, DataFrame]:
    tables = [table for report in reports for table in report.tables]
    store = Store.of(spark, source).check(tables).sharing(*extra_shared_plans)

    @functools.cache
    def materialize_report(report: Report) -> DataFrame:
        return checkpoint(report.build(spark, store))

    publish(
        spark,
        output,
        {
            report.path: functools.partial(materialize_report, report)
            for report in reports
        },
    )
    return {report: materialize_report(report) for report in reports}


def _format_report_lines(
    report: Report, df: DataFrame, range_id: Column, line: Column
) -> DataFrame:
    return df.select(
        lit(report.number).alias("report"),
        lit(report.folder).alias("folder"),
        range_id.alias(RANGE_ID),
        index_in_partition().alias("index"),
        line.alias("line"),
    )


def _add_row_numbers(lines: DataFrame) -> DataFrame:
    numbered = running_totals_across_ranges(
        lines, ["index"], {"rows": lit(1)}, group=["report"]
    )
    return numbered.withColumnRenamed("running_rows", "row_no").orderBy(
        "report", "row_no"
    )
